"""Snowflake normalisation of the staging feed.

Six dimensions (customers, pets, sellers, products, stores, suppliers) and the
sales fact.  Two load modes exist:

* ``distinct``: whole-row distinct, then append with no conflict checks.
* ``insert``: one row per dimension unique key, keeping the values of the
  earliest arriving row; a key holding a NULL never conflicts, so each distinct
  full row with a NULL key is kept.

Facts resolve each feed row against the dimensions on a lookup key with plain
equality, so a NULL lookup value matches nothing and a lookup that matches two
dimension rows yields two facts.  Every join is an equi-join; AQE turns the
ones with a small dimension into broadcast joins at run time and splits the
partitions of hot keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import unit_price
from starloom.operators.ids import max_id, unique_row_ids, with_dense_ids
from starloom.operators.materialize import materialize
from starloom.session import run_concurrently


@dataclass(frozen=True)
class DimSpec:
    """A snowflake dimension: its columns (name <- feed column) and keys."""

    table: str
    id_col: str
    columns: tuple[tuple[str, str], ...]
    lookup: tuple[str, ...]
    unique: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def feed_name(self, name: str) -> str:
        return dict(self.columns)[name]

    def project(self, feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        return feed.select(*[F.col(src).alias(n) for n, src in self.columns], *extra)


CUSTOMERS = DimSpec(
    "dim_customers", "customer_id",
    (("first_name", "customer_first_name"), ("last_name", "customer_last_name"),
     ("age", "customer_age"), ("email", "customer_email"), ("country", "customer_country"),
     ("postal_code", "customer_postal_code")),
    lookup=("email", "first_name", "last_name", "age", "country"),
    unique=("first_name", "last_name", "email", "age", "country"),
)
SELLERS = DimSpec(
    "dim_sellers", "seller_id",
    (("first_name", "seller_first_name"), ("last_name", "seller_last_name"),
     ("email", "seller_email"), ("country", "seller_country"),
     ("postal_code", "seller_postal_code")),
    lookup=("first_name", "last_name", "email", "country"),
    unique=("first_name", "last_name", "email", "country"),
)
PRODUCTS = DimSpec(
    "dim_products", "product_id",
    (("name", "product_name"), ("category", "product_category"), ("price", "product_price"),
     ("weight", "product_weight"), ("color", "product_color"), ("size", "product_size"),
     ("brand", "product_brand"), ("material", "product_material"),
     ("description", "product_description"), ("rating", "product_rating"),
     ("reviews", "product_reviews"), ("release_date", "product_release_date"),
     ("expiry_date", "product_expiry_date"), ("pet_category", "pet_category")),
    lookup=("name", "category", "price", "weight", "material", "brand"),
    unique=("name", "category", "price", "weight", "color", "size", "brand", "material",
            "description", "rating", "reviews", "release_date", "expiry_date"),
)
STORES = DimSpec(
    "dim_stores", "store_id",
    (("name", "store_name"), ("location", "store_location"), ("city", "store_city"),
     ("state", "store_state"), ("country", "store_country"), ("phone", "store_phone"),
     ("email", "store_email")),
    lookup=("name", "location", "city", "country"),
    unique=("name", "location", "city", "country"),
)
SUPPLIERS = DimSpec(
    "dim_suppliers", "supplier_id",
    (("name", "supplier_name"), ("contact", "supplier_contact"), ("email", "supplier_email"),
     ("phone", "supplier_phone"), ("address", "supplier_address"), ("city", "supplier_city"),
     ("country", "supplier_country")),
    lookup=("name", "contact", "email"),
    unique=("name", "contact", "email"),
)

# The fact resolves its ids in this order; rejects report the first failure.
FACT_DIMS: tuple[DimSpec, ...] = (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS)
# Stored dimensions are looked up from the smallest to the largest.  Spark knows their sizes and
# broadcasts the small ones, so their keys have given way to ids before sales move for the large ones.
STORED_ORDER: tuple[DimSpec, ...] = (SUPPLIERS, STORES, SELLERS, PRODUCTS, CUSTOMERS)
FACT_REASONS: dict[str, str] = {
    "dim_customers": "customer", "dim_sellers": "seller", "dim_products": "product",
    "dim_stores": "store", "dim_suppliers": "supplier",
}

PET_COLUMNS = ("customer_id", "pet_type", "pet_name", "pet_breed")
# Number of shuffle keys rows with a NULL lookup value are spread over in left joins.
NULL_KEY_SPREAD = 1024
PET_UNIQUE = ("customer_id", "pet_name", "pet_breed")
# Joins sort by their keys in the order given; emails differ most, so that comparisons end early.
PET_OWNER_KEY = CUSTOMERS.lookup

FACT_COLUMNS = ("sale_id", "arrival_seq", "customer_id", "seller_id", "product_id", "store_id",
                "supplier_id", "sale_date", "quantity", "total_price", "unit_price")


def _all_not_null(cols: tuple[str, ...] | list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _loose(key: tuple[str, ...], others: list[str]) -> Column:
    """The other values of a row whose key holds a NULL; NULL for all other rows.

    Keys together with this column tell rows apart as the unique keys do: NULL keys never conflict,
    so such rows are the same only if all their values are.
    """
    return F.when(~_all_not_null(key), F.struct(*others))


def keep_first_per_key(rows: DataFrame, key: tuple[str, ...], value_cols: list[str],
                       seq: str) -> DataFrame:
    """Insert-if-absent within one batch: one row per non-NULL key, the earliest by ``seq``.

    Rows whose key holds a NULL never conflict and are kept as distinct full rows.
    ``min_by`` aggregates partially on the map side, so a hot key costs one
    partial row per task rather than a skewed shuffle partition.
    """
    others = [c for c in value_cols if c not in key]
    first = rows.withColumn("__loose", _loose(key, others)).groupBy(*key, "__loose") \
        .agg(F.min_by(F.struct(*others), F.col(seq)).alias("__first")) \
        .withColumn("__values", F.coalesce("__loose", "__first"))
    return first.select(*[F.col(c) if c in key else F.col(f"__values.{c}").alias(c) for c in value_cols])


def _absent(rows: DataFrame, existing: DataFrame, key: tuple[str, ...], value_cols: list[str]) -> DataFrame:
    """Rows that no existing one conflicts with, in one join for those with and without NULLs in their key."""
    others = [c for c in value_cols if c not in key]
    new, old = (df.select(*value_cols).withColumn("__loose", _loose(key, others)) for df in (rows, existing))
    old = old.select(*key, "__loose")
    same = reduce(lambda a, b: a & b, [new[c].eqNullSafe(old[c]) for c in (*key, "__loose")])
    return new.join(old, same, "left_anti").select(*value_cols)


Store = Callable[[DataFrame, str], DataFrame]


def build_dimension(feed: DataFrame, spec: DimSpec, mode: str = "distinct",
                    existing: DataFrame | None = None, store: Store | None = None) -> DataFrame:
    """New rows of one dimension from the feed, with ids after ``existing``'s.

    Returns only the rows to append; in ``insert`` mode keys already present in
    ``existing`` are skipped.  With ``existing`` None the warehouse is empty.
    ``store`` writes a table and returns it as read back; with it the new rows are
    found once, not again for each of the steps that number them.
    """
    names = spec.names
    if mode == "distinct":
        new_rows = spec.project(feed).distinct()
    elif mode == "insert":
        new_rows = keep_first_per_key(spec.project(feed, ("arrival_seq",)), spec.unique, names,
                                      "arrival_seq")
        if existing is not None:
            new_rows = _absent(new_rows, existing, spec.unique, names)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    if store is not None:
        new_rows = store(new_rows, f"{spec.table}-new")
    start = max_id(existing, spec.id_col) if existing is not None else None
    return with_dense_ids(new_rows, spec.id_col, names, start, stored=store is not None).select(spec.id_col, *names)


def build_pets(feed: DataFrame, customers: DataFrame, mode: str = "distinct",
               existing: DataFrame | None = None, store: Store | None = None) -> DataFrame:
    """Pets per resolved owner; an owner matching two customer rows gives two pets.

    Pets are reduced to distinct (owner attributes, pet) tuples before the join,
    so the join sees one row per pet rather than one per sale.  ``store`` is as in
    :func:`build_dimension`.
    """
    owner = [F.col(src).alias(n) for n, src in CUSTOMERS.columns if n in PET_OWNER_KEY]
    pet_cols = [F.col("customer_pet_type").alias("pet_type"),
                F.col("customer_pet_name").alias("pet_name"),
                F.col("customer_pet_breed").alias("pet_breed")]
    owners = customers.select("customer_id", *PET_OWNER_KEY)
    if mode == "distinct":
        pets = feed.select(*owner, *pet_cols).distinct()
        rows = pets.join(owners, list(PET_OWNER_KEY), "inner").select(*PET_COLUMNS).distinct()
    elif mode == "insert":
        pets = feed.select(*owner, *pet_cols, "arrival_seq")
        pets = (pets.groupBy(*PET_OWNER_KEY, "pet_type", "pet_name", "pet_breed")
                .agg(F.min("arrival_seq").alias("arrival_seq")))
        resolved = pets.join(owners, list(PET_OWNER_KEY), "inner")
        rows = keep_first_per_key(resolved, PET_UNIQUE, list(PET_COLUMNS), "arrival_seq")
        if existing is not None:
            rows = _absent(rows, existing, PET_UNIQUE, list(PET_COLUMNS))
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    if store is not None:
        rows = store(rows, "dim_pets-new")
    start = max_id(existing, "pet_id") if existing is not None else None
    return with_dense_ids(rows, "pet_id", list(PET_COLUMNS), start, stored=store is not None) \
        .select("pet_id", *PET_COLUMNS)


def _lookup_side(dim: DataFrame, spec: DimSpec) -> DataFrame:
    return dim.select(spec.id_col, *[F.col(n).alias(spec.feed_name(n)) for n in spec.lookup])


def _ids_per_key(dim: DataFrame, spec: DimSpec) -> DataFrame:
    """One row per lookup key with the list of all ids that it matches."""
    keys = [spec.feed_name(n) for n in spec.lookup]
    return _lookup_side(dim, spec).where(_all_not_null(keys)).groupBy(*keys) \
        .agg(F.collect_list(spec.id_col).alias(spec.id_col))


def build_facts(feed: DataFrame, dims: dict[str, DataFrame],
                start_after: Column | int | None = 0,
                order: tuple[DimSpec, ...] = FACT_DIMS, store: Store | None = None) -> DataFrame:
    """One fact per feed row and combination of matching dimension rows.

    ``dims`` maps dimension table names to their rows (id plus attributes).
    The feed is narrowed to the lookup and measure columns before the first
    join, so each shuffle carries a few columns, not all fifty.  With
    ``start_after`` None no ``sale_id`` is added.  The lookups are made in ``order``.

    ``store`` is as in :func:`build_dimension`.  With it all lookups but the last find the list
    of matching ids, and the lists are unfolded at the end.  So a sale moves once for each
    lookup, however many facts it yields.
    """
    needed = sorted({spec.feed_name(n) for spec in FACT_DIMS for n in spec.lookup})
    facts = feed.select("arrival_seq", *needed, "sale_date", "sale_quantity", "sale_total_price")
    sides = {spec: _lookup_side(dims[spec.table], spec) for spec in order}
    listed = order[:-1] if store is not None else ()
    sides |= zip(listed, run_concurrently([
        lambda spec=spec: store(_ids_per_key(dims[spec.table], spec), f"{spec.table}-keys") for spec in listed]))
    for spec in order:
        facts = facts.join(sides[spec], [spec.feed_name(n) for n in spec.lookup], "inner")
    facts = facts.select(
        "arrival_seq", "customer_id", "seller_id", "product_id", "store_id", "supplier_id",
        "sale_date",
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        unit_price(F.col("sale_total_price"), F.col("sale_quantity")).alias("unit_price"),
    )
    for spec in listed:
        facts = facts.withColumn(spec.id_col, F.explode(spec.id_col))
    return facts if start_after is None else facts.select(unique_row_ids(start_after).alias("sale_id"), "*")


def late_facts(earlier: DataFrame, known: dict[str, DataFrame], new: dict[str, DataFrame]) -> list[DataFrame]:
    """The facts that feed rows of earlier loads gain from ``new`` dimension rows, each once.

    A combination belongs to the first lookup in which it is new.  Every earlier feed row has a known
    row for each of its keys, so only new rows with a known key can match one.  These are few; they
    are stored, and the earlier feed is read only for dimensions that have any.
    """
    def gained(spec: DimSpec) -> DataFrame:
        return materialize(new[spec.table].join(known[spec.table].select(*spec.lookup), list(spec.lookup), "left_semi")
                           .select(spec.id_col, *spec.lookup), f"{spec.table}-gained")

    found = dict(zip(STORED_ORDER, run_concurrently([lambda spec=spec: gained(spec) for spec in STORED_ORDER])))
    facts = []
    for k, spec in enumerate(STORED_ORDER):
        if found[spec].isEmpty():
            continue
        sides = {s.table: known[s.table] if i < k else found[s] if i == k else
                 known[s.table].select(s.id_col, *s.lookup).unionByName(new[s.table].select(s.id_col, *s.lookup))
                 for i, s in enumerate(STORED_ORDER)}
        keys = [spec.feed_name(n) for n in spec.lookup]
        fitting = _lookup_side(found[spec], spec).select(*keys).distinct()
        facts.append(build_facts(earlier.join(fitting, keys, "left_semi"), sides, None, STORED_ORDER))
    return facts


def _lacking_keys(feed: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per dimension, the feed's distinct lookup keys without a row there, stored.

    Keys are reduced before they move, and few are usually lacking.  As their size is
    known once they are stored, a join with them then leaves the feed where it is.
    """
    def stored(spec: DimSpec) -> DataFrame:
        names = [spec.feed_name(n) for n in spec.lookup]
        held = dims[spec.table].select(*[F.col(n).alias(spec.feed_name(n)) for n in spec.lookup]).distinct()
        keys = feed.select(*names).where(_all_not_null(names)).distinct()
        return materialize(keys.join(held, names, "left_anti"), f"{spec.table}-lacking")
    return dict(zip([spec.table for spec in FACT_DIMS],
                    run_concurrently([lambda spec=spec: stored(spec) for spec in FACT_DIMS])))


def fact_rejects(feed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Feed rows that yield no fact, with the first lookup that failed.

    A lookup fails for a key that holds a NULL or that the dimension lacks.
    The lacking keys are found first, among distinct keys, so no join fans
    out; a row that passes all five yields a fact.
    """
    rows = feed.select("arrival_seq", "source_file",
                       *sorted({spec.feed_name(n) for spec in FACT_DIMS for n in spec.lookup}))
    lacking = _lacking_keys(feed, dims)
    reason = F.lit(None).cast("string")
    null_key = F.lit(None).cast("boolean")
    for spec in reversed(FACT_DIMS):
        keys = [spec.feed_name(n) for n in spec.lookup]
        flag = f"__lacking_{spec.table}"
        # A row with a NULL key can never match, but a left join keeps it, and
        # all such rows would hash to one partition.  The salt spreads them
        # over NULL_KEY_SPREAD values while matchable rows carry salt 0.
        salt = F.when(_all_not_null(keys), F.lit(0)).otherwise(
            F.pmod(F.col("arrival_seq"), F.lit(NULL_KEY_SPREAD)) + 1)
        unmatched = lacking[spec.table].withColumn(flag, F.lit(True)).withColumn("__salt", F.lit(0))
        rows = rows.withColumn("__salt", salt).join(unmatched, [*keys, "__salt"], "left") \
            .drop("__salt")
        missing = ~_all_not_null(keys) | F.col(flag).isNotNull()
        reason = F.when(missing, F.lit(FACT_REASONS[spec.table])).otherwise(reason)
        null_key = F.when(missing, ~_all_not_null(keys)).otherwise(null_key)
    return (rows.select("arrival_seq", "source_file", reason.alias("reason"),
                        null_key.alias("null_key"))
            .where(F.col("reason").isNotNull()))


def build_snowflake(feed: DataFrame, mode: str = "distinct",
                    existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All six dimensions' new rows, lazily, keyed by table name (no facts).

    Pets resolve owners against the full customer table (existing plus new).
    """
    existing = existing or {}
    out: dict[str, DataFrame] = {}
    for spec in (CUSTOMERS, SELLERS, PRODUCTS, STORES, SUPPLIERS):
        out[spec.table] = build_dimension(feed, spec, mode, existing.get(spec.table))
    all_customers = out["dim_customers"]
    if "dim_customers" in existing:
        all_customers = existing["dim_customers"].select(*all_customers.columns).unionByName(
            all_customers)
    out["dim_pets"] = build_pets(feed, all_customers, mode, existing.get("dim_pets"))
    return out


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the distinct-mode snowflake: CTEs that
# build the dimensions with row_number ids and the facts by plain-equality
# lookups.  Unit price uses integer half-up rounding so no step goes through
# floating point.  Id values differ from the Spark ones, so only id-free
# results are compared against it.
SNOWFLAKE_FACTS_CTE = """
dim_customers AS (
  SELECT row_number() OVER () AS customer_id, * FROM (
    SELECT DISTINCT customer_first_name AS first_name, customer_last_name AS last_name,
      customer_age AS age, customer_email AS email, customer_country AS country,
      customer_postal_code AS postal_code FROM petstore_feed)),
dim_sellers AS (
  SELECT row_number() OVER () AS seller_id, * FROM (
    SELECT DISTINCT seller_first_name AS first_name, seller_last_name AS last_name,
      seller_email AS email, seller_country AS country, seller_postal_code AS postal_code
    FROM petstore_feed)),
dim_products AS (
  SELECT row_number() OVER () AS product_id, * FROM (
    SELECT DISTINCT product_name AS name, product_category AS category,
      product_price AS price, product_weight AS weight, product_color AS color,
      product_size AS size, product_brand AS brand, product_material AS material,
      product_description AS description, product_rating AS rating,
      product_reviews AS reviews, product_release_date AS release_date,
      product_expiry_date AS expiry_date, pet_category FROM petstore_feed)),
dim_stores AS (
  SELECT row_number() OVER () AS store_id, * FROM (
    SELECT DISTINCT store_name AS name, store_location AS location, store_city AS city,
      store_state AS state, store_country AS country, store_phone AS phone,
      store_email AS email FROM petstore_feed)),
dim_suppliers AS (
  SELECT row_number() OVER () AS supplier_id, * FROM (
    SELECT DISTINCT supplier_name AS name, supplier_contact AS contact,
      supplier_email AS email, supplier_phone AS phone, supplier_address AS address,
      supplier_city AS city, supplier_country AS country FROM petstore_feed)),
fact_sales AS (
  SELECT f.arrival_seq, c.customer_id, s.seller_id, p.product_id, st.store_id,
    su.supplier_id, f.sale_date, f.sale_quantity AS quantity,
    f.sale_total_price AS total_price,
    CASE WHEN f.sale_quantity IS NULL OR f.sale_quantity = 0 OR f.sale_total_price IS NULL
      THEN NULL
      ELSE CAST(sign(CAST(f.sale_total_price * 100 AS HUGEINT) * f.sale_quantity)
        * ((2 * abs(CAST(f.sale_total_price * 100 AS HUGEINT)) + abs(f.sale_quantity))
           // (2 * abs(f.sale_quantity))) AS DECIMAL(38,0)) / 100 END AS unit_price_raw
  FROM petstore_feed f
  JOIN dim_customers c ON f.customer_first_name = c.first_name
    AND f.customer_last_name = c.last_name AND f.customer_email = c.email
    AND f.customer_age = c.age AND f.customer_country = c.country
  JOIN dim_sellers s ON f.seller_first_name = s.first_name AND f.seller_last_name = s.last_name
    AND f.seller_email = s.email AND f.seller_country = s.country
  JOIN dim_products p ON f.product_name = p.name AND f.product_category = p.category
    AND f.product_price = p.price AND f.product_weight = p.weight
    AND f.product_material = p.material AND f.product_brand = p.brand
  JOIN dim_stores st ON f.store_name = st.name AND f.store_location = st.location
    AND f.store_city = st.city AND f.store_country = st.country
  JOIN dim_suppliers su ON f.supplier_name = su.name AND f.supplier_contact = su.contact
    AND f.supplier_email = su.email),
facts AS (
  SELECT * EXCLUDE (unit_price_raw), CAST(unit_price_raw AS DECIMAL(10,2)) AS unit_price
  FROM fact_sales)
"""

FACT_SALES_REJECTS_SQL = """
WITH base AS (SELECT * FROM petstore_feed),
flags AS (
  SELECT b.arrival_seq, b.source_file,
    EXISTS (SELECT 1 FROM petstore_feed x WHERE x.customer_first_name = b.customer_first_name
      AND x.customer_last_name = b.customer_last_name AND x.customer_email = b.customer_email
      AND x.customer_age = b.customer_age AND x.customer_country = b.customer_country) AS c_ok,
    (b.customer_first_name IS NULL OR b.customer_last_name IS NULL OR b.customer_email IS NULL
      OR b.customer_age IS NULL OR b.customer_country IS NULL) AS c_null,
    EXISTS (SELECT 1 FROM petstore_feed x WHERE x.seller_first_name = b.seller_first_name
      AND x.seller_last_name = b.seller_last_name AND x.seller_email = b.seller_email
      AND x.seller_country = b.seller_country) AS s_ok,
    (b.seller_first_name IS NULL OR b.seller_last_name IS NULL OR b.seller_email IS NULL
      OR b.seller_country IS NULL) AS s_null,
    EXISTS (SELECT 1 FROM petstore_feed x WHERE x.product_name = b.product_name
      AND x.product_category = b.product_category AND x.product_price = b.product_price
      AND x.product_weight = b.product_weight AND x.product_material = b.product_material
      AND x.product_brand = b.product_brand) AS p_ok,
    (b.product_name IS NULL OR b.product_category IS NULL OR b.product_price IS NULL
      OR b.product_weight IS NULL OR b.product_material IS NULL OR b.product_brand IS NULL)
      AS p_null,
    EXISTS (SELECT 1 FROM petstore_feed x WHERE x.store_name = b.store_name
      AND x.store_location = b.store_location AND x.store_city = b.store_city
      AND x.store_country = b.store_country) AS st_ok,
    (b.store_name IS NULL OR b.store_location IS NULL OR b.store_city IS NULL
      OR b.store_country IS NULL) AS st_null,
    EXISTS (SELECT 1 FROM petstore_feed x WHERE x.supplier_name = b.supplier_name
      AND x.supplier_contact = b.supplier_contact AND x.supplier_email = b.supplier_email)
      AS su_ok,
    (b.supplier_name IS NULL OR b.supplier_contact IS NULL OR b.supplier_email IS NULL)
      AS su_null
  FROM base b)
SELECT arrival_seq, source_file,
  CASE WHEN NOT c_ok THEN 'customer' WHEN NOT s_ok THEN 'seller' WHEN NOT p_ok THEN 'product'
       WHEN NOT st_ok THEN 'store' ELSE 'supplier' END AS reason,
  CASE WHEN NOT c_ok THEN c_null WHEN NOT s_ok THEN s_null WHEN NOT p_ok THEN p_null
       WHEN NOT st_ok THEN st_null ELSE su_null END AS null_key
FROM flags WHERE NOT (c_ok AND s_ok AND p_ok AND st_ok AND su_ok)
"""
