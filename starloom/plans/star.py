"""Star-schema maintenance rules, written as batch DataFrame functions.

The same functions serve a one-shot backfill and every micro-batch of the
stream.  Each dimension keeps one row per non-NULL natural key: the latest
record (largest sequence number) overwrites the whole row, NULLs included,
while the product's supplier columns keep the first value ever seen.  A record
whose key holds a NULL can never be matched again, so it adds its own row.
New rows get ids after the largest id in use; ids already handed out never
change.  The per-key reduction is a ``max_by`` / ``min_by`` aggregation, which
combines partially on the map side, so a hot key does not skew the shuffle.

Where records can arrive out of order (a topic with several partitions), rows
also store the order keys of their values, and a record changes only what is
older than itself: see :func:`ordered_changes`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.ids import max_id, unique_row_ids, with_dense_ids
from starloom.schemas import (STAR_CUSTOMER, STAR_PRODUCT, STAR_SELLER, STAR_STORE,
                              STAR_SUPPLIER_PART, STAR_TIME)


Store = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StarDim:
    table: str
    id_col: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    keep_first: tuple[str, ...] = ()

    @property
    def output(self) -> list[str]:
        return [self.id_col, *self.columns]


DIM_CUSTOMER = StarDim("dim_customer", "customer_id", tuple(STAR_CUSTOMER), ("customer_email",))
DIM_SELLER = StarDim("dim_seller", "seller_id", tuple(STAR_SELLER), ("seller_email",))
DIM_PRODUCT = StarDim("dim_product", "product_id", tuple(STAR_PRODUCT),
                      ("product_name", "product_brand"), tuple(STAR_SUPPLIER_PART))
DIM_STORE = StarDim("dim_store", "store_id", tuple(STAR_STORE), ("store_name", "store_location"))
DIM_TIME = StarDim("dim_time", "time_id", tuple(STAR_TIME), ("sale_date",))

UPSERT_DIMS: tuple[StarDim, ...] = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE)
ALL_DIMS: tuple[StarDim, ...] = UPSERT_DIMS + (DIM_TIME,)
FACT_COLUMNS = ("sale_id", "msg_offset", "customer_id", "seller_id", "product_id", "store_id",
                "time_id", "sale_quantity", "sale_total_price")
# Fact keys in the order rejects report them.
FACT_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("customer", ("customer_email",)),
    ("seller", ("seller_email",)),
    ("product", ("product_name", "product_brand")),
    ("store", ("store_name", "store_location")),
    ("time", ("sale_date",)),
)


def _keyed(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


_TYPES = {
    "customer_id": T.LongType(), "seller_id": T.LongType(), "product_id": T.LongType(),
    "store_id": T.LongType(), "time_id": T.LongType(), "customer_age": T.IntegerType(),
    "product_price": T.DecimalType(10, 2), "product_quantity": T.IntegerType(),
    "product_weight": T.DecimalType(10, 2), "product_rating": T.DecimalType(3, 1),
    "product_reviews": T.IntegerType(), "product_release_date": T.DateType(),
    "product_expiry_date": T.DateType(), "sale_date": T.DateType(),
    "sale_year": T.IntegerType(), "sale_month": T.IntegerType(), "sale_day": T.IntegerType(),
    "sale_quarter": T.IntegerType(),
    "latest_order": T.ArrayType(T.LongType()), "first_order": T.ArrayType(T.LongType()),
}
# Order keys are arrays of numbers, compared from the left.
ORDER, LATEST, FIRST = "message_order", "latest_order", "first_order"


def dimension_schema(dim: StarDim) -> T.StructType:
    """Column types of a star table (text columns are strings)."""
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in dim.output])


def empty_dimension(spark, dim: StarDim) -> DataFrame:
    """An empty dimension table with the star column types."""
    return spark.createDataFrame([], dimension_schema(dim))


def conform(df: DataFrame, dim: StarDim) -> DataFrame:
    """Project a table onto the dimension's columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in dimension_schema(dim).fields])


def upsert_changes(existing: DataFrame, records: DataFrame, dim: StarDim, seq: str,
                   existing_max: DataFrame | None = None, store: Store | None = None) -> DataFrame:
    """Rows of ``dim`` that the records change or add (updated rows keep their ids).

    ``existing`` needs to hold at least the current rows whose keys occur in
    ``records``; ``existing_max`` (one row, the largest id in use) defaults to
    the maximum over ``existing``.  ``store`` writes a table and returns it as read
    back; with it the records are reduced once, not again for changed and for new rows.
    """
    key = list(dim.key)
    latest_cols = [c for c in dim.columns if c not in dim.key and c not in dim.keep_first]
    keyed = records.where(_keyed(dim.key))
    aggs = [F.max_by(F.struct(*latest_cols), F.col(seq)).alias("__latest"),
            F.max(F.col(seq)).alias("__seq")]
    if dim.keep_first:
        aggs.append(F.min_by(F.struct(*dim.keep_first), F.col(seq)).alias("__first"))
    per_key = keyed.groupBy(*key).agg(*aggs)
    old = existing.where(_keyed(dim.key)).select(
        dim.id_col, *key, *[F.col(c).alias(f"__old_{c}") for c in dim.keep_first])
    merged = per_key.join(old, key, "left")
    values = []
    for c in dim.columns:
        if c in dim.key:
            values.append(F.col(c))
        elif c in dim.keep_first:
            values.append(F.when(F.col(dim.id_col).isNotNull(), F.col(f"__old_{c}"))
                          .otherwise(F.col(f"__first.{c}")).alias(c))
        else:
            values.append(F.col(f"__latest.{c}").alias(c))
    shaped = merged.select(dim.id_col, *values, F.col("__seq").alias(seq))
    if store is not None:
        shaped = store(shaped, f"{dim.table}-merged")
    updated = shaped.where(F.col(dim.id_col).isNotNull()).select(*dim.output)
    fresh = shaped.where(F.col(dim.id_col).isNull()).select(*dim.columns, seq)
    loose = records.where(~_keyed(dim.key)).select(*dim.columns, seq)
    start = existing_max if existing_max is not None else max_id(existing, dim.id_col)
    added = with_dense_ids(fresh.unionByName(loose), dim.id_col, [*key, seq, *dim.columns],
                           start).select(*dim.output)
    return updated.unionByName(added)


def with_order(dim: StarDim) -> StarDim:
    """The dimension with the order keys of its latest and its first-kept values."""
    return dim if dim.table == DIM_TIME.table else replace(dim, columns=(*dim.columns, LATEST, FIRST))


def ordered_changes(existing: DataFrame, records: DataFrame, dim: StarDim, seq: str,
                    existing_max: DataFrame, store: Store | None = None) -> DataFrame:
    """The rows of an ordered ``dim`` that the records touch, whatever order they arrive in.

    A stored value gives way only to one with a larger order key, and a
    first-kept value only to one with a smaller key.  Rows known before the
    stream have no order keys: their first-kept values stay, all others give way.
    ``store`` is as in :func:`upsert_changes`.
    """
    key = list(dim.key)
    values = [c for c in dim.columns if c not in (*key, *dim.keep_first, LATEST, FIRST)]
    found = records.where(_keyed(dim.key)).groupBy(*key).agg(
        F.max_by(F.struct(*values), ORDER).alias("new"), F.max(ORDER).alias("new_latest"),
        F.min_by(F.struct(F.lit(0), *dim.keep_first), ORDER).alias("start"), F.min(ORDER).alias("new_first"))
    old = existing.where(_keyed(dim.key)).select(*key, F.struct(dim.id_col, *dim.columns).alias("old"))
    merged = found.join(old, key, "left")
    unknown = F.col("old").isNull()
    later = unknown | F.col(f"old.{LATEST}").isNull() | (F.col("new_latest") > F.col(f"old.{LATEST}"))
    earlier = unknown | (F.col("new_first") < F.col(f"old.{FIRST}"))
    pick = lambda take, new, name: F.when(take, F.col(new)).otherwise(F.col(f"old.{name}")).alias(name)
    shaped = merged.select(
        F.col(f"old.{dim.id_col}").alias(dim.id_col), *key, *[pick(later, f"new.{c}", c) for c in values],
        *[pick(earlier, f"start.{c}", c) for c in dim.keep_first],
        pick(later, "new_latest", LATEST), pick(earlier, "new_first", FIRST))
    if store is not None:
        shaped = store(shaped, f"{dim.table}-merged")
    loose = records.where(~_keyed(dim.key)).withColumns({LATEST: F.col(ORDER), FIRST: F.col(ORDER)})
    fresh = shaped.where(F.col(dim.id_col).isNull()).select(*dim.columns, F.lit(None).cast("long").alias(seq))
    added = with_dense_ids(fresh.unionByName(loose.select(*dim.columns, seq)), dim.id_col, [*key, seq], existing_max)
    return shaped.where(F.col(dim.id_col).isNotNull()).select(*dim.output).unionByName(added.select(*dim.output))


def one_row_per_key(known: DataFrame, dim: StarDim) -> DataFrame:
    """Known rows of which none share a key: the smallest id stands for it; rows without a key stay."""
    keyed = known.where(_keyed(dim.key))
    first = keyed.groupBy(*dim.key).agg(F.min(dim.id_col).alias(dim.id_col)).select(dim.id_col)
    return keyed.join(first, dim.id_col, "left_semi").unionByName(known.where(~_keyed(dim.key)))


def facts_with_dimensions(facts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Facts with all columns of the dimension rows that their ids name."""
    for dim in ALL_DIMS:
        facts = facts.join(tables[dim.table].select(*dim.output), dim.id_col)
    return facts


def time_rows(dates: DataFrame) -> DataFrame:
    """Calendar attributes of a ``sale_date`` column (NULL dates give NULL parts)."""
    d = F.col("sale_date")
    return dates.select(
        "time_id", d.alias("sale_date"), F.year(d).alias("sale_year"),
        F.month(d).alias("sale_month"), F.dayofmonth(d).alias("sale_day"),
        F.quarter(d).alias("sale_quarter"),
        F.upper(F.date_format(d, "EEEE")).alias("sale_day_of_week"))


def time_changes(existing: DataFrame, records: DataFrame, seq: str,
                 existing_max: DataFrame | None = None) -> DataFrame:
    """New calendar rows: each unseen date once, and one row per record without a date."""
    dates = records.where(F.col("sale_date").isNotNull()).select("sale_date").distinct()
    known = existing.where(F.col("sale_date").isNotNull()).select("sale_date")
    fresh = dates.join(known, "sale_date", "left_anti").withColumn(seq, F.lit(None).cast("long"))
    loose = records.where(F.col("sale_date").isNull()).select("sale_date",
                                                              F.col(seq).cast("long").alias(seq))
    start = existing_max if existing_max is not None else max_id(existing, "time_id")
    return time_rows(with_dense_ids(fresh.unionByName(loose), "time_id", ["sale_date", seq],
                                    start))


def apply_changes(existing: DataFrame, changes: DataFrame, dim: StarDim) -> DataFrame:
    """The full table after ``changes``: changed ids replaced, new ids appended."""
    kept = existing.join(changes.select(dim.id_col), dim.id_col, "left_anti")
    return conform(kept, dim).unionByName(conform(changes, dim))


def fact_ready(records: DataFrame) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(c).isNotNull() for _, cols in FACT_KEYS for c in cols])


def resolve_facts(records: DataFrame, dims: dict[str, DataFrame], seq: str,
                  sale_ids: str = "sequence") -> DataFrame:
    """One fact per record whose five keys are all present.

    ``dims`` must hold a row for every key of the records (the current rows
    of each dimension, or at least those of this batch); each key is unique
    there, so every join is one-to-one.  With ``sale_ids='sequence'`` the
    record's unique sequence number is the sale id; with ``'unique'`` (for
    sequences that repeat, such as copied feed rows) ids are unique per row
    without a shuffle.
    """
    f = records.where(fact_ready(records)).select(
        seq, "customer_email", "seller_email", "product_name", "product_brand", "store_name",
        "store_location", "sale_date", "sale_quantity", "sale_total_price")
    for dim in ALL_DIMS:
        side = dims[dim.table].where(_keyed(dim.key)).select(dim.id_col, *dim.key)
        f = f.join(side, list(dim.key), "inner")
    if sale_ids == "sequence":
        f = f.withColumn("sale_id", F.col(seq).cast("long"))
    else:
        f = f.withColumn("sale_id", unique_row_ids())
    return f.select("sale_id", F.col(seq).alias("msg_offset"), "customer_id", "seller_id",
                    "product_id", "store_id", "time_id", "sale_quantity", "sale_total_price")


def fact_rejects(records: DataFrame, seq: str) -> DataFrame:
    """Records yielding no fact, with the first missing key."""
    reason = F.lit(None).cast("string")
    for name, cols in reversed(FACT_KEYS):
        reason = F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]),
                        F.lit(name)).otherwise(reason)
    # Reading the nondeterministic partition id keeps the filter above the
    # projection, so the reason is computed once per record, not re-derived
    # from upstream typing inside the filter.
    return (records.select(F.col(seq).alias("msg_offset"), reason.alias("reason"),
                           F.spark_partition_id().alias("__sl_barrier"))
            .where(F.col("reason").isNotNull() & (F.col("__sl_barrier") >= 0))
            .drop("__sl_barrier"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): records of JSON-object messages lacking a
# fact key, with the first missing key; a sale date is usable when it is
# M/d/yyyy with a month of 1-12 and a day of 1-31.
STAR_FACT_REJECTS_SQL = r"""
WITH objects AS (
  SELECT msg_offset, value FROM petstore_messages
  WHERE coalesce(CASE WHEN json_valid(value)
                      THEN json_type(value) = 'OBJECT' AND regexp_matches(value, '\}\s*$')
                      ELSE false END, false)),
fields AS (
  SELECT msg_offset,
    json_extract_string(value, '$.customer_email') AS customer_email,
    json_extract_string(value, '$.seller_email') AS seller_email,
    json_extract_string(value, '$.product_name') AS product_name,
    json_extract_string(value, '$.product_brand') AS product_brand,
    json_extract_string(value, '$.store_name') AS store_name,
    json_extract_string(value, '$.store_location') AS store_location,
    regexp_extract(json_extract_string(value, '$.sale_date'),
                   '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['m', 'd', 'y']) AS parts
  FROM objects),
dated AS (
  SELECT *, (TRY_CAST(parts.m AS INTEGER) BETWEEN 1 AND 12
             AND TRY_CAST(parts.d AS INTEGER) BETWEEN 1 AND 31
             AND TRY_CAST(parts.y AS INTEGER) >= 1) AS has_date
  FROM fields)
SELECT msg_offset,
  CASE WHEN customer_email IS NULL THEN 'customer'
       WHEN seller_email IS NULL THEN 'seller'
       WHEN product_name IS NULL OR product_brand IS NULL THEN 'product'
       WHEN store_name IS NULL OR store_location IS NULL THEN 'store'
       ELSE 'time' END AS reason
FROM dated
WHERE customer_email IS NULL OR seller_email IS NULL OR product_name IS NULL
   OR product_brand IS NULL OR store_name IS NULL OR store_location IS NULL
   OR NOT coalesce(has_date, false)
"""
