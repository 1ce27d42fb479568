"""Named queries over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet table per name (``petstore_feed.parquet``,
``known_customers.parquet`` ...).  These functions only read the tables and
call the plans; all logic lives in :mod:`starloom.plans`, :mod:`starloom.operators`
and :mod:`starloom.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import jobs as J
from starloom.operators import merge as MERGE
from starloom.operators.materialize import materialize, spread
from starloom.plans import audit as A
from starloom.plans import baskets as BASKETS
from starloom.plans import marts as M
from starloom.plans import messages as MSG
from starloom.plans import people as PEOPLE
from starloom.plans import prices as PRICES
from starloom.plans import reach as REACH
from starloom.plans import snowflake as S
from starloom.plans import star as ST
from starloom.session import new_work_dir
from starloom.sources import topic as TOPIC
from starloom.sources.sinks import FolderSink
from starloom.sources.tables import read_feed, read_table
from starloom.streaming.category_report import CategoryReport
from starloom.streaming.replays import ReplayFilter
from starloom.streaming.star_store import StarStore
from starloom.streaming.star_stream import COMPACT_EVERY, start_star_stream


# ------------------------------------------------------------- snowflake
def snowflake_tables(spark: SparkSession, folder: str, mode: str = "distinct"
                     ) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six dimensions and the fact built from the feed, lazily."""
    feed = read_feed(spark, folder)
    dims = S.build_snowflake(feed, mode)
    return dims, S.build_facts(feed, dims)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return S.build_dimension(read_feed(spark, folder), S.CUSTOMERS)


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return S.build_dimension(read_feed(spark, folder), S.SELLERS)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return S.build_dimension(read_feed(spark, folder), S.PRODUCTS)


def dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    return S.build_dimension(read_feed(spark, folder), S.STORES)


def dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return S.build_dimension(read_feed(spark, folder), S.SUPPLIERS)


def dim_pets(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder)
    return S.build_pets(feed, S.build_dimension(feed, S.CUSTOMERS))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return snowflake_tables(spark, folder)[1]


def fact_sales_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows without a fact.  Lookups need only the dimensions' key values,
    which are the feed's own projections, so no ids are assigned here."""
    feed = read_feed(spark, folder)
    return S.fact_rejects(feed, {spec.table: spec.project(feed) for spec in S.FACT_DIMS})


# ------------------------------------------------------------------ marts
def _marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    dims, facts = snowflake_tables(spark, folder)
    return M.build_marts(dims, facts)


def _mart(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return _marts(spark, folder)[name]
    query.__name__ = name
    query.__doc__ = f"The {name.replace('_', ' ')} computed from the feed's snowflake."
    return query


product_sales_mart = _mart("product_sales_mart")
top_10_products = _mart("top_10_products")
category_revenue_mart = _mart("category_revenue_mart")
product_ratings_mart = _mart("product_ratings_mart")
customer_sales_mart = _mart("customer_sales_mart")
top_10_customers = _mart("top_10_customers")
customer_country_distribution = _mart("customer_country_distribution")
monthly_trends_mart = _mart("monthly_trends_mart")
yearly_trends_mart = _mart("yearly_trends_mart")
monthly_comparison_mart = _mart("monthly_comparison_mart")
store_sales_mart = _mart("store_sales_mart")
top_5_stores = _mart("top_5_stores")
store_geo_distribution = _mart("store_geo_distribution")
supplier_sales_mart = _mart("supplier_sales_mart")
top_5_suppliers = _mart("top_5_suppliers")
supplier_country_distribution = _mart("supplier_country_distribution")
product_quality_mart = _mart("product_quality_mart")
highest_rated_products = _mart("highest_rated_products")
lowest_rated_products = _mart("lowest_rated_products")
most_reviewed_products = _mart("most_reviewed_products")
correlation_analysis_mart = _mart("correlation_analysis_mart")


def mart_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snowflake; compare each mart's revenue with the stored fact's."""
    return M.revenue_reconciliation(*J.marts_from_warehouse(_loaded_warehouse(spark, folder)))


def pet_owner_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """What owners of each kind of pet buy, per product category."""
    dims, facts = snowflake_tables(spark, folder)
    return M.pet_owner_sales_mart(dims["dim_pets"], dims["dim_products"], facts)


def feed_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, the revenue that the sales fact lost or counted more than once."""
    return A.feed_reconciliation(read_feed(spark, folder), snowflake_tables(spark, folder)[1])


# -------------------------------------------------------------- customers
def customer_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write which person each customer row belongs to; return people with their purchases."""
    members = materialize(PEOPLE.people_of_customers(dim_customers(spark, folder)), "customer-people")
    return PEOPLE.people(read_feed(spark, folder), members)


def customer_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write each sale with the customer data valid at its arrival, and the table of versions."""
    sales = materialize(PEOPLE.sales_with_versions(read_feed(spark, folder)), "sales-with-versions")
    return materialize(PEOPLE.customer_versions(sales), "customer-versions")


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many people buy again in the quarters after their first purchase."""
    return PEOPLE.retention_cohorts(read_feed(spark, folder))


# --------------------------------------------------------------- messages


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "petstore_messages"))


def _typed_messages(spark: SparkSession, folder: str, stored: bool = True) -> DataFrame:
    """Parsed and leniently typed messages; stored once when several plans reuse them."""
    typed = MSG.coerce_lenient(MSG.parse_messages(_messages(spark, folder), with_kinds=True))
    return materialize(typed, "typed-messages") if stored else typed


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    return MSG.parse_messages(_messages(spark, folder))


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages that are not JSON objects to a quarantine table and return it."""
    return materialize(MSG.message_rejects(_messages(spark, folder)), "quarantine")


def coerce_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return _typed_messages(spark, folder, stored=False)


def coerce_strict(spark: SparkSession, folder: str) -> DataFrame:
    records = MSG.parse_messages(_messages(spark, folder), with_kinds=True)
    accepted, rejected = MSG.coerce_strict(records)
    materialize(rejected, "strict-rejects")  # with the names of the offending fields
    return accepted


# ------------------------------------------------------------------- star
def _initial_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"dim_customer": read_table(spark, folder, "known_customers"),
            "dim_product": read_table(spark, folder, "known_products"),
            "dim_time": read_table(spark, folder, "known_dates")}


def stream_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed_messages(spark, folder)
    existing = ST.conform(read_table(spark, folder, "known_customers"), ST.DIM_CUSTOMER)
    changes = ST.upsert_changes(existing, typed, ST.DIM_CUSTOMER, "msg_offset")
    return ST.apply_changes(existing, changes, ST.DIM_CUSTOMER)


def stream_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed_messages(spark, folder)
    existing = ST.empty_dimension(spark, ST.DIM_SELLER)
    return ST.apply_changes(existing, ST.upsert_changes(existing, typed, ST.DIM_SELLER,
                                                        "msg_offset"), ST.DIM_SELLER)


def stream_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed_messages(spark, folder)
    existing = ST.conform(read_table(spark, folder, "known_products"), ST.DIM_PRODUCT)
    changes = ST.upsert_changes(existing, typed, ST.DIM_PRODUCT, "msg_offset")
    return ST.apply_changes(existing, changes, ST.DIM_PRODUCT)


def stream_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed_messages(spark, folder)
    existing = ST.empty_dimension(spark, ST.DIM_STORE)
    return ST.apply_changes(existing, ST.upsert_changes(existing, typed, ST.DIM_STORE,
                                                        "msg_offset"), ST.DIM_STORE)


def stream_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed_messages(spark, folder)
    existing = ST.conform(read_table(spark, folder, "known_dates"), ST.DIM_TIME)
    return ST.apply_changes(existing, ST.time_changes(existing, typed, "msg_offset"), ST.DIM_TIME)


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Star facts after the whole topic: dimensions are stored first, then facts resolved."""
    store = StarStore(spark, new_work_dir(spark, "star-facts"))
    store.initialize(_initial_star(spark, folder))
    store.apply_records(_typed_messages(spark, folder), 0)
    return store.table("fact_sales")


def star_fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ST.fact_rejects(_typed_messages(spark, folder, stored=False), "msg_offset")


# -------------------------------------------------------------- streaming

MESSAGES = "petstore_messages"


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded topic read as a stream from its start, copied unchanged."""
    work = new_work_dir(spark, "topic-source")
    query = TOPIC.record_stream(TOPIC.table_topic_stream(spark, folder, MESSAGES),
                                f"{work}/messages", f"{work}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/messages").select("msg_offset", "value")


def stream_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming star load over the whole topic; report table sizes."""
    root = new_work_dir(spark, "star-stream")
    query = start_star_stream(spark, TOPIC.table_topic_stream(spark, folder, MESSAGES),
                              root, _initial_star(spark, folder))
    query.awaitTermination()
    return StarStore(spark, root).counts()


def known_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five dimensions as they stood before the stream, with one row per key."""
    known = {ST.DIM_CUSTOMER: "known_customers", ST.DIM_SELLER: "known_sellers", ST.DIM_PRODUCT: "known_products",
             ST.DIM_STORE: "known_stores", ST.DIM_TIME: "known_dates"}
    return {dim.table: ST.one_row_per_key(read_table(spark, folder, name), dim) for dim, name in known.items()}


def partitioned_topic_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a topic of several partitions into the star, in one arrival order; return the described sales."""
    root = new_work_dir(spark, "star-partitions")
    store = StarStore(spark, root, seq="message_id", order=TOPIC.arrival_order(), compact_every=COMPACT_EVERY)
    stream = TOPIC.table_topic_stream(spark, folder, "petstore_topic", TOPIC.PARTITIONED_SCHEMA)
    start_star_stream(spark, stream, root, known_star(spark, folder), store=store).awaitTermination()
    return store.described_facts().select(
        F.col("msg_offset").alias("message_id"), "sale_id", "seller_id", "store_id", "customer_email", "customer_age",
        "seller_email", "seller_postal_code", "product_name", "product_brand", "product_quantity", "supplier_name",
        "store_name", "store_location", "store_phone", "sale_date", "sale_quantity", "sale_total_price")


def live_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the star and keep a report per category and quarter current with every batch."""
    store = StarStore(spark, new_work_dir(spark, "star-report"), compact_every=COMPACT_EVERY)
    report = CategoryReport(store, COMPACT_EVERY)
    known = {table: rows for table, rows in known_star(spark, folder).items() if table not in ("dim_seller", "dim_store")}
    start_star_stream(spark, TOPIC.table_topic_stream(spark, folder, MESSAGES), store.root, known,
                      store=store, after_batch=report.update).awaitTermination()
    return report.current()


def replay_free_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the star without the messages that are sent again; return the described sales."""
    store = StarStore(spark, new_work_dir(spark, "star-without-replays"), compact_every=COMPACT_EVERY)
    known = {table: rows for table, rows in known_star(spark, folder).items() if table not in ("dim_seller", "dim_store")}
    start_star_stream(spark, TOPIC.table_topic_stream(spark, folder, MESSAGES), store.root, known, store=store,
                      before_batch=ReplayFilter(store, compact_every=COMPACT_EVERY).new_messages).awaitTermination()
    return store.described_facts().select(
        "msg_offset", "customer_email", "customer_age", "customer_country", "seller_email", "product_name", "product_brand",
        "product_price", "product_quantity", "store_name", "store_location", "store_phone", "sale_date", "sale_quantity",
        "sale_total_price")


def customer_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per day and category; answer every period from the summaries."""
    return REACH.reach_by_period(materialize(REACH.daily_summaries(read_feed(spark, folder)), "daily-summaries"))


def list_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The discount of each sale on the topic from the list price valid on its day."""
    return PRICES.list_price_audit(read_feed(spark, folder), _typed_messages(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products the same people buy, and how much more often than chance."""
    return BASKETS.bought_together(read_feed(spark, folder))


def star_batch_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the star from the staging feed in arrival order, as one batch."""
    root = new_work_dir(spark, "star-backfill")
    store = StarStore(spark, root, seq="arrival_seq", sale_ids="unique")
    store.initialize(_initial_star(spark, folder))
    store.apply_records(read_feed(spark, folder), 0)
    return store.counts(("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_time",
                         "fact_sales"))


# ------------------------------------------------------------ batch jobs
# Load time stamped by the insert-mode load, and the mart snapshot date.
DEFAULT_LOADED_AT = dt.datetime(2025, 1, 15, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2025, 1, 15)


def snowflake_distinct_load(spark: SparkSession, folder: str) -> DataFrame:
    return J.snowflake_distinct_load(spark, folder, new_work_dir(spark, "warehouse"))


def snowflake_insert_load(spark: SparkSession, folder: str) -> DataFrame:
    return J.snowflake_insert_load(spark, folder, new_work_dir(spark, "warehouse"),
                                   DEFAULT_LOADED_AT)


def snowflake_incremental_reload(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = J.Warehouse(spark, new_work_dir(spark, "warehouse"))
    return J.incremental_reload(read_feed(spark, folder), warehouse, DEFAULT_LOADED_AT)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return MERGE.assign_new_keys(read_table(spark, folder, "known_customers"),
                                 read_feed(spark, folder), "customer_id", "customer_email")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    known = read_table(spark, folder, "known_products")
    incoming = read_feed(spark, folder).select(*[c for c in known.columns if c != "product_id"],
                                               "arrival_seq")
    return MERGE.insert_if_absent(known, incoming, "product_id",
                                  ["product_name", "product_brand"], "arrival_seq")


def distinct_append(spark: SparkSession, folder: str) -> DataFrame:
    known = read_table(spark, folder, "known_customers")
    return MERGE.distinct_append(known, read_feed(spark, folder), "customer_id")


def _loaded_warehouse(spark: SparkSession, folder: str) -> J.Warehouse:
    warehouse = J.Warehouse(spark, new_work_dir(spark, "warehouse"))
    J.load_snowflake(read_feed(spark, folder), warehouse, "distinct")
    return warehouse


def _folder_sinks(spark: SparkSession) -> list[FolderSink]:
    root = new_work_dir(spark, "marts")
    return [FolderSink("primary", f"{root}/primary"), FolderSink("secondary", f"{root}/secondary")]


def publish_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 20 marts to two folder sinks; one status row per (mart, sink)."""
    counts, statuses = J.publish_marts(spark, _loaded_warehouse(spark, folder),
                                       _folder_sinks(spark), DEFAULT_AS_OF)
    return statuses


def sales_marts_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snowflake, compute the 21 marts and publish 20 to every sink."""
    counts, statuses = J.publish_marts(spark, _loaded_warehouse(spark, folder),
                                       _folder_sinks(spark), DEFAULT_AS_OF)
    failed = [r for r in statuses.collect() if r.status != "ok"]
    if failed:
        raise RuntimeError(f"{len(failed)} mart writes failed: {failed[0].error}")
    return counts


def mart_snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 20 published marts as dated snapshots; read back the monthly trends."""
    sink = FolderSink("snapshots", new_work_dir(spark, "snapshots"))
    J.publish_marts(spark, _loaded_warehouse(spark, folder), [sink], DEFAULT_AS_OF)
    return (sink.read(spark, "monthly_trends_mart")
            .where(F.col("created_date") == F.lit(DEFAULT_AS_OF))
            .select("year", "month", "year_month", "monthly_revenue", "monthly_orders",
                    "avg_order_size_monthly", "created_date"))


SNAPSHOT_DATES = [dt.date(2024, 11, 15), dt.date(2024, 12, 15), dt.date(2025, 1, 15)]


def mart_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly sales mart on three load dates; compare the last two."""
    sink = FolderSink("snapshots", new_work_dir(spark, "snapshots"))
    J.snapshot_months(read_feed(spark, folder), sink, SNAPSHOT_DATES)
    old, new = (sink.read_snapshot(spark, "monthly_trends_mart", day) for day in SNAPSHOT_DATES[-2:])
    return A.compare_months(old, new)
