"""Batch jobs: staging CSV exports, loading the snowflake, publishing the topic.

A warehouse is a folder with one sub-folder per table; every load appends a
``load=<n>`` partition and never rewrites earlier ones, so ids handed out by
one load survive every later load.  Dimensions are written before pets and
facts, and the fact lookups read the written dimensions back, so the facts
reference exactly the stored ids.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize
from starloom.operators.ids import unique_row_ids
from starloom.operators.quantile import exact_quantile
from starloom.plans import messages as MSG
from starloom.plans import snowflake as S
from starloom.sources import csv_export as CSV
from starloom.sources import topic as TOPIC
from starloom.sources.tables import read_feed
from starloom.session import run_concurrently
from starloom.streaming.star_store import path_exists

SNOWFLAKE_TABLES = ("dim_customers", "dim_sellers", "dim_products", "dim_stores",
                    "dim_suppliers", "dim_pets", "fact_sales")
LOAD = "load"


# ---------------------------------------------------------------- staging
def stage_exports(spark: SparkSession, exports: str, staging: str) -> DataFrame:
    """Typed load of the upper-case export files into a staging table.

    A bad value fails the write job, and Spark's commit protocol then leaves
    no committed output behind.  Returns the 50 staged columns.
    """
    CSV.read_typed_exports(spark, exports, with_arrival=True).write.mode("errorifexists") \
        .parquet(staging)
    return spark.read.parquet(staging).drop("source_file", "arrival_seq")


# -------------------------------------------------------------- warehouse
class Warehouse:
    """Snowflake tables below ``root``, one append-only partition per load.

    ``last_table`` is the one that a load writes last; the load counts once it is committed.
    """

    def __init__(self, spark: SparkSession, root: str, last_table: str = "fact_sales"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_table = last_table

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def last_load(self) -> int:
        """The newest complete load, 0 if there is none."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path(self.last_table))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder, f"{LOAD}=*/_SUCCESS")) or []
        return max((int(f.getPath().getParent().getName().split("=", 1)[1]) for f in done), default=0)

    def read(self, table: str, keep_load: bool = False, upto: int | None = None) -> DataFrame:
        """Rows of all complete loads, or of the loads up to ``upto``."""
        df = self.spark.read.parquet(self.path(table))
        df = df.where(F.col(LOAD) <= (self.last_load() if upto is None else upto))
        return df if keep_load else df.drop(LOAD)

    def next_load(self) -> int:
        return self.last_load() + 1

    def append(self, df: DataFrame, table: str, load: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/{LOAD}={load}")


def _stamp(df: DataFrame, loaded_at: dt.datetime | None) -> DataFrame:
    if loaded_at is None:
        return df
    return df.withColumn("created_at", F.lit(loaded_at).cast("timestamp_ntz"))


def load_snowflake(feed: DataFrame, warehouse: Warehouse, mode: str = "distinct",
                   loaded_at: dt.datetime | None = None,
                   earlier_feed: DataFrame | None = None) -> DataFrame:
    """Normalise ``feed`` into the warehouse; returns rows written per table.

    Each table reads only its own columns of the feed, which should be a stored
    table.  In ``insert`` mode keys already stored are skipped, so a second load
    keeps every id of the first.  ``earlier_feed`` holds the staged rows of all
    previous loads: a lookup that now also matches a dimension row added by this
    load yields the missing facts, appended here (facts already stored are never
    touched).
    """
    load = warehouse.next_load()
    # what a load that broke off has left under this number doesn't count
    existing = {t: warehouse.read(t, upto=load - 1).drop("created_at")
                for t in SNOWFLAKE_TABLES[:-1] if warehouse.exists(t)} if load > 1 else {}
    run_concurrently([
        lambda spec=spec: warehouse.append(
            _stamp(S.build_dimension(feed, spec, mode, existing.get(spec.table), materialize),
                   loaded_at), spec.table, load)
        for spec in S.FACT_DIMS])
    dims = {spec.table: warehouse.read(spec.table, upto=load).drop("created_at") for spec in S.FACT_DIMS}
    pets = S.build_pets(feed, dims["dim_customers"], mode, existing.get("dim_pets"), materialize)
    warehouse.append(_stamp(pets, loaded_at), "dim_pets", load)
    start = F.lit(0)
    if load > 1:
        top = warehouse.read("fact_sales", upto=load - 1).agg(F.max("sale_id")).first()[0] or 0
        start = F.lit(top)
    facts = [S.build_facts(feed, dims, None, S.STORED_ORDER, materialize)]
    if earlier_feed is not None and load > 1:
        new = {t: warehouse.read(t, keep_load=True, upto=load).where(F.col(LOAD) == load) for t in dims}
        facts += S.late_facts(earlier_feed, existing, new)
    facts = reduce(DataFrame.unionByName, facts).select(unique_row_ids(start).alias("sale_id"), "*")
    warehouse.append(_stamp(facts, loaded_at), "fact_sales", load)
    return load_counts(warehouse, load)


def load_counts(warehouse: Warehouse, load: int) -> DataFrame:
    """Rows each table received in one load."""
    parts = [warehouse.read(t, keep_load=True).where(F.col(LOAD) == load)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in SNOWFLAKE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def warehouse_counts(warehouse: Warehouse) -> DataFrame:
    parts = [warehouse.read(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in SNOWFLAKE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def snowflake_distinct_load(spark: SparkSession, folder: str, warehouse_root: str) -> DataFrame:
    return load_snowflake(read_feed(spark, folder), Warehouse(spark, warehouse_root), "distinct")


def snowflake_insert_load(spark: SparkSession, folder: str, warehouse_root: str,
                          loaded_at: dt.datetime) -> DataFrame:
    return load_snowflake(read_feed(spark, folder), Warehouse(spark, warehouse_root), "insert",
                          loaded_at)


def incremental_reload(feed: DataFrame, warehouse: Warehouse,
                       loaded_at: dt.datetime) -> DataFrame:
    """Load the feed in two runs split at the median arrival; check run-1 rows survive.

    The tables are copied after run 1; ``ids_changed`` counts rows of
    the copy without an identical row after run 2.
    """
    median = exact_quantile(feed, "arrival_seq", 0.5)
    first = feed.where(F.col("arrival_seq") <= median)
    load_snowflake(first, warehouse, "insert", loaded_at)
    before = {t: materialize(warehouse.read(t), f"{t}-after-first-load") for t in SNOWFLAKE_TABLES}
    load_snowflake(feed.where(F.col("arrival_seq") > median), warehouse, "insert", loaded_at,
                   earlier_feed=first)
    parts = []
    for table in SNOWFLAKE_TABLES:
        first, final = before[table], warehouse.read(table)
        cond = reduce(lambda a, b: a & b, [first[c].eqNullSafe(final[c]) for c in first.columns])
        changed = first.join(final, cond, "left_anti")
        parts.append(final.select(F.lit(table).alias("table_name"), F.lit(1).alias("total"),
                                  F.lit(0).alias("changed")))
        parts.append(changed.select(F.lit(table).alias("table_name"), F.lit(0).alias("total"),
                                    F.lit(1).alias("changed")))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name")
            .agg(F.sum("total").cast("long").alias("row_count"),
                 F.sum("changed").cast("long").alias("ids_changed")))


# ------------------------------------------------------------------ topic
def publish_exports(spark: SparkSession, exports: str, topic_folder: str) -> DataFrame:
    """Encode every export data row as a message and publish it; count per file."""
    encoded = materialize(MSG.encode_rows(CSV.read_export_rows(spark, exports)), "encoded-messages")
    TOPIC.publish_to_folder(encoded.orderBy("file_name", "row_number"), topic_folder)
    return encoded.groupBy("file_name").agg(F.count(F.lit(1)).alias("messages_published"))


def csv_to_snowflake(spark: SparkSession, exports: str, warehouse_root: str) -> DataFrame:
    """Typed CSV exports -> staging table -> distinct-mode snowflake."""
    staging = f"{warehouse_root}/staging"
    CSV.read_typed_exports(spark, exports, with_arrival=True).write.mode("errorifexists") \
        .parquet(staging)
    staged = spark.read.parquet(staging)
    counts = load_snowflake(staged, Warehouse(spark, f"{warehouse_root}/snowflake"), "distinct")
    staged_rows = staged.agg(F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit("staging").alias("table_name"), "row_count")
    return staged_rows.unionByName(counts)


# ------------------------------------------------------------------ marts
def marts_from_warehouse(warehouse: Warehouse) -> tuple[dict[str, DataFrame], DataFrame]:
    """All 21 marts over a stored snowflake; the five that others build on are computed once and stored."""
    from starloom.plans import marts as M
    dims = {t: warehouse.read(t) for t in ("dim_customers", "dim_products", "dim_stores",
                                           "dim_suppliers")}
    facts = warehouse.read("fact_sales")
    return M.build_marts(dims, facts, materialize), facts


def publish_marts(spark: SparkSession, warehouse: Warehouse, sinks: list,
                  as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Compute the marts from the warehouse and publish all but the product sales mart.

    Returns (per-mart row counts with a published flag, per-sink statuses).
    """
    from starloom.plans import marts as M
    from starloom.sources.sinks import publish_fanout
    marts, _ = marts_from_warehouse(warehouse)
    published = {m: marts[m] for m in M.PUBLISHED_MARTS}
    statuses = publish_fanout(spark, published, sinks, as_of)
    counts = [marts[m].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(m).alias("mart_name"), "row_count",
                      F.lit(m in published).alias("published")) for m in M.ALL_MARTS]
    return reduce(DataFrame.unionByName, counts), statuses


def snapshot_months(feed: DataFrame, sink, dates: list[dt.date]) -> None:
    """Load a growing part of the feed on each date, by arrival, and write that date's monthly sales mart."""
    from starloom.plans import marts as M
    low, high = feed.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
    for k, date in enumerate(dates, 1):
        arrived = feed.where(len(dates) * (F.col("arrival_seq") - (low or 0)) <= k * ((high or 0) - (low or 0)))
        facts = S.build_facts(arrived, {spec.table: S.build_dimension(arrived, spec) for spec in S.FACT_DIMS})
        sink.write(M.monthly_trends_mart(facts), "monthly_trends_mart", date)
