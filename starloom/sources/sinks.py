"""Mart sinks: dated Parquet snapshots, JDBC (a columnar analytics database) and
a wide-column store, plus a fan-out that writes every mart to every sink.

A snapshot casts each mart to its declared column types, stamps the load date
and sorts rows within files by the mart's sort key, so readers skip row
groups by min/max statistics.  Six marts are partitioned by load month; all
are partitioned by load date, so writing the same date again replaces that
snapshot (dynamic partition overwrite) and leaves other dates alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared mart columns (name, Spark type), sort keys and month partitioning,
# as published to the analytics store.  Int32 -> int, Int64 -> bigint,
# Decimal64(s) -> decimal(18,s), Float64 -> double.
_PRODUCT_TOP = [("product_id", "int"), ("name", "string"), ("category", "string"),
                ("total_quantity", "bigint"), ("total_revenue", "decimal(18,2)"),
                ("sales_count", "bigint"), ("rating", "decimal(5,3)"), ("reviews", "bigint")]
_CUSTOMER = [("customer_id", "int"), ("first_name", "string"), ("last_name", "string"),
             ("country", "string"), ("total_spent", "decimal(18,2)"),
             ("purchase_count", "bigint"), ("avg_order_value", "decimal(18,2)")]
_STORE = [("store_id", "int"), ("name", "string"), ("city", "string"), ("country", "string"),
          ("total_revenue", "decimal(18,2)"), ("total_orders", "bigint"),
          ("unique_customers", "int"), ("total_quantity_sold", "int"),
          ("avg_order_value", "decimal(18,2)")]
_SUPPLIER = [("supplier_id", "int"), ("name", "string"), ("country", "string"),
             ("contact", "string"), ("total_revenue", "decimal(18,2)"), ("total_sales", "bigint"),
             ("unique_products_sold", "bigint"), ("total_quantity_sold", "bigint"),
             ("avg_product_price", "decimal(18,6)"), ("min_product_price", "decimal(18,2)"),
             ("max_product_price", "decimal(18,2)")]
_QUALITY = [("product_id", "int"), ("name", "string"), ("category", "string"),
            ("rating", "decimal(18,1)"), ("reviews", "bigint"), ("total_sold", "bigint"),
            ("total_revenue", "decimal(18,2)"), ("sales_count", "bigint"),
            ("avg_sale_price", "decimal(18,6)")]


@dataclass(frozen=True)
class MartLayout:
    columns: list[tuple[str, str]]
    sort_key: list[str]
    monthly: bool = False
    date_column: str = "created_date"


MART_LAYOUTS: dict[str, MartLayout] = {
    "top_10_products": MartLayout(_PRODUCT_TOP, ["total_quantity", "product_id"], True),
    "category_revenue_mart": MartLayout(
        [("category", "string"), ("category_revenue", "decimal(18,2)"),
         ("category_total_quantity", "bigint"), ("products_count", "bigint")],
        ["category", "created_date"], True),
    "product_ratings_mart": MartLayout(
        [("product_id", "int"), ("name", "string"), ("category", "string"),
         ("rating", "decimal(5,3)"), ("reviews", "bigint")], ["category", "rating"], True),
    "customer_sales_mart": MartLayout(_CUSTOMER, ["country", "customer_id", "created_date"]),
    "top_10_customers": MartLayout(_CUSTOMER, ["total_spent", "created_date"]),
    "customer_country_distribution": MartLayout(
        [("country", "string"), ("customer_count", "bigint"),
         ("total_spent_by_country", "decimal(18,2)")], ["country", "created_date"]),
    "monthly_trends_mart": MartLayout(
        [("year", "int"), ("month", "int"), ("year_month", "string"),
         ("monthly_revenue", "decimal(18,2)"), ("monthly_orders", "bigint"),
         ("avg_order_size_monthly", "decimal(18,2)")], ["year_month", "year", "month"], True),
    "yearly_trends_mart": MartLayout(
        [("year", "int"), ("yearly_revenue", "decimal(18,2)"), ("yearly_orders", "bigint"),
         ("avg_order_size_yearly", "decimal(18,2)")], ["year", "created_date"], True),
    "monthly_comparison_mart": MartLayout(
        [("month", "int"), ("avg_monthly_revenue", "decimal(18,2)"),
         ("avg_monthly_orders", "decimal(18,2)")], ["month", "created_date"], True),
    "store_sales_mart": MartLayout(_STORE, ["country", "city", "created_date"]),
    "top_5_stores": MartLayout(_STORE, ["total_revenue", "created_date"]),
    "store_geo_distribution": MartLayout(
        [("country", "string"), ("city", "string"),
         ("total_revenue_by_location", "decimal(18,2)"), ("store_count", "bigint"),
         ("total_orders_by_location", "bigint"), ("avg_order_value_by_location", "decimal(18,6)")],
        ["country", "city", "created_date"]),
    "supplier_sales_mart": MartLayout(_SUPPLIER, ["country", "supplier_id", "created_date"]),
    "top_5_suppliers": MartLayout(_SUPPLIER, ["total_revenue", "created_date"]),
    "supplier_country_distribution": MartLayout(
        [("country", "string"), ("total_revenue_by_country", "decimal(18,2)"),
         ("supplier_count", "bigint"), ("total_sales_by_country", "bigint"),
         ("avg_product_price_by_country", "decimal(18,10)")], ["country", "created_date"]),
    "product_quality_mart": MartLayout(_QUALITY, ["category", "rating", "created_date"]),
    "highest_rated_products": MartLayout(_QUALITY, ["rating", "created_date"]),
    "lowest_rated_products": MartLayout(_QUALITY, ["rating", "created_date"]),
    "most_reviewed_products": MartLayout(_QUALITY, ["reviews", "created_date"]),
    "correlation_analysis_mart": MartLayout(
        [("corr_rating_sales", "double"), ("corr_rating_revenue", "double"),
         ("corr_rating_reviews", "double")], ["analysis_date"], date_column="analysis_date"),
}
LOAD_MONTH = "load_month"


def _cast(name: str, target: str):
    """The column in its declared type; a value that doesn't fit fails the write."""
    col = F.col(name)
    if target.startswith("decimal"):
        scale = int(target.split(",")[1].rstrip(")"))
        value = F.round(col.try_cast("decimal(38,12)"), scale).try_cast(target)
    else:
        value = col.try_cast(target)
    misfit = F.raise_error(F.concat(F.lit(f"{name} does not fit {target}: "), col.cast("string")))
    return F.when(col.isNotNull() & value.isNull(), misfit.cast(target)).otherwise(value).alias(name)


def snapshot(df: DataFrame, mart: str, as_of: dt.date) -> DataFrame:
    """The mart cast to its declared types, stamped with the load date (and month)."""
    layout = MART_LAYOUTS[mart]
    out = df.select(*[_cast(n, t) for n, t in layout.columns],
                    F.lit(as_of).cast("date").alias(layout.date_column))
    if layout.monthly:
        d = F.col(layout.date_column)
        out = out.withColumn(LOAD_MONTH, F.year(d) * 100 + F.month(d))
    return out


def snapshot_partitions(mart: str) -> list[str]:
    layout = MART_LAYOUTS[mart]
    return ([LOAD_MONTH] if layout.monthly else []) + [layout.date_column]


class FolderSink:
    """Dated Parquet snapshots below ``root``/<mart>."""

    def __init__(self, name: str, root: str):
        self.name = name
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, mart: str, as_of: dt.date) -> None:
        layout = MART_LAYOUTS[mart]
        parts = snapshot_partitions(mart)
        sort = parts + [c for c in layout.sort_key if c not in parts]
        (snapshot(df, mart, as_of).sortWithinPartitions(*sort).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(f"{self.root}/{mart}"))

    def read(self, spark: SparkSession, mart: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{mart}")

    def read_snapshot(self, spark: SparkSession, mart: str, as_of: dt.date) -> DataFrame:
        """The mart as written on one load date; no other date's files are read."""
        layout = MART_LAYOUTS[mart]
        columns = [*layout.columns, (layout.date_column, "date")] + ([(LOAD_MONTH, "int")] if layout.monthly else [])
        dated = spark.read.schema(", ".join(f"{n} {t}" for n, t in columns)).parquet(f"{self.root}/{mart}") \
            .where(F.col(layout.date_column) == F.lit(as_of))
        return dated.where(F.col(LOAD_MONTH) == as_of.year * 100 + as_of.month) if layout.monthly else dated


class JdbcSink:
    """Appends marts over JDBC (for example to a columnar analytics database)."""

    def __init__(self, name: str, url: str, properties: dict[str, str],
                 create_table_options: str | None = None, batch_size: int = 10000):
        self.name = name
        self.url = url
        self.properties = dict(properties)
        self.create_table_options = create_table_options
        self.batch_size = batch_size

    def write(self, df: DataFrame, mart: str, as_of: dt.date) -> None:
        writer = snapshot(df, mart, as_of).write.mode("append").option(
            "batchsize", str(self.batch_size))
        if self.create_table_options:
            writer = writer.option("createTableOptions", self.create_table_options)
        writer.jdbc(self.url, mart, properties=self.properties)


def clickhouse_sink(name: str, url: str, user: str, password: str) -> JdbcSink:
    """A JDBC sink for a MergeTree store ordered by each table's first column."""
    return JdbcSink(name, url, {"user": user, "password": password,
                                "driver": "com.clickhouse.jdbc.ClickHouseDriver"},
                    create_table_options="ENGINE = MergeTree() ORDER BY tuple()")


class CassandraSink:
    """Writes marts to a keyspace through the Spark Cassandra connector."""

    def __init__(self, name: str, keyspace: str, options: dict[str, str] | None = None):
        self.name = name
        self.keyspace = keyspace
        self.options = dict(options or {})

    def write(self, df: DataFrame, mart: str, as_of: dt.date) -> None:
        (snapshot(df, mart, as_of).write.format("org.apache.spark.sql.cassandra")
         .options(table=mart, keyspace=self.keyspace, **self.options)
         .mode("append").save())


def publish_fanout(spark: SparkSession, marts: dict[str, DataFrame], sinks: list,
                   as_of: dt.date, parallelism: int = 4) -> DataFrame:
    """Write every mart to every sink; a failing write is recorded, not raised.

    Each mart is cached and counted once, then written to each sink, so it is
    computed once however many sinks there are; different marts are published
    concurrently.  Returns one status row per (mart, sink): a table of at most
    marts x sinks rows.
    """
    from starloom.session import run_concurrently

    def publish(mart: str, df: DataFrame) -> list[tuple]:
        statuses: list[tuple] = []
        cached = df.persist()
        try:
            rows = cached.count()
            for sink in sinks:
                try:
                    sink.write(cached, mart, as_of)
                    statuses.append((mart, sink.name, "ok", rows, None))
                except Exception as exc:
                    statuses.append((mart, sink.name, "failed", None,
                                     f"{type(exc).__name__}: {exc}"))
        finally:
            cached.unpersist()
        return statuses

    results = run_concurrently([lambda m=m, d=d: publish(m, d) for m, d in marts.items()],
                               parallelism)
    return spark.createDataFrame(
        [row for rows in results for row in rows],
        "mart_name string, sink_name string, status string, rows_written bigint, error string")
