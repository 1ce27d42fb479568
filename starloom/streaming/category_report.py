"""A sales report per product category and quarter, kept current on a streaming star.

Every batch changes the stored report instead of computing it anew.  A new sale
adds to the group of its product's category.  When a product changes its
category, what it has sold before is taken out of the old group and put into
the new one.  To count customers that can also leave a group, the number of
sales per group and customer is kept: a customer counts while it is above 0.

The tables lie in the star's store and follow its rules: batch N reads only
earlier batches and writes its own folders, so a replayed batch changes nothing.

* ``product_sales``: what each batch sold, per product, quarter and customer;
* ``group_customers``: what each batch changed, per group and customer;
* ``category_report``: after each batch, the whole report.

The first two are summed up to one snapshot every so many batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans import star as ST
from starloom.streaming.star_store import BATCH, StarStore

# The category with a mark before it: never NULL, and "" stays apart from NULL.
GROUP_KEY = "coalesce(concat('=', product_category), '')"
GROUP = ("group_key", "product_category", "sale_year", "sale_quarter")
PERIOD = ("sale_year", "sale_quarter")
SUMS = ("revenue", "units", "sales_count")
KEYS = {"product_sales": ("product_id", *PERIOD, "customer_id"), "group_customers": (*GROUP, "customer_id")}


def _sum(name: str) -> F.Column:
    """Sum of a column in its stored type; amounts keep two places."""
    return F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)" if name == "revenue" else "bigint").alias(name)


def _signed(sales: DataFrame, category: str, sign: int) -> DataFrame:
    """Sales put into (1) or taken out of (-1) the groups of the category in a column."""
    named = sales.withColumn("product_category", F.col(category)).withColumn("group_key", F.expr(GROUP_KEY))
    return named.select(*GROUP, "customer_id", *[(F.col(c) * sign).alias(c) for c in SUMS])


class CategoryReport:
    def __init__(self, store: StarStore, compact_every: int | None = None):
        self.store = store
        self.compact_every = compact_every

    def _stored(self, table: str, before: int) -> DataFrame | None:
        if not any(n < before for n in self.store.numbered_folders(self.store.table_path(table), BATCH)):
            return None
        return self.store.history(table, before).drop(BATCH)

    def _written(self, table: str, batch_id: int) -> DataFrame:
        return self.store.spark.read.parquet(self.store.batch_path(table, batch_id))

    def _sell(self, batch_id: int) -> DataFrame:
        """Store what the batch sold; return it with the products' categories."""
        quarters = self.store.table("dim_time").select("time_id", F.year("sale_date").alias("sale_year"), F.quarter("sale_date").alias("sale_quarter"))
        facts = self._written("fact_sales", batch_id).join(quarters, "time_id").withColumns(
            {"revenue": F.col("sale_total_price"), "units": F.col("sale_quantity"), "sales_count": F.lit(1)})
        self.store.write(facts.groupBy(*KEYS["product_sales"]).agg(*map(_sum, SUMS)), "product_sales", batch_id)
        return self._written("product_sales", batch_id)

    def update(self, batch_id: int) -> None:
        """Take in what the star's batch ``batch_id`` has added and changed."""
        # the star has written every product that the batch names, with its category as it now stands
        products = self._written("dim_product", batch_id).select("product_id", "product_category")
        changes = [_signed(self._sell(batch_id).join(products, "product_id"), "product_category", 1)]
        earlier = self._stored("product_sales", batch_id)
        if earlier is not None:
            before = self.store.current(ST.DIM_PRODUCT, batch_id).select("product_id", F.col("product_category").alias("old"))
            moved = products.join(before, "product_id").where(~F.col("old").eqNullSafe(F.col("product_category")))
            sales = earlier.join(moved.withColumnRenamed("product_category", "new"), "product_id")
            changes += [_signed(sales, "old", -1), _signed(sales, "new", 1)]
        per_customer = reduce(DataFrame.unionByName, changes).groupBy(*GROUP, "customer_id").agg(*map(_sum, SUMS))
        self.store.write(per_customer, "group_customers", batch_id)
        changed = self._written("group_customers", batch_id)

        # who has come into a group or left it
        now = changed.select(*GROUP, "customer_id", F.col("sales_count").alias("change"), F.lit(0).cast("bigint").alias("was"))
        past = self._stored("group_customers", batch_id)
        if past is not None:
            own = ["group_key", *PERIOD, "customer_id"]
            known = past.join(changed.select(*own), own, "left_semi")
            now = now.unionByName(known.select(*GROUP, "customer_id", F.lit(0).cast("bigint").alias("change"), F.col("sales_count").alias("was")))
        counts = now.groupBy(*GROUP, "customer_id").agg(F.sum("was").alias("was"), (F.sum("was") + F.sum("change")).alias("is"))
        came = (F.col("is") > 0).cast("bigint") - (F.col("was") > 0).cast("bigint")
        none = {"revenue": F.lit(0).cast("decimal(20,2)"), "units": F.lit(0).cast("bigint"), "sales_count": F.lit(0).cast("bigint")}
        parts = [changed.select(*GROUP, "revenue", "units", "sales_count", F.lit(0).cast("bigint").alias("customers")),
                 counts.select(*GROUP, *[v.alias(k) for k, v in none.items()], came.alias("customers"))]
        last = max((n for n in self.store.numbered_folders(self.store.table_path("category_report"), BATCH) if n < batch_id), default=None)
        if last is not None:
            parts.append(self._written("category_report", last))
        report = reduce(DataFrame.unionByName, parts).groupBy(*GROUP).agg(*map(_sum, (*SUMS, "customers"))).where("sales_count > 0")
        self.store.write(report, "category_report", batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Sum the history up to batch ``upto`` into snapshots, which later batches read in its place."""
        for table, keys in KEYS.items():
            if self.store.latest_snapshot(table, upto + 1) != upto:
                whole = self.store.history(table, upto + 1).groupBy(*keys).agg(*map(_sum, SUMS))
                whole.where("sales_count <> 0").withColumn(BATCH, F.lit(upto)).write.mode("overwrite").parquet(self.store.snapshot_path(table, upto))

    def current(self) -> DataFrame:
        """The report after the last batch."""
        last = max(self.store.numbered_folders(self.store.table_path("category_report"), BATCH))
        return self._written("category_report", last).drop("group_key")


# The same report computed at once from the star's final tables (DuckDB dialect).
CATEGORY_REPORT_SQL = """
SELECT p.product_category, year(t.sale_date) AS sale_year, quarter(t.sale_date) AS sale_quarter,
  coalesce(sum(f.sale_total_price), 0) AS revenue, coalesce(sum(f.sale_quantity), 0) AS units,
  count(*) AS sales_count, count(DISTINCT c.customer_email) AS customers
FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_time t USING (time_id)
JOIN dim_customer c USING (customer_id)
GROUP BY ALL
"""
