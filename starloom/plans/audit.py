"""Audits after a load: revenue per export file against the fact, and months between two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.snowflake import SNOWFLAKE_FACTS_CTE


def feed_reconciliation(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Per export file, the revenue that the fact lost or counted more than once.

    A feed row without a match in some dimension has no fact; one with several
    matches has several.  Copies of a row share its arrival number and its number
    of facts, so both sides are reduced to arrival numbers before they are joined.
    """
    rows = feed.groupBy("arrival_seq", "source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum("sale_total_price").alias("price"))
    made = facts.groupBy("arrival_seq").agg(F.count(F.lit(1)).alias("facts"), F.sum("total_price").alias("revenue"))
    both = rows.join(made, "arrival_seq", "left")
    rejected = F.col("facts").isNull()
    count = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    money = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(20,2)")
    return both.groupBy("source_file").agg(
        count(F.col("rows")).alias("feed_rows"),
        count(F.when(rejected, F.col("rows"))).alias("rejected_rows"),
        count(F.when(F.col("facts") > F.col("rows"), F.col("rows"))).alias("multiplied_rows"),
        count(F.col("facts")).alias("fact_rows"),
        money(F.col("price")).alias("feed_revenue"),
        money(F.when(rejected, F.col("price"))).alias("rejected_revenue"),
        money(F.col("revenue") - F.col("price")).alias("surplus_revenue"),
        money(F.col("revenue")).alias("fact_revenue"))


def compare_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of each month between two snapshots of the monthly sales mart."""
    side = lambda df, name: df.select("year", "month", F.lit(True).alias(f"in_{name}"), F.col("monthly_revenue").alias(f"{name}_revenue"),
                                      F.col("monthly_orders").alias(f"{name}_orders"))
    same = F.col("old_revenue").eqNullSafe(F.col("new_revenue")) & F.col("old_orders").eqNullSafe(F.col("new_orders"))
    status = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(same, "unchanged").otherwise("changed"))
    change = F.coalesce("new_revenue", F.lit(0)) - F.coalesce("old_revenue", F.lit(0))
    return side(old, "old").join(side(new, "new"), ["year", "month"], "full").select(
        "year", "month", status.alias("status"), "old_revenue", "new_revenue", change.cast("decimal(19,2)").alias("revenue_change"),
        "old_orders", "new_orders")


# Reference SQL (DuckDB dialect): counts the facts of each single feed row.
FEED_RECONCILIATION_SQL = "WITH " + SNOWFLAKE_FACTS_CTE + """,
made AS (SELECT arrival_seq, count(*) AS n FROM facts GROUP BY arrival_seq),
lines AS (
  SELECT source_file, sale_total_price AS price,
    coalesce(n, 0) // count(*) OVER (PARTITION BY arrival_seq) AS facts
  FROM petstore_feed LEFT JOIN made USING (arrival_seq))
SELECT source_file, count(*), count(*) FILTER (facts = 0), count(*) FILTER (facts > 1), sum(facts)::BIGINT,
  coalesce(sum(price), 0), coalesce(sum(price) FILTER (facts = 0), 0),
  coalesce(sum(price * (facts - 1)) FILTER (facts > 0), 0), coalesce(sum(price * facts), 0)
FROM lines GROUP BY source_file
"""
