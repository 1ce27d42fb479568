"""How many different customers each category reached in any period, from stored daily summaries.

A day's summary of a category holds the number of sales and a sketch of the customers, of at
most a few kilobytes.  Sketches of any days can be united without counting a customer twice, so
the feed is read once, and new sales only add summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 14  # 2^14 registers: counts are off by 0.8 % on average


def daily_summaries(feed: DataFrame) -> DataFrame:
    """Per day and category: ``sales_count`` and a sketch of the customers' emails."""
    sales = feed.where(F.col("sale_date").isNotNull() & F.col("customer_email").isNotNull())
    return sales.groupBy("sale_date", "product_category").agg(
        F.count("*").alias("sales_count"), F.hll_sketch_agg("customer_email", PRECISION).alias("customers"))


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Sales and customers per category in every period of whole quarters, from the first quarter with sales to the last.

    Several summaries of a day and category, as from several runs, add up.
    """
    quarter = F.trunc("sale_date", "quarter")
    unite = (F.sum("sales_count").alias("sales_count"), F.hll_union_agg("customers").alias("customers"))
    quarters = summaries.groupBy("product_category", quarter.alias("quarter")).agg(*unite)
    span = quarters.agg(F.min("quarter").alias("first"), F.max("quarter").alias("last"))
    starts = F.sequence("first", "quarter", F.expr("interval 3 months"))
    ends = F.sequence("quarter", "last", F.expr("interval 3 months"))
    # each quarter goes to the periods that hold it: as many as there are pairs of a start before and an end after it
    placed = quarters.crossJoin(F.broadcast(span)).withColumn("period_start", F.explode(starts)).withColumn("end", F.explode(ends))  # span has one row
    found = placed.groupBy("product_category", "period_start", "end").agg(*unite)
    return found.select("product_category", "period_start", F.date_sub(F.add_months("end", 3), 1).alias("period_end"), "sales_count",
                        F.hll_sketch_estimate("customers").alias("customers"))


# The same with exact counts of customers (DuckDB dialect).
REACH_BY_PERIOD_SQL = """
WITH sales AS (
  SELECT product_category, customer_email, date_trunc('quarter', sale_date)::DATE AS quarter
  FROM petstore_feed WHERE sale_date IS NOT NULL AND customer_email IS NOT NULL),
quarters AS (
  SELECT unnest(generate_series(min(quarter), max(quarter), INTERVAL 3 MONTH))::DATE AS quarter FROM sales)
SELECT product_category, a.quarter AS period_start, (b.quarter + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS period_end,
  count(*) AS sales_count, count(DISTINCT customer_email) AS customers
FROM quarters a JOIN quarters b ON a.quarter <= b.quarter
JOIN sales s ON s.quarter BETWEEN a.quarter AND b.quarter
GROUP BY ALL
"""
