"""The list price that was valid on the day of a sale, whenever the sale came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.carry import last_before

PRODUCT = ("product_name", "product_brand")


def list_price_audit(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Each sale with a product and a date, its list price, the day of that price and the discount.

    The feed gives a product's price for each day with sales; the last row to arrive decides.  It
    holds until the next such day.  Prices and sales are laid in one row by date, so a late sale
    finds the price of its own day.
    """
    known = feed.dropna(subset=[*PRODUCT, "sale_date", "product_price"])
    days = known.groupBy(*PRODUCT, "sale_date").agg(F.max_by("product_price", "arrival_seq").alias("list_price"))
    prices = days.select(*PRODUCT, "sale_date", F.struct("list_price", F.col("sale_date").alias("price_date")).alias("price"))
    sold = sales.dropna(subset=[*PRODUCT, "sale_date"]).select("msg_offset", *PRODUCT, "sale_date", "sale_quantity", "sale_total_price")
    both = sold.unionByName(prices, allowMissingColumns=True)
    month = F.year("sale_date") * 12 + F.month("sale_date")
    found = last_before(both, list(PRODUCT), F.struct("sale_date", F.col("msg_offset").isNotNull()), F.col("price"), month, "valid")
    discount = (F.col("valid.list_price") * F.col("sale_quantity") - F.col("sale_total_price")).cast("decimal(22,2)")
    return found.where("msg_offset is not null").select("msg_offset", *PRODUCT, "sale_date", "valid.list_price", "valid.price_date", discount.alias("discount"))


# The same over typed sales (DuckDB dialect, table ``sales`` as from the topic).
LIST_PRICE_AUDIT_SQL = """
WITH days AS (
  SELECT product_name, product_brand, sale_date, max_by(product_price, arrival_seq) AS list_price
  FROM petstore_feed
  WHERE product_name IS NOT NULL AND product_brand IS NOT NULL AND sale_date IS NOT NULL AND product_price IS NOT NULL
  GROUP BY ALL)
SELECT s.msg_offset, s.product_name, s.product_brand, s.sale_date, d.list_price, d.sale_date AS price_date,
  d.list_price * s.sale_quantity - s.sale_total_price AS discount
FROM (SELECT * FROM sales WHERE product_name IS NOT NULL AND product_brand IS NOT NULL AND sale_date IS NOT NULL) s
ASOF LEFT JOIN days d
ON s.product_name = d.product_name AND s.product_brand = d.product_brand AND s.sale_date >= d.sale_date
"""
