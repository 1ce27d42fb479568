"""Products that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ids import with_dense_ids
from starloom.operators.materialize import materialize
from starloom.plans.people import person_email

PRODUCT = ("name", "brand")


def bought_together(feed: DataFrame, least_buyers: int = 5) -> DataFrame:
    """Pairs of products with at least ``least_buyers`` common buyers, with support and lift.

    A pair can't have more buyers than either product, so rarely bought products leave first.
    What is left is stored as numbers; pairs are counted on the side that makes them, and only
    their counts move.
    """
    rows = feed.dropna(subset=["customer_email", "product_name", "product_brand"])
    bought = rows.select(person_email(F.col("customer_email")).alias("person"), F.col("product_name").alias("name"), F.col("product_brand").alias("brand")).distinct()
    bought = materialize(bought, "purchases")
    everyone = bought.agg(F.count_distinct("person").alias("people"))
    popular = bought.groupBy(*PRODUCT).agg(F.count("*").alias("buyers")).where(F.col("buyers") >= least_buyers)
    products = materialize(with_dense_ids(popular, "product", list(PRODUCT)), "popular-products")
    basket = materialize(bought.join(products, list(PRODUCT)).select("person", "product"), "baskets")
    pairs = basket.withColumnRenamed("product", "one").join(basket.withColumnRenamed("product", "other"), "person").where("one < other") \
        .groupBy("one", "other").agg(F.count("*").alias("buyers_both")).where(F.col("buyers_both") >= least_buyers)
    side = lambda name: products.select(F.col("product").alias(name), F.struct(*PRODUCT, "buyers").alias(f"{name}_product"))
    named = pairs.join(side("one"), "one").join(side("other"), "other")
    a, b = F.least("one_product", "other_product"), F.greatest("one_product", "other_product")
    named = named.select("buyers_both", a.alias("a"), b.alias("b")).crossJoin(F.broadcast(everyone))  # one row
    return named.select(F.col("a.name").alias("name_a"), F.col("a.brand").alias("brand_a"), F.col("b.name").alias("name_b"), F.col("b.brand").alias("brand_b"),
                        F.col("a.buyers").alias("buyers_a"), F.col("b.buyers").alias("buyers_b"), "buyers_both", (F.col("buyers_both") / F.col("people")).alias("support"),
                        (F.col("buyers_both").cast("double") * F.col("people") / (F.col("a.buyers").cast("double") * F.col("b.buyers"))).alias("lift"))


BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS person,
    product_name AS name, product_brand AS brand
  FROM petstore_feed WHERE customer_email IS NOT NULL AND product_name IS NOT NULL AND product_brand IS NOT NULL),
products AS (SELECT name, brand, count(*) AS buyers FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.name AS name_a, a.brand AS brand_a, b.name AS name_b, b.brand AS brand_b, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.person = b.person AND (a.name, a.brand) < (b.name, b.brand)
  GROUP BY ALL HAVING count(*) >= 5)
SELECT name_a, brand_a, name_b, brand_b, a.buyers AS buyers_a, b.buyers AS buyers_b, buyers_both,
  buyers_both / n AS support, buyers_both * n / (a.buyers * b.buyers) AS lift
FROM pairs JOIN products a ON a.name = name_a AND a.brand = brand_a JOIN products b ON b.name = name_b AND b.brand = brand_b,
  (SELECT count(DISTINCT person)::DOUBLE AS n FROM bought)
"""
