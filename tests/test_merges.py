"""Merges into existing dimensions and the approximate overview, against DuckDB."""

from __future__ import annotations

import pytest

from starloom import queries as Q
from tests.helpers import duck, rows, same_rows


def test_surrogate_keys(spark, odd):
    out = Q.surrogate_keys(spark, odd)
    known = duck(odd, "SELECT customer_id, customer_email FROM known_customers")
    same_rows(rows(out.where("NOT is_new").select("customer_id", "customer_email")), known)
    new = duck(odd, """SELECT DISTINCT customer_email FROM petstore_feed
                       WHERE customer_email IS NOT NULL AND customer_email NOT IN
                         (SELECT customer_email FROM known_customers
                          WHERE customer_email IS NOT NULL)""")
    same_rows(rows(out.where("is_new").select("customer_email")), new)
    assert out.select("customer_id").distinct().count() == out.count()


def test_distinct_append(spark, odd):
    out = Q.distinct_append(spark, odd)
    cols = ("customer_first_name, customer_last_name, customer_age, customer_email, "
            "customer_country, customer_postal_code, customer_pet_type, customer_pet_name, "
            "customer_pet_breed")
    want = duck(odd, f"SELECT {cols} FROM known_customers UNION ALL "
                     f"SELECT DISTINCT {cols} FROM petstore_feed")
    same_rows(rows(out.drop("customer_id")), want)
    assert out.select("customer_id").distinct().count() == out.count()


def test_insert_if_absent(spark, odd):
    out = Q.insert_if_absent(spark, odd)
    known_cols = [c for c in spark.read.parquet(f"{odd}/known_products.parquet").columns
                  if c != "product_id"]
    cols = ", ".join(known_cols)
    want = duck(odd, f"""
      SELECT {cols} FROM known_products
      UNION ALL
      SELECT {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY product_name, product_brand
                                     ORDER BY arrival_seq) AS rn
        FROM petstore_feed
        WHERE product_name IS NOT NULL AND product_brand IS NOT NULL
          AND (product_name, product_brand) NOT IN (
            SELECT (product_name, product_brand) FROM known_products
            WHERE product_name IS NOT NULL AND product_brand IS NOT NULL))
      WHERE rn = 1
      UNION ALL
      SELECT {cols} FROM petstore_feed WHERE product_name IS NULL OR product_brand IS NULL""")
    same_rows(rows(out.drop("product_id")), want)
    assert out.select("product_id").distinct().count() == out.count()
