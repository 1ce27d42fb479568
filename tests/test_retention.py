"""Cohorts against DuckDB, and their totals against the feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.plans import people
from starloom.sources.tables import read_feed

from tests.helpers import duck, rows, same_rows


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_cohorts(spark, data, request):
    folder = request.getfixturevalue(data)
    found = Q.customer_retention_cohorts(spark, folder)
    same_rows(rows(found), duck(folder, people.RETENTION_COHORTS_SQL))
    total = read_feed(spark, folder).where("customer_email is not null and sale_date is not null").agg(F.sum("sale_total_price")).first()[0]
    assert found.agg(F.sum("revenue")).first()[0] == total


def test_quarters_without_sales_are_there(spark):
    """Made-up sales of two people, one of whom comes back after a year under another spelling."""
    sales = [("Ann@x", dt.date(2023, 3, 31), "5.00"), (" ann@X ", dt.date(2024, 1, 1), None), ("bob@x", dt.date(2023, 2, 1), "1.00")]
    feed = spark.createDataFrame(sales, "customer_email string, sale_date date, price string").withColumn("sale_total_price", F.col("price").cast("decimal(10,2)"))
    same_rows(rows(people.retention_cohorts(feed)), [(dt.date(2023, 1, 1), n, 2, a, a / 2, r) for n, a, r in [(0, 2, 6.0), (1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0), (4, 1, 0.0)]])
