"""The live report against a recomputation from the star, for several splits into batches."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.session import new_work_dir
from starloom.sources.tables import read_table
from starloom.streaming.category_report import CATEGORY_REPORT_SQL, CategoryReport
from starloom.streaming.star_store import StarStore

from tests.helpers import rows, same_rows


def recomputed(store) -> list[tuple]:
    con = duckdb.connect()
    for table in ("fact_sales", "dim_product", "dim_time", "dim_customer"):
        con.register(table, store.table(table).toArrow())
    return con.execute(CATEGORY_REPORT_SQL).fetchall()


@pytest.mark.parametrize("batches", [1, 5])
def test_report_equals_recomputation(spark, odd, batches):
    store = StarStore(spark, new_work_dir(spark, "report"))
    report = CategoryReport(store, compact_every=2)
    store.initialize(Q.known_star(spark, odd))
    messages = read_table(spark, odd, "petstore_messages")
    cuts = [-1, *(messages.agg(F.percentile_approx("msg_offset", [k / batches for k in range(1, batches + 1)], 10_000)).first()[0])]
    for n in range(batches):
        part = messages.where((F.col("msg_offset") > cuts[n]) & (F.col("msg_offset") <= cuts[n + 1]))
        store.process_messages(part, n)
        report.update(n)
    store.process_messages(part, n)  # as after a crash before the batch was committed
    report.update(n)
    same_rows(rows(report.current()), recomputed(store))


def sale(offset: int, product: str, category: str | None, customer: str, price: float | None) -> tuple:
    """A made-up message with only the fields that the report needs."""
    record = {"customer_email": customer, "seller_email": "s", "product_name": product, "product_brand": "b", "product_category": category,
              "store_name": "n", "store_location": "l", "sale_date": "5/1/2024", "sale_quantity": 2, "sale_total_price": price}
    return offset, json.dumps(record)


def test_sales_follow_a_product_into_its_new_category(spark):
    store = StarStore(spark, new_work_dir(spark, "moves"))
    report = CategoryReport(store)
    store.initialize({})
    batches = [[sale(1, "bone", "Toys", "ann", 5.0), sale(2, "ball", "Toys", "ann", 7.5), sale(3, "bone", "Toys", "bob", None)],
               [sale(4, "bone", "Food", "cy", 1.0)], [sale(5, "ball", None, "ann", 2.0)], [sale(6, "bowl", "", "bob", None)]]
    expected = [[("Toys", 12.5, 6, 3, 2)], [("Food", 6.0, 6, 3, 3), ("Toys", 7.5, 2, 1, 1)],
                [(None, 9.5, 4, 2, 1), ("Food", 6.0, 6, 3, 3)], [(None, 9.5, 4, 2, 1), ("", 0.0, 2, 1, 1), ("Food", 6.0, 6, 3, 3)]]
    for n, (batch, want) in enumerate(zip(batches, expected)):
        store.process_messages(spark.createDataFrame(batch, "msg_offset bigint, value string"), n)
        report.update(n)
        same_rows(rows(report.current()), [(c, 2024, 2, *r) for c, *r in want])


def test_report_of_the_stream(spark, sf0001):
    found = Q.live_category_report(spark, sf0001)
    assert found.columns == ["product_category", "sale_year", "sale_quarter", "revenue", "units", "sales_count", "customers"]
    assert found.agg(F.sum("sales_count")).first()[0] == Q.stream_fact_sales(spark, sf0001).count()
