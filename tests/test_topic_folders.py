"""Topics recorded as a folder of several files are streamed whole."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.plans import star as ST
from starloom.session import new_work_dir
from starloom.sources.tables import table_path

from tests.helpers import rows, same_rows

KNOWN = {"known_customers": ST.DIM_CUSTOMER, "known_sellers": ST.DIM_SELLER, "known_products": ST.DIM_PRODUCT,
         "known_stores": ST.DIM_STORE, "known_dates": ST.DIM_TIME}


def record(n: int) -> str:
    """A made-up sale with only the fields that the star needs."""
    return json.dumps({"customer_email": f"c{n}", "seller_email": "s", "product_name": "bone", "product_brand": "b", "product_category": "Toys",
                       "store_name": "n", "store_location": "l", "sale_date": "5/1/2024", "sale_quantity": n, "sale_total_price": 2.5})


@pytest.fixture(scope="module")
def folder(spark) -> str:
    """A data folder whose topics lie in three files each, and nothing known before."""
    root, at = new_work_dir(spark, "data"), dt.datetime(2024, 5, 1)
    for name, dim in KNOWN.items():
        ST.empty_dimension(spark, dim).drop(ST.LATEST, ST.FIRST).write.parquet(table_path(root, name))
    messages = spark.createDataFrame([(n, at, record(n)) for n in range(1, 7)], "msg_offset bigint, msg_timestamp timestamp, value string")
    messages.repartition(3).write.parquet(table_path(root, "petstore_messages"))
    messages.select(F.col("msg_offset").alias("message_id"), (F.col("msg_offset") % 2).cast("int").alias("topic_partition"),
                    F.col("msg_offset").alias("partition_offset"), F.col("msg_timestamp").alias("append_time"), "value") \
        .repartition(3).write.parquet(table_path(root, "petstore_topic"))
    return root


def test_live_report(spark, folder):
    same_rows(rows(Q.live_category_report(spark, folder)), [("Toys", 2024, 2, 15.0, 21, 6, 6)])


def test_partitioned_topic(spark, folder):
    found = Q.partitioned_topic_star_load(spark, folder).select("message_id", "customer_email", "sale_quantity")
    same_rows(rows(found), [(n, f"c{n}", n) for n in range(1, 7)])


def test_topic_without_replays(spark, folder):
    found = Q.replay_free_star_load(spark, folder).select("msg_offset", "customer_email", "sale_quantity")
    same_rows(rows(found), [(n, f"c{n}", n) for n in range(1, 7)])


def test_topic_source_and_star(spark, folder):
    same_rows(rows(Q.topic_source(spark, folder)), [(n, record(n)) for n in range(1, 7)])
    assert dict(rows(Q.stream_star_load(spark, folder)))["fact_sales"] == 6
