"""Replays, list prices and baskets against plain Python and DuckDB."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.functions.coerce import is_json_object
from starloom.operators.carry import last_before
from starloom.plans import baskets, prices
from starloom.session import new_work_dir
from starloom.sources.tables import read_table
from starloom.streaming.replays import ReplayFilter
from starloom.streaming.star_store import StarStore

from tests.helpers import duck, rows, same_rows


def test_last_before(spark):
    data = [("a" if i % 3 else "b", i, i * 10 if i % 4 == 0 else None) for i in range(60)]
    found = last_before(spark.createDataFrame(data, "key string, at int, value int"), ["key"], F.col("at"), F.col("value"), F.floor(F.col("at") / 7), "last")
    for r in found.collect():
        assert r.last == max((v for k, i, v in data if k == r.key and i < r.at and v is not None), default=None)


def new_by_hand(messages: list) -> set[int]:
    """Offsets of the objects that aren't replays."""
    last, time, new = {}, None, set()
    for r in sorted(messages, key=lambda r: r.msg_offset):
        time = max(t for t in (time, r.msg_timestamp) if t is not None)
        if r.object:
            if r.value not in last or time - last[r.value] > dt.timedelta(days=30):
                new.add(r.msg_offset)
            last[r.value] = time
    return new


@pytest.mark.parametrize("batches", [1, 4])
def test_replays_are_left_out(spark, batches):
    """Made-up messages: some sent again within 30 days, at their end, or later, a clock that steps back, and broken ones."""
    start, data = dt.datetime(2024, 1, 1), []
    for i in range(200):
        value = json.dumps({"n": i % 17}) if i % 11 else "broken"
        data.append((i, start + dt.timedelta(days=[2, 31, 30, 5][i // 50] * i // 17 - (i % 5 == 0)), value))
    table = spark.createDataFrame(data, "msg_offset bigint, msg_timestamp timestamp, value string")
    replays = ReplayFilter(StarStore(spark, new_work_dir(spark, "replays")), compact_every=2, stretch=9)
    found = []
    for n in range(batches):
        part = table.where((F.col("msg_offset") * batches / 200).cast("int") == n)
        for _ in range(2):  # the second time as after a crash
            fresh = replays.new_messages(part, n).collect()
        found += fresh
    expected = new_by_hand(table.withColumn("object", F.coalesce(is_json_object(), F.lit(False))).collect())
    assert {r.msg_offset for r in found if r.value != "broken"} == expected and len(expected) < 150
    assert sum(r.value == "broken" for r in found) == sum(v == "broken" for _, _, v in data)


def test_star_without_replays(spark, odd):
    messages = read_table(spark, odd, "petstore_messages").withColumn("object", F.coalesce(is_json_object(), F.lit(False))).collect()
    got = {r.msg_offset for r in Q.replay_free_star_load(spark, odd).collect()}
    assert got == new_by_hand(messages) & {r.msg_offset for r in Q.stream_fact_sales(spark, odd).collect()}


def test_list_prices(spark, odd):
    con = duckdb.connect()
    con.register("sales", Q.coerce_lenient(spark, odd).toArrow())
    con.execute(f"CREATE VIEW petstore_feed AS SELECT * FROM '{odd}/petstore_feed.parquet'")
    same_rows(rows(Q.list_price_audit(spark, odd)), con.execute(prices.LIST_PRICE_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_products_bought_together(spark, data, request):
    folder = request.getfixturevalue(data)
    found = rows(Q.products_bought_together(spark, folder))
    same_rows(found, duck(folder, baskets.BOUGHT_TOGETHER_SQL))
    assert data == "odd" or found
