"""Topics with several partitions: any order of batches gives the star that one arrival order gives."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.plans import star as ST
from starloom.session import new_work_dir
from starloom.sources.tables import read_table
from starloom.sources.topic import arrival_order
from starloom.streaming import star_store
from starloom.streaming.star_store import StarStore

from tests.test_star import _typed

KEYS = (("dim_customer", "known_customers", "customer_id"), ("dim_seller", "known_sellers", "seller_id"),
        ("dim_product", "known_products", "product_id"), ("dim_store", "known_stores", "store_id"))


def expected_sales(folder) -> dict[int, dict]:
    """Each sale with the final values of its dimension rows, from replaying the messages one by one in order."""
    con = duckdb.connect()
    dims = {d.table: d for d in ST.UPSERT_DIMS}
    state = {}
    for table, known, id_col in KEYS:
        rows = con.execute(f"SELECT * FROM '{folder}/{known}.parquet' ORDER BY {id_col} DESC").fetchall()
        names = [c[0] for c in con.description]
        state[table] = {tuple(r[k] for k in dims[table].key): r for r in (dict(zip(names, r)) for r in rows)}
    sales = {}
    for message_id, value in con.execute(f"SELECT message_id, value FROM '{folder}/petstore_topic.parquet' "
                                         "ORDER BY append_time, topic_partition, partition_offset, message_id").fetchall():
        try:
            record = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(record, dict):
            continue
        record = _typed(record)
        for table, dim in dims.items():
            key = tuple(record[k] for k in dim.key)
            if None not in key:
                old = state[table].get(key, {})
                new = {c: record[c] for c in dim.columns} | {c: old[c] for c in dim.keep_first if old}
                state[table][key] = old | new
        if all(record[k] is not None for d in ST.ALL_DIMS for k in d.key):
            sales[message_id] = record
    return {m: r | {k: v for table, dim in dims.items() for k, v in state[table][tuple(r[k] for k in dim.key)].items()}
            for m, r in sales.items()}


def assert_sales(rows, expected):
    assert len(rows) == len(expected) == len({r.sale_id for r in rows})
    for r in rows:
        want = expected[r.message_id]
        for name, value in r.asDict().items():
            if name in want and (name not in ("seller_id", "store_id") or want[name] is not None):
                assert value == want[name], (r.message_id, name)


@pytest.mark.parametrize("data", ["odd", "sf0001"])
def test_partitions_are_read_in_one_order(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_sales(Q.partitioned_topic_star_load(spark, folder).collect(), expected_sales(folder))


def test_a_partition_read_late_changes_nothing_newer(spark, sf0001):
    topic = read_table(spark, sf0001, "petstore_topic")
    store = StarStore(spark, new_work_dir(spark, "late-partition"), seq="message_id", order=arrival_order(), compact_every=2)
    store.initialize(Q.known_star(spark, sf0001))
    late = F.col("partition_offset") % 3 == 0
    parts = [topic.where("topic_partition in (1, 3)"), topic.where((F.col("topic_partition") == 0) & ~late),
             topic.where("topic_partition = 2"), topic.where((F.col("topic_partition") == 0) & late)]
    for batch, part in enumerate(parts):
        store.process_messages(part, batch)
    store.process_messages(parts[-1], len(parts) - 1)  # as after a crash before the batch was committed
    rows = store.described_facts().withColumnRenamed("msg_offset", "message_id").collect()
    assert_sales(rows, expected_sales(sf0001))


def test_a_broken_compaction_leaves_the_star_usable(spark, sf0001, monkeypatch):
    messages = read_table(spark, sf0001, "petstore_messages")
    store = StarStore(spark, new_work_dir(spark, "compacted"))
    store.initialize(Q.known_star(spark, sf0001))
    half = messages.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    store.process_messages(messages.where(F.col("msg_offset") <= half), 0)
    plain = {d.table: sorted(map(str, store.current(d).collect())) for d in ST.ALL_DIMS}

    def lose_executors(self, dim, before=None):
        if dim.table == "dim_store":
            raise OSError("executors lost")
        return StarStore.latest_per_id(self.history(dim.table, before), dim)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StarStore, "current", lose_executors)
        store.compact(0)
    assert store.latest_snapshot("dim_store") is None
    for _ in range(2):
        assert {d.table: sorted(map(str, store.current(d).collect())) for d in ST.ALL_DIMS} == plain
        store.compact(0)
    store.process_messages(messages.where(F.col("msg_offset") > half), 1)
    read = {f.rsplit("/", 2)[-2] for d in ST.ALL_DIMS for f in store.history(d.table, 2).inputFiles()}
    assert read == {f"{star_store.UPTO}=0", f"{star_store.BATCH}=1"}
    whole = StarStore(spark, new_work_dir(spark, "whole"))
    whole.initialize(Q.known_star(spark, sf0001))
    whole.process_messages(messages, 0)
    for dim in ST.ALL_DIMS:
        got, want = (sorted(str(tuple(r)) for r in s.current(dim).drop(dim.id_col).collect()) for s in (store, whole))
        assert got == want
