"""Jobs that write: replayed stream batches, failing sinks, fail-fast staging, reloads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs as J
from starloom.plans import marts as M
from starloom.session import new_work_dir
from starloom.sources.sinks import FolderSink, publish_fanout
from starloom.sources.tables import read_table
from starloom.streaming.star_store import StarStore

AS_OF = dt.date(2025, 1, 15)


def _star_snapshot(store: StarStore) -> dict[str, list]:
    return {t: sorted(tuple(str(v) for v in r) for r in store.table(t).collect())
            for t in ("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_time",
                      "fact_sales", "rejects")}


def test_replayed_batch_changes_nothing(spark, sf0001):
    messages = read_table(spark, sf0001, "petstore_messages")
    first = messages.where(F.col("msg_offset") < 100)
    second = messages.where(F.col("msg_offset") >= 100)
    store = StarStore(spark, new_work_dir(spark, "replay"))
    store.initialize({"dim_customer": read_table(spark, sf0001, "known_customers"),
                      "dim_product": read_table(spark, sf0001, "known_products"),
                      "dim_time": read_table(spark, sf0001, "known_dates")})
    store.process_messages(first, 0)
    store.process_messages(second, 1)
    before = _star_snapshot(store)
    store.process_messages(second, 1)
    assert _star_snapshot(store) == before
    facts = store.table("fact_sales")
    assert facts.count() == facts.select("msg_offset").distinct().count()


def test_failing_sink_is_reported_and_others_written(spark, tmp_path):
    blocker = tmp_path / "not-a-folder"
    blocker.write_text("a file where a folder should be")
    good = FolderSink("good", str(tmp_path / "good"))
    bad = FolderSink("bad", str(blocker / "marts"))
    from decimal import Decimal
    marts = {"category_revenue_mart": spark.createDataFrame(
        [("Food", Decimal("10.00"), 2, 1)], "category string, category_revenue decimal(30,2), "
                                            "category_total_quantity long, products_count long")}
    statuses = {(r.mart_name, r.sink_name): r for r in
                publish_fanout(spark, marts, [bad, good], AS_OF).collect()}
    assert statuses[("category_revenue_mart", "bad")].status == "failed"
    assert statuses[("category_revenue_mart", "bad")].error
    assert statuses[("category_revenue_mart", "good")].status == "ok"
    assert good.read(spark, "category_revenue_mart").count() == 1


def test_snapshot_rewrite_replaces_same_date(spark, tmp_path):
    sink = FolderSink("s", str(tmp_path / "snap"))
    df = spark.createDataFrame([(2020, 1, "2020-01", 10.0, 2, 5.005)],
                               "year int, month int, year_month string, monthly_revenue double, "
                               "monthly_orders long, avg_order_size_monthly double")
    sink.write(df, "monthly_trends_mart", AS_OF)
    sink.write(df, "monthly_trends_mart", AS_OF)
    sink.write(df, "monthly_trends_mart", dt.date(2025, 2, 1))
    back = sink.read(spark, "monthly_trends_mart")
    assert back.count() == 2
    row = back.where(F.col("created_date") == F.lit(AS_OF)).first()
    assert str(row.avg_order_size_monthly) == "5.01" and row.load_month == 202501


def test_bad_value_fails_staging_without_output(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    header = ",".join(n for n, _ in __import__("starloom.schemas", fromlist=["x"]).FEED_COLUMNS)
    row = ["x"] * 50
    row[0] = "not-a-number"
    (exports / "MOCK_DATA.csv").write_text(header + "\n" + ",".join(row) + "\n")
    staging = str(tmp_path / "staging")
    with pytest.raises(Exception):
        J.stage_exports(spark, str(exports), staging)
    assert not os.path.exists(os.path.join(staging, "_SUCCESS"))
    leftover = [f for f in os.listdir(staging) if f.endswith(".parquet")] \
        if os.path.exists(staging) else []
    assert leftover == []


def test_incremental_reload_keeps_ids(spark, sf0001):
    feed = read_table(spark, sf0001, "petstore_feed")
    warehouse = J.Warehouse(spark, new_work_dir(spark, "reload"))
    report = {r.table_name: r for r in
              J.incremental_reload(feed, warehouse, dt.datetime(2025, 1, 15)).collect()}
    assert all(r.ids_changed == 0 for r in report.values())
    single = J.Warehouse(spark, new_work_dir(spark, "single"))
    J.load_snowflake(feed, single, "insert", dt.datetime(2025, 1, 15))
    for table in J.SNOWFLAKE_TABLES:
        assert report[table].row_count == single.read(table).count(), table
    stamped = warehouse.read("dim_customers").select("created_at").distinct().collect()
    assert [r.created_at for r in stamped] == [dt.datetime(2025, 1, 15)]


def test_marts_add_up_to_fact_revenue(spark, sf0001):
    warehouse = J.Warehouse(spark, new_work_dir(spark, "recon"))
    J.load_snowflake(read_table(spark, sf0001, "petstore_feed"), warehouse, "distinct")
    marts, facts = J.marts_from_warehouse(warehouse)
    assert all(r.ok for r in M.revenue_reconciliation(marts, facts).collect())


def test_compaction_keeps_tables_and_later_batches(spark, sf0001):
    messages = read_table(spark, sf0001, "petstore_messages")
    initial = {"dim_customer": read_table(spark, sf0001, "known_customers"),
               "dim_product": read_table(spark, sf0001, "known_products"),
               "dim_time": read_table(spark, sf0001, "known_dates")}
    parts = [messages.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < lo + 70))
             for lo in (0, 70, 140)]
    plain = StarStore(spark, new_work_dir(spark, "plain"))
    plain.initialize(initial)
    compacted = StarStore(spark, new_work_dir(spark, "compacted"))
    compacted.initialize(initial)
    for batch, part in enumerate(parts):
        plain.process_messages(part, batch)
        compacted.process_messages(part, batch)
        if batch == 0:
            compacted.compact(0)
    assert compacted.latest_snapshot("dim_customer") == 0
    assert _star_snapshot(compacted) == _star_snapshot(plain)
