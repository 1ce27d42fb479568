"""Loads that break off, and input that must fail or be kept rather than lost."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.functions.coerce import is_json_object
from starloom.plans import star as ST
from starloom.sources import csv_export
from starloom.sources.sinks import FolderSink, publish_fanout
from starloom.sources.tables import read_feed
from starloom.streaming.star_store import INITIAL_BATCH, StarStore


@pytest.mark.parametrize("mode", ["distinct", "insert"])
def test_a_retried_load_equals_an_uninterrupted_one(spark, sf0001, tmp_path, monkeypatch, mode):
    feed = read_feed(spark, sf0001)
    half = feed.agg(F.percentile_approx("arrival_seq", 0.5)).first()[0]
    first, second = feed.where(F.col("arrival_seq") <= half), feed.where(F.col("arrival_seq") > half)
    broken, whole = (jobs.Warehouse(spark, str(tmp_path / n)) for n in ("broken", "whole"))
    for warehouse in (broken, whole):
        jobs.load_snowflake(first, warehouse, mode)
    append = jobs.Warehouse.append

    def lose_facts(self, df, table, load):
        if table == "fact_sales":
            raise OSError("executors lost")
        append(self, df, table, load)

    monkeypatch.setattr(jobs.Warehouse, "append", lose_facts)
    with pytest.raises(OSError):
        jobs.load_snowflake(second, broken, mode)
    assert broken.read("dim_customers").count() < broken.read("dim_customers", upto=2).count()
    monkeypatch.setattr(jobs.Warehouse, "append", append)
    for warehouse in (broken, whole):
        jobs.load_snowflake(second, warehouse, mode)
    for table in jobs.SNOWFLAKE_TABLES:
        if table != "fact_sales":
            assert sorted(map(str, broken.read(table).collect())) == sorted(map(str, whole.read(table).collect()))
    assert broken.read("fact_sales").drop("sale_id").exceptAll(whole.read("fact_sales").drop("sale_id")).count() == 0
    assert broken.read("fact_sales").count() == whole.read("fact_sales").count()


def test_an_interrupted_start_keeps_the_known_tables(spark, sf0001, tmp_path):
    store = StarStore(spark, str(tmp_path))
    os.makedirs(f"{store.batch_path('dim_customer', INITIAL_BATCH)}/_temporary")
    known = spark.read.parquet(f"{sf0001}/known_customers.parquet")
    store.initialize({"dim_customer": known})
    assert store.current(ST.DIM_CUSTOMER).count() == known.count()


def test_only_single_json_objects_are_messages(spark):
    texts = ['{"id":1}', ' {"id": {"a": [1]}} ', '{"id":1}{"id":2}', '{"id":1} x}', "{'id': 1}", "[]", "null", '{"id":1},{"id":2}', "", None]
    got = spark.createDataFrame([(t,) for t in texts], "value string").select(F.coalesce(is_json_object(), F.lit(False))).collect()
    assert [r[0] for r in got] == [True, True] + [False] * 8


def test_wide_exports_keep_every_field(spark, tmp_path):
    names = [f"n{i}" for i in range(130)]
    names[3] = ""
    (tmp_path / "MOCK_DATA_1.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(130))) + "\n")
    row = csv_export.read_export_rows(spark, str(tmp_path), ("MOCK_DATA*.csv",)).first()
    assert row.header == names and row.fields == [str(i) for i in range(130)]
    (tmp_path / "MOCK_DATA_2.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="more fields than header cells"):
        csv_export.read_export_rows(spark, str(tmp_path), ("MOCK_DATA*.csv",)).collect()


def test_values_out_of_range_fail_the_write(spark, tmp_path):
    mart = spark.range(1).select(F.lit("x").alias("country"), F.lit("1e19").cast("decimal(38,2)").alias("total_revenue_by_country"),
                                 F.lit(1).alias("supplier_count"), F.lit(1).alias("total_sales_by_country"), F.lit(1).alias("avg_product_price_by_country"))
    status = publish_fanout(spark, {"supplier_country_distribution": mart}, [FolderSink("folder", str(tmp_path))], dt.date(2024, 1, 1)).first()
    assert status.status == "failed" and "does not fit" in status.error
