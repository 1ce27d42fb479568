"""Exports and messages keep every column, every number's text and their order.

All files and messages here are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from starloom import jobs
from starloom.operators.quantile import exact_quantile
from starloom.plans import messages as MSG
from starloom.sources import csv_export
from starloom.sources.topic import read_published


def test_headers_with_line_breaks_and_repeated_names(spark, tmp_path):
    texts = ['id,"na\nme",c,d,e,f\n1,2,3,4,5,6\n', 'id,c,id,"x,y",c\n1,2,3,4,5\n']
    for i, text in enumerate(texts):
        (tmp_path / f"MOCK_DATA_{i}.csv").write_text(text)
    found = csv_export.read_export_rows(spark, str(tmp_path), ("MOCK_DATA*.csv",)).orderBy("file_name").collect()
    for row, text in zip(found, texts, strict=True):
        assert dict(zip(row.header, row.fields, strict=True)) == next(csv.DictReader(io.StringIO(text)))
    assert csv_export.scan_by_header(csv_export.read_export_rows(spark, str(tmp_path), ("MOCK_DATA*.csv",)), ["c"]).count() == 2


NUMBERS = ["3.70", "12.5d", "12.5", " 7 ", "+5", "1_000", "1__0", "_1", "12345678901234567890", ".5", "5.", ".", "1e3", "1.5e3", "1.5f", "n/a", "12,50", "", "0x10", "-0.25", "٣"]


def test_numbers_are_typed_like_python_does(spark, tmp_path):
    (tmp_path / "mock_data.csv").write_text("id,notes\n" + "".join(f'"{n}",{n.replace(",", ";")}\n' for n in NUMBERS))
    sent = [json.loads(r.value) for r in MSG.encode_rows(csv_export.read_export_rows(spark, str(tmp_path))).orderBy("row_number").collect()]
    for text, message in zip(NUMBERS, sent, strict=True):
        try:
            expected = float(text) if "." in text else int(text)
        except ValueError:
            expected = text
        if text == "٣":
            expected = text  # only ASCII digits are numbers
        assert (message["id"], type(message["id"])) == (expected, type(expected)), text
        assert message["notes"] == text.replace(",", ";")


def test_numbers_keep_their_text(spark):
    values = ['{"product_price": 3.70, "id": 10000000.0, "product_name": "a 2.50"}', '{"sale_total_price":1e-05,"product_price":"3.70","store_name":"\\"product_price\\": 9.90, "}',
              '{"notes": {"product_price": 1.10}, "product_price": 2.20}']
    rows = MSG.parse_messages(spark.createDataFrame(list(enumerate(values)), "msg_offset int, value string")).orderBy("msg_offset").collect()
    assert (rows[0].product_price, rows[0].id, rows[0].product_name) == ("3.70", "10000000.0", "a 2.50")
    assert (rows[1].sale_total_price, rows[1].product_price) == ("1e-05", "3.70")
    assert float(rows[2].product_price) == 2.2


def test_files_are_published_in_order(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    for name in "cadbe":
        (exports / f"mock_data_{name}.csv").write_text("store_name\n" + "".join(f"{name}{i}\n" for i in range(30)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = {r.file_name: r.messages_published for r in jobs.publish_exports(spark, str(exports), str(tmp_path / "topic")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert set(counts.values()) == {30} and len(counts) == 5
    parts = sorted((tmp_path / "topic").glob("part-*"))
    sent = [json.loads(line)["store_name"] for part in parts for line in part.read_text().splitlines()]
    assert sent == [f"{name}{i}" for name in "abcde" for i in range(30)]
    assert read_published(spark, str(tmp_path / "topic")).count() == 150


@pytest.mark.parametrize("bins", [2, 7, 1000])
def test_exact_quantiles(spark, bins):
    rng = random.Random(bins)
    values = [rng.choice([rng.randrange(-50, 50), rng.randrange(10**15), 7]) for _ in range(501)]
    table = spark.createDataFrame([(v,) for v in [*values, None]], "v bigint")
    assert [exact_quantile(table, "v", q, bins) for q in (0, 0.5, 1)] == [min(values), sorted(values)[250], max(values)]
    assert exact_quantile(table.where("v is null"), "v", 0.5) is None
