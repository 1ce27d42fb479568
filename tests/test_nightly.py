"""Nightly loads of some of the files, broken off and repeated, against one load of all files."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from starloom import jobs, nightly
from starloom.plans import snowflake as S
from starloom.session import new_work_dir

from tests.helpers import rows, same_rows


@pytest.fixture(scope="module")
def exports(sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, body in duckdb.connect().execute(f"SELECT file_name, body FROM '{sf0001}/feed_files.parquet'").fetchall():
        (folder / name).write_text(body, encoding="utf-8", newline="")
    return folder


def content(warehouse, table: str) -> list[str]:
    """A table without ids: facts and pets with the attributes that their ids stand for."""
    found = warehouse.read(table)
    for spec in S.FACT_DIMS:
        if table in ("fact_sales", "dim_pets") and spec.id_col in found.columns:
            found = found.join(warehouse.read(spec.table).select(spec.id_col, F.struct(*spec.names).alias(spec.table)), spec.id_col)
        found = found.drop(spec.id_col)
    return sorted(map(str, found.select(sorted(set(found.columns) - {"sale_id", "pet_id", "arrival_seq"})).collect()))


def test_nights_add_up_to_one_load(spark, exports, tmp_path, monkeypatch):
    root, once = new_work_dir(spark, "nights"), new_work_dir(spark, "once")
    nights = nightly.nightly_warehouse(spark, root)
    names = nightly.new_files(nights, str(exports))
    assert len(names) > 2 and all(n.startswith("MOCK_DATA") for n in names)
    for name in names[::2]:
        (tmp_path / name).write_bytes((exports / name).read_bytes())
    nightly.load_new_exports(spark, str(tmp_path), root)
    ids = {s.table: set(map(tuple, nights.read(s.table).collect())) for s in S.FACT_DIMS}
    first = nightly.monthly_sales(nights).collect()

    append = jobs.Warehouse.append

    def lose_ledger(self, df, table, load):
        if table == nightly.LEDGER:
            raise OSError("executors lost")
        append(self, df, table, load)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jobs.Warehouse, "append", lose_ledger)
        nightly.load_new_exports(spark, str(exports), root)
    assert sorted(nightly.monthly_sales(nights).collect()) == sorted(first)
    assert nightly.new_files(nights, str(exports)) == names[1::2]

    (exports / names[0]).write_text("a header\nnot,the,right,types\n")  # loaded before, so it isn't read again
    assert nightly.load_new_exports(spark, str(exports), root) == len(names[1::2])
    assert nightly.load_new_exports(spark, str(exports), root) == 0
    (exports / names[0]).write_bytes((tmp_path / names[0]).read_bytes())
    assert all(ids[t] <= set(map(tuple, nights.read(t).collect())) for t in ids)

    jobs.csv_to_snowflake(spark, str(exports), once)
    whole = jobs.Warehouse(spark, f"{once}/snowflake")
    for table in jobs.SNOWFLAKE_TABLES:
        assert content(nights, table) == content(whole, table), table
    months = whole.read("fact_sales").where("sale_date is not null").groupBy(F.year("sale_date"), F.month("sale_date")).agg(F.sum("total_price"), F.count("*"), F.avg("total_price").cast("double"))
    old = {(r.year, r.month) for r in first}
    mart = nightly.monthly_sales(nights)
    assert all((r.first_night == 1) == ((r.year, r.month) in old) for r in mart.collect())
    same_rows(rows(mart.drop("first_night")), rows(months), rel=1e-5)


def test_new_dimension_rows_match_earlier_sales(spark, sf0001):
    """Made-up customers: the second night brings another postal code for a customer who has bought before."""
    from starloom.sources.tables import read_feed
    sale = read_feed(spark, sf0001).dropna(subset=[s.feed_name(n) for s in S.FACT_DIMS for n in s.lookup]).limit(1).cache()
    moved = sale.withColumn("customer_postal_code", F.lit("elsewhere")).withColumn("arrival_seq", F.col("arrival_seq") + 1)
    known = {s.table: S.build_dimension(sale, s) for s in S.FACT_DIMS}
    new = {s.table: S.build_dimension(moved, s).where(F.lit(s is S.CUSTOMERS)).withColumn(s.id_col, F.col(s.id_col) + 10) for s in S.FACT_DIMS}
    added = nightly._added_facts(moved, sale, known, new)
    assert sorted((r.customer_id, r.arrival_seq - sale.first().arrival_seq) for r in added.collect()) == [(1, 1), (11, 0), (11, 1)]
