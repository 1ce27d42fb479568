"""A nightly load: only the export files that are not in the warehouse yet.

A night is one load of a :class:`~starloom.jobs.Warehouse`: its staged rows, new
dimension rows, facts and monthly totals, and last the names of its files.  The
night counts once these names are committed.  A night that breaks off therefore
leaves the warehouse as it was, and is simply run again.

After any number of nights the tables hold what one load of all files gives,
apart from ids.  Dimension rows are stored once, and ids already given stay.  A
new dimension row can also match sales of earlier nights; each such combination
is added once, by the first of the five lookups in which it is new.  Only sales
that match new rows are read into this, not all earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs import LOAD, Warehouse
from starloom.operators.ids import max_id, unique_row_ids, with_dense_ids
from starloom.operators.materialize import materialize
from starloom.plans import snowflake as S
from starloom.session import run_concurrently
from starloom.sources import csv_export as CSV

LEDGER = "loaded_files"


def nightly_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse at ``root``, in which a load is complete once its file names are stored."""
    return Warehouse(spark, root, last_table=LEDGER)


def _unknown(rows: DataFrame, stored: DataFrame | None, columns: list[str]) -> DataFrame:
    """Distinct rows that aren't stored yet; NULLs are equal to each other."""
    fresh = rows.select(*columns).distinct()
    if stored is None:
        return fresh
    same = reduce(lambda a, b: a & b, [fresh[c].eqNullSafe(stored[c]) for c in columns])
    return fresh.join(stored, same, "left_anti")


def _added_facts(staged: DataFrame, earlier: DataFrame | None, known: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Facts of the new rows, and those that earlier rows gain from new dimension rows."""
    every = {t: known[t].unionByName(new[t]) if t in known else new[t] for t in new}
    facts = [S.build_facts(staged, every, None, S.STORED_ORDER, materialize)]
    if earlier is not None:
        facts += S.late_facts(earlier, known, new)
    return reduce(DataFrame.unionByName, facts)


def new_files(warehouse: Warehouse, exports: str, pattern: str = CSV.TYPED_PATTERN) -> list[str]:
    """Names of the matching files in the export folder that no complete load has brought in."""
    files = warehouse.spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(exports).select(CSV.file_name_col().alias("source_file"))
    if warehouse.last_load():
        files = files.join(warehouse.read(LEDGER), "source_file", "left_anti")
    return sorted(r.source_file for r in files.collect())  # the files of a night, not their rows


def load_new_exports(spark: SparkSession, exports: str, root: str) -> int:
    """Load the export files that aren't in the warehouse at ``root`` yet; returns how many."""
    warehouse = nightly_warehouse(spark, root)
    names = new_files(warehouse, exports)
    if not names:
        return 0
    load = warehouse.next_load()
    read = lambda table: warehouse.read(table, upto=load - 1) if load > 1 else None
    written = lambda table: spark.read.parquet(f"{warehouse.path(table)}/{LOAD}={load}")

    earlier = read("staging")
    rows = CSV.read_typed_exports(spark, exports, with_arrival=True, names=names)
    if earlier is not None:
        rows = rows.crossJoin(F.broadcast(max_id(earlier, "arrival_seq"))) \
            .withColumn("arrival_seq", F.col("arrival_seq") + F.coalesce("max_id", F.lit(0))).drop("max_id")  # one row
    warehouse.append(rows, "staging", load)
    staged = written("staging")

    known = {spec.table: read(spec.table) for spec in S.FACT_DIMS} if earlier is not None else {}

    def store_dimension(spec: S.DimSpec) -> None:
        stored = known.get(spec.table)
        fresh = _unknown(spec.project(staged), stored, spec.names)
        start = None if stored is None else max_id(stored, spec.id_col)
        warehouse.append(with_dense_ids(fresh, spec.id_col, spec.names, start).select(spec.id_col, *spec.names), spec.table, load)

    run_concurrently([lambda spec=spec: store_dimension(spec) for spec in S.FACT_DIMS])
    new = {spec.table: written(spec.table) for spec in S.FACT_DIMS}

    customers, stored_pets = new["dim_customers"], read("dim_pets")
    pets = S.build_pets(staged, customers if earlier is None else known["dim_customers"].unionByName(customers))
    if earlier is not None:
        pets = pets.unionByName(S.build_pets(earlier, customers))
    fresh = _unknown(pets, stored_pets, list(S.PET_COLUMNS))
    start = None if stored_pets is None else max_id(stored_pets, "pet_id")
    warehouse.append(with_dense_ids(fresh, "pet_id", list(S.PET_COLUMNS), start).select("pet_id", *S.PET_COLUMNS), "dim_pets", load)

    last = 0 if earlier is None else read("fact_sales").agg(F.max("sale_id")).first()[0] or 0
    warehouse.append(_added_facts(staged, earlier, known, new).select(unique_row_ids(last).alias("sale_id"), "*"), "fact_sales", load)
    months = written("fact_sales").where("sale_date is not null").groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
    warehouse.append(months.agg(F.sum("total_price").alias("revenue"), F.count("*").alias("orders"), F.count("total_price").alias("priced")), "monthly_totals", load)
    warehouse.append(spark.createDataFrame([(n,) for n in names], "source_file string").coalesce(1), LEDGER, load)
    return len(names)


def monthly_sales(warehouse: Warehouse) -> DataFrame:
    """The monthly sales mart after the last complete night, from the nights' totals, and the night that brought each month."""
    revenue = F.sum("revenue").cast("decimal(20,2)")
    return warehouse.read("monthly_totals", keep_load=True).groupBy("year", "month").agg(
        revenue.alias("monthly_revenue"), F.sum("orders").alias("monthly_orders"),
        (revenue / F.sum("priced")).cast("double").alias("avg_order_size_monthly"), F.min(LOAD).cast("int").alias("first_night"))
