"""Snowflake dimensions and facts compared with DuckDB, ids aside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom import queries as Q
from starloom.operators.ids import with_dense_ids
from starloom.operators.materialize import materialize
from starloom.plans import snowflake as S
from starloom.schemas import FEED_COLUMNS
from tests.helpers import duck, rows, same_rows

DIMS = [(Q.dim_customers, S.CUSTOMERS), (Q.dim_sellers, S.SELLERS), (Q.dim_products, S.PRODUCTS),
        (Q.dim_stores, S.STORES), (Q.dim_suppliers, S.SUPPLIERS)]


@pytest.mark.parametrize("query,spec", DIMS, ids=[s.table for _, s in DIMS])
def test_dimension_rows(spark, odd, query, spec):
    dim = query(spark, odd)
    assert dim.select(spec.id_col).distinct().count() == dim.count()
    sql = "SELECT DISTINCT " + ", ".join(f"{src} AS {n}" for n, src in spec.columns) + \
        " FROM petstore_feed"
    same_rows(rows(dim.drop(spec.id_col)), duck(odd, sql))


def test_fact_rows_and_unit_prices(spark, odd):
    facts = Q.fact_sales(spark, odd)
    assert facts.select("sale_id").distinct().count() == facts.count()
    sql = "WITH " + S.SNOWFLAKE_FACTS_CTE + \
        " SELECT arrival_seq, sale_date, quantity, total_price, unit_price FROM facts"
    same_rows(rows(facts.select("arrival_seq", "sale_date", "quantity", "total_price",
                                "unit_price")), duck(odd, sql))


def test_fact_ids_point_at_matching_dimension_rows(spark, odd):
    feed = spark.read.parquet(f"{odd}/petstore_feed.parquet")
    dims = S.build_snowflake(feed)
    facts = S.build_facts(feed, dims)
    joined = facts.join(dims["dim_products"], "product_id").join(
        feed.select("arrival_seq", "product_name", "product_brand").distinct(), "arrival_seq")
    assert joined.where((F.col("name") != F.col("product_name"))
                        | (F.col("brand") != F.col("product_brand"))).count() == 0


def test_rejects_and_facts_partition_the_feed(spark, odd):
    feed = spark.read.parquet(f"{odd}/petstore_feed.parquet")
    with_fact = Q.fact_sales(spark, odd).select("arrival_seq").distinct()
    rejected = Q.fact_sales_rejects(spark, odd).select("arrival_seq").distinct()
    assert with_fact.join(rejected, "arrival_seq").count() == 0
    assert with_fact.union(rejected).distinct().count() == \
        feed.select("arrival_seq").distinct().count()


def test_pets_resolve_owner_on_five_columns(spark, odd):
    pets = Q.dim_pets(spark, odd)
    sql = """
    WITH c AS (SELECT DISTINCT customer_first_name f, customer_last_name l, customer_age a,
                 customer_email e, customer_country k, customer_postal_code p FROM petstore_feed)
    SELECT count(*) FROM (SELECT DISTINCT c.f, c.l, c.a, c.e, c.k, c.p, x.customer_pet_type,
        x.customer_pet_name, x.customer_pet_breed
      FROM petstore_feed x JOIN c ON x.customer_first_name = c.f AND x.customer_last_name = c.l
        AND x.customer_email = c.e AND x.customer_age = c.a AND x.customer_country = c.k)
    """
    assert pets.count() == duck(odd, sql)[0][0]


def test_insert_mode_keeps_one_row_per_key(spark, odd):
    feed = spark.read.parquet(f"{odd}/petstore_feed.parquet")
    customers = S.build_dimension(feed, S.CUSTOMERS, "insert")
    keyed = customers.dropna(subset=list(S.CUSTOMERS.unique))
    assert keyed.groupBy(*S.CUSTOMERS.unique).count().where("count > 1").count() == 0


def test_only_sales_of_changed_products_are_looked_up_again(spark, tmp_path, monkeypatch):
    """A made-up feed of ten products; one has another rating in the second half."""
    values = {"product_name": "concat('toy ', id % 10)", "customer_email": "concat('c', id % 7, '@example.com')",
              "product_rating": "if(id % 10 = 3 AND id >= 100, 2.0, 4.0)", "sale_quantity": "1"}
    feed = spark.range(200).selectExpr("id AS arrival_seq", *[
        f"cast({values.get(n, {'string': repr(n), 'date': repr('2024-05-01')}.get(t, '5'))} AS {t}) AS {n}" for n, t in FEED_COLUMNS])
    feed.coalesce(1).write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    first, second = feed.where("arrival_seq < 100"), feed.where("arrival_seq >= 100")
    looked_up, build_facts = [], S.build_facts

    def counted(rows, *args):
        looked_up.append(rows.count())
        return build_facts(rows, *args)

    monkeypatch.setattr(S, "build_facts", counted)
    reloaded, single = (jobs.Warehouse(spark, str(tmp_path / n)) for n in ("reloaded", "single"))
    jobs.load_snowflake(first, reloaded, "insert")
    jobs.load_snowflake(second, reloaded, "insert", earlier_feed=first)
    assert looked_up == [100, 100, 10]
    jobs.load_snowflake(feed, single, "insert")
    facts = [sorted(tuple(r) for r in w.read("fact_sales").join(w.read("dim_products"), "product_id")
                    .select("arrival_seq", "name", "rating").collect()) for w in (reloaded, single)]
    assert facts[0] == facts[1] and len(facts[0]) == 220


def test_rows_with_a_null_key_are_added_once(spark):
    rows = spark.createDataFrame([("a", None, 1, 5), ("a", None, 1, 6), ("a", None, 2, None), ("a", "b", 3, 8), ("a", "b", 4, 7)],
                                 "k1 string, k2 string, v int, seq long")
    kept = S.keep_first_per_key(rows, ("k1", "k2"), ["k1", "k2", "v"], "seq")
    assert sorted(map(str, map(tuple, kept.collect()))) == ["('a', 'b', 4)", "('a', None, 1)", "('a', None, 2)"]
    known = spark.createDataFrame([("a", None, 1), ("a", "b", 9)], kept.schema)
    assert [tuple(r) for r in S._absent(kept, known, ("k1", "k2"), ["k1", "k2", "v"]).collect()] == [("a", None, 2)]


def test_a_sale_moves_once_however_many_facts_it_yields(spark, odd):
    feed = spark.read.parquet(f"{odd}/petstore_feed.parquet")
    dims = {spec.table: materialize(S.build_dimension(feed, spec), spec.table) for spec in S.FACT_DIMS}
    plain, listed = (S.build_facts(feed, dims, None, S.STORED_ORDER, store) for store in (None, materialize))
    assert listed.columns == plain.columns
    same_rows(rows(listed), rows(plain))
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 4 and plan.rindex("Generate explode") < plan.index("Join"), plan


def test_stored_rows_are_sorted_once_for_their_ids(spark, odd):
    names = S.CUSTOMERS.names
    stored = materialize(S.CUSTOMERS.project(spark.read.parquet(f"{odd}/petstore_feed.parquet")).distinct(), "customers")
    twice, once = (with_dense_ids(stored, "customer_id", names, stored=known) for known in (False, True))
    same_rows(rows(once), rows(twice))
    assert once._jdf.queryExecution().optimizedPlan().toString().count("row_number()") == 1
