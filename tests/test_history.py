"""Customer versions and monthly snapshots on small cases worked out by hand, and snapshots of the feed."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from starloom import queries as Q
from starloom.plans import audit as A
from starloom.plans import marts as M
from starloom.plans import people as PEOPLE

SALE = ("customer_email string, customer_first_name string, customer_last_name string, customer_age int, customer_country string, "
        "customer_postal_code string, arrival_seq bigint, sale_date date, sale_quantity int, sale_total_price decimal(10,2)")


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_versions_do_not_depend_on_stretches(spark, stretch):
    # invented customers: a moves away and back, b has no country at first
    sales = [("a", "X"), ("a", "X"), ("b", None), ("a", "Y"), ("b", None), ("a", "X"), ("b", ""), ("a", "X"), (None, "X")]
    feed = spark.createDataFrame([(email, "F", None, 30, country, "1", i, None, 1, Decimal(1)) for i, (email, country) in enumerate(sales)], SALE)
    found = PEOPLE.customer_versions(PEOPLE.sales_with_versions(feed, stretch)).select("email", "version", "country", "from_seq", "until_seq", "sales_count")
    assert sorted(map(tuple, found.collect())) == [("a", 1, "X", 0, 3, 2), ("a", 2, "Y", 3, 5, 1), ("a", 3, "X", 5, None, 2),
                                                   ("b", 1, None, 2, 6, 2), ("b", 2, "", 6, None, 1)]


def test_months_added_removed_and_changed(spark):
    schema = "year int, month int, monthly_revenue decimal(18,2), monthly_orders bigint"
    old = spark.createDataFrame([(2024, 1, Decimal(5), 1), (2024, 2, None, 1), (2024, 3, Decimal(7), 2)], schema)
    new = spark.createDataFrame([(2024, 2, None, 1), (2024, 3, Decimal(9), 2), (2024, 4, Decimal(1), 1)], schema)
    found = {r.month: (r.status, r.revenue_change) for r in A.compare_months(old, new).collect()}
    assert found == {1: ("removed", -5), 2: ("unchanged", 0), 3: ("changed", 2), 4: ("added", 1)}


def test_snapshots_hold_what_had_arrived(spark, sf0001):
    def months(k):
        con = duckdb.connect()
        con.execute(f"CREATE TABLE every AS SELECT * FROM read_parquet('{sf0001}/petstore_feed.parquet')")
        con.execute(f"CREATE VIEW petstore_feed AS SELECT * FROM every WHERE 3 * (arrival_seq - (SELECT min(arrival_seq) FROM every))"
                    f" <= {k} * (SELECT max(arrival_seq) - min(arrival_seq) FROM every)")
        return {(r[0], r[1]): (r[3], r[4]) for r in con.execute(M.MONTHLY_TRENDS_MART_SQL).fetchall()}

    old, new = months(2), months(3)
    found = {(r.year, r.month): r for r in Q.mart_snapshot_history(spark, sf0001).collect()}
    assert set(found) == set(old) | set(new)
    for month, r in found.items():
        assert (r.old_revenue, r.old_orders) == old.get(month, (None, None))
        assert (r.new_revenue, r.new_orders) == new.get(month, (None, None))
