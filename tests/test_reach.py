"""Customers per period from daily summaries against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import queries as Q
from starloom.plans import reach
from starloom.sources.tables import read_feed

from tests.helpers import duck


def assert_close(found, folder):
    exact = {r[:3]: r[3:] for r in duck(folder, reach.REACH_BY_PERIOD_SQL)}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert got.keys() == exact.keys()
    for key, (sales, customers) in exact.items():
        assert got[key][0] == sales and abs(got[key][1] - customers) <= max(1, 0.05 * customers), key


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_reach_by_period(spark, data, request):
    folder = request.getfixturevalue(data)
    assert_close(Q.customer_reach_by_period(spark, folder), folder)


def test_summaries_of_several_runs_add_up(spark, sf0001):
    feed = read_feed(spark, sf0001)
    runs = [reach.daily_summaries(feed.where(F.col("arrival_seq") % 3 == k)) for k in range(3)]
    assert_close(reach.reach_by_period(runs[0].unionByName(runs[1]).unionByName(runs[2])), sf0001)
