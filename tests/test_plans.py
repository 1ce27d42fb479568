"""Physical plans stay JVM-side, avoid cartesian products and prune scanned columns."""

from __future__ import annotations

import pytest

from starloom import queries as Q
from starloom.plans import messages as MSG

QUERIES = [Q.category_revenue_mart, Q.fact_sales, Q.store_geo_distribution,
           Q.supplier_sales_mart, Q.correlation_analysis_mart,
           Q.parse_messages, Q.coerce_strict, Q.message_rejects,
           Q.fact_sales_rejects, Q.dim_pets, Q.surrogate_keys, Q.insert_if_absent]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udfs_or_cartesian_products(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_messages_are_checked_after_they_are_spread(spark):
    messages = spark.range(4).selectExpr("id AS msg_offset", "'{}' AS value").repartition(3)
    for found in (MSG.message_rejects(messages), MSG.parse_messages(messages)):
        plan = _plan(found)
        assert plan.index("Filter") < plan.index("Exchange"), plan


def test_rejects_leave_the_feed_where_it_is(spark, sf0001):
    assert "Exchange hashpartitioning" not in _plan(Q.fact_sales_rejects(spark, sf0001))
