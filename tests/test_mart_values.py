"""Marts over a few made-up sales, with values worked out by hand: ties, missing measures and unknown places."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from starloom.operators.materialize import materialize
from starloom.plans import marts as M

from tests.helpers import rows, same_rows


@pytest.fixture(scope="module")
def marts(spark):
    products = [(1, "bone", "Toys", D("4.5"), 12), (2, "ball", None, None, None), (3, "bowl", "Food", D("3.0"), 12), (4, "unsold", "Food", D("5.0"), 99)]
    customers = [(1, "Ann", "A", "Chile"), (2, "Bob", None, None)]
    stores = [(1, "North", None, "Peru"), (2, "South", "Lima", None)]
    suppliers = [(1, "Acme", "Al", None), (2, "Best", None, "Cuba")]
    # sale, customer, product, store, supplier, quantity, total, unit price, date
    facts = [(1, 1, 1, 1, 1, 2, "10.00", "5.00", "2023-01-31"), (2, 1, 1, 1, 2, None, None, None, "2023-02-01"), (3, 2, 3, 2, 1, 2, "3.01", "1.51", None),
             (4, 2, 2, 2, 1, 0, None, None, "2024-02-29"), (5, 2, 1, 1, None, 1, "-1.00", "-1.00", "2023-01-01")]
    table = lambda data, schema: spark.createDataFrame(data, schema)
    dims = {"dim_products": table(products, "product_id bigint, name string, category string, rating decimal(3,1), reviews int"),
            "dim_customers": table(customers, "customer_id bigint, first_name string, last_name string, country string"),
            "dim_stores": table(stores, "store_id bigint, name string, city string, country string"),
            "dim_suppliers": table(suppliers, "supplier_id bigint, name string, contact string, country string")}
    sales = table(facts, "sale_id bigint, customer_id bigint, product_id bigint, store_id bigint, supplier_id bigint, quantity int, total string, unit string, day string") \
        .selectExpr("*", "cast(total as decimal(10,2)) total_price", "cast(unit as decimal(10,2)) unit_price", "cast(day as date) sale_date")
    return M.build_marts(dims, sales, materialize)


EXPECTED = {
    "product_sales_mart": [(1, "bone", "Toys", 3, 9.0, 3, 4.5, 12), (2, "ball", None, 0, 0.0, 1, 0.0, 0), (3, "bowl", "Food", 2, 3.01, 1, 3.0, 12)],
    "product_ratings_mart": [(1, "bone", "Toys", 4.5, 12), (2, "ball", None, 0.0, 0), (3, "bowl", "Food", 3.0, 12), (4, "unsold", "Food", 5.0, 99)],
    "customer_sales_mart": [(1, "Ann", "A", "Chile", 10.0, 2, 10.0), (2, "Bob", None, "Unknown", 2.01, 3, 1.005)],
    "store_sales_mart": [(1, "North", "Unknown", "Peru", 9.0, 3, 2, 3, 4.5), (2, "South", "Lima", "Unknown", 3.01, 2, 1, 2, 3.01)],
    "supplier_sales_mart": [(1, "Acme", "Unknown", "Al", 13.01, 3, 3, 4, 3.255, 1.51, 5.0), (2, "Best", "Cuba", None, None, 1, 1, None, None, None, None)],
    "product_quality_mart": [(1, "bone", "Toys", 4.5, 12, 3, 9.0, 3, 2.0), (2, "ball", None, 0.0, 0, 0, 0.0, 1, None), (3, "bowl", "Food", 3.0, 12, 2, 3.01, 1, 1.51)],
    "monthly_trends_mart": [(2023, 1, "2023-01", 9.0, 2, 4.5), (2023, 2, "2023-02", None, 1, None), (2024, 2, "2024-02", None, 1, None)],
}


@pytest.mark.parametrize("mart", EXPECTED)
def test_mart_values(marts, mart):
    same_rows(rows(marts[mart]), EXPECTED[mart])


@pytest.mark.parametrize("mart, key, ids", [("top_10_products", "product_id", [1, 3, 2]), ("top_10_customers", "customer_id", [1, 2]), ("top_5_stores", "store_id", [1, 2]),
                                            ("top_5_suppliers", "supplier_id", [1, 2]), ("most_reviewed_products", "product_id", [1, 3, 2]),
                                            ("highest_rated_products", "product_id", [1, 3]), ("lowest_rated_products", "product_id", [3, 1])])
def test_top_lists(marts, mart, key, ids):
    assert [r[key] for r in marts[mart].collect()] == ids


def test_only_the_best_stay_in_a_top_list(spark):
    """Made-up totals: fourteen products, of which several tie at the tenth place."""
    sold = spark.createDataFrame([(i, 100 - min(i, 9)) for i in range(1, 15)], "product_id bigint, total_quantity bigint")
    assert [r.product_id for r in M.top_10_products(sold).collect()] == list(range(1, 11))
