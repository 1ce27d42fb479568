"""Hand-made inputs for the decisions the rules make on odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.numeric import unit_price
from starloom.operators.ids import with_dense_ids
from starloom.operators.merge import insert_if_absent
from starloom.plans import marts as M
from starloom.plans import messages as MSG
from starloom.plans import star as ST
from starloom.schemas import FEED_NAMES


def _message(**fields) -> str:
    import json
    return json.dumps(fields)


def test_parse_separates_non_objects(spark):
    values = ['{"id": 1}', "{bad", "[]", "", "   ", "null", '"just text"', "42",
              '{"id": 2} trailing', '{"id": 3, "customer_email": null}']
    msgs = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    ok = {r.msg_offset for r in MSG.parse_messages(msgs).collect()}
    bad = {r.msg_offset for r in MSG.message_rejects(msgs).collect()}
    assert ok == {0, 9}
    assert bad == set(range(10)) - ok


def test_lenient_typing(spark):
    rows = [
        (0, _message(customer_age=3.7, sale_date="5/14/2021", product_price="24.995")),
        (1, _message(customer_age="3.7", sale_date="2/30/2021", product_price=1.005)),
        (2, _message(customer_age="abc", sale_date="2021-05-14", product_price="n/a")),
        (3, _message(customer_age="", sale_date="", product_price="")),
        (4, _message(customer_age="-12", sale_date="12/31/2020", product_rating=4.25)),
        (5, _message(customer_age=99999999999, sale_date="13/1/2020", product_rating="4.35")),
    ]
    msgs = spark.createDataFrame(rows, "msg_offset long, value string")
    typed = {r.msg_offset: r for r in
             MSG.coerce_lenient(MSG.parse_messages(msgs, with_kinds=True)).collect()}
    assert [typed[i].customer_age for i in range(6)] == [3, None, None, None, -12, None]
    assert typed[0].sale_date == dt.date(2021, 5, 14)
    assert typed[1].sale_date == dt.date(2021, 2, 28)
    assert typed[2].sale_date is None and typed[3].sale_date is None
    assert typed[5].sale_date is None
    assert typed[0].product_price == Decimal("25.00")
    assert typed[1].product_price == Decimal("1.01")
    assert typed[2].product_price is None
    assert typed[4].product_rating == Decimal("4.3")
    assert typed[5].product_rating == Decimal("4.4")
    assert typed[3].customer_email is None


def test_strict_typing_names_offending_fields(spark):
    full = {n: "x" for n in FEED_NAMES}
    full.update(id=1, customer_age=30, product_price=1.5, product_quantity=2, sale_quantity=1,
                sale_total_price=1.5, product_weight=1.0, product_rating=4.0,
                product_reviews=3, sale_date="1/2/2020", product_release_date="1/1/2019",
                product_expiry_date="1/1/2030")
    missing_postal = dict(full)
    missing_postal.pop("customer_postal_code")
    bad_age = dict(full, customer_age="")
    no_email = dict(full)
    no_email.pop("customer_email")
    import json
    msgs = spark.createDataFrame([(0, json.dumps(full)), (1, json.dumps(missing_postal)),
                                  (2, json.dumps(bad_age)), (3, json.dumps(no_email))],
                                 "msg_offset long, value string")
    accepted, rejected = MSG.coerce_strict(MSG.parse_messages(msgs, with_kinds=True))
    assert {r.msg_offset for r in accepted.collect()} == {0, 1}
    reasons = {r.msg_offset: r.violations for r in rejected.collect()}
    assert reasons == {2: "customer_age", 3: "customer_email"}


def test_unit_price_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(Decimal("0.25"), 2), (Decimal("5.00"), 0),
                                (None, 3), (Decimal("10.00"), None), (Decimal("-0.25"), 2)],
                               "t decimal(10,2), q int")
    got = [r.u for r in df.select(unit_price(F.col("t"), F.col("q")).alias("u")).collect()]
    assert got == [Decimal("0.13"), None, None, None, Decimal("-0.13")]


def test_dense_ids_are_dense_unique_and_stable(spark):
    df = spark.createDataFrame([(i % 7, f"k{i}") for i in range(500)], "a int, b string")
    one = {(r.a, r.b): r.id for r in with_dense_ids(df, "id", ["a", "b"], buckets=3).collect()}
    other = with_dense_ids(df.repartition(5), "id", ["a", "b"], buckets=3).collect()
    assert sorted(one.values()) == list(range(1, 501))
    assert all(one[(r.a, r.b)] == r.id for r in other)
    start = spark.createDataFrame([(41,)], "m long")
    shifted = with_dense_ids(df, "id", ["a", "b"], start_after=start, buckets=3)
    assert sorted(r.id for r in shifted.collect()) == list(range(42, 542))


def test_mean_of_store_means_is_unweighted(spark):
    stores = spark.createDataFrame(
        [(1, "S1", "City", "Land"), (2, "S2", "City", "Land")],
        "store_id long, name string, city string, country string")
    facts = spark.createDataFrame(
        [(1, 1, Decimal("10"), 1), (2, 2, Decimal("20"), 1), (3, 2, Decimal("20"), 1),
         (4, 2, Decimal("20"), 1)],
        "sale_id long, store_id long, total_price decimal(10,2), customer_id long")
    facts = facts.withColumn("quantity", F.lit(1))
    geo = M.store_geo_distribution(M.store_sales_mart(stores, facts)).collect()
    assert len(geo) == 1 and geo[0].avg_order_value_by_location == 15.0


def test_constant_rating_correlation_is_null(spark):
    quality = spark.createDataFrame(
        [(1, Decimal("4.0"), 10, 5, Decimal("1.00")), (2, Decimal("4.0"), 12, 7, Decimal("2.00"))],
        "product_id long, rating decimal(3,1), reviews int, total_sold long, "
        "total_revenue decimal(20,2)")
    row = M.correlation_analysis_mart(quality).first()
    assert row.corr_rating_sales is None and row.corr_rating_reviews is None


def test_rating_filters_and_ties(spark):
    rows = [(i, Decimal("3.0"), 20) for i in range(1, 12)] + [(20, Decimal("0.0"), 1),
                                                             (21, Decimal("1.0"), 0)]
    quality = spark.createDataFrame(rows, "product_id long, rating decimal(3,1), reviews int")
    low = [r.product_id for r in M.lowest_rated_products(quality).collect()]
    assert low[0] == 20 and 21 not in low and len(low) == 10
    high = [r.product_id for r in M.highest_rated_products(quality).collect()]
    assert high == list(range(1, 11))


def test_insert_if_absent_keeps_null_key_repeats(spark):
    known = spark.createDataFrame([(5, "A", "B", "old")],
                                  "pid long, name string, brand string, note string")
    incoming = spark.createDataFrame(
        [("A", "B", "new", 1), ("C", "D", "first", 2), ("C", "D", "second", 3),
         (None, "D", "loose", 4), (None, "D", "loose", 4)],
        "name string, brand string, note string, seq long")
    out = insert_if_absent(known, incoming, "pid", ["name", "brand"], "seq").collect()
    notes = sorted((r.name or "", r.note) for r in out)
    assert notes == [("", "loose"), ("", "loose"), ("A", "old"), ("C", "first")]
    assert len({r.pid for r in out}) == 4 and all(r.pid > 5 for r in out if r.name != "A")


def test_star_upsert_overwrites_whole_row_and_keeps_first_supplier(spark):
    cust = ST.empty_dimension(spark, ST.DIM_CUSTOMER)
    cols = ", ".join(f"{c} {'int' if c == 'customer_age' else 'string'}" for c in ST.DIM_CUSTOMER.columns)
    records = spark.createDataFrame(
        [("Ann", "Lee", 30, "a@x", "NL", "1", "Cat", "Tom", "Mix", 1),
         ("Ann", "Lee", None, "a@x", "NL", "1", "Cat", "Tom", "Mix", 2),
         ("Bob", "Ray", 40, None, "DE", "2", "Dog", "Rex", "Lab", 3)],
        cols + ", msg_offset long")
    table = ST.apply_changes(cust, ST.upsert_changes(cust, records, ST.DIM_CUSTOMER, "msg_offset"),
                             ST.DIM_CUSTOMER).collect()
    by_email = {r.customer_email: r for r in table}
    assert by_email["a@x"].customer_age is None
    assert len(table) == 2
    product_cols = {c: "string" for c in ST.DIM_PRODUCT.columns}
    product_cols.update(product_price="decimal(10,2)", product_quantity="int",
                        product_weight="decimal(10,2)", product_rating="decimal(3,1)",
                        product_reviews="int", product_release_date="date",
                        product_expiry_date="date")
    ddl = ", ".join(f"{c} {t}" for c, t in product_cols.items()) + ", msg_offset long"
    base = {c: None for c in ST.DIM_PRODUCT.columns}
    first = dict(base, product_name="P", product_brand="B", product_price=Decimal("1.00"),
                 supplier_name="S1")
    second = dict(base, product_name="P", product_brand="B", product_price=Decimal("2.00"),
                  supplier_name="S2")
    recs = spark.createDataFrame([tuple(first.values()) + (1,), tuple(second.values()) + (2,)],
                                 ddl)
    empty = ST.empty_dimension(spark, ST.DIM_PRODUCT)
    row = ST.upsert_changes(empty, recs, ST.DIM_PRODUCT, "msg_offset").first()
    assert row.product_price == Decimal("2.00") and row.supplier_name == "S1"
