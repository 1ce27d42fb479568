"""The star rules replayed record by record in plain Python, as a brute-force check."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from starloom import queries as Q
from starloom.plans import star as ST

INTS = {"id", "customer_age", "product_quantity", "sale_quantity", "product_reviews"}
DECIMALS = {"product_price": 2, "sale_total_price": 2, "product_weight": 2, "product_rating": 1}
DATES = {"sale_date", "product_release_date", "product_expiry_date"}


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        n = int(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    else:
        return None
    return n if -2**31 <= n < 2**31 else None


def _dec(v, scale):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** (3 - scale if scale == 1 else 8) else None


def _date(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
    if not m:
        return None
    mo, d, y = (int(x) for x in m.groups())
    if not (1 <= mo <= 12 and 1 <= d <= 31 and y >= 1):
        return None
    return dt.date(y, mo, min(d, calendar.monthrange(y, mo)[1]))


def _typed(obj):
    out = {}
    for k in ST.STAR_CUSTOMER + ST.STAR_SELLER + ST.STAR_PRODUCT + ST.STAR_STORE + \
            ["sale_date", "sale_quantity", "sale_total_price"]:
        v = obj.get(k)
        if k in INTS:
            out[k] = _int(v)
        elif k in DECIMALS:
            out[k] = _dec(v, DECIMALS[k])
        elif k in DATES:
            out[k] = _date(v)
        elif v is None:
            out[k] = None
        elif isinstance(v, str):
            out[k] = v
        else:
            out[k] = json.dumps(v)
    return out


def replay(folder):
    con = duckdb.connect()
    msgs = con.execute(f"SELECT msg_offset, value FROM '{folder}/petstore_messages.parquet' "
                       "ORDER BY msg_offset").fetchall()
    records = []
    for off, value in msgs:
        try:
            obj = json.loads(value)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict) and value.strip().endswith("}"):
            records.append((off, _typed(obj)))
    customers = {r[0]: r for r in con.execute(
        f"SELECT customer_email, * FROM '{folder}/known_customers.parquet'").fetchall() if r[0]}
    products = {(r[0], r[1]): r for r in con.execute(
        f"SELECT product_name, product_brand, * FROM '{folder}/known_products.parquet'")
        .fetchall() if r[0] is not None and r[1] is not None}
    known_dates = [r[0] for r in con.execute(
        f"SELECT sale_date FROM '{folder}/known_dates.parquet'").fetchall()]
    dates = set(known_dates)
    cust_state, prod_state, seller_state, store_state = {}, {}, {}, {}
    loose = {"customer": 0, "product": 0, "seller": 0, "store": 0, "time": 0}
    new_dates = set()
    facts = 0
    for off, r in records:
        if r["customer_email"] is None:
            loose["customer"] += 1
        else:
            cust_state[r["customer_email"]] = tuple(r[c] for c in ST.STAR_CUSTOMER)
        if r["seller_email"] is None:
            loose["seller"] += 1
        else:
            seller_state[r["seller_email"]] = tuple(r[c] for c in ST.STAR_SELLER)
        key = (r["product_name"], r["product_brand"])
        if None in key:
            loose["product"] += 1
        else:
            supplier = prod_state[key][1] if key in prod_state else (
                products[key][2 + 15:2 + 22] if key in products else
                tuple(r[c] for c in ST.STAR_SUPPLIER_PART))
            prod_state[key] = (tuple(r[c] for c in ST.STAR_PRODUCT), supplier)
        if r["store_name"] is None or r["store_location"] is None:
            loose["store"] += 1
        else:
            store_state[(r["store_name"], r["store_location"])] = 1
        if r["sale_date"] is None:
            loose["time"] += 1
        elif r["sale_date"] not in dates:
            new_dates.add(r["sale_date"])
        if None not in (r["customer_email"], r["seller_email"], r["product_name"],
                        r["product_brand"], r["store_name"], r["store_location"], r["sale_date"]):
            facts += 1
    counts = {
        "dim_customer": len(set(customers) | set(cust_state)) + loose["customer"]
        + sum(1 for _ in con.execute(f"SELECT 1 FROM '{folder}/known_customers.parquet' "
                                     "WHERE customer_email IS NULL").fetchall()),
        "dim_seller": len(seller_state) + loose["seller"],
        "dim_product": len(set(products) | set(prod_state)) + loose["product"]
        + sum(1 for _ in con.execute(f"SELECT 1 FROM '{folder}/known_products.parquet' "
                                     "WHERE product_name IS NULL OR product_brand IS NULL")
              .fetchall()),
        "dim_store": len(store_state) + loose["store"],
        "dim_time": len(known_dates) + len(new_dates) + loose["time"],
        "fact_sales": facts,
    }
    return counts, cust_state, prod_state


@pytest.fixture(scope="module")
def expected(odd):
    return replay(odd)


def test_customer_dimension_matches_replay(spark, odd, expected):
    counts, cust_state, _ = expected
    table = Q.stream_dim_customer(spark, odd).collect()
    assert len(table) == counts["dim_customer"]
    got = {r.customer_email: tuple(r[c] for c in ST.STAR_CUSTOMER) for r in table
           if r.customer_email is not None}
    for email, values in cust_state.items():
        assert got[email] == values, email


def test_product_dimension_matches_replay(spark, odd, expected):
    counts, _, prod_state = expected
    table = Q.stream_dim_product(spark, odd).collect()
    assert len(table) == counts["dim_product"]
    got = {(r.product_name, r.product_brand): r for r in table
           if r.product_name is not None and r.product_brand is not None}
    for key, (values, supplier) in prod_state.items():
        row = got[key]
        for c, v in zip(ST.STAR_PRODUCT, values):
            if c not in ST.STAR_SUPPLIER_PART:
                assert row[c] == v, (key, c)
        assert tuple(row[c] for c in ST.STAR_SUPPLIER_PART) == tuple(supplier), key


def test_other_tables_match_replay_counts(spark, odd, expected):
    counts, _, _ = expected
    assert Q.stream_dim_seller(spark, odd).count() == counts["dim_seller"]
    assert Q.stream_dim_store(spark, odd).count() == counts["dim_store"]
    assert Q.stream_dim_time(spark, odd).count() == counts["dim_time"]
    facts = Q.stream_fact_sales(spark, odd)
    assert facts.count() == counts["fact_sales"]
    assert facts.select("sale_id").distinct().count() == counts["fact_sales"]


def test_stream_load_equals_batch_rules(spark, odd, expected):
    counts, _, _ = expected
    got = {r.table_name: r.row_count for r in Q.stream_star_load(spark, odd).collect()}
    for table, n in counts.items():
        assert got[table] == n, table
    assert got["rejects"] == Q.message_rejects(spark, odd).count()


def test_records_are_reduced_once_when_their_rows_can_be_stored(spark):
    columns = ", ".join(f"{c} string" for c in ST.DIM_SELLER.columns)
    row = lambda email, text: tuple(email if c == "seller_email" else text for c in ST.DIM_SELLER.columns)
    records = spark.createDataFrame([(*row("a@example.com", "new"), 1), (*row("b@example.com", "old"), 2),  # made-up sellers
                                     (*row("b@example.com", "late"), 3), (*row(None, "x"), 4)], f"{columns}, seq long")
    existing = spark.createDataFrame([(7, *row("a@example.com", "known"))], f"seller_id long, {columns}")
    stored = []

    def store(df, name):
        stored.append(sorted(tuple(r) for r in df.select("seller_email", "seq").collect()))
        return spark.createDataFrame(df.collect(), df.schema)

    plain = ST.upsert_changes(existing, records, ST.DIM_SELLER, "seq")
    changes = ST.upsert_changes(existing, records, ST.DIM_SELLER, "seq", store=store)
    assert stored == [[("a@example.com", 1), ("b@example.com", 3)]]
    assert sorted(map(str, changes.collect())) == sorted(map(str, plain.collect())) and changes.count() == 3
