"""Customers over time: the people behind customer rows, and each customer's versions.

The customer dimension has a row for every variant of a customer's data.  Spending per
person needs these rows brought together; spending by the data that was valid at the
time of a sale needs them told apart in order of arrival.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSIONED = {"first_name": "customer_first_name", "last_name": "customer_last_name", "age": "customer_age",
             "country": "customer_country", "postal_code": "customer_postal_code"}


def person_email(email: Column) -> Column:
    """An email without outer spaces and with A-Z in lower case; people are told apart by it."""
    return F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)


def people_of_customers(customers: DataFrame) -> DataFrame:
    """The person (``email``) that every customer row with an email belongs to."""
    return customers.where(F.col("email").isNotNull()).select("customer_id", person_email(F.col("email")).alias("email"))


def people(feed: DataFrame, members: DataFrame) -> DataFrame:
    """One row per person with their latest data, customer rows and purchases.

    ``members`` is the result of :func:`people_of_customers`.
    """
    latest = F.struct(*[F.col(VERSIONED[n]).alias(n) for n in ("first_name", "last_name", "age", "country")])
    bought = (feed.where(F.col("customer_email").isNotNull())
              .groupBy(person_email(F.col("customer_email")).alias("email"))
              .agg(F.max_by(latest, "arrival_seq").alias("latest"), F.count(F.lit(1)).alias("purchase_count"),
                   F.sum("sale_total_price").alias("total_spent"), F.min("sale_date").alias("first_sale"),
                   F.max("sale_date").alias("last_sale")))
    sizes = members.groupBy("email").agg(F.count(F.lit(1)).alias("customer_rows"))
    return bought.join(sizes, "email").select("email", "latest.*", "customer_rows", "purchase_count", "total_spent",
                                              "first_sale", "last_sale")


def sales_with_versions(feed: DataFrame, stretch: int = 100_000) -> DataFrame:
    """Every sale with an email, and the ``version`` of the customer's data valid at its arrival.

    A version lasts until the data change; data that come back are a new version.
    Versions are numbered within stretches of ``stretch`` arrival numbers first.  Then
    each customer's stretches, not their sales, are put in a row, so a customer with
    very many sales is shared by many tasks.
    """
    data = F.struct(*[F.col(source).alias(name) for name, source in VERSIONED.items()])
    sales = feed.where(F.col("customer_email").isNotNull()).select(
        F.col("customer_email").alias("email"), data.alias("data"), "arrival_seq", "sale_date", "sale_quantity",
        "sale_total_price", F.floor(F.col("arrival_seq") / stretch).alias("stretch"))
    inside = Window.partitionBy("email", "stretch").orderBy("arrival_seq")
    changed = ~F.col("data").eqNullSafe(F.lag("data").over(inside))
    stepped = sales.withColumn("changed", changed.cast("long")) \
        .withColumn("step", F.sum("changed").over(inside.rowsBetween(Window.unboundedPreceding, 0))).drop("changed")

    along = Window.partitionBy("email").orderBy("stretch")
    ends = stepped.groupBy("email", "stretch").agg(
        F.min_by("data", "arrival_seq").alias("first"), F.max_by("data", "arrival_seq").alias("last"), F.max("step").alias("steps"))
    joined = ends.withColumn("goes_on", F.col("first").eqNullSafe(F.lag("last").over(along)).cast("long"))
    before = F.sum(F.col("steps") - F.col("goes_on")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    shifts = joined.select("email", "stretch", (F.coalesce(before, F.lit(0)) - F.col("goes_on")).alias("shift"))
    return stepped.join(shifts, ["email", "stretch"]).select(
        "email", (F.col("step") + F.col("shift")).alias("version"), "data", "arrival_seq", "sale_date", "sale_quantity", "sale_total_price")


def customer_versions(sales: DataFrame) -> DataFrame:
    """One row per customer and version, from the result of :func:`sales_with_versions`."""
    versions = sales.groupBy("email", "version").agg(
        F.first("data").alias("data"), F.min("arrival_seq").alias("from_seq"), F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_total_price").alias("revenue"))
    following = sales.groupBy("email", (F.col("version") - 1).alias("version")).agg(F.min("arrival_seq").alias("until_seq"))
    return versions.join(following, ["email", "version"], "left").select(
        "email", "version", "data.*", "from_seq", "until_seq", "sales_count", "revenue")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
PEOPLE_SQL = """
WITH records AS (
  SELECT *, translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
  FROM petstore_feed WHERE customer_email IS NOT NULL),
variants AS (
  SELECT email, count(*) AS customer_rows FROM (
    SELECT DISTINCT email, customer_email, customer_first_name, customer_last_name, customer_age,
      customer_country, customer_postal_code FROM records) GROUP BY email),
latest AS (
  SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY email ORDER BY arrival_seq DESC) = 1),
totals AS (
  SELECT email, count(*) AS purchase_count, sum(sale_total_price) AS total_spent,
    min(sale_date) AS first_sale, max(sale_date) AS last_sale FROM records GROUP BY email)
SELECT email, customer_first_name, customer_last_name, customer_age, customer_country, customer_rows,
  purchase_count, total_spent, first_sale, last_sale
FROM totals JOIN latest USING (email) JOIN variants USING (email)
"""

CUSTOMER_VERSIONS_SQL = """
WITH records AS (
  SELECT customer_email AS email, arrival_seq, sale_total_price, customer_first_name AS first_name,
    customer_last_name AS last_name, customer_age AS age, customer_country AS country, customer_postal_code AS postal_code,
    {'a': customer_first_name, 'b': customer_last_name, 'c': customer_age, 'd': customer_country,
     'e': customer_postal_code}::VARCHAR AS data
  FROM petstore_feed WHERE customer_email IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN data IS DISTINCT FROM lag(data) OVER (PARTITION BY email ORDER BY arrival_seq)
                 THEN 1 ELSE 0 END AS changed FROM records),
numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY email ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING)::BIGINT AS version
  FROM marked),
versions AS (
  SELECT email, version, first_name, last_name, age, country, postal_code, min(arrival_seq) AS from_seq,
    count(*) AS sales_count, sum(sale_total_price) AS revenue
  FROM numbered GROUP BY ALL)
SELECT email, version, first_name, last_name, age, country, postal_code, from_seq,
  lead(from_seq) OVER (PARTITION BY email ORDER BY version) AS until_seq, sales_count, revenue
FROM versions
"""


def retention_cohorts(feed: DataFrame) -> DataFrame:
    """Per quarter of first purchase and each quarter since: how many people buy again, and for how much.

    Sales are reduced to a row per person and quarter before people are compared over time.  A
    cohort has a row for every quarter up to that of the last sale, also where nobody bought.
    """
    sales = feed.where(F.col("customer_email").isNotNull() & F.col("sale_date").isNotNull())
    number = F.year("sale_date") * 4 + F.quarter("sale_date") - 1
    quarters = sales.groupBy(person_email(F.col("customer_email")).alias("person"), number.alias("quarter")) \
        .agg(F.coalesce(F.sum("sale_total_price"), F.lit(0)).alias("revenue"))
    first = F.min("quarter").over(Window.partitionBy("person"))
    bought = quarters.withColumn("first", first).groupBy("first", "quarter") \
        .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))  # a row per pair of quarters from here on
    last = bought.agg(F.max("quarter").alias("last"))
    cohorts = bought.where("quarter = first").select("first", F.col("active").alias("customers")).crossJoin(F.broadcast(last))
    grid = cohorts.withColumn("quarter", F.explode(F.sequence("first", "last"))).drop("last")
    return grid.join(bought, ["first", "quarter"], "left").select(
        F.make_date(F.floor(F.col("first") / 4).cast("int"), F.col("first") % 4 * 3 + 1, F.lit(1)).alias("cohort"),
        (F.col("quarter") - F.col("first")).alias("quarters_since"), "customers", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


RETENTION_COHORTS_SQL = """
WITH sales AS (
  SELECT translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS person,
    date_trunc('quarter', sale_date)::DATE AS quarter, sale_total_price
  FROM petstore_feed WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL),
people AS (SELECT person, min(quarter) AS cohort FROM sales GROUP BY person),
sizes AS (SELECT cohort, count(*) AS customers FROM people GROUP BY cohort),
grid AS (
  SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(quarter) FROM sales), INTERVAL 3 MONTH))::DATE AS quarter FROM sizes),
bought AS (
  SELECT cohort, quarter, count(DISTINCT person) AS active, sum(sale_total_price) AS revenue
  FROM sales JOIN people USING (person) GROUP BY ALL)
SELECT cohort, (date_diff('quarter', cohort, quarter))::INTEGER AS quarters_since, customers, coalesce(active, 0) AS active,
  coalesce(active, 0) / customers AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN bought USING (cohort, quarter)
"""
