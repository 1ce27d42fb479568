"""The 21 sales marts over the snowflake fact and its dimensions.

Base marts aggregate the fact first and then left-join the dimension, so the
join sees one row per entity and the expensive shuffle is the partial
aggregation of the fact.  Entities with no sales are absent, except in the
ratings mart, which lists every product.  Derived marts aggregate the base
marts again.  "Orders" are fact rows throughout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import mean_double, safe_corr
from starloom.session import run_concurrently

UNKNOWN_TEXT = "Unknown"


def _unknown(col: str):
    return F.coalesce(F.col(col), F.lit(UNKNOWN_TEXT)).alias(col)


def _rating(col: str = "rating"):
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(3,1)")).alias("rating")


def _reviews(col: str = "reviews"):
    return F.coalesce(F.col(col), F.lit(0)).alias("reviews")


def top_k(df: DataFrame, by: str, k: int, ascending: bool = False, tie: str | None = None):
    """The k rows best on ``by`` (NULL ranks last), ties broken by ``tie`` ascending."""
    order = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    keys = [order] + ([F.col(tie).asc()] if tie else [])
    return df.orderBy(*keys).limit(k)


# ---------------------------------------------------------------- products
def product_sales_mart(quality: DataFrame) -> DataFrame:
    """The sales columns of the quality mart, which has a row for the same products."""
    return quality.select("product_id", "name", "category", F.col("total_sold").alias("total_quantity"),
                          "total_revenue", "sales_count", "rating", "reviews")


def top_10_products(product_sales: DataFrame) -> DataFrame:
    return top_k(product_sales, "total_quantity", 10, tie="product_id")


def category_revenue_mart(product_sales: DataFrame) -> DataFrame:
    return product_sales.groupBy("category").agg(
        F.sum("total_revenue").alias("category_revenue"),
        F.sum("total_quantity").cast("long").alias("category_total_quantity"),
        F.count(F.lit(1)).alias("products_count"),
    )


def product_ratings_mart(dim_products: DataFrame) -> DataFrame:
    return dim_products.select("product_id", "name", "category", _rating(), _reviews())


# --------------------------------------------------------------- customers
def customer_sales_mart(dim_customers: DataFrame, facts: DataFrame) -> DataFrame:
    spend = facts.groupBy("customer_id").agg(
        F.sum("total_price").alias("total_spent"),
        F.count(F.lit(1)).alias("purchase_count"),
        mean_double("total_price").alias("avg_order_value"),
    )
    dims = dim_customers.select("customer_id", "first_name", "last_name", "country")
    return (spend.join(dims, "customer_id", "left")
            .select("customer_id", "first_name", "last_name",
                    _unknown("country"),
                    "total_spent", "purchase_count", "avg_order_value"))


def top_10_customers(customer_sales: DataFrame) -> DataFrame:
    return top_k(customer_sales, "total_spent", 10, tie="customer_id")


def customer_country_distribution(customer_sales: DataFrame) -> DataFrame:
    return (customer_sales.groupBy("country")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("total_spent").alias("total_spent_by_country"))
            .orderBy(F.col("total_spent_by_country").desc_nulls_last(), "country"))


def pet_owner_sales_mart(dim_pets: DataFrame, dim_products: DataFrame, facts: DataFrame) -> DataFrame:
    """Sales per kind of pet that the customer owns and product category.

    A customer with several kinds of pets counts under each.  Facts are summed per
    customer and category first, so only those sums are repeated per kind.
    """
    sold = (facts.join(dim_products.select("product_id", "category"), "product_id")
            .groupBy("customer_id", "category")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")))
    owned = dim_pets.select("customer_id", "pet_type").distinct()
    return sold.join(owned, "customer_id").groupBy("pet_type", "category").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


# -------------------------------------------------------------------- time
def monthly_trends_mart(facts: DataFrame) -> DataFrame:
    dated = facts.where(F.col("sale_date").isNotNull())
    return (dated.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
            .agg(F.sum("total_price").alias("monthly_revenue"),
                 F.count(F.lit(1)).alias("monthly_orders"),
                 mean_double("total_price").alias("avg_order_size_monthly"))
            .select("year", "month",
                    F.format_string("%04d-%02d", "year", "month").alias("year_month"),
                    "monthly_revenue", "monthly_orders", "avg_order_size_monthly")
            .orderBy("year", "month"))


def yearly_trends_mart(facts: DataFrame) -> DataFrame:
    dated = facts.where(F.col("sale_date").isNotNull())
    return (dated.groupBy(F.year("sale_date").alias("year"))
            .agg(F.sum("total_price").alias("yearly_revenue"),
                 F.count(F.lit(1)).alias("yearly_orders"),
                 mean_double("total_price").alias("avg_order_size_yearly"))
            .orderBy("year"))


def monthly_comparison_mart(monthly_trends: DataFrame) -> DataFrame:
    return (monthly_trends.groupBy("month")
            .agg(F.avg(F.col("monthly_revenue").cast("double")).alias("avg_monthly_revenue"),
                 F.avg("monthly_orders").cast("double").alias("avg_monthly_orders"))
            .orderBy("month"))


# ------------------------------------------------------------------ stores
def store_sales_mart(dim_stores: DataFrame, facts: DataFrame) -> DataFrame:
    sales = facts.groupBy("store_id").agg(
        F.sum("total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        mean_double("total_price").alias("avg_order_value"),
    )
    dims = dim_stores.select("store_id", "name", "city", "country")
    return (sales.join(dims, "store_id", "left")
            .select("store_id", "name",
                    _unknown("city"),
                    _unknown("country"),
                    "total_revenue", "total_orders", "unique_customers", "total_quantity_sold",
                    "avg_order_value"))


def top_5_stores(store_sales: DataFrame) -> DataFrame:
    return top_k(store_sales, "total_revenue", 5, tie="store_id")


def store_geo_distribution(store_sales: DataFrame) -> DataFrame:
    return (store_sales.groupBy("country", "city")
            .agg(F.sum("total_revenue").alias("total_revenue_by_location"),
                 F.count(F.lit(1)).alias("store_count"),
                 F.sum("total_orders").cast("long").alias("total_orders_by_location"),
                 F.avg("avg_order_value").alias("avg_order_value_by_location"))
            .orderBy(F.col("total_revenue_by_location").desc_nulls_last(), "country", "city"))


# --------------------------------------------------------------- suppliers
def supplier_sales_mart(dim_suppliers: DataFrame, facts: DataFrame) -> DataFrame:
    sales = (facts.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.sum("total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_sales"),
        F.count_distinct("product_id").alias("unique_products_sold"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        mean_double("unit_price").alias("avg_product_price"),
        F.min("unit_price").alias("min_product_price"),
        F.max("unit_price").alias("max_product_price"),
    ))
    dims = dim_suppliers.select("supplier_id", "name", "contact", "country")
    return (sales.join(dims, "supplier_id", "left")
            .select("supplier_id", "name",
                    _unknown("country"), "contact",
                    "total_revenue", "total_sales", "unique_products_sold", "total_quantity_sold",
                    "avg_product_price", "min_product_price", "max_product_price"))


def top_5_suppliers(supplier_sales: DataFrame) -> DataFrame:
    return top_k(supplier_sales, "total_revenue", 5, tie="supplier_id")


def supplier_country_distribution(supplier_sales: DataFrame) -> DataFrame:
    return (supplier_sales.groupBy("country")
            .agg(F.sum("total_revenue").alias("total_revenue_by_country"),
                 F.count(F.lit(1)).alias("supplier_count"),
                 F.sum("total_sales").cast("long").alias("total_sales_by_country"),
                 F.avg("avg_product_price").alias("avg_product_price_by_country"))
            .orderBy(F.col("total_revenue_by_country").desc_nulls_last(), "country"))


# ----------------------------------------------------------------- quality
def product_quality_mart(dim_products: DataFrame, facts: DataFrame) -> DataFrame:
    sales = facts.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_sold"),
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(20,2)")).alias("total_revenue"),
        F.count(F.lit(1)).alias("sales_count"),
        mean_double("unit_price").alias("avg_sale_price"),
    )
    dims = dim_products.select("product_id", "name", "category", "rating", "reviews")
    return (sales.join(dims, "product_id", "left")
            .select("product_id", "name", "category", _rating(), _reviews(), "total_sold",
                    "total_revenue", "sales_count", "avg_sale_price"))


def highest_rated_products(quality: DataFrame) -> DataFrame:
    return top_k(quality.where(F.col("reviews") >= 10), "rating", 10, tie="product_id")


def lowest_rated_products(quality: DataFrame) -> DataFrame:
    return top_k(quality.where(F.col("reviews") >= 1), "rating", 10, ascending=True,
                 tie="product_id")


def most_reviewed_products(quality: DataFrame) -> DataFrame:
    return top_k(quality, "reviews", 10, tie="product_id")


def correlation_analysis_mart(quality: DataFrame) -> DataFrame:
    reviewed = quality.where(F.col("reviews") > 0)
    return reviewed.agg(
        safe_corr("rating", "total_sold").alias("corr_rating_sales"),
        safe_corr("rating", "total_revenue").alias("corr_rating_revenue"),
        safe_corr("rating", "reviews").alias("corr_rating_reviews"),
    )


# ----------------------------------------------------------------- all 21
PUBLISHED_MARTS: tuple[str, ...] = (
    "top_10_products", "category_revenue_mart", "product_ratings_mart",
    "customer_sales_mart", "top_10_customers", "customer_country_distribution",
    "monthly_trends_mart", "yearly_trends_mart", "monthly_comparison_mart",
    "store_sales_mart", "top_5_stores", "store_geo_distribution",
    "supplier_sales_mart", "top_5_suppliers", "supplier_country_distribution",
    "product_quality_mart", "highest_rated_products", "lowest_rated_products",
    "most_reviewed_products", "correlation_analysis_mart",
)
ALL_MARTS: tuple[str, ...] = ("product_sales_mart",) + PUBLISHED_MARTS


def build_marts(dims: dict[str, DataFrame], facts: DataFrame,
                store: Callable[[DataFrame, str], DataFrame] | None = None) -> dict[str, DataFrame]:
    """All 21 marts, lazily.  ``store`` writes a table and returns it as read back; with it
    the fact is aggregated once for each of the five base marts, not again for those built on them."""
    bases = {"customers": customer_sales_mart(dims["dim_customers"], facts),
             "monthly": monthly_trends_mart(facts),
             "stores": store_sales_mart(dims["dim_stores"], facts),
             "suppliers": supplier_sales_mart(dims["dim_suppliers"], facts),
             "quality": product_quality_mart(dims["dim_products"], facts)}
    if store is not None:
        bases = dict(zip(bases, run_concurrently([lambda n=n, b=b: store(b, f"mart-{n}") for n, b in bases.items()])))
    customers, monthly, stores, suppliers, quality = bases.values()
    products = product_sales_mart(quality)
    return {
        "product_sales_mart": products,
        "top_10_products": top_10_products(products),
        "category_revenue_mart": category_revenue_mart(products),
        "product_ratings_mart": product_ratings_mart(dims["dim_products"]),
        "customer_sales_mart": customers,
        "top_10_customers": top_10_customers(customers),
        "customer_country_distribution": customer_country_distribution(customers),
        "monthly_trends_mart": monthly,
        "yearly_trends_mart": yearly_trends_mart(facts),
        "monthly_comparison_mart": monthly_comparison_mart(monthly),
        "store_sales_mart": stores,
        "top_5_stores": top_5_stores(stores),
        "store_geo_distribution": store_geo_distribution(stores),
        "supplier_sales_mart": suppliers,
        "top_5_suppliers": top_5_suppliers(suppliers),
        "supplier_country_distribution": supplier_country_distribution(suppliers),
        "product_quality_mart": quality,
        "highest_rated_products": highest_rated_products(quality),
        "lowest_rated_products": lowest_rated_products(quality),
        "most_reviewed_products": most_reviewed_products(quality),
        "correlation_analysis_mart": correlation_analysis_mart(quality),
    }


# Revenue column of each revenue-bearing mart, for reconciliation against the fact.
REVENUE_COLUMNS: dict[str, str] = {
    "product_sales_mart": "total_revenue",
    "category_revenue_mart": "category_revenue",
    "customer_sales_mart": "total_spent",
    "customer_country_distribution": "total_spent_by_country",
    "store_sales_mart": "total_revenue",
    "store_geo_distribution": "total_revenue_by_location",
    "supplier_sales_mart": "total_revenue",
    "supplier_country_distribution": "total_revenue_by_country",
    "product_quality_mart": "total_revenue",
    "monthly_trends_mart": "monthly_revenue",
    "yearly_trends_mart": "yearly_revenue",
}
DATED_MARTS = ("monthly_trends_mart", "yearly_trends_mart")


def revenue_reconciliation(marts: dict[str, DataFrame], facts: DataFrame) -> DataFrame:
    """One row per revenue-bearing mart: its revenue total against the fact's.

    Each side is a one-row aggregate; they are stacked with ``unionByName``
    and paired by a final tiny aggregation, so no cross join is needed.
    """
    money = "decimal(30,2)"
    parts = []
    for name, col in REVENUE_COLUMNS.items():
        parts.append(marts[name].agg(F.sum(col).cast(money).alias("v"))
                     .select(F.lit(name).alias("check_name"), F.lit("actual").alias("side"), "v"))
    fact_totals = facts.agg(
        F.sum("total_price").cast(money).alias("all"),
        F.sum(F.when(F.col("sale_date").isNotNull(), F.col("total_price"))).cast(money)
        .alias("dated"))
    expected = [F.struct(F.lit(name).alias("check_name"), F.lit("expected").alias("side"),
                         F.col("dated" if name in DATED_MARTS else "all").alias("v"))
                for name in REVENUE_COLUMNS]
    stacked = reduce(DataFrame.unionByName, parts, fact_totals.select(F.inline(F.array(*expected))))
    paired = stacked.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "expected", F.col("v"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("v"))).alias("actual"))
    return paired.select("check_name", "expected", "actual",
                         F.coalesce(F.col("expected") == F.col("actual"),
                                    F.col("expected").isNull() & F.col("actual").isNull())
                         .alias("ok"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the marts whose rows carry no surrogate
# id.  Each is prefixed with the snowflake CTEs; means are computed in double
# precision by DuckDB, so comparisons allow a relative tolerance.
def _with_snowflake(body: str) -> str:
    from starloom.plans.snowflake import SNOWFLAKE_FACTS_CTE
    return "WITH " + SNOWFLAKE_FACTS_CTE + body


_PRODUCT_SALES_CTE = """,
product_sales AS (
  SELECT f.product_id, p.category, coalesce(sum(f.quantity), 0) AS total_quantity,
    coalesce(sum(f.total_price), 0) AS total_revenue
  FROM facts f LEFT JOIN dim_products p USING (product_id) GROUP BY f.product_id, p.category)
"""
_CUSTOMER_SALES_CTE = """,
customer_sales AS (
  SELECT f.customer_id, coalesce(c.country, 'Unknown') AS country,
    sum(f.total_price) AS total_spent
  FROM facts f LEFT JOIN dim_customers c USING (customer_id) GROUP BY 1, 2)
"""
_MONTHLY_CTE = """,
monthly AS (
  SELECT year(sale_date) AS year, month(sale_date) AS month,
    strftime(sale_date, '%Y-%m') AS year_month, sum(total_price) AS monthly_revenue,
    count(*) AS monthly_orders, avg(total_price) AS avg_order_size_monthly
  FROM facts WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3)
"""
_STORE_SALES_CTE = """,
store_sales AS (
  SELECT f.store_id, coalesce(s.city, 'Unknown') AS city,
    coalesce(s.country, 'Unknown') AS country, sum(f.total_price) AS total_revenue,
    count(*) AS total_orders, avg(f.total_price) AS avg_order_value
  FROM facts f LEFT JOIN dim_stores s USING (store_id) GROUP BY 1, 2, 3)
"""
_SUPPLIER_SALES_CTE = """,
supplier_sales AS (
  SELECT f.supplier_id, coalesce(s.country, 'Unknown') AS country,
    sum(f.total_price) AS total_revenue, count(*) AS total_sales,
    avg(f.unit_price) AS avg_product_price
  FROM facts f LEFT JOIN dim_suppliers s USING (supplier_id)
  WHERE f.supplier_id IS NOT NULL GROUP BY 1, 2)
"""
_QUALITY_CTE = """,
quality AS (
  SELECT f.product_id, coalesce(p.rating, 0) AS rating, coalesce(p.reviews, 0) AS reviews,
    coalesce(sum(f.quantity), 0) AS total_sold, coalesce(sum(f.total_price), 0) AS total_revenue
  FROM facts f LEFT JOIN dim_products p USING (product_id) GROUP BY 1, 2, 3)
"""

CATEGORY_REVENUE_MART_SQL = _with_snowflake(_PRODUCT_SALES_CTE + """
SELECT category, sum(total_revenue) AS category_revenue,
  sum(total_quantity) AS category_total_quantity, count(*) AS products_count
FROM product_sales GROUP BY category
""")

CUSTOMER_COUNTRY_DISTRIBUTION_SQL = _with_snowflake(_CUSTOMER_SALES_CTE + """
SELECT country, count(*) AS customer_count, sum(total_spent) AS total_spent_by_country
FROM customer_sales GROUP BY country ORDER BY total_spent_by_country DESC
""")

MONTHLY_TRENDS_MART_SQL = _with_snowflake(_MONTHLY_CTE + """
SELECT * FROM monthly ORDER BY year, month
""")

YEARLY_TRENDS_MART_SQL = _with_snowflake("""
SELECT year(sale_date) AS year, sum(total_price) AS yearly_revenue, count(*) AS yearly_orders,
  avg(total_price) AS avg_order_size_yearly
FROM facts WHERE sale_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

MONTHLY_COMPARISON_MART_SQL = _with_snowflake(_MONTHLY_CTE + """
SELECT month, avg(monthly_revenue) AS avg_monthly_revenue,
  avg(monthly_orders) AS avg_monthly_orders
FROM monthly GROUP BY month ORDER BY month
""")

STORE_GEO_DISTRIBUTION_SQL = _with_snowflake(_STORE_SALES_CTE + """
SELECT country, city, sum(total_revenue) AS total_revenue_by_location,
  count(*) AS store_count, sum(total_orders) AS total_orders_by_location,
  avg(avg_order_value) AS avg_order_value_by_location
FROM store_sales GROUP BY country, city ORDER BY total_revenue_by_location DESC
""")

SUPPLIER_COUNTRY_DISTRIBUTION_SQL = _with_snowflake(_SUPPLIER_SALES_CTE + """
SELECT country, sum(total_revenue) AS total_revenue_by_country, count(*) AS supplier_count,
  sum(total_sales) AS total_sales_by_country,
  avg(avg_product_price) AS avg_product_price_by_country
FROM supplier_sales GROUP BY country ORDER BY total_revenue_by_country DESC
""")

CORRELATION_ANALYSIS_MART_SQL = _with_snowflake(_QUALITY_CTE + """
, r AS (SELECT CAST(rating AS DOUBLE) AS x, CAST(total_sold AS DOUBLE) AS s,
          CAST(total_revenue AS DOUBLE) AS v, CAST(reviews AS DOUBLE) AS n
        FROM quality WHERE reviews > 0)
SELECT covar_pop(x, s) / nullif(stddev_pop(x) * stddev_pop(s), 0) AS corr_rating_sales,
  covar_pop(x, v) / nullif(stddev_pop(x) * stddev_pop(v), 0) AS corr_rating_revenue,
  covar_pop(x, n) / nullif(stddev_pop(x) * stddev_pop(n), 0) AS corr_rating_reviews
FROM r
""")

PET_OWNER_SALES_MART_SQL = _with_snowflake(""",
owned AS (
  SELECT DISTINCT c.customer_id, f.customer_pet_type AS pet_type
  FROM petstore_feed f JOIN dim_customers c ON f.customer_first_name = c.first_name
    AND f.customer_last_name = c.last_name AND f.customer_email = c.email
    AND f.customer_age = c.age AND f.customer_country = c.country)
SELECT o.pet_type, p.category, count(DISTINCT f.customer_id), count(*), coalesce(sum(f.quantity), 0)::BIGINT,
  coalesce(sum(f.total_price), 0)
FROM facts f JOIN owned o USING (customer_id) JOIN dim_products p USING (product_id)
GROUP BY o.pet_type, p.category
""")
