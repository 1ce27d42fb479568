"""Column layouts shared by every job: the 50-column sales feed and its groups."""

from __future__ import annotations

from pyspark.sql import types as T

# The staging feed: 50 columns in export order, with their staging types.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("id", "int"),
    ("customer_first_name", "string"),
    ("customer_last_name", "string"),
    ("customer_age", "int"),
    ("customer_email", "string"),
    ("customer_country", "string"),
    ("customer_postal_code", "string"),
    ("customer_pet_type", "string"),
    ("customer_pet_name", "string"),
    ("customer_pet_breed", "string"),
    ("seller_first_name", "string"),
    ("seller_last_name", "string"),
    ("seller_email", "string"),
    ("seller_country", "string"),
    ("seller_postal_code", "string"),
    ("product_name", "string"),
    ("product_category", "string"),
    ("product_price", "decimal(10,2)"),
    ("product_quantity", "int"),
    ("sale_date", "date"),
    ("sale_customer_id", "int"),
    ("sale_seller_id", "int"),
    ("sale_product_id", "int"),
    ("sale_quantity", "int"),
    ("sale_total_price", "decimal(10,2)"),
    ("store_name", "string"),
    ("store_location", "string"),
    ("store_city", "string"),
    ("store_state", "string"),
    ("store_country", "string"),
    ("store_phone", "string"),
    ("store_email", "string"),
    ("pet_category", "string"),
    ("product_weight", "decimal(10,2)"),
    ("product_color", "string"),
    ("product_size", "string"),
    ("product_brand", "string"),
    ("product_material", "string"),
    ("product_description", "string"),
    ("product_rating", "decimal(3,1)"),
    ("product_reviews", "int"),
    ("product_release_date", "date"),
    ("product_expiry_date", "date"),
    ("supplier_name", "string"),
    ("supplier_contact", "string"),
    ("supplier_email", "string"),
    ("supplier_phone", "string"),
    ("supplier_address", "string"),
    ("supplier_city", "string"),
    ("supplier_country", "string"),
]

FEED_NAMES: list[str] = [name for name, _ in FEED_COLUMNS]
FEED_TYPES: dict[str, str] = dict(FEED_COLUMNS)


def feed_schema() -> T.StructType:
    """Spark schema of the typed staging feed, in export order."""
    return T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in FEED_COLUMNS))


def text_feed_schema() -> T.StructType:
    """The same 50 names, every column a string (messages and raw CSV text)."""
    return T.StructType([T.StructField(n, T.StringType()) for n in FEED_NAMES])


# Fields the message producer sends as JSON numbers when their text parses.
PRODUCER_NUMBER_FIELDS: list[str] = [
    "id", "customer_age", "product_price", "product_quantity", "sale_quantity",
    "sale_total_price", "product_weight", "product_rating", "product_reviews",
]

# Typing of message fields: integers, decimals (with scale) and M/d/yyyy dates.
MESSAGE_INT_FIELDS: list[str] = [
    "id", "customer_age", "product_quantity", "sale_quantity", "product_reviews",
]
MESSAGE_DECIMAL_FIELDS: dict[str, str] = {
    "product_price": "decimal(10,2)",
    "sale_total_price": "decimal(10,2)",
    "product_weight": "decimal(10,2)",
    "product_rating": "decimal(3,1)",
}
MESSAGE_DATE_FIELDS: list[str] = ["sale_date", "product_release_date", "product_expiry_date"]

# Message fields that may be missing without rejecting a record in strict typing.
STRICT_OPTIONAL_FIELDS: list[str] = ["customer_postal_code", "seller_postal_code", "store_state"]

# The three source-system id columns stay text on the message path.
MESSAGE_TYPES: dict[str, str] = {
    n: ("int" if n in MESSAGE_INT_FIELDS
        else MESSAGE_DECIMAL_FIELDS.get(n, "date" if n in MESSAGE_DATE_FIELDS else "string"))
    for n in FEED_NAMES
}

# Declared widths of the staging text columns (characters), for quality checks.
# 20: postal codes; 50: pet types, pet category, colour, size, phones;
# 150: emails; 200: product, store and supplier names; None: unbounded text;
# every other text column is 100.
_WIDTH_20 = ["customer_postal_code", "seller_postal_code"]
_WIDTH_50 = ["customer_pet_type", "pet_category", "product_color", "product_size",
             "store_phone", "supplier_phone"]
_WIDTH_150 = ["customer_email", "seller_email", "store_email", "supplier_email"]
_WIDTH_200 = ["product_name", "store_name", "supplier_name"]
_UNBOUNDED = ["product_description", "supplier_address"]


def declared_widths() -> dict[str, int]:
    """Width of every bounded text column of the feed, in export order."""
    widths: dict[str, int] = {}
    for name, typ in FEED_COLUMNS:
        if typ != "string" or name in _UNBOUNDED:
            continue
        if name in _WIDTH_20:
            widths[name] = 20
        elif name in _WIDTH_50:
            widths[name] = 50
        elif name in _WIDTH_150:
            widths[name] = 150
        elif name in _WIDTH_200:
            widths[name] = 200
        else:
            widths[name] = 100
    return widths


# Columns that must be present on every feed row.
FEED_REQUIRED: list[str] = [
    "customer_first_name", "customer_last_name", "customer_email",
    "seller_first_name", "seller_last_name", "seller_email",
    "product_name", "store_name", "supplier_name", "supplier_email",
    "sale_date", "sale_quantity", "sale_total_price",
]

# Star dimension column groups (feed names are kept in the star).
STAR_CUSTOMER = ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
                 "customer_country", "customer_postal_code", "customer_pet_type",
                 "customer_pet_name", "customer_pet_breed"]
STAR_SELLER = ["seller_first_name", "seller_last_name", "seller_email", "seller_country",
               "seller_postal_code"]
STAR_PRODUCT = ["product_name", "product_category", "product_price", "product_quantity",
                "product_weight", "product_color", "product_size", "product_brand",
                "product_material", "product_description", "product_rating", "product_reviews",
                "product_release_date", "product_expiry_date", "supplier_name",
                "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
                "supplier_city", "supplier_country", "pet_category"]
STAR_SUPPLIER_PART = ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
                      "supplier_address", "supplier_city", "supplier_country"]
STAR_STORE = ["store_name", "store_location", "store_city", "store_state", "store_country",
              "store_phone", "store_email"]
STAR_TIME = ["sale_date", "sale_year", "sale_month", "sale_day", "sale_quarter",
             "sale_day_of_week"]
