"""Declared schemas of the source tables and of the published mart.

Sources are read with these schemas so that a drifting input fails loudly at
the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, type_, True) for name, type_ in fields])


S, L, I, D, TS = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

SHOP_CUSTOMERS = _schema(
    ("nif", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S), ("registered_at", TS)
)
SHOP_ADDRESSES = _schema(
    ("id", L), ("address", S), ("city", S), ("postal_code", S), ("created_at", TS), ("customerNif", L)
)
SHOP_PRODUCTS = _schema(
    ("id", L), ("sku", S), ("name", S), ("description", S), ("price", D), ("created_at", TS)
)
DOCUMENT_TYPES = _schema(("id", L), ("name", S))
SHOP_ORDERS = _schema(("id", L), ("created_at", TS), ("customer_nif", L), ("document_type_id", L))
SHOP_ORDER_ITEMS = _schema(("id", L), ("quantity", I), ("product_id", L), ("order_id", L))

EMBEDDED_CUSTOMER = _schema(
    ("nif", L), ("name", S), ("email", S), ("address", S), ("city", S), ("postal_code", S)
)
EMBEDDED_PRODUCT = _schema(("sku", S), ("name", S), ("price", D), ("material", S))
ORDER_ITEM = _schema(("product", EMBEDDED_PRODUCT), ("qty", I))
ORDER_DOCS = _schema(
    ("_id", S),
    ("customer", EMBEDDED_CUSTOMER),
    ("items", ArrayType(ORDER_ITEM, True)),
    ("total", D),
    ("date", S),
    ("document_type", S),
)

# The till export, all text, in file order.
RECEIPT_COLUMNS = (
    "sale_id",
    "product_name",
    "product_qty",
    "product_unit_price",
    "sale_date",
    "customer_name",
    "customer_email",
    "product_sku",
    "customer_nif",
)
RECEIPT_EXPORT = _schema(*[(c, S) for c in RECEIPT_COLUMNS])

# The seed till file before enrichment: the first seven columns.
SEED_RECEIPT_COLUMNS = RECEIPT_COLUMNS[:7]

# When each order and till line reached the head office.
ORDER_ARRIVALS = _schema(("order_id", L), ("arrived_at", TS))
RECEIPT_ARRIVALS = _schema(("sale_id", S), ("arrived_at", TS))

CUSTOMER_CATALOG = _schema(
    ("nif", L),
    ("firstName", S),
    ("lastName", S),
    ("email", S),
    ("address", S),
    ("city", S),
    ("postalCode", S),
    ("phone", S),
)
PRODUCT_CATALOG = _schema(
    ("id", L), ("name", S), ("sku", S), ("price", D), ("description", S), ("material", S)
)

SOURCE_SCHEMAS = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_addresses": SHOP_ADDRESSES,
    "shop_products": SHOP_PRODUCTS,
    "document_types": DOCUMENT_TYPES,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "order_docs": ORDER_DOCS,
    "receipt_export": RECEIPT_EXPORT,
    "order_arrivals": ORDER_ARRIVALS,
    "receipt_arrivals": RECEIPT_ARRIVALS,
    "customer_catalog": CUSTOMER_CATALOG,
    "product_catalog": PRODUCT_CATALOG,
}

# Published mart tables: name -> ((column, Spark SQL type), ...).
MART_COLUMNS = {
    "d_dates": (("id", "int"), ("date", "date"), ("year", "smallint"), ("month", "smallint"), ("day", "smallint")),
    "d_stores": (("id", "smallint"), ("name", "string"), ("location", "string")),
    "d_document_types": (("id", "smallint"), ("name", "string")),
    "d_customers": (
        ("id", "int"),
        ("nif", "bigint"),
        ("name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("registered_at", "timestamp_ntz"),
    ),
    "d_customer_addresses": (
        ("id", "int"),
        ("address", "string"),
        ("city", "string"),
        ("postal_code", "string"),
        ("created_at", "timestamp_ntz"),
        ("customer_id", "int"),
    ),
    "d_products": (
        ("id", "int"),
        ("sku", "string"),
        ("name", "string"),
        ("description", "string"),
        ("price", "decimal(18,2)"),
        ("material", "string"),
    ),
    "sales": (
        ("id", "bigint"),
        ("quantity", "smallint"),
        ("unit_price", "decimal(18,2)"),
        ("total_amount", "decimal(18,2)"),
        ("document_num", "bigint"),
        ("date_id", "int"),
        ("customer_id", "int"),
        ("store_id", "smallint"),
        ("product_id", "int"),
        ("document_type_id", "smallint"),
        ("sale_date", "date"),
        ("sale_year", "int"),
    ),
}

MART_TABLES = tuple(MART_COLUMNS)


def stored_columns(table: str) -> tuple[tuple[str, str], ...]:
    """Columns in the files of a mart table.

    Those of the sales also name the shop item of each relational line, by
    which corrections find it.
    """
    return MART_COLUMNS[table] + ((("item_id", "bigint"),) if table == "sales" else ())


def mart_ddl(table: str) -> str:
    """DDL column list of the files of a mart table."""
    return ", ".join(f"{name} {type_}" for name, type_ in stored_columns(table))
