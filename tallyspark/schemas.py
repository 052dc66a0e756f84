"""Declared schemas of the four raw retail tables.

Tables are always read with these types, never inferred.  ``REQUIRED`` lists
the columns that must hold a value in a stored base table; Spark file sources
do not enforce nullability, so the quality checks do.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("cost_price", T.DoubleType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("discount_pct", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_pct", T.IntegerType()),
    T.StructField("line_total", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# What users do on the site: a stream of its own beside the four retail tables.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
}

# The key column of each raw table (its first column).
KEYS = {
    "shoppers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "item_id",
}

# Columns a stored base table must fill, per table, in column order.
REQUIRED: dict[str, list[str]] = {
    "shoppers": ["customer_id", "name", "email"],
    "products": ["product_id", "name", "category", "unit_price", "cost_price"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status"],
    "order_items": ["item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
}

# The fourteen required non-key columns checked for nulls, in report order.
NOT_NULL_CHECKED: list[tuple[str, str]] = [
    ("shoppers", "name"), ("shoppers", "email"),
    ("products", "name"), ("products", "category"),
    ("products", "unit_price"), ("products", "cost_price"),
    ("shop_orders", "customer_id"), ("shop_orders", "order_date"), ("shop_orders", "status"),
    ("order_items", "order_id"), ("order_items", "product_id"), ("order_items", "quantity"),
    ("order_items", "unit_price"), ("order_items", "line_total"),
]

# Child column -> parent table and column, for reference checks.
REFERENCES: list[tuple[str, str, str, str]] = [
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]

COMPLETED = "Completed"
RETURNED = "Returned"
CANCELLED = "Cancelled"
CANONICAL_STATUSES = (COMPLETED, RETURNED, CANCELLED)


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a column type, e.g. ``bigint`` or ``timestamp_ntz``."""
    return data_type.simpleString()
