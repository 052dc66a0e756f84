"""Resolving the raw exports into current, de-duplicated views.

The exports repeat rows whole and resend orders with changed values.  These
operators pick one row per key in a way that partitions by the key, so the
work spreads over the cluster and the resulting partitioning is reused by the
joins that follow (orders and lines meet on ``order_id`` without a second
shuffle of either side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas


# Set on the key column of stored tables that hold one row per key.
_SETTLED = "one_row_per_key"


def settled(rows: DataFrame, key: str) -> DataFrame:
    """``rows``, which hold one row per key, marked so that they are not sorted out again.

    The mark is stored with the table.  Rows may be left out afterwards but not added.
    """
    return rows.withMetadata(key, {_SETTLED: True})


def _is_settled(rows: DataFrame, key: str) -> bool:
    return bool(rows.schema[key].metadata.get(_SETTLED))


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id: the version with the latest ``loaded_at``.

    Versions sharing an order_id and loaded_at are whole-row copies, so any of
    them may be kept.  Spark plans the "first row per key" filter with a
    partial top-1 before the shuffle (WindowGroupLimit), columns a query does
    not read are pruned from the scan, and an order has only a handful of
    versions however busy its customer is.
    """
    if _is_settled(shop_orders, "order_id"):
        return shop_orders
    latest = Window.partitionBy("order_id").orderBy(F.col("loaded_at").desc())
    return (shop_orders
            .withColumn("_version", F.row_number().over(latest))
            .where(F.col("_version") == 1)
            .drop("_version"))


def completed(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``Completed`` (case and spaces matter)."""
    return orders.where(F.col("status") == schemas.COMPLETED)


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with whole-row repeats removed.

    Lines sharing an item_id are copies, so keeping one row per
    (order_id, item_id) equals a whole-row distinct while letting Catalyst
    prune the columns a query does not read before the shuffle.  Copies are
    combined map-side and the shuffle is on (order_id, item_id), so neither a
    huge group of copies nor one very large order lands in a single task;
    joins on order_id that follow are sort-merge joins whose skewed
    partitions adaptive execution splits.
    """
    if _is_settled(order_items, "item_id"):
        return order_items
    return order_items.dropDuplicates(["order_id", "item_id"])


def distinct_shoppers(shoppers: DataFrame, *columns: str) -> DataFrame:
    """One row per customer_id with the given columns (all when none).

    Rows sharing a customer_id are copies, so a distinct over the projected
    columns keeps one row per shopper; copies are combined map-side before
    the shuffle, however many there are.
    """
    cols = list(columns) or shoppers.columns
    if "customer_id" not in cols:
        cols = ["customer_id", *cols]
    return shoppers.select(*cols).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct (NULLs equal to NULLs)."""
    return df.distinct()
