"""Product roll-ups: performance, return rates and catalogue pricing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.money import money_sum0, pct, priced_total, r2
from tallyspark.operators.dims import bounded_broadcast
from tallyspark.operators.versions import completed, current_orders, distinct_lines


def product_performance(enriched_lines: DataFrame, shop_orders: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Per catalogue product over current completed orders: units, revenue,
    profit, distinct orders, margin and mean units per order; descending by
    revenue.  Lines of unknown products drop out."""
    done = completed(current_orders(shop_orders)).select("order_id")
    # Lines carry a number for the two texts to their orders; the texts come back at the end.
    texts = F.xxhash64("name", "category").alias("_texts")
    known = bounded_broadcast(products.select("product_id", "name", "category", texts).distinct())
    return (enriched_lines
            .select("order_id", "product_id", texts, "quantity", "line_total", "gross_profit")
            .join(done, "order_id", "left_semi")
            .groupBy("product_id", "_texts")
            .agg(F.sum("quantity").alias("units_sold"),
                 r2(money_sum0("line_total")).alias("revenue"),
                 r2(money_sum0("gross_profit")).alias("profit"),
                 F.countDistinct("order_id").alias("orders"))
            .join(known, ["product_id", "_texts"])
            .select("product_id", "name", "category", "units_sold", "revenue", "profit", "orders")
            .withColumn("margin_pct", r2(pct("profit", "revenue")))
            .withColumn("avg_order_qty",
                        r2(F.try_divide(F.col("units_sold"), F.col("orders"))))
            .orderBy(F.col("revenue").desc_nulls_last(), "product_id"))


def _units_when(status: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("quantity"))),
                      F.lit(0))


def return_rate_by_product(shop_orders: DataFrame, order_items: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Per product: units in completed and in returned current orders and the
    share of units returned."""
    orders = (current_orders(shop_orders)
              .where(F.col("status").isin(schemas.COMPLETED, schemas.RETURNED))
              .select("order_id", "status"))
    catalogue = bounded_broadcast(products.select("product_id", "name", "category"))
    return (distinct_lines(order_items)
            .join(orders, "order_id")
            .join(catalogue, "product_id")
            .groupBy("product_id", "name", "category")
            .agg(_units_when(schemas.COMPLETED).alias("completed_units"),
                 _units_when(schemas.RETURNED).alias("returned_units"))
            .withColumn("return_rate_pct",
                        r2(pct("returned_units",
                               F.col("completed_units") + F.col("returned_units")))))


def price_lines(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Re-price each distinct line from the catalogue: list price x quantity
    less the line's discount (NULL as 0), to the cent; NULL for unknown
    products."""
    catalogue = bounded_broadcast(
        products.select("product_id", F.col("unit_price").alias("list_price")))
    return (distinct_lines(order_items)
            .join(catalogue, "product_id", "left")
            .select("item_id", "list_price",
                    F.when(F.col("list_price").isNotNull(),
                           priced_total("list_price", "quantity", "discount_pct"))
                    .alias("priced_total")))
