"""Enriched lines, order totals and enriched orders.

Plan shape: copies of a line are combined by (order_id, item_id), the catalogue
is broadcast (after a size check), and lines are summed up per order before
they meet the current orders.  Only ``orders_enriched`` joins the shoppers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.dates import year_month
from tallyspark.functions.money import money_sum0, pct, r2
from tallyspark.operators.dims import bounded_broadcast
from tallyspark.operators.versions import current_orders, distinct_lines, distinct_shoppers


def items_enriched(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with product name, category and cost, line cost,
    gross profit and margin.  Lines whose product is unknown keep NULLs."""
    catalogue = bounded_broadcast(
        products.select("product_id", "name", "category", "cost_price"))
    lines = distinct_lines(order_items)
    cost_total = r2(F.col("cost_price") * F.col("quantity"))
    return (lines
            .join(catalogue, "product_id", "left")
            .withColumn("cost_total", cost_total)
            .withColumn("gross_profit", r2(F.col("line_total") - F.col("cost_total")))
            .withColumn("margin_pct", r2(pct("gross_profit", "line_total")))
            .select("item_id", "order_id", "product_id", "quantity", "unit_price",
                    "discount_pct", "line_total", "loaded_at", "name", "category",
                    "cost_price", "cost_total", "gross_profit", "margin_pct"))


def order_totals(enriched_lines: DataFrame) -> DataFrame:
    """Per order_id of the lines: revenue, cost, profit, units and line count.

    Money sums skip NULLs and are 0 when every term is NULL.
    """
    return (enriched_lines
            .groupBy("order_id")
            .agg(r2(money_sum0("line_total")).alias("order_revenue"),
                 r2(money_sum0("cost_total")).alias("order_cost"),
                 r2(money_sum0("gross_profit")).alias("order_profit"),
                 F.sum("quantity").alias("n_items"),
                 F.count(F.lit(1)).alias("n_line_items")))


def _described(orders: DataFrame) -> DataFrame:
    """Orders with calendar fields and a completed flag."""
    return orders.withColumns({
        "year": F.year("order_date"), "month": F.month("order_date"), "year_month": year_month("order_date"),
        "is_completed": F.when(F.col("status") == schemas.COMPLETED, 1).otherwise(0)})


def orders_with_totals(shop_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every current order with its totals (NULL without lines), calendar fields
    and a completed flag."""
    return _described(current_orders(shop_orders).join(totals, "order_id", "left"))


def orders_enriched(shop_orders: DataFrame, shoppers: DataFrame,
                    totals: DataFrame) -> DataFrame:
    """Every current order with its totals (NULL without lines), the buyer's
    region, channel and signup date, calendar fields and a completed flag."""
    buyers = distinct_shoppers(shoppers, "customer_id", "region", "acquisition_channel",
                               "signup_date")
    # What follows from other columns is added after the last shuffle.
    return (_described(current_orders(shop_orders).join(totals, "order_id", "left")
                       .join(buyers, "customer_id", "left"))
            .select("order_id", "customer_id", "order_date", "status", "payment_method",
                    "discount_pct", "loaded_at", "order_revenue", "order_cost",
                    "order_profit", "n_items", "n_line_items", "region",
                    "acquisition_channel", "signup_date", "year", "month", "year_month",
                    F.datediff("order_date", "signup_date").alias("days_since_signup"),
                    "is_completed"))
