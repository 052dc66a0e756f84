"""Monthly revenue roll-ups over enriched orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import money_mean, money_sum0, pct, r2


def monthly_revenue(enriched_orders: DataFrame) -> DataFrame:
    """Completed orders by ``year_month``.

    revenue and profit are rounded sums (0 when all NULL); ``orders`` counts
    orders with or without lines; ``avg_order_value`` averages only orders
    that have lines; margin uses the rounded totals; ``revenue_mom_pct``
    compares with the previous month present, however far back.
    """
    by_month = (enriched_orders
                .where(F.col("is_completed") == 1)
                .groupBy("year_month")
                .agg(r2(money_sum0("order_revenue")).alias("revenue"),
                     r2(money_sum0("order_profit")).alias("profit"),
                     F.count(F.lit(1)).alias("orders"),
                     F.countDistinct("customer_id").alias("unique_customers"),
                     r2(money_mean("order_revenue")).alias("avg_order_value")))
    return with_month_change(
        by_month.withColumn("profit_margin_pct", r2(pct("profit", "revenue"))))


def with_month_change(by_month: DataFrame) -> DataFrame:
    """Add ``revenue_mom_pct`` against the previous row in month order.

    The window is unpartitioned, which is fine: it runs over one row per month
    after the aggregation, never over facts.
    """
    previous = Window.orderBy("year_month")
    change = (F.try_divide(F.col("revenue"), F.lag("revenue").over(previous)) - 1) * 100
    return by_month.withColumn("revenue_mom_pct", r2(change))


def revenue_mom_change(monthly: DataFrame) -> DataFrame:
    """year_month, revenue and the change from the previous month present."""
    return monthly.select("year_month", "revenue", "revenue_mom_pct")
