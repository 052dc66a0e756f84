"""The eight analytics queries over the raw tables, plus order-counting
variants.

Every query first resolves current orders and distinct lines.  Lines are
then summarised per order inside the order_id partitioning, so joins to
shoppers and group-bys on low-cardinality keys move one row per order rather
than one per line; partial aggregation absorbs hot customers and products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_month
from tallyspark.functions.money import cents, dollars, money_sum, r2
from tallyspark.operators.dims import bounded_broadcast
from tallyspark.operators.versions import (completed, current_orders, distinct_lines,
                                           distinct_shoppers)


def line_summary(lines: DataFrame) -> DataFrame:
    """Per order_id: number of lines and exact sum of line_total in cents
    (NULL when every line_total is NULL)."""
    return (lines.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(cents("line_total")).alias("line_cents")))


def completed_lines(shop_orders: DataFrame, order_items: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Distinct lines of current completed orders whose product is in the
    catalogue, with the product's name, category and cost."""
    orders = completed(current_orders(shop_orders)).select("order_id", "customer_id",
                                                             "order_date")
    catalogue = bounded_broadcast(
        products.select("product_id", "name", "category", "cost_price"))
    return (distinct_lines(order_items)
            .join(orders, "order_id")
            .join(catalogue, "product_id"))


def top_products_by_revenue(shop_orders: DataFrame, order_items: DataFrame,
                            products: DataFrame, k: int = 15) -> DataFrame:
    """The k products with the most completed revenue (unrounded), ties to the
    smaller product_id.  Grouped by product_id, which is not output."""
    per_product = (completed_lines(shop_orders, order_items, products)
                   .groupBy("product_id", "name", "category")
                   .agg(money_sum("line_total").alias("revenue"),
                        F.sum("quantity").alias("units_sold"),
                        F.countDistinct("order_id").alias("orders")))
    return (per_product
            .orderBy(F.col("revenue").desc_nulls_last(), "product_id")
            .limit(k)
            .select(F.col("name").alias("product"), "category", "revenue",
                    "units_sold", "orders"))


def revenue_by_category(shop_orders: DataFrame, order_items: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Completed revenue, profit at catalogue cost, units and distinct orders
    by category.  Profit is rounded once, after summing exact cents."""
    profit_cents = cents("line_total") - F.col("quantity") * cents("cost_price")
    return (completed_lines(shop_orders, order_items, products)
            .groupBy("category")
            .agg(r2(money_sum("line_total")).alias("revenue"),
                 r2(dollars(F.sum(profit_cents))).alias("profit"),
                 F.sum("quantity").alias("units_sold"),
                 F.countDistinct("order_id").alias("orders"))
            .orderBy(F.col("revenue").desc_nulls_last(), "category"))


def _completed_order_sales(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current completed orders that have lines, one row each, with their line
    count and line cents."""
    orders = completed(current_orders(shop_orders))
    return orders.join(line_summary(distinct_lines(order_items)), "order_id")


def revenue_by_region(shop_orders: DataFrame, order_items: DataFrame,
                      shoppers: DataFrame) -> DataFrame:
    """Completed sales by buyer region: revenue, distinct orders and buyers.
    Orders without lines or without a matching shopper drop out."""
    buyers = distinct_shoppers(shoppers, "customer_id", "region")
    return (_completed_order_sales(shop_orders, order_items)
            .join(buyers, "customer_id")
            .groupBy("region")
            .agg(r2(dollars(F.sum("line_cents"))).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.countDistinct("customer_id").alias("customers"))
            .orderBy(F.col("revenue").desc_nulls_last(), "region"))


def acquisition_channel_performance(shoppers: DataFrame, shop_orders: DataFrame,
                                    order_items: DataFrame) -> DataFrame:
    """Per channel: every shopper (buyers or not), completed orders (with or
    without lines), revenue and revenue per shopper.

    Orders are first rolled up per customer, so the shopper join is one row
    to one row and no distinct count is needed.
    """
    orders = completed(current_orders(shop_orders)).select("order_id", "customer_id")
    per_customer = (orders
                    .join(line_summary(distinct_lines(order_items)), "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n_orders"),
                         F.sum("line_cents").alias("line_cents")))
    revenue = dollars(F.sum("line_cents"))
    customers = F.count(F.lit(1))
    return (distinct_shoppers(shoppers, "customer_id", "acquisition_channel")
            .join(per_customer, "customer_id", "left")
            .groupBy("acquisition_channel")
            .agg(customers.alias("customers"),
                 F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders"),
                 r2(revenue).alias("revenue"),
                 r2(F.try_divide(revenue, customers)).alias("revenue_per_customer"))
            .orderBy(F.col("revenue").desc_nulls_last(), "acquisition_channel"))


def payment_method_share(shop_orders: DataFrame, order_items: DataFrame,
                         count: str = "lines") -> DataFrame:
    """Completed sales by payment method.  ``orders`` counts matched lines by
    default (``count='lines'``) or distinct orders (``count='orders'``)."""
    n = F.sum("n_lines") if count == "lines" else F.count(F.lit(1))
    return (_completed_order_sales(shop_orders, order_items)
            .groupBy("payment_method")
            .agg(n.alias("orders"), r2(dollars(F.sum("line_cents"))).alias("revenue"))
            .orderBy(F.col("orders").desc(), "payment_method"))


def monthly_cohort_retention(shoppers: DataFrame, shop_orders: DataFrame,
                             as_of: date) -> DataFrame:
    """Distinct buyers by signup month and completed-order month, for signup
    cohorts from the month 18 months before ``as_of`` onward."""
    cutoff = F.trunc(F.add_months(F.lit(as_of), -18), "month")
    cohort = (distinct_shoppers(shoppers, "customer_id", "signup_date")
              .where(F.col("signup_date") >= cutoff)
              .select("customer_id", year_month("signup_date").alias("cohort_month")))
    buyer_months = (completed(current_orders(shop_orders))
                    .select("customer_id", year_month("order_date").alias("order_month"))
                    .distinct())
    return (buyer_months.join(cohort, "customer_id")
            .groupBy("cohort_month", "order_month")
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("cohort_month", "order_month"))


def order_status_breakdown(shop_orders: DataFrame, order_items: DataFrame,
                           count: str = "lines") -> DataFrame:
    """Order value by status as stored, over current orders of any status
    that have lines.  ``orders`` counts lines by default, or orders."""
    n = F.sum("n_lines") if count == "lines" else F.count(F.lit(1))
    return (current_orders(shop_orders)
            .join(line_summary(distinct_lines(order_items)), "order_id")
            .groupBy("status")
            .agg(n.alias("orders"), r2(dollars(F.sum("line_cents"))).alias("gross_value"))
            .orderBy(F.col("orders").desc(), "status"))


def segment_distribution(metrics: DataFrame) -> DataFrame:
    """Per RFM segment: buyers and rounded exact means of spend, orders and
    recency."""
    n = F.count(F.lit(1))
    return (metrics.groupBy("segment")
            .agg(n.alias("customers"),
                 r2(F.try_divide(money_sum("monetary"), n)).alias("avg_spend"),
                 r2(F.try_divide(F.sum("frequency"), n)).alias("avg_orders"),
                 r2(F.try_divide(F.sum("recency_days"), n)).alias("avg_recency_days"))
            .orderBy(F.col("avg_spend").desc_nulls_last(), "segment"))

