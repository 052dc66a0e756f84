"""Signup cohorts: retention matrices and cumulative lifetime value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_index, months_apart, year_month
from tallyspark.functions.money import dollars, r1, r2
from tallyspark.operators.analytics import line_summary
from tallyspark.operators.versions import (completed, current_orders, distinct_lines,
                                           distinct_shoppers)


def cohort_matrix(retention: DataFrame, order_months: list[str] | None = None) -> DataFrame:
    """Pivot cohort buyers: one row per cohort_month, one column per
    order_month (empty cells NULL).

    Pass ``order_months`` to fix the columns; otherwise the distinct months
    are listed first with one small aggregate (one row per month).
    """
    if order_months is None:
        order_months = [r["order_month"] for r in
                        retention.select("order_month").distinct().orderBy("order_month")
                        .collect()]
    return (retention.groupBy("cohort_month")
            .pivot("order_month", order_months)
            .agg(F.sum("customers"))
            .orderBy("cohort_month"))


def cohort_retention_pct(retention: DataFrame, months: int = 7) -> DataFrame:
    """Each cell as a percentage of the cohort's buyers in the first order
    month present anywhere (the first calendar column), over the first
    ``months`` order months; NULL when the cohort has no cell in that month.

    The month ranking runs over one row per distinct month only.
    """
    month_list = retention.select("order_month").distinct()
    ranked = month_list.withColumn("_m", F.dense_rank().over(Window.orderBy("order_month")))
    first_month = ranked.where(F.col("_m") == 1).select(
        F.col("order_month").alias("_first_month"))
    base = (retention.join(first_month, retention["order_month"] == first_month["_first_month"])
            .select("cohort_month", F.col("customers").alias("_base")))
    kept = retention.join(F.broadcast(ranked.where(F.col("_m") <= months)), "order_month")
    return (kept.join(base, "cohort_month", "left")
            .select("cohort_month", "order_month",
                    r1(F.try_divide(F.col("customers"), F.col("_base")) * 100)
                    .alias("retention_pct"))
            .orderBy("cohort_month", "order_month"))


def cohort_retention_by_age(retention: DataFrame, months: int = 6) -> DataFrame:
    """Cohort buyers by whole months since signup (0..months) as a percentage
    of the cohort's month-0 buyers; NULL when the cohort has none at month 0."""
    aged = (retention
            .withColumn("months_since_signup",
                        months_apart("cohort_month", "order_month").cast("int"))
            .where(F.col("months_since_signup").between(0, months)))
    base = (aged.where(F.col("months_since_signup") == 0)
            .select("cohort_month", F.col("customers").alias("_base")))
    return (aged.join(base, "cohort_month", "left")
            .select("cohort_month", "months_since_signup",
                    r1(F.try_divide(F.col("customers"), F.col("_base")) * 100)
                    .alias("retention_pct"))
            .orderBy("cohort_month", "months_since_signup"))


def cohort_lifetime_value(shoppers: DataFrame, shop_orders: DataFrame,
                          order_items: DataFrame, as_of: date) -> DataFrame:
    """Cumulative completed revenue per signed-up shopper, per signup cohort
    and whole months since signup, from 0 up to the month before ``as_of``.

    Revenue is rolled up to (customer, order month) and then to (cohort,
    offset) before the cumulative window, which runs per cohort over at most
    one row per month.
    """
    people = (distinct_shoppers(shoppers, "customer_id", "signup_date")
              .where(F.col("signup_date").isNotNull())
              .select("customer_id", year_month("signup_date").alias("cohort_month")))
    sizes = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    as_of_index = F.lit(as_of.year * 12 + as_of.month - 1)
    last_offset = as_of_index - 1 - month_index("cohort_month")
    # One row per cohort and month offset 0..last_offset.
    grid = (sizes
            .where(last_offset >= 0)
            .withColumn("months_since_signup",
                        F.explode(F.sequence(F.lit(0), last_offset))))
    orders = (completed(current_orders(shop_orders))
              .join(line_summary(distinct_lines(order_items)), "order_id")
              .select("customer_id", year_month("order_date").alias("order_month"),
                      "line_cents"))
    monthly = (orders.groupBy("customer_id", "order_month")
               .agg(F.sum("line_cents").alias("line_cents"))
               .join(people, "customer_id")
               .withColumn("months_since_signup",
                           months_apart("cohort_month", "order_month").cast("int"))
               .where(F.col("months_since_signup") >= 0)
               .groupBy("cohort_month", "months_since_signup")
               .agg(F.sum("line_cents").alias("line_cents")))
    running = Window.partitionBy("cohort_month").orderBy("months_since_signup") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = dollars(F.coalesce(F.sum("line_cents").over(running), F.lit(0)))
    return (grid.join(monthly, ["cohort_month", "months_since_signup"], "left")
            .withColumn("cumulative_revenue", r2(cumulative))
            .select("cohort_month", F.col("months_since_signup").cast("int"),
                    "cohort_size", "cumulative_revenue",
                    r2(F.try_divide(F.col("cumulative_revenue"), F.col("cohort_size")))
                    .alias("revenue_per_customer"))
            .orderBy("cohort_month", "months_since_signup"))

