"""Run the eight analytics queries and keep each result by name."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import analytics
from tallyspark.sources.raw import RetailTables

ANALYTICS = ["top_products_by_revenue", "revenue_by_category", "revenue_by_region",
             "customer_segment_distribution", "acquisition_channel_performance",
             "payment_method_share", "monthly_cohort_retention", "order_status_breakdown"]


def analytics_results(raw: RetailTables, customer_metrics: DataFrame,
                      as_of: date) -> dict[str, DataFrame]:
    """The eight analytics results by name (lazy)."""
    r = raw
    return {
        "top_products_by_revenue": analytics.top_products_by_revenue(
            r.shop_orders, r.order_items, r.products),
        "revenue_by_category": analytics.revenue_by_category(
            r.shop_orders, r.order_items, r.products),
        "revenue_by_region": analytics.revenue_by_region(r.shop_orders, r.order_items,
                                                         r.shoppers),
        "customer_segment_distribution": analytics.segment_distribution(customer_metrics),
        "acquisition_channel_performance": analytics.acquisition_channel_performance(
            r.shoppers, r.shop_orders, r.order_items),
        "payment_method_share": analytics.payment_method_share(r.shop_orders, r.order_items),
        "monthly_cohort_retention": analytics.monthly_cohort_retention(
            r.shoppers, r.shop_orders, as_of),
        "order_status_breakdown": analytics.order_status_breakdown(r.shop_orders,
                                                                   r.order_items),
    }


def keep_results(spark: SparkSession, results: dict[str, DataFrame],
                 out_dir: str | None = None) -> dict[str, DataFrame]:
    """Store each result (when ``out_dir`` is given) and register it as a
    temporary view under its name, so later SQL can read it by name."""
    kept = {}
    for name, df in results.items():
        if out_dir:
            path = f"{out_dir.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(path)
            df = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        kept[name] = df
    return kept


def result_counts(results: dict[str, DataFrame], label: str = "query_name") -> DataFrame:
    """Row count of each named result."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias(label), "rows")
        for name, df in results.items()])
