"""Build and store the five derived tables in dependency order.

Enriched lines and enriched orders are written once and read back, so the
three roll-ups built on them do not recompute the joins and shuffles behind
them.  Every table is stored as Parquet and as a gzip-compressed CSV folder with a
header, replacing earlier contents; rebuilding from unchanged input gives identical
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import money_sum0, r2
from tallyspark.operators import enrich, monthly, products, rfm
from tallyspark.operators.versions import settled
from tallyspark.sources import csv, tables
from tallyspark.sources.raw import RetailTables

DERIVED = ["items_enriched", "orders_enriched", "monthly_revenue", "customer_metrics",
           "product_performance"]


def rfm_base_from_orders(enriched_orders: DataFrame) -> DataFrame:
    """rfm_base computed from stored enriched orders (completed, with a
    customer), which already carry each order's revenue."""
    done = enriched_orders.where(F.col("is_completed") == 1)
    latest = done.select(F.max("order_date")).scalar()
    return (done.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("frequency"),
                 r2(money_sum0("order_revenue")).alias("monetary"))
            .withColumn("recency_days", F.datediff(latest, F.col("last_order_date"))))


def store(df: DataFrame, out_dir: str, name: str,
          counts: dict[str, int] | None = None) -> DataFrame:
    """Write a table as Parquet and CSV and return the stored Parquet copy;
    the rows written are recorded in ``counts`` while writing."""
    path = f"{out_dir.rstrip('/')}/{name}"
    written = tables.write_parquet_counted(df, path)
    if counts is not None:
        counts[name] = written
    stored = df.sparkSession.read.parquet(path)
    csv.write_csv(stored, f"{path}_csv", compression="gzip")
    return stored


def refresh_derived_tables(spark: SparkSession, raw: RetailTables, out_dir: str) -> DataFrame:
    """Build, store and count the five derived tables (counts are observed
    during the writes)."""
    counts: dict[str, int] = {}
    items = store(enrich.items_enriched(raw.order_items, raw.products), out_dir,
                  "items_enriched", counts)
    orders = store(enrich.orders_enriched(raw.shop_orders, raw.shoppers,
                                          enrich.order_totals(items)),
                   out_dir, "orders_enriched", counts)
    store(monthly.monthly_revenue(orders), out_dir, "monthly_revenue", counts)
    store(rfm.customer_metrics(rfm_base_from_orders(orders), raw.shoppers), out_dir,
          "customer_metrics", counts)
    # The enriched orders are the current ones, so they needn't be picked out again.
    store(products.product_performance(items, settled(orders, "order_id"), raw.products), out_dir,
          "product_performance", counts)
    return spark.createDataFrame([(name, counts[name]) for name in DERIVED],
                                 "table_name string, rows bigint")
