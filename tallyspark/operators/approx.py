"""Approximate aggregates for cheap answers at scale.

HyperLogLog distinct-count sketches (Apache DataSketches, as built into
Spark) and Greenwald-Khanna quantile summaries are mergeable: each task
summarises its rows, only the small sketches are shuffled, and no global sort
or exact distinct set is built.  The DataSketches HLL keeps exact lists for
small sets, so small groups are counted exactly and large ones within about
one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_month
from tallyspark.operators.analytics import completed_lines
from tallyspark.operators.versions import completed, current_orders

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative
# standard error and sketches of at most about 16 KB per group.
HLL_LG_K = 14
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUINTILE_FRACTIONS = [0.2, 0.4, 0.6, 0.8]


def distinct_estimate(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("long")


def approx_monthly_unique_customers(shop_orders: DataFrame,
                                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers of current completed orders per month."""
    return (completed(current_orders(shop_orders))
            .groupBy(year_month("order_date").alias("year_month"))
            .agg(distinct_estimate("customer_id", lg_k).alias("unique_customers_estimate")))


def approx_product_distinct_orders(shop_orders: DataFrame, order_items: DataFrame,
                                   products: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct completed orders per catalogue product."""
    return (completed_lines(shop_orders, order_items, products)
            .groupBy("product_id")
            .agg(distinct_estimate("order_id", lg_k).alias("orders_estimate")))


def approx_quintile_edges(base: DataFrame, measures: tuple[str, ...] = ("recency_days",
                                                                         "monetary"),
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated quintile cut points of each measure, one row per
    (measure, fraction), from one pass of quantile sketches."""
    fractions = F.array(*[F.lit(f) for f in QUINTILE_FRACTIONS])
    edges = base.agg(*[F.percentile_approx(F.col(m).cast("double"), fractions, accuracy).alias(m)
                       for m in measures])
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(f).alias("fraction"),
                 F.col(m)[i].alias("value"))
        for m in measures for i, f in enumerate(QUINTILE_FRACTIONS)])
    return edges.select(F.inline(rows))
