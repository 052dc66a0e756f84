"""RFM (recency, frequency, monetary) customer metrics and segments.

Quintile scores follow a quantile cut with right-closed bins over exact global
ranks (see ``ranking``), never ``ntile``: equal recency or spend values share a
bin, and frequency is binned by its rank with ties split by customer_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import dollars, r2
from tallyspark.operators.analytics import line_summary
from tallyspark.operators.ranking import (DEFAULT_MAX_DISTINCT, DEFAULT_ROWS_PER_RANGE,
                                         add_exact_rank, add_value_lt, quintile_bin)
from tallyspark.operators.versions import (completed, current_orders, distinct_lines,
                                           distinct_shoppers)
from tallyspark.session import checkpoint_root

# Segment thresholds on the summed score, checked in this order.
CHAMPIONS_MIN = 12
LOYAL_MIN = 9
POTENTIAL_MIN = 6
AT_RISK_MAX_R = 2


def rfm_base(shop_orders: DataFrame, order_items: DataFrame,
             products: DataFrame) -> DataFrame:
    """Per buyer over current completed orders: last order date, order count,
    rounded spend (0 when no order has lines) and days before the latest
    completed order in the data (not before today)."""
    done = completed(current_orders(shop_orders)).select("order_id", "customer_id",
                                                          "order_date")
    # Order revenue is the exact cent sum of its lines, so summing line cents
    # per order equals summing the orders' rounded revenues.
    per_customer = (done.join(line_summary(distinct_lines(order_items)), "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order_date"),
                         F.count(F.lit(1)).alias("frequency"),
                         r2(dollars(F.coalesce(F.sum("line_cents"), F.lit(0))))
                         .alias("monetary")))
    # The NULL-customer group still counts toward the latest completed date;
    # the scalar reuses the aggregate's shuffle.
    latest = per_customer.select(F.max("last_order_date")).scalar()
    return (per_customer.where(F.col("customer_id").isNotNull())
            .withColumn("recency_days", F.datediff(latest, F.col("last_order_date"))))


def _materialise(df: DataFrame) -> tuple[DataFrame, int]:
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count()


def frequency_rank(base: DataFrame,
                   rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Rank buyers 1..n by order count, ties broken by customer_id."""
    stored, n = _materialise(base.select("customer_id", "frequency"))
    ranked, _ = add_exact_rank(stored, "frequency", "customer_id", "freq",
                               rows_per_range=rows_per_range, n=n)
    return ranked.select("customer_id", "frequency",
                         F.col("freq_pos").alias("frequency_rank"))


def with_rfm_scores(base: DataFrame,
                    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                    max_distinct: int = DEFAULT_MAX_DISTINCT) -> DataFrame:
    """Add r_score, f_score and m_score (1..5) to every rfm_base row.

    The base is checkpointed once because four passes read it.  Recency and
    spend need only the count of strictly smaller values (per-value counts,
    or the range rank beyond ``max_distinct`` values); frequency needs a full
    position with ties split by customer_id, so it always uses the range
    rank.
    """
    stored, n = _materialise(base)
    ranked = add_value_lt(stored, "recency_days", "rec", n=n, max_distinct=max_distinct,
                          rows_per_range=rows_per_range)
    ranked = add_value_lt(ranked, "monetary", "mon", n=n, max_distinct=max_distinct,
                          rows_per_range=rows_per_range)
    ranked, _ = add_exact_rank(ranked, "frequency", "customer_id", "freq",
                               rows_per_range=rows_per_range, n=n)
    return (ranked
            .withColumn("r_score", (F.lit(6) - quintile_bin("rec_lt", n)).cast("int"))
            .withColumn("f_score", quintile_bin(F.col("freq_pos") - 1, n).cast("int"))
            .withColumn("m_score", quintile_bin("mon_lt", n).cast("int"))
            .drop("rec_lt", "freq_pos", "freq_lt", "mon_lt"))


def segment_of(rfm_score: Column, r_score: Column) -> Column:
    """Name a buyer's segment: the first rule that holds wins."""
    return (F.when(rfm_score >= CHAMPIONS_MIN, "Champions")
            .when(rfm_score >= LOYAL_MIN, "Loyal")
            .when(rfm_score >= POTENTIAL_MIN, "Potential")
            .when(r_score <= AT_RISK_MAX_R, "At-Risk")
            .otherwise("Dormant"))


def with_segments(scored: DataFrame) -> DataFrame:
    """Add rfm_score (sum of the three scores) and segment."""
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return (scored.withColumn("rfm_score", total.cast("int"))
            .withColumn("segment", segment_of(F.col("rfm_score"), F.col("r_score"))))


def rfm_quintile_scores(base: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                        max_distinct: int = DEFAULT_MAX_DISTINCT) -> DataFrame:
    return with_rfm_scores(base, rows_per_range, max_distinct).select(
        "customer_id", "r_score", "f_score", "m_score")


def rfm_segments(base: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                 max_distinct: int = DEFAULT_MAX_DISTINCT) -> DataFrame:
    return with_segments(with_rfm_scores(base, rows_per_range, max_distinct)).select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_score", "segment")


def customer_metrics(base: DataFrame, shoppers: DataFrame,
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                     max_distinct: int = DEFAULT_MAX_DISTINCT) -> DataFrame:
    """One row per buyer: RFM measures, scores and segment, plus the shopper's
    name, region, channel, age and gender (NULL for unknown shoppers)."""
    scored = with_segments(with_rfm_scores(base, rows_per_range, max_distinct))
    return with_shopper_attributes(scored, shoppers)


def with_shopper_attributes(scored: DataFrame, shoppers: DataFrame) -> DataFrame:
    """customer_metrics columns from segmented RFM rows and the shoppers."""
    people = distinct_shoppers(shoppers, "customer_id", "name", "region",
                               "acquisition_channel", "age", "gender")
    return (scored.join(people, "customer_id", "left")
            .select("customer_id", "last_order_date", "frequency", "monetary",
                    "recency_days", "r_score", "f_score", "m_score", "rfm_score",
                    "segment", "name", "region", "acquisition_channel", "age", "gender"))
