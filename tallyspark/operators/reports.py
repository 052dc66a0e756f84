"""The tables behind the dashboard charts and KPI cards.

Each report reshapes a derived table or analytics result that is already
small (one row per month, segment, region, channel, status or category), so
unpartitioned windows and global aggregates here never touch the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.dates import month_start
from tallyspark.functions.display import dollars_text, grouped, percent_text
from tallyspark.functions.money import cents, dollars, pct, r1


def _last_months(monthly: DataFrame, months: int) -> DataFrame:
    return monthly.orderBy(F.col("year_month").desc()).limit(months)


def revenue_trend(monthly: DataFrame, months: int = 24) -> DataFrame:
    """Revenue and profit of the latest ``months`` rows present, dated by the
    first day of each month, ascending."""
    return (_last_months(monthly, months)
            .select(month_start("year_month").alias("period"), "revenue", "profit")
            .orderBy("period"))


def aov_trend(monthly: DataFrame, months: int = 24) -> DataFrame:
    """Average order value of the latest ``months`` rows present."""
    return (_last_months(monthly, months)
            .select(month_start("year_month").alias("period"), "avg_order_value")
            .orderBy("period"))


def top_products_report(top_products: DataFrame, highlight: str,
                        k: int = 10) -> DataFrame:
    """The first k rows of the top-products result, flagging one category.

    Rows are re-sorted by revenue (highest first) so a stored result, whose
    row order is not kept, gives the same report.
    """
    return (top_products.orderBy(F.col("revenue").desc_nulls_last()).limit(k)
            .select("product", "category", "revenue",
                    (F.col("category") == F.lit(highlight)).alias("is_highlighted")))


def category_margin(by_category: DataFrame) -> DataFrame:
    """Category revenue and profit with margin to one decimal."""
    return (by_category
            .withColumn("margin_pct", r1(pct("profit", "revenue")))
            .orderBy(F.col("revenue").desc_nulls_last(), "category"))


def segment_share(distribution: DataFrame) -> DataFrame:
    """Each segment's share of buyers to one decimal, with its mean spend."""
    total = F.sum("customers").over(Window.partitionBy())
    return (distribution
            .select("segment", "customers",
                    r1(F.try_divide(F.col("customers"), total) * 100).alias("share_pct"),
                    "avg_spend")
            .orderBy(F.col("customers").desc(), "segment"))


def region_report(by_region: DataFrame) -> DataFrame:
    return by_region.select("region", "revenue").orderBy(
        F.col("revenue").desc_nulls_last(), "region")


def channel_report(by_channel: DataFrame) -> DataFrame:
    return by_channel.select("acquisition_channel", "customers", "revenue").orderBy(
        F.col("revenue").desc_nulls_last(), "acquisition_channel")


def status_report(by_status: DataFrame) -> DataFrame:
    return by_status.select("status", "orders").orderBy(F.col("orders").desc(), "status")


def kpi_summary(monthly: DataFrame, buyers: DataFrame, aov: str = "monthly_mean") -> DataFrame:
    """One row of headline figures over all months.

    ``buyers`` holds one row per buyer (customer metrics, or the RFM base it
    is built from, which has the same rows); only its row count is used.

    ``aov='monthly_mean'`` averages the monthly average order values, each
    month weighing the same; ``aov='weighted'`` divides total revenue by
    total orders.  Margin is 0 when revenue is 0.
    """
    totals = monthly.agg(
        dollars(F.coalesce(F.sum(cents("revenue")), F.lit(0))).alias("total_revenue"),
        dollars(F.coalesce(F.sum(cents("profit")), F.lit(0))).alias("total_profit"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.avg("avg_order_value").alias("_monthly_aov"))
    buyer_count = buyers.select(F.count(F.lit(1))).scalar()
    margin = F.coalesce(pct("total_profit", "total_revenue"), F.lit(0.0))
    if aov == "weighted":
        avg = F.try_divide(F.col("total_revenue"), F.col("total_orders")).cast("double")
    else:
        avg = F.col("_monthly_aov")
    return totals.select("total_revenue", "total_profit", "total_orders",
                         margin.alias("margin_pct"),
                         buyer_count.cast("long").alias("customers"),
                         avg.alias("avg_order_value"))


KPI_LABELS = ["Total Revenue", "Total Profit", "Gross Margin", "Total Orders",
              "Unique Customers", "Avg Order Value"]


def kpi_cards(summary: DataFrame) -> DataFrame:
    """The six headline figures as (position, label, value) display text."""
    values = [
        dollars_text("total_revenue", 0),
        dollars_text("total_profit", 0),
        percent_text("margin_pct", 1),
        grouped("total_orders", 0),
        grouped("customers", 0),
        dollars_text("avg_order_value", 2),
    ]
    cards = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"),
                 value.alias("value"))
        for i, (label, value) in enumerate(zip(KPI_LABELS, values))])
    return (summary.select(F.inline(cards))
            .select(F.col("position").cast(T.IntegerType()), "label", "value"))
