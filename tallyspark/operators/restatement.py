"""Monthly revenue as it was known at earlier dates.

An order version holds from the month it landed in until a later version lands.
Every version and line becomes a few signed entries at the months when it starts and
stops counting; their running total gives the figures at each date.  So no order is
joined with every date, and what is summed over time has one row for each pair of
order month and landing month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import year_month
from tallyspark.functions.money import cents, dollars
from tallyspark.operators.versions import completed, distinct_lines


def known_at() -> Column:
    """The first month start by which a landed row is known."""
    return F.add_months(F.trunc(F.to_date("loaded_at"), "month"), 1)


def counted_versions(shop_orders: DataFrame) -> DataFrame:
    """Completed order versions with the month starts ``since`` and ``until`` they count."""
    following = Window.partitionBy("order_id").orderBy("loaded_at")
    versions = (shop_orders.select("order_id", "order_date", "status", "loaded_at", known_at().alias("since"))
                .dropDuplicates(["order_id", "loaded_at"]).withColumn("until", F.lead("since").over(following)))
    return (completed(versions).where("until is null or since < until")
            .select("order_id", year_month("order_date").alias("year_month"), "since", "until"))


def entries(counted: DataFrame, orders: Column, amount: Column) -> DataFrame:
    """One entry where a row starts to count and one, with the other sign, where it stops."""
    at = lambda month, sign: F.struct(F.col(month).alias("known_at"), (orders * sign).alias("orders"), (amount * sign).alias("cents"))
    return counted.select("year_month", F.inline(F.array(at("since", 1), at("until", -1)))).where("known_at is not null")


def revenue_restatement(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Completed orders and revenue per order month, at the start of every month
    after one in which rows landed.  Rows without ``loaded_at`` are never known."""
    shop_orders, order_items = (t.where("loaded_at is not null") for t in (shop_orders, order_items))
    versions = counted_versions(shop_orders)
    landed = (distinct_lines(order_items).groupBy("order_id", known_at().alias("landed"))
              .agg(F.sum(cents("line_total")).alias("cents")))
    sold = (versions.join(landed, "order_id").withColumn("since", F.greatest("since", "landed"))
            .where("until is null or since < until"))
    none = F.lit(0).cast("long")
    changes = (entries(versions, none + 1, none).union(entries(sold, none, F.coalesce("cents", none)))
               .groupBy("year_month", "known_at").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents")))
    # From here on there is at most a row for each pair of months.
    dates = shop_orders.select(known_at().alias("known_at")).union(order_items.select(known_at())).distinct()
    over_time = Window.partitionBy("year_month").orderBy("known_at")
    last = F.coalesce(F.add_months(F.lead("known_at").over(over_time), -1), dates.select(F.max("known_at")).scalar())
    totals = changes.select(
        "year_month", F.sum("orders").over(over_time).alias("orders"), F.sum("cents").over(over_time).alias("cents"),
        F.col("known_at").alias("since"), last.alias("last"))
    totals = totals.withColumn("known_at", F.explode(F.sequence("since", "last", F.expr("interval 1 month"))))
    return (totals.where("orders > 0").join(dates, "known_at", "left_semi")
            .select("known_at", "year_month", "orders", dollars(F.col("cents")).alias("revenue")))
