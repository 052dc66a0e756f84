"""How long buyers take to come back, counting those who still may."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.versions import completed, current_orders, distinct_shoppers


def repurchase_curve(shop_orders: DataFrame, shoppers: DataFrame, as_of: date) -> DataFrame:
    """Per acquisition channel and days from the first order to the next: buyers at
    risk, buyers who returned, and the share that has not returned (Kaplan-Meier).

    Buyers who haven't returned count as long as they were watched, up to
    ``as_of``.  All orders of the first day are one start; a null or unknown channel
    forms its own group.
    """
    days = (completed(current_orders(shop_orders)).where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
            .select("customer_id", "order_date").distinct())
    # A buyer has at most one row a day here.
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    first = (days.withColumns({"place": F.row_number().over(by_day), "next": F.lead("order_date").over(by_day)})
             .where("place = 1"))
    watched = F.datediff(F.coalesce("next", F.date_sub(F.lit(as_of), 1)), "order_date")
    channels = distinct_shoppers(shoppers, "customer_id", "acquisition_channel")
    left = (first.join(channels, "customer_id", "left")
            .groupBy("acquisition_channel", watched.alias("days_to_return"))
            .agg(F.count("*").alias("n"), F.count("next").alias("returned")))
    # From here on there is a row for each channel and number of days.
    by_channel = Window.partitionBy("acquisition_channel")
    curve = left.withColumn("at_risk", F.sum("n").over(by_channel.orderBy(F.desc("days_to_return")))).where("returned > 0")
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_channel.orderBy("days_to_return"))
    return curve.select("acquisition_channel", "days_to_return", "at_risk", "returned", stay.alias("share_not_returned"))
