"""Customer, product-mix and reconciliation reports beyond the core
analytics: shopper profiles, multi-dimensional sales, discount impact, top
buyers and revenue reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.dates import year_month
from tallyspark.functions.money import cents, dollars, money_mean, money_sum0, pct, r1, r2
from tallyspark.operators.analytics import completed_lines, line_summary
from tallyspark.operators.dims import bounded_broadcast
from tallyspark.operators.ranking import add_exact_rank
from tallyspark.operators.versions import (completed, current_orders, distinct_lines,
                                           distinct_shoppers)
from tallyspark.session import checkpoint_root


def _count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def customer_360(shoppers: DataFrame, shop_orders: DataFrame, order_items: DataFrame,
                 segments: DataFrame) -> DataFrame:
    """One profile row per shopper, non-buyers included: contact details,
    order counts by status, first and last order, completed spend and RFM
    segment.

    One pass over current orders (joined with their line sums inside the
    order_id partitioning) gives every per-customer figure; the roll-up per
    customer is combined map-side, which absorbs the busiest accounts, so
    every later join is one row to one row.  ``segments`` holds customer_id
    and segment per buyer.
    """
    orders = current_orders(shop_orders).select("order_id", "customer_id", "order_date",
                                                "status")
    completed_cents = F.when(F.col("status") == schemas.COMPLETED, F.col("line_cents"))
    per_customer = (orders
                    .join(line_summary(distinct_lines(order_items)), "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         _count_status(schemas.COMPLETED).alias("completed_orders"),
                         _count_status(schemas.RETURNED).alias("returned_orders"),
                         _count_status(schemas.CANCELLED).alias("cancelled_orders"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date"),
                         F.sum(completed_cents).alias("_cents")))
    counts = ["orders", "completed_orders", "returned_orders", "cancelled_orders"]
    return (distinct_shoppers(shoppers, "customer_id", "name", "email", "region",
                              "acquisition_channel", "signup_date")
            .join(per_customer, "customer_id", "left")
            .join(segments.select("customer_id", "segment"), "customer_id", "left")
            .select("customer_id", "name", "email", "region", "acquisition_channel",
                    "signup_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                    "first_order_date", "last_order_date",
                    r2(dollars(F.coalesce(F.col("_cents"), F.lit(0)))).alias("lifetime_revenue"),
                    "segment"))


def revenue_by_region_category_month(shoppers: DataFrame, products: DataFrame,
                                     shop_orders: DataFrame,
                                     order_items: DataFrame) -> DataFrame:
    """Completed sales by (month, buyer region, product category)."""
    buyers = distinct_shoppers(shoppers, "customer_id", "region")
    return (completed_lines(shop_orders, order_items, products)
            .join(buyers, "customer_id")
            .groupBy(year_month("order_date").alias("year_month"), "region", "category")
            .agg(r2(dollars(F.sum(cents("line_total")))).alias("revenue"),
                 F.sum("quantity").alias("units_sold"),
                 F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("customer_id").alias("customers")))


def discount_impact(enriched_orders: DataFrame) -> DataFrame:
    """Completed orders by discount level: orders, revenue, profit, margin
    and average value of orders that have lines."""
    return (enriched_orders.where(F.col("is_completed") == 1)
            .groupBy("discount_pct")
            .agg(F.count(F.lit(1)).alias("orders"),
                 r2(money_sum0("order_revenue")).alias("revenue"),
                 r2(money_sum0("order_profit")).alias("profit"),
                 r2(money_mean("order_revenue")).alias("avg_order_value"))
            .withColumn("margin_pct", r2(pct("profit", "revenue")))
            .select("discount_pct", "orders", "revenue", "profit", "margin_pct",
                    "avg_order_value"))


def top_customers_by_revenue(metrics: DataFrame, k: int = 100) -> DataFrame:
    """The k buyers with the highest spend, ties to the smaller customer_id,
    ranked 1..k.  Spark plans this as a per-partition top-k and a final merge
    of k rows per partition."""
    top = (metrics.orderBy(F.col("monetary").desc_nulls_last(), "customer_id").limit(k)
           .select("customer_id", "name", "region", "frequency", "monetary", "segment"))
    # The window runs over the k rows left after the limit, not the buyers.
    positions = F.row_number().over(
        Window.orderBy(F.col("monetary").desc_nulls_last(), "customer_id"))
    return top.select(positions.cast("int").alias("rank"), "*")


def orders_without_lines(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per month: current completed orders and how many have no line."""
    line_orders = order_items.select("order_id").distinct()
    has_line = line_orders.withColumn("_has_line", F.lit(True))
    return (completed(current_orders(shop_orders))
            .join(has_line, "order_id", "left")
            .groupBy(year_month("order_date").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("completed_orders"),
                 F.count_if(F.col("_has_line").isNull()).cast("long")
                 .alias("orders_without_lines")))


def reconcile_completed_revenue(sources: dict[str, DataFrame]) -> DataFrame:
    """Total completed revenue of each source and its difference from
    monthly_revenue's.  ``sources`` maps a source name to a one-column
    DataFrame of revenue values; the first entry is the baseline."""
    frames = [df.select(F.lit(name).alias("source"),
                        dollars(F.coalesce(F.sum(cents(df.columns[0])), F.lit(0)))
                        .alias("revenue"))
              for name, df in sources.items()]
    totals = reduce(DataFrame.unionByName, frames)
    baseline_name = next(iter(sources))
    baseline = totals.where(F.col("source") == baseline_name).select("revenue").scalar()
    return totals.withColumn("difference", r2(F.col("revenue") - baseline))


def repeat_purchase_interval(shop_orders: DataFrame) -> DataFrame:
    """Per buyer with completed orders: how many, and the mean, shortest and
    longest gap in days between consecutive completed orders (by date, then
    order id); gaps are NULL for one-order buyers.

    Consecutive orders are found without a window per customer: an exact
    distributed rank orders all completed orders by (customer, date, id), and
    each order is joined to the one at the previous position - a join on a
    unique key - so even the busiest account is spread over many tasks.
    """
    done = (completed(current_orders(shop_orders))
            .where(F.col("customer_id").isNotNull())
            .select("customer_id", "order_date", "order_id"))
    ranked, _ = add_exact_rank(done, "customer_id", ["order_date", "order_id"], "_seq")
    previous = ranked.select((F.col("_seq_pos") + 1).alias("_seq_pos"),
                             F.col("customer_id").alias("_prev_customer"),
                             F.col("order_date").alias("_prev_date"))
    gaps = (ranked.join(previous, "_seq_pos", "left")
            .withColumn("_gap", F.when(F.col("_prev_customer") == F.col("customer_id"),
                                       F.datediff("order_date", "_prev_date"))))
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("completed_orders"),
                 r2(F.try_divide(F.sum("_gap"), F.count("_gap"))).alias("mean_gap_days"),
                 F.min("_gap").alias("min_gap_days"),
                 F.max("_gap").alias("max_gap_days")))


def basket_size_distribution(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current completed orders by their number of distinct lines (0 for
    orders without lines): orders, share of all completed orders to one
    decimal, and mean units and value per order (orders without lines count
    as 0)."""
    per_order = (distinct_lines(order_items).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
                      F.sum(cents("line_total")).alias("value_cents")))
    baskets = (completed(current_orders(shop_orders)).select("order_id")
               .join(per_order, "order_id", "left")
               .select(F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("lines"),
                       F.coalesce(F.col("units"), F.lit(0)).alias("units"),
                       F.coalesce(F.col("value_cents"), F.lit(0)).alias("value_cents")))
    n = F.count(F.lit(1))
    # The share's total runs over one row per basket size, not over orders.
    total = F.sum("orders").over(Window.partitionBy())
    return (baskets.groupBy("lines")
            .agg(n.alias("orders"),
                 r2(F.try_divide(F.sum("units"), n)).alias("avg_units"),
                 r2(F.try_divide(dollars(F.sum("value_cents")), n)).alias("avg_order_value"))
            .withColumn("share_pct", r1(F.try_divide(F.col("orders"), total) * 100))
            .select("lines", "orders", "share_pct", "avg_units", "avg_order_value")
            .orderBy("lines"))


def _second_of_day(time: str) -> Column:
    """Seconds since midnight with their fraction, in no time zone."""
    return F.hour(time) * 3_600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), F.col(time))


def late_line_profile(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct lines by whole hours between their order's first landing and
    their own, with the share of lines that landed by then.

    Lines that land before their order have negative hours.  Lines whose order
    never landed form one row without hours or share.
    """
    landed = shop_orders.groupBy("order_id").agg(F.min("loaded_at").alias("_landed_at"))
    seconds = (F.datediff("loaded_at", "_landed_at") * 86_400
               + _second_of_day("loaded_at") - _second_of_day("_landed_at"))
    per_hour = (distinct_lines(order_items).join(landed, "order_id", "left")
                .groupBy(F.floor(seconds / 3_600).alias("delay_hours"))
                .agg(F.count(F.lit(1)).alias("lines")))
    known = Window.partitionBy(F.col("delay_hours").isNull())
    share = F.sum("lines").over(known.orderBy("delay_hours")) / F.sum("lines").over(known) * 100
    return (per_hour.select("delay_hours", "lines",
                            F.when(F.col("delay_hours").isNotNull(), share).alias("pct_within"))
            .orderBy("delay_hours"))


def basket_affinity(shop_orders: DataFrame, order_items: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Pairs of categories held together by completed orders, against chance.

    ``lift`` is how many times more orders hold both than if the two were
    independent.  Orders are first counted by their whole set of categories, so
    pairs are listed once per kind of basket and not once per order.
    """
    checkpoint_root(shop_orders.sparkSession)
    catalogue = bounded_broadcast(products.select("product_id", "category"))
    held = (order_items.select("order_id", "product_id").join(catalogue, "product_id")
            .groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("held")))
    baskets = (completed(current_orders(shop_orders)).select("order_id").join(held, "order_id")
               .groupBy("held").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    single = (baskets.select(F.explode("held").alias("category"), "n")
              .groupBy("category").agg(F.sum("n").alias("orders")))
    pairs = (baskets.select("held", "n", F.explode("held").alias("category_a"))
             .select("category_a", F.explode("held").alias("category_b"), "n")
             .where("category_a < category_b")
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("orders")))
    total = baskets.agg(F.sum("n")).first()[0] or 0
    a, b = (single.toDF(f"category_{side}", f"orders_{side}") for side in "ab")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("orders", "orders_a", "orders_b")}
    return (pairs.join(a, "category_a").join(b, "category_b")
            .select("category_a", "category_b", "orders", "orders_a", "orders_b",
                    (F.col("orders") / F.col("orders_a") * (F.lit(total) / F.col("orders_b")))
                    .alias("lift"),
                    (exact["orders"] * F.lit(total).cast("decimal(19,0)")
                     > exact["orders_a"] * exact["orders_b"]).alias("above_chance"))
            .orderBy("category_a", "category_b"))
