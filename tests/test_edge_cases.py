"""Edge cases: ties at the top-k cut, NULL groups, empty inputs, single
buyers and the rarely reached Dormant segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fixture import fixture_tables
from tallyspark import schemas
from tallyspark.jobs import Derived
from tallyspark.operators import analytics, reports, rfm
from tallyspark.sources.raw import RetailTables

T0 = dt.datetime(2024, 6, 1)


def test_top_k_tie_keeps_smaller_product_id(spark):
    products = spark.createDataFrame([(i, f"P{i}", "C", 10.0, 5.0) for i in range(1, 4)],
                                     schemas.PRODUCTS)
    orders = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), "Completed", "Card", 0, T0)],
                                   schemas.SHOP_ORDERS)
    # Products 3 and 2 tie on revenue; with k = 2 the smaller id wins.
    items = spark.createDataFrame([(1, 1, 1, 3, 10.0, 0, 30.0, T0), (2, 1, 3, 1, 10.0, 0, 10.0, T0),
                                   (3, 1, 2, 1, 10.0, 0, 10.0, T0)], schemas.ORDER_ITEMS)
    got = [r["product"] for r in
           analytics.top_products_by_revenue(orders, items, products, k=2).collect()]
    assert got == ["P1", "P2"]


def test_null_attributes_form_their_own_groups(spark):
    base = fixture_tables(spark)
    shoppers = base.shoppers.withColumn(
        "region", F.when(F.col("customer_id") == 7, None).otherwise(F.col("region")))
    orders = base.shop_orders.withColumn(
        "payment_method", F.when(F.col("order_id") == 1, None).otherwise(F.col("payment_method")))
    regions = {r["region"]: r["revenue"] for r in
               analytics.revenue_by_region(orders, base.order_items, shoppers).collect()}
    assert regions[None] == 400.0 and "West" not in regions
    methods = {r["payment_method"]: r["orders"] for r in
               analytics.payment_method_share(orders, base.order_items).collect()}
    assert methods[None] == 2


def test_no_completed_orders_gives_empty_tables_and_zero_kpis(spark):
    base = fixture_tables(spark)
    none_done = base.shop_orders.withColumn("status", F.lit("Cancelled"))
    d = Derived(RetailTables(base.shoppers, base.products, none_done, base.order_items))
    assert d.monthly_revenue.count() == 0
    assert d.product_performance.count() == 0
    assert d.rfm_base.count() == 0
    assert d.monthly_revenue.columns[-1] == "revenue_mom_pct"
    summary = d.kpi_summary.first()
    assert (summary["total_revenue"], summary["total_profit"], summary["total_orders"],
            summary["margin_pct"], summary["customers"], summary["avg_order_value"]) == \
        (0.0, 0.0, 0, 0.0, 0, None)


def test_single_buyer_and_equal_spend_score_bin_one(spark):
    base = spark.createDataFrame([(1, dt.date(2024, 1, 1), 2, 50.0, 0)],
                                 "customer_id long, last_order_date date, frequency long, "
                                 "monetary double, recency_days int")
    row = rfm.rfm_quintile_scores(base).first()
    assert (row["r_score"], row["f_score"], row["m_score"]) == (5, 1, 1)
    equal = spark.createDataFrame([(i, dt.date(2024, 1, 1), 1, 50.0, 3) for i in range(6)],
                                  base.schema)
    scores = {(r["r_score"], r["m_score"]) for r in rfm.rfm_quintile_scores(equal).collect()}
    assert scores == {(5, 1)}


def test_segment_rules(spark):
    scored = spark.createDataFrame([(1, 3, 1, 1), (2, 2, 2, 1), (3, 2, 2, 2), (4, 3, 3, 3),
                                    (5, 4, 4, 4)],
                                   "customer_id long, r_score int, f_score int, m_score int")
    got = {r["customer_id"]: r["segment"] for r in rfm.with_segments(scored).collect()}
    assert got == {1: "Dormant", 2: "At-Risk", 3: "Potential", 4: "Loyal", 5: "Champions"}


def test_zero_revenue_month_gives_null_margin_and_change(spark):
    monthly = spark.createDataFrame([("2024-01", 0.0), ("2024-02", 50.0)],
                                    "year_month string, revenue double")
    from tallyspark.operators.monthly import with_month_change
    got = [r["revenue_mom_pct"] for r in with_month_change(monthly).orderBy("year_month").collect()]
    assert got == [None, None]
    margin = reports.category_margin(spark.createDataFrame(
        [("C", 0.0, 0.0, 1, 1)], "category string, revenue double, profit double, "
                                 "units_sold long, orders long")).first()["margin_pct"]
    assert margin is None


def test_scale_conf_sizes_partitions():
    from tallyspark.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    assert int(scale_conf(1024)["spark.sql.shuffle.partitions"]) == 200
