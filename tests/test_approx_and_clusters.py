"""Sketch-based estimates stay within their error bounds; k-means assigns
every buyer to its nearest centre."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import Derived
from tallyspark.operators import approx
from tallyspark.operators.versions import completed, current_orders
from tallyspark.functions.dates import year_month
from tallyspark.sources.raw import read_retail


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    raw = read_retail(spark, request.getfixturevalue(which))
    est = {r["year_month"]: r["unique_customers_estimate"] for r in
           approx.approx_monthly_unique_customers(raw.shop_orders).collect()}
    exact = {r["ym"]: r["n"] for r in completed(current_orders(raw.shop_orders))
             .groupBy(year_month("order_date").alias("ym"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quintile_edges_within_rank_error(spark, small_dir):
    base = Derived(read_retail(spark, small_dir)).rfm_base.cache()
    n = base.count()
    for r in approx.approx_quintile_edges(base).collect():
        rank = base.where(F.col(r["measure"]) <= r["value"]).count()
        assert abs(rank - r["fraction"] * n) <= max(1, 0.01 * n) + 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_product_order_estimates_within_five_percent(spark, request, which):
    from tallyspark.operators.analytics import completed_lines
    raw = read_retail(spark, request.getfixturevalue(which))
    est = {r["product_id"]: r["orders_estimate"] for r in
           approx.approx_product_distinct_orders(raw.shop_orders, raw.order_items,
                                                 raw.products).collect()}
    exact = {r["product_id"]: r["n"] for r in
             completed_lines(raw.shop_orders, raw.order_items, raw.products)
             .groupBy("product_id").agg(F.countDistinct("order_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_cohort_matrix_matches_long_form(spark, small_dir):
    from tallyspark.operators import cohorts
    from tallyspark.jobs import DEFAULT_AS_OF
    retention = Derived(read_retail(spark, small_dir), DEFAULT_AS_OF).monthly_cohort_retention
    matrix = cohorts.cohort_matrix(retention)
    long_form = {(r["cohort_month"], r["order_month"]): r["customers"]
                 for r in retention.collect()}
    months = matrix.columns[1:]
    assert months == sorted({m for _, m in long_form})
    for row in matrix.collect():
        for m in months:
            assert row[m] == long_form.get((row["cohort_month"], m))
