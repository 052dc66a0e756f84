"""Operators against the hand-worked fixture's known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from fixture import fixture_tables
from tallyspark.jobs import Derived
from tallyspark.operators import analytics, cohorts, profiles, reports


@pytest.fixture(scope="module")
def derived(spark):
    return Derived(fixture_tables(spark), as_of=dt.date(2024, 5, 1))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue(derived):
    got = rows(derived.monthly_revenue.orderBy("year_month"))
    assert got == [
        ("2024-01", 320.0, 122.0, 2, 2, 160.0, 38.12, None),
        ("2024-02", 60.0, 16.0, 3, 3, 20.0, 26.67, -81.25),
        ("2024-04", 555.0, 228.0, 4, 4, 185.0, 41.08, 825.0),
    ]


def test_customer_metrics_scores_and_segments(derived):
    got = {r["customer_id"]: (r["recency_days"], r["frequency"], r["monetary"], r["r_score"],
                              r["f_score"], r["m_score"], r["segment"])
           for r in derived.customer_metrics.collect()}
    assert got == {
        1: (0, 3, 170.0, 5, 5, 4, "Champions"),
        2: (96, 1, 180.0, 1, 1, 5, "Potential"),
        3: (78, 1, 30.0, 1, 1, 1, "At-Risk"),
        4: (70, 1, 0.0, 2, 2, 1, "At-Risk"),
        5: (28, 1, 95.0, 3, 3, 3, "Loyal"),
        6: (20, 1, 60.0, 4, 4, 2, "Loyal"),
        7: (15, 1, 400.0, 5, 5, 5, "Champions"),
    }


def test_item_with_zero_total_has_null_margin(derived):
    item = derived.items_enriched.where("item_id = 7").first()
    assert item["gross_profit"] == -7.0 and item["margin_pct"] is None


def test_product_performance(derived):
    got = rows(derived.product_performance.orderBy("product_id"))
    assert got == [(1, "Widget", "Tools", 8, 775.0, 295.0, 4, 38.06, 2.0),
                   (2, "Gadget", "Tools", 6, 120.0, 66.0, 3, 55.0, 2.0),
                   (3, "Atlas", "Maps", 5, 40.0, 5.0, 3, 12.5, 1.67)]


def test_analytics(derived):
    assert rows(derived.top_products_by_revenue) == [
        ("Widget", "Tools", 775.0, 8, 4), ("Gadget", "Tools", 120.0, 6, 3),
        ("Atlas", "Maps", 40.0, 5, 3)]
    assert rows(derived.revenue_by_category) == [("Tools", 895.0, 361.0, 14, 6),
                                                 ("Maps", 40.0, 5.0, 5, 3)]
    assert rows(derived.revenue_by_region) == [("West", 400.0, 1, 1), ("North", 350.0, 3, 2),
                                               ("East", 155.0, 2, 2), ("South", 30.0, 2, 2)]
    assert rows(derived.customer_segment_distribution) == [
        ("Champions", 2, 285.0, 2.0, 7.5), ("Potential", 1, 180.0, 1.0, 96.0),
        ("Loyal", 2, 77.5, 1.0, 24.0), ("At-Risk", 2, 15.0, 1.0, 74.0)]
    assert rows(derived.acquisition_channel_performance) == [
        ("Email", 4, 6, 845.0, 211.25), ("Direct", 3, 3, 90.0, 30.0),
        ("Referral", 1, 0, None, None)]
    assert rows(derived.payment_method_share) == [("Card", 7, 695.0), ("Cash", 3, 240.0)]
    assert rows(derived.monthly_cohort_retention) == [
        ("2024-01", "2024-01", 2), ("2024-01", "2024-02", 1), ("2024-01", "2024-04", 1),
        ("2024-02", "2024-02", 2), ("2024-02", "2024-04", 1), ("2024-04", "2024-04", 2)]
    assert rows(derived.order_status_breakdown) == [
        ("Completed", 10, 935.0), ("Returned", 2, 120.0), ("Cancelled", 1, 20.0)]


def test_order_counting_variants(derived):
    r = derived.raw
    assert rows(analytics.payment_method_share(r.shop_orders, r.order_items, count="orders")) \
        == [("Card", 5, 695.0), ("Cash", 3, 240.0)]


def test_retention_by_calendar_and_by_age(derived):
    retention = derived.monthly_cohort_retention
    calendar = [r["retention_pct"] for r in cohorts.cohort_retention_pct(retention).collect()]
    assert calendar == [100.0, 50.0, 50.0, None, None, None]
    by_age = [r["retention_pct"] for r in cohorts.cohort_retention_by_age(retention).collect()]
    assert by_age == [100.0, 50.0, 50.0, 100.0, 50.0, 100.0]


def test_kpi_cards(derived):
    cards = [r["value"] for r in reports.kpi_cards(derived.kpi_summary).collect()]
    assert cards == ["$935", "$366", "39.1%", "9", "7", "$121.67"]


def test_weighted_aov(derived):
    summary = reports.kpi_summary(derived.monthly_revenue, derived.rfm_base, aov="weighted")
    assert summary.first()["avg_order_value"] == pytest.approx(935 / 9)


def test_reconciliation_without_orphans(derived):
    r = derived.raw
    sources = {"monthly_revenue": derived.monthly_revenue.select("revenue"),
               "customer_metrics": derived.customer_metrics.select("monetary"),
               "revenue_by_category": derived.revenue_by_category.select("revenue"),
               "payment_method_share": derived.payment_method_share.select("revenue"),
               "kpi_summary": derived.kpi_summary.select("total_revenue"),
               "region": analytics.revenue_by_region(r.shop_orders, r.order_items,
                                                     r.shoppers).select("revenue")}
    diffs = [row["difference"] for row in profiles.reconcile_completed_revenue(sources).collect()]
    assert diffs == [0.0] * len(sources)
