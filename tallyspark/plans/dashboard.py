"""Build every table behind the dashboard charts and KPI cards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.operators import cohorts, reports

REPORTS = ["revenue_trend", "top_products_report", "category_margin", "segment_share",
           "region_report", "channel_report", "aov_trend", "cohort_matrix",
           "cohort_retention_pct", "status_report", "kpi_summary", "kpi_cards"]


def dashboard_tables(monthly_revenue: DataFrame, customer_metrics: DataFrame,
                     analytics: dict[str, DataFrame], highlight: str) -> dict[str, DataFrame]:
    """The twelve report tables by name, from derived tables and analytics."""
    summary = reports.kpi_summary(monthly_revenue, customer_metrics)
    retention = analytics["monthly_cohort_retention"]
    return {
        "revenue_trend": reports.revenue_trend(monthly_revenue),
        "top_products_report": reports.top_products_report(
            analytics["top_products_by_revenue"], highlight),
        "category_margin": reports.category_margin(analytics["revenue_by_category"]),
        "segment_share": reports.segment_share(analytics["customer_segment_distribution"]),
        "region_report": reports.region_report(analytics["revenue_by_region"]),
        "channel_report": reports.channel_report(analytics["acquisition_channel_performance"]),
        "aov_trend": reports.aov_trend(monthly_revenue),
        "cohort_matrix": cohorts.cohort_matrix(retention),
        "cohort_retention_pct": cohorts.cohort_retention_pct(retention),
        "status_report": reports.status_report(analytics["order_status_breakdown"]),
        "kpi_summary": summary,
        "kpi_cards": reports.kpi_cards(summary),
    }
