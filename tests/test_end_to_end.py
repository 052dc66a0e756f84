"""The end-to-end run stores every stage, restarts without redoing finished
stages, and ends with the same KPI cards as the standalone query."""

from __future__ import annotations

import datetime as dt

from tallyspark import jobs
from tallyspark.plans import run_all
from tallyspark.sources.raw import read_retail

AS_OF = dt.date(2026, 1, 1)


def test_run_restart_and_stage_alone(spark, small_dir, work_dir):
    first = [tuple(r) for r in jobs.end_to_end_run(spark, small_dir, AS_OF, work_dir).collect()]
    assert first == [tuple(r) for r in
                     jobs.kpi_cards(spark, small_dir).orderBy("position").collect()]
    for stage in ["ingest", "refresh", "analytics", "dashboard"]:
        assert run_all._finished(spark, work_dir)[1][stage] == AS_OF.isoformat()
    # A second run finds every stage done and returns the stored cards.
    again = [tuple(r) for r in jobs.end_to_end_run(spark, small_dir, AS_OF, work_dir).collect()]
    assert again == first
    # The dashboard stage alone rebuilds from the stored outputs before it.
    tables = run_all.run_dashboard(spark, work_dir, "Audio")
    assert sorted(tuple(r) for r in tables["kpi_cards"].collect()) == sorted(first)
    counts = spark.read.parquet(f"{work_dir}/derived/monthly_revenue").count()
    assert counts == jobs.monthly_revenue(spark, small_dir).count()
    assert read_retail(spark, small_dir).shop_orders.count() > 0
