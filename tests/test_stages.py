"""Single stages: each starts from stored tables, and a bad call changes nothing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyspark import jobs
from tallyspark.plans import stages
from tallyspark.sources.raw import RetailTables


def test_each_stage_counts_its_tables(spark, odd_dir, work_dir):
    rows = jobs.run_stages(spark, odd_dir, work_dir=work_dir).collect()
    assert [(r.stage, r.table_name) for r in rows] == [(s, t) for s, names in stages.TABLES.items() for t in names]
    assert len(rows) == 29
    again = stages.run_stage(spark, "transform", "no raw tables here", work_dir, jobs.DEFAULT_AS_OF, "Audio")
    assert again.collect() == [r for r in rows if r.stage == "transform"]


def test_unknown_stage_or_missing_inputs_change_nothing(spark, small_dir, work_dir):
    with pytest.raises(ValueError, match="unknown stage"):
        stages.run_stage(spark, "publish", small_dir, work_dir, jobs.DEFAULT_AS_OF, "Audio")
    with pytest.raises(AnalysisException):
        stages.run_stage(spark, "analyse", small_dir, work_dir, jobs.DEFAULT_AS_OF, "Audio")
    assert not list(Path(work_dir).iterdir())


def test_transform_rests_on_loaded_rows(spark, odd_dir, work_dir):
    result = jobs.transform_loaded_tables(spark, odd_dir, work_dir=work_dir).collect()
    loaded = jobs.Derived(RetailTables(**stages.stored(spark, work_dir, "ingest")))
    assert result == loaded.monthly_revenue.orderBy("year_month").collect()
