"""Run one stage at a time, each from the tables that the stages before it stored.

``ingest`` loads the rows that pass the checks and sets the others aside;
``transform``, ``analyse`` and ``visualise`` never look at the raw tables again.
A stage opens all its inputs before it writes anything, and replaces its own
tables, so it can be run again at any time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans import analyse, dashboard, ingest, refresh
from tallyspark.sources.raw import RetailTables, read_retail

TABLES = {"ingest": list(schemas.SCHEMAS), "transform": refresh.DERIVED,
          "analyse": analyse.ANALYTICS, "visualise": dashboard.REPORTS}


def stored(spark: SparkSession, work: str, stage: str) -> dict[str, DataFrame]:
    """The tables that a stage stored, by name; fails when one is missing."""
    return {name: spark.read.parquet(f"{work.rstrip('/')}/{stage}/{name}") for name in TABLES[stage]}


def run_stage(spark: SparkSession, stage: str, data_dir: str, work: str, as_of: date,
              highlight: str) -> DataFrame:
    """Run ``stage`` and return the row count of each table it stored."""
    if stage not in TABLES:
        raise ValueError(f"unknown stage {stage!r}; there are {', '.join(TABLES)}")
    out = f"{work.rstrip('/')}/{stage}"
    if stage == "ingest":
        ingest.quarantine_ingest(spark, read_retail(spark, data_dir), out)
    elif stage == "transform":
        refresh.refresh_derived_tables(spark, RetailTables(**stored(spark, work, "ingest")), out)
    elif stage == "analyse":
        base, made = stored(spark, work, "ingest"), stored(spark, work, "transform")
        analyse.keep_results(spark, analyse.analytics_results(
            RetailTables(**base), made["customer_metrics"], as_of), out)
    else:
        made, results = stored(spark, work, "transform"), stored(spark, work, "analyse")
        analyse.keep_results(spark, dashboard.dashboard_tables(
            made["monthly_revenue"], made["customer_metrics"], results, highlight), out)
    counts = analyse.result_counts(stored(spark, work, stage), label="table_name")
    return counts.select(F.lit(stage).alias("stage"), "table_name", "rows")
