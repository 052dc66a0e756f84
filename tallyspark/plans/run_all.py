"""The end-to-end run: validate, derive, analyse and report for one as_of.

Each stage stores its outputs under the work folder.  A log, only ever added to,
says which stages are finished for which date: a stage first takes back its own
mark and those of later stages.  A restarted run skips finished stages and
rebuilds the others with overwrite, so a stop at any point leaves neither
duplicated nor lost stored rows, and a repeated run stores the same tables.
Any stage can also run alone from the stored outputs of the stage before.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import analyse, dashboard, ingest, refresh
from tallyspark.sources.raw import RetailTables


STAGES = ["ingest", "refresh", "analytics", "dashboard"]
_LOG = "step bigint, stage string, as_of string"


def _finished(spark: SparkSession, work: str) -> tuple[int, dict[str, str | None]]:
    """The last step of the log and the as_of that each stage's tables hold."""
    try:
        rows = spark.read.schema(_LOG).json(f"{work}/_stages").collect()
    except AnalysisException:
        return 0, {}
    rows.sort(key=lambda r: r["step"])
    return (rows[-1]["step"] if rows else 0), {r["stage"]: r["as_of"] for r in rows}


def _log(spark: SparkSession, work: str, stages: list[str], as_of: date | None) -> None:
    step = _finished(spark, work)[0] + 1
    spark.createDataFrame([(step, s, as_of and as_of.isoformat()) for s in stages], _LOG).coalesce(1) \
        .write.mode("append").json(f"{work}/_stages")


def run_ingest(spark: SparkSession, raw: RetailTables, work: str) -> DataFrame:
    report = ingest.ingest_raw_tables(spark, raw, f"{work}/base")
    report.write.mode("overwrite").parquet(f"{work}/checks")
    return spark.read.parquet(f"{work}/checks")


def run_refresh(spark: SparkSession, raw: RetailTables, work: str) -> DataFrame:
    return refresh.refresh_derived_tables(spark, raw, f"{work}/derived")


def run_analytics(spark: SparkSession, raw: RetailTables, work: str,
                  as_of: date) -> dict[str, DataFrame]:
    metrics = spark.read.parquet(f"{work}/derived/customer_metrics")
    return analyse.keep_results(spark, analyse.analytics_results(raw, metrics, as_of),
                                f"{work}/analytics")


def run_dashboard(spark: SparkSession, work: str, highlight: str) -> dict[str, DataFrame]:
    monthly = spark.read.parquet(f"{work}/derived/monthly_revenue")
    metrics = spark.read.parquet(f"{work}/derived/customer_metrics")
    results = {name: spark.read.parquet(f"{work}/analytics/{name}")
               for name in analyse.ANALYTICS}
    tables = dashboard.dashboard_tables(monthly, metrics, results, highlight)
    return analyse.keep_results(spark, tables, f"{work}/reports")


def end_to_end(spark: SparkSession, raw: RetailTables, work: str, as_of: date,
               highlight: str, stage: str | None = None) -> DataFrame:
    """Run the stages in order, skipping those finished for ``as_of``, and return
    the stored KPI cards.

    With ``stage`` only that one runs, from what the stages before it stored,
    and its own result comes back: the checks, the row counts of the derived
    tables, or the names of the stored results.
    """
    work = work.rstrip("/")
    runs = {"ingest": lambda: run_ingest(spark, raw, work), "refresh": lambda: run_refresh(spark, raw, work),
            "analytics": lambda: run_analytics(spark, raw, work, as_of),
            "dashboard": lambda: run_dashboard(spark, work, highlight)}
    result = None
    for k, name in enumerate(STAGES):
        if stage in (None, name) and (stage or _finished(spark, work)[1].get(name) != as_of.isoformat()):
            # Its tables and all that rest on them are out of date from here on.
            _log(spark, work, STAGES[k:], None)
            result = runs[name]()
            _log(spark, work, [name], as_of)
    if stage is None or stage == "dashboard":
        return spark.read.parquet(f"{work}/reports/kpi_cards").orderBy("position")
    return spark.createDataFrame([(n,) for n in result], "name string") if isinstance(result, dict) else result
