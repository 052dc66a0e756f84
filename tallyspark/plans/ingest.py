"""Validated ingest of the raw tables into stored base tables.

All checks run before any write.  A base table is replaced only when its key,
uniqueness and required-value checks find nothing; reference checks only
report.  Base tables are versioned folders committed by a small pointer
(see ``sources.tables.replace_versioned``), so a failed or interrupted write
leaves the previous contents in place.  ``quarantine_ingest`` instead loads what can be loaded at scale and
sets the rest aside with a reason.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators import quality
from tallyspark.session import checkpoint_root
from tallyspark.sources import tables
from tallyspark.sources.raw import RetailTables

LOG = logging.getLogger(__name__)


def check_report(raw: RetailTables) -> DataFrame:
    """One row per check: table_name, check_name, column_name, violations."""
    t = raw.as_dict()
    pk = quality.primary_key_report(t).select(
        "table_name", F.lit("primary_key").alias("check_name"), "column_name", "violations")
    shoppers = t["shoppers"].where(F.col("email").isNotNull())
    unique = shoppers.agg(
        (F.count(F.lit(1)) - F.countDistinct("email")).cast("long").alias("violations")
    ).select(F.lit("shoppers").alias("table_name"), F.lit("unique").alias("check_name"),
             F.lit("email").alias("column_name"), "violations")
    not_null = quality.not_null_report(t).select(
        "table_name", F.lit("not_null").alias("check_name"), "column_name",
        F.col("nulls").alias("violations"))
    fk = quality.foreign_key_report(t).select(
        F.col("child_table").alias("table_name"), F.lit("foreign_key").alias("check_name"),
        F.col("child_column").alias("column_name"), "violations")
    return reduce(DataFrame.unionByName, [pk, unique, not_null, fk])


def ingest_raw_tables(spark: SparkSession, raw: RetailTables, base_dir: str) -> DataFrame:
    """Check every raw table, then replace each base table that passed.

    The check report is small (one row per check) and is collected once to
    decide which tables to write.  Returns the report with ``replaced``.
    """
    report = check_report(raw).cache()
    rows = report.collect()
    blocking = {"primary_key", "unique", "not_null"}
    failed = {r["table_name"] for r in rows if r["check_name"] in blocking and r["violations"]}
    passed = [name for name in schemas.SCHEMAS if name not in failed]
    for name, df in raw.as_dict().items():
        if name in passed:
            written = tables.replace_versioned(df, f"{base_dir.rstrip('/')}/{name}")
            LOG.info("replaced base table %s with %d rows", name, written)
    report.unpersist()
    return spark.createDataFrame(
        [(r["table_name"], r["check_name"], r["column_name"], r["violations"],
          r["table_name"] in passed) for r in rows],
        "table_name string, check_name string, column_name string, violations bigint, "
        "replaced boolean")


def _with_outcomes(name: str, df: DataFrame) -> DataFrame:
    """Distinct rows of one table with their copy count and outcome.

    Whole-row repeats are counted by an aggregate (never a window over the
    copies, which could hold a third of the table), so ``_copies - 1`` rows of
    each group are repeats and one copy carries the outcome.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rules = []
    if name == "shop_orders":
        latest = grouped.groupBy("order_id").agg(F.max("loaded_at").alias("_latest"))
        grouped = grouped.join(latest, "order_id", "left").select(*cols, "_copies", "_latest")
        rules.append((F.col("loaded_at") < F.col("_latest"), "superseded"))
    missing = reduce(lambda a, b: a | b,
                     [F.col(c).isNull() for c in schemas.REQUIRED[name]])
    rules.append((missing, "null_required"))
    outcome = F.when(rules[0][0], rules[0][1])
    for condition, label in rules[1:]:
        outcome = outcome.when(condition, label)
    grouped = grouped.withColumn("_outcome", outcome)
    if name == "shoppers":
        open_rows = grouped.where(F.col("_outcome").isNull())
        first_owner = (open_rows.where(F.col("email").isNotNull())
                       .groupBy("email").agg(F.min("customer_id").alias("_owner")))
        grouped = (grouped.join(first_owner, "email", "left")
                   .withColumn("_outcome", F.when(F.col("_outcome").isNotNull(), F.col("_outcome"))
                               .when(F.col("customer_id") > F.col("_owner"), "duplicate_email"))
                   .select(*cols, "_copies", "_outcome"))
    return (grouped.withColumn("_outcome", F.coalesce(F.col("_outcome"), F.lit("loaded")))
            .select(*cols, "_copies", "_outcome"))


def quarantine_ingest(spark: SparkSession, raw: RetailTables, base_dir: str) -> DataFrame:
    """Give every input row one outcome - repeat, superseded, null_required,
    duplicate_email or loaded - store loaded rows as the base tables and
    quarantined rows with their outcome; return row counts per outcome."""
    checkpoint_root(spark)
    counts = []
    root = base_dir.rstrip("/")
    for name, df in raw.as_dict().items():
        outcomes = _with_outcomes(name, df).checkpoint()  # rows are grouped once for all that follows
        cols = df.columns
        (outcomes.where(F.col("_outcome") == "loaded").select(*cols)
         .write.mode("overwrite").parquet(f"{root}/{name}"))
        (outcomes.where(F.col("_outcome").isin("null_required", "duplicate_email"))
         .select(*cols, F.col("_outcome").alias("outcome"))
         .write.mode("overwrite").parquet(f"{root}/quarantine/{name}"))
        per_outcome = outcomes.groupBy("_outcome").agg(F.count(F.lit(1)).alias("n"))
        repeats = outcomes.agg((F.sum("_copies") - F.count(F.lit(1))).alias("n")).select(
            F.lit("repeat").alias("_outcome"), "n")
        counts.append(per_outcome.unionByName(repeats).where(F.col("n") > 0).select(
            F.lit(name).alias("table_name"), F.col("_outcome").alias("outcome"),
            F.col("n").cast("long").alias("rows")))
    return reduce(DataFrame.unionByName, counts)
