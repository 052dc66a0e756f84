"""Incremental merge of daily landed order and line batches.

Batches are the calendar days of ``loaded_at``.  Each run merges the pending
days into the stored current orders (partitioned by order month, so only the
months the new rows touch are rewritten) and appends the new distinct lines,
then records the days in a ledger.  The ledger write is the commit point: a
run stopped before it leaves the ledger unchanged, so the restart merges the
same days again - which changes nothing already merged, because keeping each
order's latest version and each line once is idempotent - and no day is
merged twice or skipped.  The last merged day stays open: rows that land later on
it are merged by the next run, as are rows without a ``loaded_at``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.operators.versions import current_orders
from tallyspark.streaming.store import AppendOnlyLineStore, MonthlyOrderStore

LEDGER_SCHEMA = T.StructType([T.StructField("batch_day", T.DateType()),
                              T.StructField("run_key", T.LongType())])


def merged_days(spark: SparkSession, store_dir: str) -> set:
    """Days already merged into the store."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{store_dir.rstrip('/')}/_ledger")
    except AnalysisException:
        return set()
    return {r["batch_day"] for r in ledger.select("batch_day").distinct().collect()} - {None}


def next_run_key(spark: SparkSession, store_dir: str) -> int:
    """One more than the highest run in the ledger."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{store_dir.rstrip('/')}/_ledger")
    except AnalysisException:
        return 1
    return (ledger.agg(F.max("run_key")).first()[0] or 0) + 1


def order_store(spark: SparkSession, store_dir: str) -> MonthlyOrderStore:
    return MonthlyOrderStore(spark, f"{store_dir.rstrip('/')}/orders", schemas.SHOP_ORDERS)


def line_store(spark: SparkSession, store_dir: str) -> AppendOnlyLineStore:
    return AppendOnlyLineStore(spark, f"{store_dir.rstrip('/')}/lines", schemas.ORDER_ITEMS)


def merge_batches(spark: SparkSession, landed_orders: DataFrame, landed_lines: DataFrame,
                  store_dir: str, max_batches: int | None = None) -> DataFrame:
    """Merge pending landed days into the stored current orders and lines.

    ``max_batches`` limits how many new days one run merges (all when None).  The
    list of landed days has one row per calendar day, so it is collected.
    Returns the current orders after the run.
    """
    store = store_dir.rstrip("/")
    orders, lines = order_store(spark, store), line_store(spark, store)
    done = merged_days(spark, store)
    day = F.to_date("loaded_at")
    landed = sorted(r["d"] for r in landed_orders.select(day.alias("d"))
                    .union(landed_lines.select(day.alias("d"))).distinct().collect()
                    if r["d"] is not None)
    pending = [d for d in landed if d not in done]
    if max_batches is not None:
        pending = pending[:max_batches]
    pending = ([max(done)] if done else []) + pending
    undated = F.col("loaded_at").isNull()
    if pending or not landed_orders.where(undated).isEmpty() or not landed_lines.where(undated).isEmpty():
        # The run key counts the runs in the ledger, so a restarted run writes
        # to the same line partition it started and no run to another's.
        run_key = next_run_key(spark, store)
        in_run = F.coalesce(day.isin(pending), F.lit(True))
        orders.upsert(landed_orders.where(in_run), current_orders)
        lines.append(landed_lines.where(in_run), run_key)
        spark.createDataFrame([(d, run_key) for d in pending or [None]], LEDGER_SCHEMA) \
            .write.mode("append").parquet(f"{store}/_ledger")
    return orders.read()
