"""Streaming maintenance of current orders, status counts and monthly
revenue.

Order rows and lines may land in any order and any lateness, and orders are
corrected by later versions, so nothing can be dropped by a watermark.
Instead each micro-batch upserts into stores (see ``store``) and recomputes
derived figures only for the partitions it touched: current orders, status
counts and monthly revenue are kept by order month, and lines are appended
once per batch, so a micro-batch rewrites only the months it touched.
Revenue is summed in exact integer cents, so a rebuilt month equals the batch
result for that month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.functions.money import cents, dollars, r2
from tallyspark.operators.enrich import items_enriched, order_totals
from tallyspark.operators.versions import current_orders
from tallyspark.streaming.store import MONTH, AppendOnlyLineStore, MonthlyOrderStore, MonthTable

ORDER_REQUIRED = ["customer_id", "order_date", "status"]


def read_order_stream(spark: SparkSession, data_dir: str, table: str = "shop_orders",
                      max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landed table with its declared schema."""
    reader = spark.readStream.schema(schemas.EVENTS if table == "events" else schemas.SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The path matches single files and folders of part files alike.
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


def _first_missing(cols: list[str]) -> F.Column:
    reason = None
    for c in cols:
        reason = (F.when(F.col(c).isNull(), f"missing {c}") if reason is None
                  else reason.when(F.col(c).isNull(), f"missing {c}"))
    return reason


def _run(query_df: DataFrame, handler, checkpoint: str) -> None:
    (query_df.writeStream.foreachBatch(handler)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_order_store(spark: SparkSession, root: str) -> MonthlyOrderStore:
    return MonthlyOrderStore(spark, f"{root}/current_orders", schemas.SHOP_ORDERS)


def ingest_order_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Quarantine order rows missing a required value and upsert the rest
    into the month-partitioned current-orders store; returns the stored
    current orders."""
    root = root.rstrip("/")
    store = current_order_store(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ORDER_REQUIRED])
        (batch.where(missing).withColumn("reason", _first_missing(ORDER_REQUIRED))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/quarantine"))
        store.upsert(batch.where(~missing), current_orders)

    _run(stream, handle, f"{root}/_checkpoint")
    return store.read()


def status_counts_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep current orders per exact status text; returns (status, orders).

    Counts are kept per (order month, status); a micro-batch recounts only the
    months its orders touched, and the final roll-up runs over one row per
    month and status.
    """
    root = root.rstrip("/")
    store = current_order_store(spark, root)
    counts = MonthTable(spark, f"{root}/status_counts", T.StructType([
        T.StructField("status", T.StringType()), T.StructField("orders", T.LongType())]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, current_orders)
        touched = counts.stale(store.table)  # also those that a stop left out before
        counts.replace(store.read(touched, keep_month=True).groupBy(MONTH, "status")
                       .agg(F.count(F.lit(1)).alias("orders")), touched, store.table)

    _run(stream, handle, f"{root}/_checkpoint")
    return counts.read().groupBy("status").agg(F.sum("orders").cast("long").alias("orders"))


def _month_rows(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """monthly_revenue's year_month, revenue, profit, orders and
    unique_customers for the given current orders (whole months) and lines."""
    totals = order_totals(items_enriched(lines, products))
    done = (orders.where(F.col("status") == schemas.COMPLETED)
            .join(totals, "order_id", "left"))
    return (done.groupBy(F.col(MONTH).alias("year_month"))
            .agg(r2(dollars(F.coalesce(F.sum(cents("order_revenue")), F.lit(0))))
                 .alias("revenue"),
                 r2(dollars(F.coalesce(F.sum(cents("order_profit")), F.lit(0))))
                 .alias("profit"),
                 F.count(F.lit(1)).alias("orders"),
                 F.countDistinct("customer_id").alias("unique_customers")))


MONTHLY_SCHEMA = T.StructType([T.StructField("year_month", T.StringType()),
                               T.StructField("revenue", T.DoubleType()),
                               T.StructField("profit", T.DoubleType()),
                               T.StructField("orders", T.LongType()),
                               T.StructField("unique_customers", T.LongType())])


def monthly_revenue_stream(spark: SparkSession, orders_stream: DataFrame,
                           lines_stream: DataFrame, products: DataFrame,
                           root: str) -> DataFrame:
    """Keep completed revenue, profit, orders and buyers by month as orders
    and lines stream in; returns the monthly table.

    Orders go to the month-partitioned current-order store and lines to the
    append-only line store.  A micro-batch then recomputes only the months it
    touched: months of its orders (new and superseded versions) and months of
    the orders its new lines belong to.  Those months are rebuilt from the
    stores - orders by partition, lines by a semi-join on order_id - and
    written over their own partitions of the monthly table.
    """
    root = root.rstrip("/")
    o_store = current_order_store(spark, root)
    months = MonthTable(spark, f"{root}/monthly", MONTHLY_SCHEMA)
    l_store = AppendOnlyLineStore(spark, f"{root}/lines", schemas.ORDER_ITEMS)
    order_cols = schemas.SHOP_ORDERS.fieldNames()
    line_cols = schemas.ORDER_ITEMS.fieldNames()
    tagged = (orders_stream.select(F.lit("order").alias("_kind"),
                                   F.struct(*order_cols).alias("o"),
                                   F.lit(None).cast(schemas.ORDER_ITEMS).alias("l"))
              .unionByName(lines_stream.select(F.lit("line").alias("_kind"),
                                               F.lit(None).cast(schemas.SHOP_ORDERS).alias("o"),
                                               F.struct(*line_cols).alias("l"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        o_store.upsert(batch.where(F.col("_kind") == "order").select("o.*"), current_orders)
        touched = set(months.stale(o_store.table))
        new_lines = batch.where(F.col("_kind") == "line").select("l.*")
        l_store.append(new_lines, batch_id)
        line_months = (o_store.read(keep_month=True).select("order_id", MONTH)
                       .join(new_lines.select("order_id").distinct(), "order_id", "left_semi")
                       .select(MONTH).distinct().collect())
        batch.unpersist()
        touched |= {r[MONTH] for r in line_months}
        if touched:
            orders = o_store.read(sorted(touched, key=str), keep_month=True)
            lines = l_store.read().join(orders.select("order_id"), "order_id", "left_semi")
            months.replace(_month_rows(orders, lines, products).withColumn(MONTH, F.col("year_month")),
                           list(touched), o_store.table)

    _run(tagged, handle, f"{root}/_checkpoint")
    return months.read().select(*MONTHLY_SCHEMA.fieldNames())
