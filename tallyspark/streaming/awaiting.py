"""Orders whose lines have not landed in time, raised once while streams run.

Spark's stream state keeps three times for each order: when it landed, when its first
line did, and its latest row.  Orders that still wait for a line, a few days' worth,
are handed from batch to batch, so that a batch reads no history.  Days have to
arrive in order; rows of a day may come in any order.

The state of every order is kept, as a correction may land at any time.  On a
cluster, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
provider, which keeps it on disk.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAIT = timedelta(hours=72)
RAISED = "order_id long, landed_at timestamp_ntz, due_at timestamp_ntz"


def orders_without_timely_lines(spark: SparkSession, orders: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Run both streams over what has arrived and return all orders raised so far.

    An order lands with its first row.  It is due 72 hours later, and is raised if no
    line of it has landed by then, once a row of a later day than the due day has
    arrived.  Lines may land before their order.  ``root`` keeps progress and results:
    a restart raises no order twice and misses none.  Rows without an order id or
    landing time are left out.
    """
    root = root.rstrip("/")
    missing = F.lit(None).cast("timestamp_ntz")
    rows = orders.select("order_id", F.col("loaded_at").alias("order_at"), missing.alias("line_at")).union(
        lines.select("order_id", missing, "loaded_at"))
    times = (rows.where("order_id is not null and coalesce(order_at, line_at) is not null").groupBy("order_id")
             .agg(F.min("order_at").alias("landed_at"), F.min("line_at").alias("line_at"),
                  F.max(F.coalesce("order_at", "line_at")).alias("latest")))

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        waiting, judged = spark.createDataFrame([], RAISED), None
        if batch_id:
            waiting = spark.read.schema(RAISED).parquet(f"{root}/orders/batch_id={batch_id - 1}/raised=false")
            judged = spark.read.schema("day date").json(f"{root}/days/batch_id={batch_id - 1}").first().day
        days = [d for d in (judged, changed.agg(F.to_date(F.max("latest"))).first()[0]) if d]
        due_at = F.col("landed_at") + F.lit(WAIT)
        late = changed.where("landed_at is not null").where(F.col("line_at").isNull() | (F.col("line_at") > due_at))
        late = late.select("order_id", "landed_at", due_at.alias("due_at"))
        if judged:  # a correction of an order that was judged before raises nothing
            late = late.where(F.to_date("due_at") >= F.lit(judged))
        late = late.union(waiting.join(changed.select("order_id"), "order_id", "left_anti"))
        today = max(days, default=None)
        for raised in (True, False):
            certain = F.to_date("due_at") < F.lit(today)
            # Each batch owns its folders, which a repeat of the batch writes again.
            (late.where(certain if raised else ~certain).write.mode("overwrite")
             .parquet(f"{root}/orders/batch_id={batch_id}/raised={str(raised).lower()}"))
        spark.createDataFrame([(today,)], "day date").write.mode("overwrite").json(f"{root}/days/batch_id={batch_id}")
        changed.unpersist()

    (times.writeStream.foreachBatch(handle).outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    stored = spark.read.schema(f"{RAISED}, batch_id long, raised boolean").parquet(f"{root}/orders")
    return stored.where("raised").select("order_id", "landed_at", "due_at")
