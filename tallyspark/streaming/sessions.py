"""Sessions of site events, kept up to date while events stream in.

Events may come with any lateness, and a late one can join two sessions, so no
watermark may close a session.  Distinct events are kept by day.  A batch works
out the sessions of only the days it touched, each day for itself; reading the
result joins those that go on past midnight.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.streaming.store import MonthTable

DAY = "event_day"
GAP = timedelta(minutes=30)
SESSIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
    T.StructField("purchases", T.LongType()),
])


def joined(pieces: DataFrame, *within: str) -> DataFrame:
    """Join a user's pieces of sessions that start less than ``GAP`` after the one before."""
    keys = ["user_id", *within]
    order = Window.partitionBy(*keys).orderBy("session_start")
    before = F.lag("session_end").over(order)
    new = F.when(F.col("session_start") < before + F.lit(GAP), 0).otherwise(1)
    return (pieces.withColumn("new", new).withColumn("number", F.sum("new").over(order))
            .groupBy(*keys, "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("number"))


def day_sessions(events: DataFrame) -> DataFrame:
    """Sessions within each day.

    Events of one half hour of the clock always share a session.  They are summed
    first, so even the busiest user has at most 48 rows a day to put in order.
    """
    purchase = F.when(F.col("event_type") == "purchase", 1).otherwise(0)
    pieces = (events.distinct().groupBy("user_id", DAY, F.hour("ts").alias("hour"), (F.minute("ts") >= 30).alias("half"))
              .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                   F.count(F.lit(1)).alias("events"), F.sum(purchase).alias("purchases")))
    return joined(pieces, DAY)


def across_midnight(sessions: DataFrame) -> DataFrame:
    """Join sessions of neighbouring days; only those near midnight are compared."""
    midnight = F.to_date("session_start").cast("timestamp_ntz")
    near = (F.col("session_start") < midnight + F.lit(GAP)) | (
        F.col("session_end") + F.lit(GAP) > midnight + F.lit(timedelta(days=1)))
    columns = SESSIONS.fieldNames()
    return joined(sessions.where(near)).select(columns).union(sessions.where(~near).select(columns))


def session_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the stream over what has arrived and return all sessions so far.

    Rows without a time or user belong to no session.  ``root`` keeps the progress:
    a run that stopped goes on where it was, and a repeated batch changes nothing.
    """
    root = root.rstrip("/")
    table = MonthTable(spark, f"{root}/sessions", SESSIONS, DAY)
    stored = T.StructType([*schemas.EVENTS, T.StructField("batch_id", T.LongType()), T.StructField(DAY, T.StringType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each batch owns a folder, which a repeat of the batch writes again.
        (batch.where("ts is not null and user_id is not null").withColumn(DAY, F.to_date("ts").cast("string"))
         .write.mode("overwrite").partitionBy(DAY).parquet(f"{root}/events/batch_id={batch_id}"))
        try:
            events = spark.read.schema(stored).parquet(f"{root}/events")
        except AnalysisException:  # no event so far
            return
        days = [r[DAY] for r in events.where(F.col("batch_id") == batch_id).select(DAY).distinct().collect()]
        table.replace(day_sessions(events.where(F.col(DAY).isin(days)).drop("batch_id")), days)

    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return across_midnight(table.read())
