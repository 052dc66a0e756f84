"""Stores updated one batch at a time: tables by order month, and append-only
order lines.

A batch writes the months it touches as a new version, beside the old ones, and
then adds one small file that names the months and the version.  Readers follow
those files, so a month that became empty reads as empty, and a batch that
stops before its last write changes nothing.  Replaying a batch gives the same
tables, as the latest version of each order and each line counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "order_month"


class MonthTable:
    """A table by order month whose months are replaced together or not at all.

    Another ``period`` column can take the month's part.  Old versions stay on disk;
    the list of months is small and read whole.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, period: str = MONTH):
        self.spark = spark
        self.path = path.rstrip("/")
        self.period = period
        self.schema = T.StructType([f for f in schema if f.name != period] + [T.StructField(period, T.StringType())])
        self.log_schema = T.StructType([T.StructField(period, T.StringType()), T.StructField("version", T.LongType()),
                                        T.StructField("source", T.LongType())])

    def versions(self) -> dict[str | None, int]:
        """The committed version of each month."""
        try:
            rows = self.spark.read.schema(self.log_schema).json(f"{self.path}/months").collect()
        except AnalysisException:
            return {}
        return {r[self.period]: r["version"] for r in sorted(rows, key=lambda r: r["version"])}

    def stale(self, source: MonthTable) -> list:
        """Months of ``source`` that changed since this table was last built from it."""
        try:
            built = self.spark.read.schema(self.log_schema).json(f"{self.path}/months").agg(F.max("source")).first()[0] or 0
        except AnalysisException:
            built = 0
        return [month for month, version in source.versions().items() if version > built]

    def read(self, months: list | None = None) -> DataFrame:
        by_version: dict[int, list] = {}
        for month, version in self.versions().items():
            if months is None or month in months:
                by_version.setdefault(version, []).append(month)
        if not by_version:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema, T.StructField("version", T.LongType())])
        wanted = F.lit(False)
        for version, own in by_version.items():
            held = F.coalesce(F.col(self.period).isin([m for m in own if m is not None]), F.lit(False))
            if None in own:
                held = held | F.col(self.period).isNull()
            wanted = wanted | ((F.col("version") == version) & held)
        return (self.spark.read.schema(stored).option("basePath", f"{self.path}/data")
                .parquet(f"{self.path}/data").where(wanted).drop("version"))

    def replace(self, rows: DataFrame, months: list, source: MonthTable | None = None) -> None:
        """Make ``rows``, built from ``source`` if given, the whole contents of ``months``."""
        if not months:
            return
        version = max(self.versions().values(), default=0) + 1
        built = max(source.versions().values(), default=0) if source else 0
        (rows.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(self.period)
         .parquet(f"{self.path}/data/version={version}"))
        (self.spark.createDataFrame([(m, version, built) for m in months], self.log_schema).coalesce(1)
         .write.mode("append").json(f"{self.path}/months"))


class MonthlyOrderStore:
    """Current orders (latest version per order_id) by order month.

    New order rows land mostly in recent months, so an upsert rewrites only
    the months its rows fall in, plus any month still holding an older
    version of one of its orders (found by reading just the order_id column
    and the partition value).
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.schema = schema
        self.table = MonthTable(spark, path, schema)

    def read(self, months: list | None = None, keep_month: bool = False) -> DataFrame:
        stored = self.table.read(months)
        return stored if keep_month else stored.drop(MONTH)

    def upsert(self, batch: DataFrame, latest) -> list:
        """Merge ``batch`` with ``latest(rows) -> one row per order_id`` and
        return the touched months (one value per calendar month)."""
        month = F.date_format("order_date", "yyyy-MM")
        incoming = latest(batch.select(*self.schema.fieldNames()))
        moved = self.table.read().select("order_id", MONTH).join(
            incoming.select("order_id"), "order_id", "left_semi").select(MONTH)
        touched = [r[MONTH] for r in incoming.select(month.alias(MONTH)).union(moved).distinct().collect()]
        combined = self.read(touched).unionByName(incoming)
        self.table.replace(latest(combined).withColumn(MONTH, month), touched)
        return touched


class AppendOnlyLineStore:
    """Distinct order lines, appended one partition per batch.

    A batch keeps only item_ids not already stored by another batch, so the
    store never rewrites earlier data and a replayed batch rewrites only its
    own partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.stored_schema = T.StructType(list(schema.fields)
                                          + [T.StructField("batch_id", T.LongType())])

    def read(self) -> DataFrame:
        try:
            stored = self.spark.read.schema(self.stored_schema).parquet(f"{self.path}/data")
        except AnalysisException:
            stored = self.spark.createDataFrame([], self.stored_schema)
        return stored.drop("batch_id")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*self.schema.fieldNames()).dropDuplicates(["item_id"])
        try:
            earlier = (self.spark.read.schema(self.stored_schema).parquet(f"{self.path}/data")
                       .where(F.col("batch_id") != batch_id).select("item_id"))
            incoming = incoming.join(earlier, "item_id", "left_anti")
        except AnalysisException:
            pass
        (incoming.select(*self.schema.fieldNames()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.path}/data"))
