"""Exact global ranks and quintile bins without a single-partition window.

A window ordered over a whole table runs in one task.  Instead the rows are
range-partitioned on (value, tie-break) so that even one value holding a third
of all rows is spread over many ranges, the ranges are materialised once with
a reliable checkpoint (range boundaries are sampled, so both passes must see
the same assignment), each range is counted, and the running offsets - one
small row per range - are broadcast back.  Inside a range an ordinary window
finishes the job.

Only the per-range statistics reach the driver: one row per range, and the
number of ranges is the row count divided by ``rows_per_range``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.session import checkpoint_root

DEFAULT_ROWS_PER_RANGE = 2_000_000


def range_offsets(ranges: list[tuple]) -> list[tuple]:
    """(range, rows before it, earlier rows that hold its lowest value, that value).

    ``ranges`` has, in order, each range's number, rows, lowest and highest value
    and how many rows hold the highest.
    """
    offsets, start, last, ties = [], 0, None, 0
    for number, rows, low, high, top in ranges:
        before = ties if start and low == last else 0
        offsets.append((number, start, before, low))
        ties = before + rows if low == high else top
        start, last = start + rows, high
    return offsets


def add_exact_rank(df: DataFrame, value: str, tiebreak: str | list[str], prefix: str,
                   rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                   n: int | None = None) -> tuple[DataFrame, int]:
    """Add ``{prefix}_pos`` and ``{prefix}_lt`` to every row.

    ``_pos`` is the 1-based position in ascending (value, *tiebreak) order
    (NULLs first), so with a unique tie-break it is a gap-free rank, and
    ``_pos - _lt`` numbers the rows within each value from 1.  ``_lt`` counts rows whose
    value is strictly smaller, so equal values share it.  ``value`` must not be
    NULL.  Pass ``n`` when the row count is already known.  Returns the new
    DataFrame and the row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if n is None:
        n = df.count()
    ranges = max(1, math.ceil(n / max(1, rows_per_range)))
    order = [F.col(value)] + [F.col(c) for c in
                              ([tiebreak] if isinstance(tiebreak, str) else tiebreak)]
    ranged = (df.repartitionByRange(ranges, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))

    stats = (ranged.groupBy("_range")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.min(value).alias("lo"), F.max(value).alias("hi"))
             .collect())
    stats.sort(key=lambda r: r["_range"])
    # Rows that hold each range's highest value: the next range may start with it.
    tops = spark.createDataFrame([(s["_range"], s["hi"]) for s in stats], T.StructType([
        T.StructField("_range", T.IntegerType()), T.StructField("_hi", df.schema[value].dataType)]))
    counts = {r["_range"]: r["count"] for r in (
        ranged.join(F.broadcast(tops), "_range").where(F.col(value) == F.col("_hi"))
        .groupBy("_range").count().collect())}
    offsets = range_offsets([(s["_range"], s["rows"], s["lo"], s["hi"], counts.get(s["_range"], 0)) for s in stats])
    offset_schema = T.StructType([
        T.StructField("_range", T.IntegerType()),
        T.StructField("_start", T.LongType()),
        T.StructField("_ties_before", T.LongType()),
        T.StructField("_range_lo", df.schema[value].dataType),
    ])
    offset_df = spark.createDataFrame(offsets, offset_schema)

    within = Window.partitionBy("_range").orderBy(*order)
    local_pos = F.row_number().over(within)
    by_value = Window.partitionBy("_range").orderBy(F.col(value))
    local_lt = F.rank().over(by_value) - 1
    ranked = (ranged
              .withColumn("_local_pos", local_pos)
              .withColumn("_local_lt", local_lt)
              .join(F.broadcast(offset_df), "_range")
              .withColumn(f"{prefix}_pos", F.col("_start") + F.col("_local_pos"))
              .withColumn(f"{prefix}_lt",
                          F.col("_start") + F.col("_local_lt")
                          - F.when(F.col(value) == F.col("_range_lo"),
                                   F.col("_ties_before")).otherwise(F.lit(0)))
              .drop("_range", "_start", "_ties_before", "_local_pos", "_local_lt",
                    "_range_lo"))
    return ranked, n


def quintile_bin(lt: str | F.Column, n: int, bins: int = 5) -> F.Column:
    """Bin 1..bins from the count of strictly smaller values, matching a
    quantile cut with right-closed bins: max(1, ceil(bins x L / (n - 1))).

    Equal values share a bin; one row gets bin 1.
    """
    lt_col = F.col(lt) if isinstance(lt, str) else lt
    if n <= 1:
        return F.lit(1)
    numerator = lt_col * bins + (n - 2)
    ceil_div = ((numerator - F.pmod(numerator, F.lit(n - 1))) / (n - 1)).cast("int")
    return F.greatest(F.lit(1), ceil_div)


DEFAULT_MAX_DISTINCT = 200_000


def add_value_lt(df: DataFrame, value: str, prefix: str, n: int | None = None,
                 max_distinct: int = DEFAULT_MAX_DISTINCT,
                 rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``{prefix}_lt``: the number of rows whose value is strictly smaller.

    When the column has at most ``max_distinct`` distinct values (checked
    with a bounded read), the per-value counts are aggregated map-side, turned
    into running totals and broadcast back - one small table whatever the row
    count.  Otherwise the range-partitioned
    exact rank does the work.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    if counts.limit(max_distinct + 1).count() > max_distinct:
        ranked, _ = add_exact_rank(df, value, df.columns[0], prefix,
                                   rows_per_range=rows_per_range, n=n)
        return ranked.drop(f"{prefix}_pos")
    # At most max_distinct rows: a running total over one partition is cheap.
    before = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lookup = counts.select(value, F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .cast("long").alias(f"{prefix}_lt"))
    return df.join(F.broadcast(lookup), value)


def add_prefix_sum(df: DataFrame, order_col: str, weight_col: str, prefix: str,
                   rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                   n: int | None = None) -> DataFrame:
    """Add ``{prefix}_start``: the sum of ``weight_col`` over all rows before
    this one in ``order_col`` order (which must be unique).

    Same plan as :func:`add_exact_rank`: range partitions are materialised
    once, their totals (one row per range) become offsets, and a window inside
    each range adds the running sum.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if n is None:
        n = df.count()
    ranges = max(1, math.ceil(n / max(1, rows_per_range)))
    ranged = (df.repartitionByRange(ranges, F.col(order_col))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = sorted(ranged.groupBy("_range").agg(F.sum(weight_col).alias("w")).collect(),
                    key=lambda r: r["_range"])
    offsets, start = [], 0
    for r in totals:
        offsets.append((r["_range"], start))
        start += r["w"] or 0
    offset_df = spark.createDataFrame(offsets, "_range int, _offset long")
    running = (Window.partitionBy("_range").orderBy(F.col(order_col))
               .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged
            .withColumn("_before", F.coalesce(F.sum(weight_col).over(running), F.lit(0)))
            .join(F.broadcast(offset_df), "_range")
            .withColumn(f"{prefix}_start", F.col("_offset") + F.col("_before"))
            .drop("_range", "_offset", "_before"))
