"""Data-quality checks and audits over the raw exports.

The stored schema declares keys, required columns and references; Spark file
sources enforce none of them, so these checks measure every violation.  Each
check is one aggregation per table (with partial aggregation before the
shuffle), and the per-table results are unioned into a small report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.money import cents, priced_total
from tallyspark.operators.dims import bounded_broadcast
from tallyspark.operators.versions import current_orders, distinct_lines


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, how far its first column is from being a primary key.

    violations = rows - distinct non-NULL keys, so k rows sharing a value add
    k - 1 and each NULL key adds 1.
    """
    frames = []
    for name, df in tables.items():
        key = schemas.KEYS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_key.agg(
            F.sum("n").alias("rows"),
            F.count(F.col(key)).alias("distinct_keys"),
            F.sum(F.when(F.col(key).isNull(), F.col("n"))).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                 F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                 F.col("distinct_keys").cast("long"),
                 F.coalesce(F.col("null_keys"), F.lit(0)).cast("long").alias("null_keys"),
                 F.col("repeated_keys").cast("long")))
    report = _union(frames)
    return report.withColumn("violations", F.col("rows") - F.col("distinct_keys"))


def unique_email_report(shoppers: DataFrame) -> DataFrame:
    """Every exact email text held by more than one shoppers row."""
    return (shoppers.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("customer_id").alias("customers"))
            .where(F.col("rows") > 1))


def not_null_report(tables: dict[str, DataFrame],
                    checked: list[tuple[str, str]] | None = None) -> DataFrame:
    """NULL counts of required columns, one aggregation per table."""
    checked = checked or schemas.NOT_NULL_CHECKED
    frames = []
    for name in dict.fromkeys(t for t, _ in checked):
        cols = [c for t, c in checked if t == name]
        counts = tables[name].agg(*[
            F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("nulls")) for c in cols])).alias("r")).select("r.*"))
    return _union(frames)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference no parent row holds, and the
    number of such distinct values, for each declared reference."""
    frames = []
    for child, column, parent, parent_column in schemas.REFERENCES:
        keys = tables[parent].select(F.col(parent_column).alias(column)).distinct()
        if parent == "products":
            keys = bounded_broadcast(keys)
        orphans = (tables[child].select(column)
                   .where(F.col(column).isNotNull())
                   .join(keys, column, "left_anti"))
        frames.append(orphans.agg(
            F.count(F.lit(1)).alias("violations"),
            F.countDistinct(column).alias("missing_keys"),
        ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                 F.lit(parent).alias("parent_table"), "violations", "missing_keys"))
    return _union(frames)


def row_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows of each table."""
    return duplicate_profile(tables).select("table_name", "rows", "distinct_rows")


def duplicate_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows, distinct rows occurring
    more than once, and first-column values held by several distinct rows."""
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        totals = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                            F.count(F.lit(1)).alias("distinct_rows"),
                            F.count_if(F.col("_n") > 1).cast("long").alias("repeated_groups"))
        conflicts = (groups.where(F.col(key).isNotNull())
                     .groupBy(key).count().where(F.col("count") > 1)
                     .select(F.count(F.lit(1))).scalar())
        frames.append(totals.select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "repeated_groups", conflicts.cast("long").alias("conflicting_keys")))
    return _union(frames)


def normalized_email() -> F.Column:
    """``email`` without surrounding spaces and in lower case.

    Each character is lowered by itself, so a capital sigma gives the same
    letter anywhere in a word and no character turns into two.
    """
    return F.array_join(F.transform(F.split(F.trim(F.col("email")), ""),
                                    lambda c: F.substring(F.lower(c), 1, 1)), "")


def normalized_email_duplicates(shoppers: DataFrame) -> DataFrame:
    """Shoppers whose emails match once surrounding spaces and case are
    ignored: one row per normalized email held by two or more customer ids."""
    return (shoppers.where(F.col("email").isNotNull())
            .select(normalized_email().alias("normalized_email"), "customer_id")
            .groupBy("normalized_email")
            .agg(F.countDistinct("customer_id").alias("customers"),
                 F.min("customer_id").alias("first_customer_id"))
            .where(F.col("customers") >= 2))


def line_total_audit(order_items: DataFrame) -> DataFrame:
    """Distinct lines whose line_total is NULL or differs, to the cent, from
    price x quantity less the discount."""
    expected = priced_total("unit_price", "quantity", "discount_pct")
    return (distinct_lines(order_items)
            .select("item_id", "line_total", expected.alias("expected_total"))
            .where(F.col("line_total").isNull()
                   | (cents("line_total") != cents("expected_total"))))


def late_arrival_profile(shop_orders: DataFrame) -> DataFrame:
    """Rows by days from order date to landing date, and how many of them are
    corrections (not the earliest landing of their order)."""
    rows = shop_orders.distinct()
    # Per-order first landing as an aggregate (combined map-side) joined back,
    # so an order with very many versions never sits in one window partition.
    first = rows.groupBy("order_id").agg(F.min("loaded_at").alias("_first"))
    return (rows.join(first, "order_id")
            .groupBy(F.datediff(F.to_date("loaded_at"), F.col("order_date"))
                     .alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("loaded_at") > F.col("_first")).cast("long")
                 .alias("corrections")))


def status_value_audit(shop_orders: DataFrame) -> DataFrame:
    """Current orders per exact status text, flagging canonical spellings."""
    return (current_orders(shop_orders)
            .groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("canonical",
                        F.coalesce(F.col("status").isin(*schemas.CANONICAL_STATUSES),
                                   F.lit(False))))

