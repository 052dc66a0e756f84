"""Quality checks find planted faults; ingest only replaces passing tables;
quarantine accounts for every row; derived refreshes are repeatable."""

from __future__ import annotations

import datetime as dt

from fixture import fixture_tables
from tallyspark import schemas
from tallyspark.operators import quality
from tallyspark.plans import ingest, refresh
from tallyspark.sources import csv
from tallyspark.sources.raw import RetailTables, read_retail

T0 = dt.datetime(2024, 6, 1)


def _faulty(spark) -> RetailTables:
    base = fixture_tables(spark)
    # Made-up faults: a repeated shopper row, a shared email, a NULL name, an
    # unknown product and a repeated line.
    shoppers = base.shoppers.unionByName(spark.createDataFrame([
        (1, "Ann", "ann@example.com", 30, "F", "North", "Email", dt.date(2024, 1, 5)),
        (9, None, "ann@example.com", 20, "F", "North", "Email", dt.date(2024, 1, 6)),
    ], schemas.SHOPPERS))
    items = base.order_items.unionByName(spark.createDataFrame([
        (1, 1, 1, 1, 100.0, 0, 100.0, T0), (99, 1, 77, 1, 5.0, 0, 5.0, T0),
    ], schemas.ORDER_ITEMS))
    return RetailTables(shoppers, base.products, base.shop_orders, items)


def test_checks_count_planted_faults(spark):
    t = _faulty(spark).as_dict()
    pk = {r["table_name"]: r["violations"] for r in quality.primary_key_report(t).collect()}
    assert pk == {"shoppers": 1, "products": 0, "shop_orders": 0, "order_items": 1}
    emails = quality.unique_email_report(t["shoppers"]).collect()
    assert [(r["email"], r["rows"], r["customers"]) for r in emails] == [
        ("ann@example.com", 3, 2)]
    nulls = {(r["table_name"], r["column_name"]): r["nulls"]
             for r in quality.not_null_report(t).collect()}
    assert len(nulls) == 14 and nulls[("shoppers", "name")] == 1
    fk = {(r["child_table"], r["child_column"]): (r["violations"], r["missing_keys"])
          for r in quality.foreign_key_report(t).collect()}
    assert fk[("order_items", "product_id")] == (1, 1)
    assert fk[("shop_orders", "customer_id")] == (0, 0)


def test_quarantine_accounts_for_every_row(spark, odd_dir, work_dir):
    raw = read_retail(spark, odd_dir)
    counts = ingest.quarantine_ingest(spark, raw, work_dir).collect()
    for name, df in raw.as_dict().items():
        assert sum(r["rows"] for r in counts if r["table_name"] == name) == df.count()
    loaded = spark.read.parquet(f"{work_dir}/shop_orders")
    assert loaded.count() == loaded.select("order_id").distinct().count()


def test_refresh_is_repeatable(spark, small_dir, work_dir):
    raw = read_retail(spark, small_dir)
    first = {r["table_name"]: r["rows"] for r in
             refresh.refresh_derived_tables(spark, raw, f"{work_dir}/a").collect()}
    refresh.refresh_derived_tables(spark, raw, f"{work_dir}/b")
    for name in refresh.DERIVED:
        a = spark.read.parquet(f"{work_dir}/a/{name}")
        b = spark.read.parquet(f"{work_dir}/b/{name}")
        assert a.count() == first[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert spark.read.option("header", "true").csv(f"{work_dir}/a/monthly_revenue_csv") \
        .count() == first["monthly_revenue"]


def test_refresh_stores_compressed_csv_copies(spark, small_dir, work_dir):
    refresh.refresh_derived_tables(spark, read_retail(spark, small_dir), work_dir)
    for name in refresh.DERIVED:
        table = spark.read.parquet(f"{work_dir}/{name}")
        copy = csv.read_csv(spark, f"{work_dir}/{name}_csv", table.schema)
        assert copy.exceptAll(table).isEmpty() and table.exceptAll(copy).isEmpty()
        assert all(file.endswith(".csv.gz") for file in copy.inputFiles())


def test_plans_stay_on_the_jvm(spark, small_dir):
    from tallyspark import jobs
    for name in ["revenue_by_category", "customer_360", "monthly_revenue",
                 "acquisition_channel_performance"]:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan() \
            .toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan


def _window_partition_specs(plan: str) -> list[str]:
    """The partition spec text of every Window node in a plan string."""
    specs = []
    for line in plan.splitlines():
        text = line.lstrip(" :+-")
        if not text.startswith("Window ["):
            continue
        groups, depth, start = [], 0, None
        for i, ch in enumerate(text):
            if ch == "[":
                if depth == 0:
                    start = i
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(text[start + 1:i])
        specs.append(groups[1] if len(groups) == 3 else "")
    return specs


def test_no_unpartitioned_window_over_customers_or_facts(spark, small_dir):
    from tallyspark import jobs
    for name in ["customer_metrics", "frequency_rank", "rfm_quintile_scores", "customer_360",
                 "orders_enriched", "map_driver_order_items", "revenue_by_category"]:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan() \
            .toString()
        specs = _window_partition_specs(plan)
        assert all(specs), f"{name} has an unpartitioned window"
    # The month-over-month change is the one unpartitioned window, and it runs
    # over one row per month after aggregation; the helper does see it.
    monthly = jobs.monthly_revenue(spark, small_dir)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "" in _window_partition_specs(monthly)
