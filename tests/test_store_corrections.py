"""Stores after a second batch: moved orders, emptied months, late rows, stops."""

from datetime import date, datetime

import pytest

from tallyspark import jobs, schemas
from tallyspark.operators import generate
from tallyspark.operators.quality import normalized_email_duplicates
from tallyspark.operators.ranking import range_offsets
from tallyspark.operators.versions import current_orders
from tallyspark.plans import incremental, run_all
from tallyspark.sources.csv import read_csv, write_csv
from tallyspark.streaming import orders as streams


def order(number, day, status, landed):
    return (number, 1, date.fromisoformat(day), status, "Card", 0, landed and datetime.fromisoformat(landed))


# Orders made up for the test: 1 moves from January to March, 2 turns Returned.
FIRST = [order(1, "2024-01-05", "Completed", "2024-01-06"), order(2, "2024-02-05", "Completed", "2024-02-06"),
         order(3, "2024-03-05", "Completed", "2024-03-06")]
SECOND = [order(1, "2024-03-09", "Completed", "2024-03-10"), order(2, "2024-02-05", "Returned", "2024-03-10")]


def orders(spark, rows):
    return spark.createDataFrame(rows, schemas.SHOP_ORDERS)


def lines(spark, rows):
    return spark.createDataFrame([(i, o, 1, 1, 10.0, 0, 10.0, datetime.fromisoformat(at)) for i, o, at in rows],
                                 schemas.ORDER_ITEMS)


@pytest.fixture()
def landing(spark, work_dir):
    """Tables as folders of part files, the orders in two parts."""
    orders(spark, FIRST).coalesce(1).write.parquet(f"{work_dir}/in/shop_orders.parquet")
    lines(spark, [(k, k, "2024-01-06") for k in (1, 2, 3)]).coalesce(1).write.parquet(f"{work_dir}/in/order_items.parquet")
    return f"{work_dir}/in"


def test_streams_follow_corrections(spark, landing, work_dir):
    products = spark.createDataFrame([(1, "a", "Audio", 10.0, 4.0)], schemas.PRODUCTS)
    read = lambda table="shop_orders": streams.read_order_stream(spark, landing, table)
    run = lambda: (streams.ingest_order_stream(spark, read(), f"{work_dir}/a"),
                   streams.status_counts_stream(spark, read(), f"{work_dir}/b"),
                   streams.monthly_revenue_stream(spark, read(), read("order_items"), products, f"{work_dir}/c"))
    stored, counts, months = run()
    assert stored.count() == 3 and {tuple(r) for r in counts.collect()} == {("Completed", 3)}
    assert {r.year_month: r.revenue for r in months.collect()} == {"2024-01": 10, "2024-02": 10, "2024-03": 10}
    orders(spark, SECOND).coalesce(1).write.mode("append").parquet(f"{landing}/shop_orders.parquet")
    stored, counts, months = run()
    assert sorted((r.order_id, r.order_date.month) for r in stored.collect()) == [(1, 3), (2, 2), (3, 3)]
    assert {tuple(r) for r in counts.collect()} == {("Completed", 2), ("Returned", 1)}
    assert {r.year_month: r.revenue for r in months.collect()} == {"2024-03": 20}


def test_a_stop_before_the_last_write_changes_nothing(spark, work_dir):
    store = streams.current_order_store(spark, work_dir)
    store.upsert(orders(spark, FIRST), current_orders)
    before = sorted(map(tuple, store.read().collect()))
    store.table.read().write.partitionBy("order_month").parquet(f"{store.table.path}/data/version=2")
    assert sorted(map(tuple, store.read().collect())) == before
    store.upsert(orders(spark, SECOND), current_orders)
    assert store.read().count() == 3


def test_a_day_may_land_in_parts(spark, work_dir):
    first = orders(spark, FIRST)
    incremental.merge_batches(spark, first, lines(spark, [(1, 1, "2024-03-06T08:00")]), work_dir)
    more = [order(8, "2024-03-05", "Completed", "2024-03-06T18:00"), order(9, "2024-03-05", "Completed", None)]
    got = incremental.merge_batches(spark, first.union(orders(spark, more)), lines(
        spark, [(1, 1, "2024-03-06T08:00"), (2, 8, "2024-03-06T18:00")]), work_dir)
    assert sorted(r.order_id for r in got.collect()) == [1, 2, 3, 8, 9]
    assert sorted(r.item_id for r in incremental.line_store(spark, work_dir).read().collect()) == [1, 2]


def test_a_stopped_run_for_another_date_leaves_no_mark(spark, small_dir, work_dir, monkeypatch):
    new, old = date(2026, 1, 1), date(2025, 1, 1)
    jobs.end_to_end_run(spark, small_dir, new, work_dir)
    cohorts = lambda: spark.read.parquet(f"{work_dir}/analytics/monthly_cohort_retention").count()
    expected = cohorts()
    real = run_all.run_analytics

    def stops(*args):
        real(*args)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(run_all, "run_analytics", stops)
    with pytest.raises(RuntimeError):
        jobs.end_to_end_run(spark, small_dir, old, work_dir)
    assert cohorts() != expected
    monkeypatch.undo()
    jobs.end_to_end_run(spark, small_dir, new, work_dir)
    assert cohorts() == expected
    assert jobs.end_to_end_run(spark, small_dir, new, work_dir, stage="dashboard").count() == 6


def test_monthly_reports_read_no_shoppers(spark, small_dir):
    for job in (jobs.monthly_revenue, jobs.revenue_trend, jobs.discount_impact, jobs.kpi_summary):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "signup_date" not in plan and "acquisition_channel" not in plan


@pytest.mark.parametrize("size", [3, 64, 65, 5000])
def test_products_of_an_order_are_distinct_and_even(spark, size):
    placed = orders(spark, [order(k, "2024-01-05", "Completed", "2024-01-06") for k in range(3000)])
    products = spark.range(size).selectExpr("id as product_id", "cast(id as string) as name", "'Audio' as category",
                                            "10.0D as unit_price", "4.0D as cost_price")
    got = generate.gen_order_items(placed, products, 5).select("order_id", "product_id", "item_id").collect()
    assert len({(r.order_id, r.product_id) for r in got}) == len(got)
    assert sorted(r.item_id for r in got) == list(range(1, len(got) + 1))
    low = sum(r.product_id < size / 2 for r in got) / len(got)
    assert abs(low - -(-size // 2) / size) < 0.05


def test_range_offsets_are_linear():
    ranges = [(k, 10, k // 7, (k + 1) // 7, 4) for k in range(200_000)]
    offsets = range_offsets(ranges)
    assert offsets[:3] == [(0, 0, 0, 0), (1, 10, 10, 0), (2, 20, 20, 0)]
    assert offsets[7] == (7, 70, 4, 1) and offsets[8] == (8, 80, 14, 1)


def test_text_that_looks_like_null_and_capital_sigma(spark, work_dir):
    frame = spark.createDataFrame([(1, "␀"), (2, None), (3, "␀␀x"), (4, "")], "id long, name string")
    write_csv(frame, f"{work_dir}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{work_dir}/csv", frame.schema).collect())) == sorted(map(tuple, frame.collect()))
    people = spark.createDataFrame([(1, "ΑΣ"), (2, " ασ "), (3, "İ")], "customer_id long, email string")
    assert [tuple(r) for r in normalized_email_duplicates(people).collect()] == [("ασ", 2, 1)]


def test_order_count_is_a_parameter(spark, small_dir):
    assert jobs.gen_orders(spark, small_dir).count() == 15_000
    assert jobs.gen_orders(spark, small_dir, n=20).count() == 20
