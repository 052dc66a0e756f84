"""Incremental merges and streams agree with the batch definitions, and
restarts neither skip nor repeat work."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.monthly import monthly_revenue
from tallyspark.operators.versions import current_orders
from tallyspark.jobs import Derived
from tallyspark.plans import incremental
from tallyspark.sources.raw import read_retail
from tallyspark.streaming import orders as streams


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batches_merged_over_several_runs_equal_one_merge(spark, odd_dir, work_dir):
    raw = read_retail(spark, odd_dir)
    for _ in range(3):
        incremental.merge_batches(spark, raw.shop_orders, raw.order_items,
                                  f"{work_dir}/a", max_batches=400)
    incremental.merge_batches(spark, raw.shop_orders, raw.order_items, f"{work_dir}/a")
    several = incremental.merge_batches(spark, raw.shop_orders, raw.order_items,
                                        f"{work_dir}/a")
    once = incremental.merge_batches(spark, raw.shop_orders, raw.order_items, f"{work_dir}/b")
    _same(several, once)
    _same(once, current_orders(raw.shop_orders))
    days = incremental.merged_days(spark, f"{work_dir}/a")
    expected_days = raw.shop_orders.select(F.to_date("loaded_at")).union(
        raw.order_items.select(F.to_date("loaded_at"))).distinct().count()
    assert len(days) == expected_days
    lines = incremental.line_store(spark, f"{work_dir}/a").read()
    assert lines.count() == lines.select("item_id").distinct().count()
    _same(lines, raw.order_items.distinct())


@pytest.fixture(scope="module")
def landing(tmp_path_factory, small_dir):
    """The small shop_orders and order_items split into several files each."""
    folder = tmp_path_factory.mktemp("landing")
    for table in ["shop_orders", "order_items"]:
        data = pq.read_table(f"{small_dir}/{table}.parquet")
        step = data.num_rows // 4 + 1
        for i in range(4):
            pq.write_table(data.slice(i * step, step), folder / f"{table}-{i}.parquet")
    return str(folder)


def test_stream_of_several_batches_keeps_current_orders(spark, small_dir, landing, work_dir):
    stream = streams.read_order_stream(spark, landing, max_files=1)
    got = streams.ingest_order_stream(spark, stream, work_dir)
    raw = read_retail(spark, small_dir)
    accepted = raw.shop_orders.where("customer_id is not null and order_date is not null "
                                     "and status is not null")
    _same(got, current_orders(accepted))
    # A restart with nothing new changes nothing.
    again = streams.ingest_order_stream(spark, streams.read_order_stream(spark, landing),
                                        work_dir)
    _same(again, got)


def test_stream_status_counts(spark, small_dir, landing, work_dir):
    got = streams.status_counts_stream(spark, streams.read_order_stream(spark, landing, max_files=1),
                                       work_dir)
    expected = current_orders(read_retail(spark, small_dir).shop_orders) \
        .groupBy("status").count().withColumnRenamed("count", "orders")
    _same(got, expected)


def test_stream_monthly_revenue(spark, small_dir, landing, work_dir):
    raw = read_retail(spark, small_dir)
    got = streams.monthly_revenue_stream(
        spark, streams.read_order_stream(spark, landing, "shop_orders", 1),
        streams.read_order_stream(spark, landing, "order_items", 1), raw.products, work_dir)
    expected = monthly_revenue(Derived(raw).orders_enriched).select(
        "year_month", "revenue", "profit", "orders", "unique_customers")
    _same(got, expected)
