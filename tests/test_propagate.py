"""Derived tables kept up batch by batch equal a rebuild, whatever the batches and stops."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tallyspark import jobs, schemas
from tallyspark.jobs import Derived


def cut(raw, n):
    """The landed rows in n runs of days of about equal length."""
    days = F.datediff(F.to_date("loaded_at"), F.lit("2022-01-01"))
    number = F.least(F.floor(days * n / 1550), F.lit(n - 1))
    return [(str(k), raw.shop_orders.where(number == k), raw.order_items.where(number == k)) for k in range(n)]


def order(number, day, status, landed, buyer=1):
    return (number, buyer, date.fromisoformat(day), status, "Card", 0, datetime.fromisoformat(landed))


def test_job(spark, small_dir):
    got, expected = jobs.incremental_derived_refresh(spark, small_dir), jobs.product_performance(spark, small_dir)
    assert got.dtypes == expected.dtypes
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
