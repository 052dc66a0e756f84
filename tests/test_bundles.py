"""Product bundles equal a count of every set in every order."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations
from math import prod

import pytest

from compare import duckdb_rows
from tallyspark import jobs, schemas
from tallyspark.operators.bundles import product_bundles

BASKETS = """
SELECT list(DISTINCT product_id)
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders ORDER BY order_id, loaded_at DESC) o
JOIN order_items USING (order_id) JOIN products USING (product_id)
WHERE o.status = 'Completed' GROUP BY order_id
"""


def counted(baskets, enough=10):
    """Frequent sets, by counting the sets of each size that hold only frequent products."""
    total, found, size = len(baskets), {}, 1
    single = {p: n for p, n in Counter(p for b in baskets for p in set(b)).items() if n >= enough}
    baskets = [sorted(set(b) & set(single)) for b in baskets]
    while True:
        size += 1
        level = {s: n for s, n in Counter(s for b in baskets for s in combinations(b, size)).items() if n >= enough}
        if not level:
            return found
        found |= {s: (n, n / total / prod(single[p] / total for p in s)) for s, n in level.items()}


def check(got, baskets):
    expected = counted(baskets)
    rows = {tuple(r.product_ids): (r.orders, r.lift) for r in got.collect()}
    assert rows.keys() == expected.keys()
    for key, (orders, lift) in expected.items():
        assert rows[key][0] == orders and rows[key][1] == pytest.approx(lift)


def test_bundles_of_the_small_shop(spark, small_dir):
    check(jobs.product_bundles(spark, small_dir), [b for b, in duckdb_rows(small_dir, BASKETS)[1]])


def test_bundles_of_any_size(spark):
    at = dt.datetime(2024, 1, 1)
    baskets = [[1, 2, 3, 4]] * 12 + [[1, 2]] * 9 + [[5, 6]] * 9 + [[3]] * 20 + [[7, 8, 8]] * 10
    orders = [(k, 1, at.date(), "Completed", None, 0, at) for k in range(len(baskets))]
    orders += [(99, 1, at.date(), "Returned", None, 0, at)]
    lines = [(p, order) for order, basket in enumerate(baskets) for p in [*basket, 1000]] + [(5, 99), (6, 99)]
    items = spark.createDataFrame(lines, "product_id long, order_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 9)], "product_id long")
    got = product_bundles(spark.createDataFrame(orders, schemas.SHOP_ORDERS), items, products)
    check(got, baskets)
    assert max(len(r.product_ids) for r in got.collect()) == 4
    assert product_bundles(spark.createDataFrame([], schemas.SHOP_ORDERS), items, products).count() == 0
