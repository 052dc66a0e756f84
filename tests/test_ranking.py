"""Exact distributed ranks and quintile bins against brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.operators.ranking import (add_exact_rank, add_prefix_sum, add_value_lt,
                                          quintile_bin)


def _brute(values):
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    pos = {i: p + 1 for p, i in enumerate(order)}
    lt = {i: sum(1 for v in values if v < values[i]) for i in range(len(values))}
    return pos, lt


@pytest.mark.parametrize("rows_per_range", [7, 50, 10_000])
def test_rank_with_a_hot_value_spread_over_ranges(spark, rows_per_range):
    rng = random.Random(3)
    # A third of the rows share one value, so ties cross range boundaries.
    values = [5] * 60 + [rng.randint(0, 20) for _ in range(120)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")
    ranked, n = add_exact_rank(df, "v", "id", "x", rows_per_range=rows_per_range)
    pos, lt = _brute(values)
    got = {r["id"]: (r["x_pos"], r["x_lt"]) for r in ranked.collect()}
    assert n == len(values)
    assert got == {i: (pos[i], lt[i]) for i in range(len(values))}


@pytest.mark.parametrize("max_distinct", [3, 1000])
def test_value_lt_both_paths(spark, max_distinct):
    values = [1.5, 2.0, 2.0, 0.5, 9.0, 2.0, 0.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r["id"]: r["y_lt"] for r in
           add_value_lt(df, "v", "y", max_distinct=max_distinct, rows_per_range=2).collect()}
    assert got == {i: sum(1 for w in values if w < v) for i, v in enumerate(values)}


def test_prefix_sum(spark):
    weights = [(i, (i * 7) % 5 + 1) for i in range(40)]
    df = spark.createDataFrame(weights, "id long, w long")
    got = {r["id"]: r["p_start"] for r in
           add_prefix_sum(df, "id", "w", "p", rows_per_range=9).collect()}
    running, expected = 0, {}
    for i, w in weights:
        expected[i] = running
        running += w
    assert got == expected


@pytest.mark.parametrize("seed", range(6))
def test_quintile_bin_matches_quantile_cut(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(5, 60)
    values = [rng.randint(0, 8) if seed % 2 else rng.random() for _ in range(n)]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    ranked, n = add_exact_rank(df, "v", "id", "x", rows_per_range=11)
    got = {r["id"]: r["b"] for r in ranked.select("id", quintile_bin("x_lt", n).alias("b"))
           .collect()}
    try:
        expected = pd.qcut(pd.Series(values, dtype=float), q=5, labels=[1, 2, 3, 4, 5])
    except ValueError:
        pytest.skip("duplicate quantile edges: the quantile cut itself refuses this input")
    assert got == {i: int(b) for i, b in enumerate(expected)}


def test_single_row_gets_bin_one(spark):
    df = spark.createDataFrame([(1, 3.0)], "id long, v double")
    ranked, n = add_exact_rank(df, "v", "id", "x")
    assert ranked.select(quintile_bin("x_lt", n).alias("b")).first()["b"] == 1
    assert ranked.select(F.col("x_pos")).first()[0] == 1


def test_numbering_within_groups_with_a_huge_group(spark):
    # One group holds a third of the rows; positions within groups from 1.
    rows = [(7, i % 5, i) for i in range(60)] + [(g, i % 3, i) for g in range(20)
                                                 for i in range(6)]
    df = spark.createDataFrame(rows, "g long, a long, b long")
    ranked, _ = add_exact_rank(df, "g", ["a", "b"], "r", rows_per_range=13)
    got = {(r["g"], r["a"], r["b"]): r["r_pos"] - r["r_lt"] for r in ranked.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({m: i + 1 for i, m in enumerate(members)})
    assert got == expected
