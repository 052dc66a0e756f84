"""Repeatable pseudo-random draws as column expressions.

A draw is a hash of (seed, field name, row key) scaled to [0, 1), so a row's
value depends only on its key - never on partitioning, task order or retries
- and generated tables are identical however the cluster splits the work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 2 ** 53


def uniform(seed: int, field: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from (seed, field, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def integer_between(u: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer in [low, high]."""
    return (F.lit(low) + F.floor(u * (high - low + 1))).cast("long")


def choice(u: Column, values: list) -> Column:
    """Pick one of ``values`` uniformly with a uniform draw."""
    index = F.least(F.floor(u * len(values)), F.lit(len(values) - 1)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def weighted_choice(u: Column, values: list, probabilities: list[float]) -> Column:
    """Pick a value by cumulative probability with a uniform draw."""
    result = None
    cumulative = 0.0
    for value, p in zip(values[:-1], probabilities[:-1]):
        cumulative += p
        result = (F.when(u < cumulative, F.lit(value)) if result is None
                  else result.when(u < cumulative, F.lit(value)))
    return result.otherwise(F.lit(values[-1])) if result is not None else F.lit(values[-1])
