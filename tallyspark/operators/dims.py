"""Joining facts to small dimensions.

A dimension is broadcast only after a bounded check of its size; beyond the
bound the join falls back to a shuffle join, with adaptive skew handling for
hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The product catalogue is a fixed-size dimension; a few hundred thousand
# narrow rows broadcast comfortably to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
