"""Money and rounding rules.

Money arrives as doubles holding whole cents.  Sums are taken over integer
cents, which is exact and independent of partitioning, then turned back into
dollars.  Rounding is half to even on ``x * 100`` (``rint``), which is what
the reporting layer expects; Spark's ``round`` rounds halves up and would
differ on ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: Column | str) -> Column:
    """Dollars as a whole number of cents (bigint)."""
    return F.round(_col(c) * 100).cast("long")


def dollars(cents_col: Column) -> Column:
    """Whole cents back to dollars as a double."""
    return cents_col.cast("double") / 100.0


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column; NULL when every value is NULL."""
    return dollars(F.sum(cents(c)))


def money_sum0(c: Column | str) -> Column:
    """Exact sum of a money column; 0 when every value is NULL."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def r2(c: Column | str) -> Column:
    """Round to cents, halves to even; adding 0.0 turns -0.0 into 0.0."""
    return F.rint(_col(c) * 100) / 100 + F.lit(0.0)


def r1(c: Column | str) -> Column:
    """Round to one decimal, halves to even."""
    return F.rint(_col(c) * 10) / 10 + F.lit(0.0)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator x 100, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator)) * 100


def money_mean(c: Column | str) -> Column:
    """Exact mean of a money column over its non-NULL values (unrounded)."""
    return F.try_divide(money_sum(c), F.count(_col(c)))


def priced_total(unit_price: Column | str, quantity: Column | str,
                 discount_pct: Column | str) -> Column:
    """Price x quantity less a whole-percent discount, to the cent, halves up.

    Computed in integer cents: ((cents x qty x (100 - d) + 50) div 100) / 100,
    with a NULL discount counting as 0.
    """
    d = F.coalesce(_col(discount_pct), F.lit(0)).cast("long")
    shifted = cents(unit_price) * _col(quantity).cast("long") * (F.lit(100) - d) + 50
    whole_cents = ((shifted - F.pmod(shifted, F.lit(100))) / 100).cast("long")
    return dollars(whole_cents)
