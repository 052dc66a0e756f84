"""Display text for dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.money import _col


def _even(c: Column, decimals: int) -> Column:
    scale = 10 ** decimals
    return F.rint(c * scale) / scale


def grouped(c: Column | str, decimals: int = 0) -> Column:
    """A number with a comma every three digits and a point before decimals.

    Rounds to nearest with ties to even first, so ``format_number`` (which
    rounds ties up) only pads the already-rounded value.
    """
    return F.format_number(_even(_col(c).cast("double"), decimals), decimals)


def dollars_text(c: Column | str, decimals: int = 0) -> Column:
    """``$`` then the grouped amount, e.g. ``$13,350,497``."""
    return F.concat(F.lit("$"), grouped(c, decimals))


def percent_text(c: Column | str, decimals: int = 1) -> Column:
    """The grouped value then ``%``, e.g. ``43.5%``."""
    return F.concat(grouped(c, decimals), F.lit("%"))
