"""Calendar helpers over ``date`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(c: Column | str) -> Column:
    """The month of a date as ``yyyy-MM`` text."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_start(year_month_col: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month as a date."""
    c = F.col(year_month_col) if isinstance(year_month_col, str) else year_month_col
    return F.to_date(F.concat(c, F.lit("-01")))


def month_index(year_month_col: Column | str) -> Column:
    """Whole months since year 0 of a ``yyyy-MM`` text, for month arithmetic."""
    c = F.col(year_month_col) if isinstance(year_month_col, str) else year_month_col
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1


def months_apart(from_ym: Column | str, to_ym: Column | str) -> Column:
    """Whole calendar months from one ``yyyy-MM`` month to another."""
    return month_index(to_ym) - month_index(from_ym)
