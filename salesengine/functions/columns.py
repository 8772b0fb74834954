"""Null-safe arithmetic and cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that aggregates skip it, as missing amounts should be."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def sum_or_zero(c: str | Column, cast: str = "double") -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col_(c)), F.lit(0).cast(cast)).cast(cast)


def truncate_to_long(c: str | Column) -> Column:
    """Truncate toward zero, as ``int()`` does, and return a BIGINT."""
    c = col_(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("bigint")


def fmt1(c: str | Column) -> Column:
    """One-decimal text, rounding halves to even first."""
    return F.format_string("%.1f", F.bround(col_(c).cast("double"), 1))
