"""Numeric helpers: safe ratios and half-even rounding of exact quotients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def round_even(col: Column, digits: int) -> Column:
    """Round half to even, as pandas and Python do."""
    return F.bround(col, digits)


def dollars_mean(cents_mean: Column) -> Column:
    """A mean in cents rounded half-even to whole cents, as dollars.

    Rounding the exact mean in cents avoids the double-rounding drift of
    rounding a mean of dollars to two places.
    """
    return F.bround(cents_mean, 0) / F.lit(100.0)


def count_true(cond: Column) -> Column:
    """Number of rows where cond is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
