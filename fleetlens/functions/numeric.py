"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole rounded half up to one decimal; null when whole is 0 or null.

    Computed in exact integer arithmetic, floor((2000 p + w) / 2w) / 10 (the
    numerator is made an exact multiple first), so
    halves such as 12.25 always round up, whatever their binary form.
    """
    p = (F.col(part) if isinstance(part, str) else part).cast("long")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("long")
    n = p * 2000 + w
    d = w * 2
    tenths = (n - n % d) / d
    return F.when(w > 0, tenths / F.lit(10.0)).cast("double")


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
