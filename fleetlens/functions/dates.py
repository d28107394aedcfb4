"""Date parsing and relative-date predicates.

Every relative range takes an explicit ``as_of`` instead of the current
date, so reruns give the same answer.  Ranges are half-open
``[start, end)`` and a null date falls in no range.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-04-01 00:00:00"


def to_datetime(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)


def shift_months(value: str | datetime, months: int) -> datetime:
    """Calendar month shift, clamping the day to the target month's length."""
    d = to_datetime(value)
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    day = min(d.day, calendar.monthrange(year, month + 1)[1])
    return d.replace(year=year, month=month + 1, day=day)


def shift_days(value: str | datetime, days: int) -> datetime:
    return to_datetime(value) + timedelta(days=days)


def ts(value: str | datetime) -> Column:
    """A timestamp literal in the session (UTC) zone; constant-folded by Catalyst."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def in_range(c: str | Column, start: str | datetime | None, end: str | datetime | None) -> Column:
    """``start <= c < end``; either bound may be open. Null dates are false."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts(start))
    if end is not None:
        cond = cond & (col < ts(end))
    return F.coalesce(cond, F.lit(False))


def parse_iso(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss`` text; anything else gives null."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col)
    return F.coalesce(
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))),
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
               F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss"))),
    )


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from ``start``'s date to ``end``'s date."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s))


def published_within(c: str | Column, months: int, as_of: str = DEFAULT_AS_OF) -> Column:
    """Parsed text date lies in the ``months`` before ``as_of``."""
    return in_range(parse_iso(c), shift_months(as_of, -months), as_of)


def date_bucket(c: str | Column, edges: list[tuple[str, str | datetime | None, str | datetime | None]],
                null_label: str | None = None) -> Column:
    """Label ``c`` with the first (label, start, end) range it falls in."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for label, start, end in edges:
        cond = in_range(col, start, end)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if null_label is not None:
        out = out.when(col.isNull(), F.lit(null_label))
    return out
