"""Relational operators used by the reports: request filters, tenant scope, date buckets, unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.dates import DEFAULT_AS_OF, date_bucket, shift_months

# Filter-map key suffixes: '<key>Equals' means the same as '<key>', and
# '<key>GreaterThan' is a lower bound (exclusive) instead of a value list.
EQUALS_SUFFIX = "Equals"
GREATER_SUFFIX = "GreaterThan"


class UnknownFilter(KeyError):
    pass


def filter_context(df: DataFrame, filters: dict[str, list[str] | None], columns: dict[str, str]) -> DataFrame:
    """Apply a request's filter map: values of one key are OR-ed (IN), keys are AND-ed.

    ``columns`` maps filter keys to column names.  Values arrive as text and
    are cast to the column's type, so '9' compares as a number against a
    numeric column.  Null or empty value lists filter nothing.
    """
    types = dict(df.dtypes)
    for key, values in filters.items():
        if not values:
            continue
        greater = key.endswith(GREATER_SUFFIX)
        base = key[:-len(GREATER_SUFFIX)] if greater else (
            key[:-len(EQUALS_SUFFIX)] if key.endswith(EQUALS_SUFFIX) else key)
        if base not in columns:
            raise UnknownFilter(key)
        col = columns[base]
        typed = [F.lit(v).cast(types[col]) for v in values]
        if greater:
            df = df.where(F.col(col) > F.greatest(*typed) if len(typed) > 1 else F.col(col) > typed[0])
        else:
            df = df.where(F.col(col).isin(*typed))
    return df


def scope_tenant(df: DataFrame, accounts: list[str] | DataFrame) -> DataFrame:
    """Rows of the given tenants: a literal list becomes ``IN``, a DataFrame of ids a semi-join."""
    if isinstance(accounts, DataFrame):
        return df.join(accounts.select("platform_account_id").distinct(), "platform_account_id", "left_semi")
    return df.where(F.col("platform_account_id").isin(list(accounts)))


# Last-date-of-support buckets relative to as_of, as (label, months from, months to).
LDOS_BUCKETS = [("past", None, 0), ("0_6_months", 0, 6), ("6_12_months", 6, 12),
                ("12_24_months", 12, 24), ("24_plus_months", 24, None)]


def filter_date_bucket(df: DataFrame, column: str, buckets: list[str], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose date falls in one of the named relative buckets."""
    edges = [(label, None if lo is None else shift_months(as_of, lo), None if hi is None else shift_months(as_of, hi))
             for label, lo, hi in LDOS_BUCKETS]
    return df.where(date_bucket(column, edges).isin(buckets))


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Rows of all frames by column name, each distinct row once."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
