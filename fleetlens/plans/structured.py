"""Structured requests: a validated description of a query, run with the DataFrame API.

A request names a base table, equi-joins (inner, left, right or full) along known keys, AND-ed
predicates, either a projection or a grouping with aggregates, an ordering
and a limit.  Validation checks every table, join, column, operator and
aggregate against fixed allow-lists before anything runs, values are bound
as literals (never pasted into SQL text), and the limit is capped, so a
request can neither reach other data nor ask for an unbounded result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import scan_table

TABLES = ["assets", "psirts", "bulletins", "finding", "assessment"]
# Dimension tables: repeated rows are dropped before joining so they never multiply facts.
DIMENSIONS = {"bulletins", "assessment"}
# Allowed equi-joins (either direction) and their keys.
JOINS = {
    frozenset(["psirts", "bulletins"]): ["psirt_id"],
    frozenset(["psirts", "assets"]): ["platform_account_id", "serial_number"],
    frozenset(["finding", "assets"]): ["platform_account_id", "serial_number"],
    frozenset(["finding", "assessment"]): ["platform_account_id", "assessment_id"],
}
OPERATORS = {"=", "!=", "<", "<=", ">", ">=", "in", "not_in", "like", "ilike", "contains", "is_null",
             "not_null"}
LIST_OPERATORS = {"in", "not_in"}
# Columns whose values differ in case only by accident.
CATEGORIES = ["vulnerability_status", "severity_level_name", "severity", "finding_status"]
JOIN_TYPES = {"inner", "left", "right", "full"}
AGGREGATES = {"count", "count_distinct", "sum", "avg", "min", "max"}


@dataclass
class Request:
    source: str
    joins: list[str | tuple[str, str]] = field(default_factory=list)
    where: list[tuple] = field(default_factory=list)
    select: list[str] = field(default_factory=list)
    group_by: list[str] = field(default_factory=list)
    aggregates: list[tuple[str, str, str]] = field(default_factory=list)
    order_by: list[tuple[str, str]] = field(default_factory=list)
    limit: int | None = None


class InvalidRequest(ValueError):
    pass


def _columns(table: str) -> set[str]:
    return {part.strip().split(" ")[0] for part in _split_ddl(SCHEMAS[table])}


def _split_ddl(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + [cur]


def validate(req: Request, max_limit: int | None = None) -> set[str]:
    """Check the request; return the columns it may use.

    Without a limit the result is complete.  A caller that can't show more
    than ``max_limit`` rows has requests for more, or for all, refused.
    """
    if req.source not in TABLES:
        raise InvalidRequest(f"unknown table {req.source}")
    tables = [req.source]
    for spec in req.joins:
        t, how = _join_spec(spec)
        if how not in JOIN_TYPES:
            raise InvalidRequest(f"unknown join type {how}")
        if t not in TABLES:
            raise InvalidRequest(f"unknown table {t}")
        if not any(frozenset([t, s]) in JOINS for s in tables):
            raise InvalidRequest(f"no known join from {tables} to {t}")
        tables.append(t)
    cols = set().union(*[_columns(t) for t in tables])
    for pred in req.where:
        if pred[0] not in cols or pred[1] not in OPERATORS:
            raise InvalidRequest(f"bad predicate {pred}")
        if pred[1] not in LIST_OPERATORS and any(isinstance(v, (list, tuple, set)) for v in pred[2:]):
            raise InvalidRequest(f"{pred[1]} takes one value, not a list")
    for c in [*req.select, *req.group_by]:
        if c not in cols:
            raise InvalidRequest(f"unknown column {c}")
    names = set(req.group_by) | set(req.select)
    for func, c, alias in req.aggregates:
        if func not in AGGREGATES or (c not in cols and (func, c) != ("count", "*")):
            raise InvalidRequest(f"bad aggregate {func}({c})")
        names.add(alias)
    if req.aggregates and req.select:
        raise InvalidRequest("a request either projects or aggregates")
    for c, direction in req.order_by:
        if c not in names or direction not in ("asc", "desc"):
            raise InvalidRequest(f"bad ordering {c} {direction}")
    if req.limit is not None and req.limit < 1:
        raise InvalidRequest("a limit must be positive")
    if max_limit is not None and (req.limit is None or req.limit > max_limit):
        raise InvalidRequest(f"at most {max_limit} rows can be asked for")
    return cols


def _predicate(col: str, op: str, value=None) -> Column:
    c = F.col(col)
    if op == "is_null":
        return c.isNull()
    if op == "not_null":
        return c.isNotNull()
    if op in ("in", "not_in"):
        if not value:
            raise InvalidRequest(f"{op} needs a non-empty list")
        return c.isin(list(value)) if op == "in" else ~c.isin(list(value))
    if op == "like":
        return c.like(str(value).replace("\\", "\\\\"))
    if op == "ilike":
        return F.lower(c).like(str(value).lower().replace("\\", "\\\\"))
    if op == "contains":
        return F.coalesce(F.lower(c).contains(str(value).lower()), F.lit(False))
    lit = F.lit(value)
    return {"=": c == lit, "!=": c != lit, "<": c < lit, "<=": c <= lit, ">": c > lit, ">=": c >= lit}[op]


def _aggregate(func: str, col: str, alias: str) -> Column:
    if func == "count":
        expr = F.count(F.lit(1)) if col == "*" else F.count(col)
    elif func == "count_distinct":
        expr = F.count_distinct(col)
    else:
        expr = getattr(F, func)(col)
    return expr.alias(alias)


def _join_spec(spec: str | tuple[str, str]) -> tuple[str, str]:
    return (spec, "inner") if isinstance(spec, str) else (spec[0], spec[1])


def _scan(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table with its status and severity names in upper case, as they are stored in mixed case."""
    df = scan_table(spark, base_dir, name)
    return df.withColumns({c: F.upper(c) for c in CATEGORIES if c in df.columns})


def run_request(spark: SparkSession, base_dir: str, req: Request, max_limit: int | None = None) -> DataFrame:
    """Validate and run a request over the tables under ``base_dir``."""
    validate(req, max_limit)
    df = _scan(spark, base_dir, req.source)
    joined = [req.source]
    for spec in req.joins:
        t, how = _join_spec(spec)
        other = _scan(spark, base_dir, t)
        if t in DIMENSIONS:
            other = other.dropDuplicates()
        keys = next(JOINS[frozenset([t, s])] for s in joined if frozenset([t, s]) in JOINS)
        shared = (set(df.columns) & set(other.columns)) - set(keys)
        other = other.select(*keys, *[c for c in other.columns if c not in shared and c not in keys])
        df = df.join(other, keys, how)
        joined.append(t)
    for pred in req.where:
        df = df.where(_predicate(*pred))
    if req.aggregates:
        df = df.groupBy(*req.group_by).agg(*[_aggregate(*a) for a in req.aggregates])
    elif req.select:
        df = df.select(*req.select)
    order = [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last() for c, d in req.order_by]
    df = df.orderBy(*order) if order else df
    return df if req.limit is None else df.limit(req.limit)


# Example request: per tenant and severity, affected assets and advisories with
# the spread of CVSS scores, over matches marked VUL.
EXPOSURE_REQUEST = Request(
    source="psirts", joins=["bulletins"],
    where=[("vulnerability_status", "=", "VUL"), ("psirt_id", "not_null")],
    group_by=["platform_account_id", "severity_level_name"],
    aggregates=[("count", "*", "matches"), ("count_distinct", "serial_number", "assets"),
                ("sum", "cvss_score", "cvss_sum"), ("avg", "cvss_score", "cvss_avg"),
                ("min", "cvss_score", "cvss_min"), ("max", "cvss_score", "cvss_max")],
    order_by=[("assets", "desc"), ("platform_account_id", "asc"), ("severity_level_name", "asc")])

STRUCTURED_QUERY_SQL = """
SELECT p.platform_account_id, upper(b.severity_level_name) AS severity_level_name, count(*) AS matches, count(DISTINCT p.serial_number) AS assets,
  sum(b.cvss_score) AS cvss_sum, avg(b.cvss_score) AS cvss_avg, min(b.cvss_score) AS cvss_min,
  max(b.cvss_score) AS cvss_max
FROM psirts p JOIN (SELECT DISTINCT * REPLACE (upper(severity_level_name) AS severity_level_name) FROM bulletins) b
  USING (psirt_id)
WHERE upper(p.vulnerability_status) = 'VUL' AND p.psirt_id IS NOT NULL
GROUP BY 1, 2 ORDER BY assets DESC NULLS LAST, 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""


def structured_query_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_request(spark, base_dir, EXPOSURE_REQUEST)
