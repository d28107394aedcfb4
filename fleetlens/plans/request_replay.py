"""Replay of structured requests: each is checked first, then all that pass are counted together.

A request filters matches that may be joined to the inventory.  All valid requests with the
same join share one pass over its rows, which counts every filter at once, so a replay costs one join per
join type however many requests there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import scan_tables

JOIN_TYPES = ["NONE", "INNER", "LEFT", "RIGHT", "FULL"]
JOIN_KEY = "serial_number"
COMPARISONS = {"=": Column.__eq__, "!=": Column.__ne__, "<": Column.__lt__, "<=": Column.__le__, ">": Column.__gt__, ">=": Column.__ge__}
LISTS, PATTERNS, NULLS = ["IN", "NOT IN"], ["LIKE", "ILIKE"], ["IS NULL", "IS NOT NULL"]
#: How a value, which always comes as text, is read for each kind of column.
READ = {"bigint": int, "int": int, "double": float, "timestamp": datetime.fromisoformat, "string": str}


@dataclass(frozen=True)
class Condition:
    """One test of a column of ``psirts`` or ``assets``; values are texts."""

    table: str
    column: str
    operator: str
    value: str | tuple[str, ...] | None = None


@dataclass(frozen=True)
class Replayed:
    """A request: conditions that must all hold, on matches joined to the inventory by ``join_type``."""

    join_type: str
    filter: int
    conditions: tuple[Condition, ...]


FILTERS = {
    1: (Condition("psirts", "vulnerability_status", "=", "VUL"),),
    2: (Condition("psirts", "vulnerability_status", "!=", "VUL"),),
    3: (Condition("psirts", "software_version", "IN", ("15.1.3", "17.3.3")),),
    4: (Condition("psirts", "software_version", "NOT IN", ("15.1.3", "17.3.3")),),
    5: (Condition("psirts", "product_id", "LIKE", "CS-_6%"),),
    6: (Condition("psirts", "updated_at", ">", "2026-01-01"), Condition("psirts", "updated_at", "<=", "2026-02-01")),
    7: (Condition("assets", "location", "ILIKE", "%zürich%"),),
    8: (Condition("assets", "role", "IS NULL"),),
    9: (Condition("assets", "role", "IS NOT NULL"),),
    10: (Condition("assets", "list_price", ">=", "500"), Condition("assets", "list_price", "<", "5000")),
    11: (Condition("assets", "risk_rank", "=", "1"),),
    12: (Condition("assets", "list_price", ">", "high"),),
    13: (Condition("assets", "role", "IN", ()),),
}
REQUESTS = [Replayed(join, number, conditions) for join in JOIN_TYPES for number, conditions in FILTERS.items()]


def refusal(request: Replayed, kinds: dict[str, dict[str, str]]) -> str | None:
    """Why a request can't run, or None; ``kinds`` has the column types of each table."""
    if request.join_type not in JOIN_TYPES:
        return f"unknown join type {request.join_type}"
    for c in request.conditions:
        if c.table not in kinds:
            return f"unknown table {c.table}"
        if c.table == "assets" and request.join_type == "NONE":
            return f"{c.column} needs a join to assets"
        if not (kind := kinds[c.table].get(c.column)):
            return f"{c.table} has no column {c.column}"
        if kind not in READ:
            return f"{c.column} can't be filtered"
        if c.operator in NULLS:
            continue
        if c.operator in LISTS and not c.value:
            return f"{c.operator} needs at least one value"
        if c.operator in PATTERNS and kind != "string":
            return f"{c.operator} needs a text column"
        if c.operator not in [*COMPARISONS, *LISTS, *PATTERNS]:
            return f"unknown operator {c.operator}"
        for value in c.value if c.operator in LISTS else [c.value]:
            try:
                READ[kind](value)
            except (TypeError, ValueError):
                return f"{value!r} is no {kind} for {c.column}"
    return None


def condition(c: Condition, kind: str) -> Column:
    """The test on the columns of joined rows; only ILIKE ignores case."""
    column = F.col(f"{c.table}.{c.column}")
    if c.operator in NULLS:
        return column.isNull() if c.operator == "IS NULL" else column.isNotNull()
    if c.operator in LISTS:
        found = column.isin([F.lit(v).cast(kind) for v in c.value])
        return found if c.operator == "IN" else ~found
    if c.operator in PATTERNS:
        return column.like(c.value) if c.operator == "LIKE" else column.ilike(c.value)
    return COMPARISONS[c.operator](column, F.lit(c.value).cast(kind))


def request_replay(psirts: DataFrame, assets: DataFrame, requests: list[Replayed] | None = None) -> DataFrame:
    """One row per request: ``status`` is ``ok`` with its ``row_count``, or ``rejected`` with a ``reason``."""
    spark, requests = psirts.sparkSession, REQUESTS if requests is None else requests
    kinds = {"psirts": dict(psirts.dtypes), "assets": dict(assets.dtypes)}
    reasons = {r: refusal(r, kinds) for r in requests}
    refused = [(r.join_type, r.filter, "rejected", None, why) for r, why in reasons.items() if why]
    made = [spark.createDataFrame(refused, "join_type string, filter int, status string, row_count long, reason string")]
    matches, inventory = psirts.alias("psirts"), assets.alias("assets")
    for join in JOIN_TYPES:
        if not (valid := [r for r in requests if r.join_type == join and not reasons[r]]):
            continue
        rows = matches if join == "NONE" else matches.join(inventory, F.col(f"psirts.{JOIN_KEY}") == F.col(f"assets.{JOIN_KEY}"), join.lower())
        counts = rows.agg(*(F.count_if(reduce(Column.__and__, [condition(c, kinds[c.table][c.column]) for c in r.conditions])).alias(str(i))
                            for i, r in enumerate(valid)))
        listed = F.explode(F.array(*(F.struct(F.lit(r.filter).alias("filter"), F.col(str(i)).alias("row_count")) for i, r in enumerate(valid))))
        made.append(counts.select(listed.alias("r")).select(F.lit(join).alias("join_type"), "r.filter", F.lit("ok").alias("status"), "r.row_count",
                                                            F.lit(None).cast("string").alias("reason")))
    return reduce(DataFrame.unionByName, made)


def _replay_sql() -> str:
    tests = {1: "p.vulnerability_status = 'VUL'", 2: "p.vulnerability_status <> 'VUL'", 3: "p.software_version IN ('15.1.3', '17.3.3')",
             4: "p.software_version NOT IN ('15.1.3', '17.3.3')", 5: "p.product_id LIKE 'CS-_6%'",
             6: "p.updated_at > TIMESTAMP '2026-01-01' AND p.updated_at <= TIMESTAMP '2026-02-01'", 7: "a.location ILIKE '%zürich%'",
             8: "a.role IS NULL", 9: "a.role IS NOT NULL", 10: "a.list_price >= 500 AND a.list_price < 5000"}
    made = []
    for join in JOIN_TYPES:
        rows = "psirts p" + (f" {join} JOIN assets a ON a.serial_number = p.serial_number" if join != "NONE" else "")
        for number in FILTERS:
            runs = number in tests and (join != "NONE" or number < 7)
            made.append(f"SELECT '{join}' AS join_type, {number} AS filter, '{'ok' if runs else 'rejected'}' AS status, "
                        + (f"(SELECT count(*) FILTER ({tests[number]}) FROM {rows})" if runs else "NULL") + " AS row_count")
    return " UNION ALL ".join(made)


REQUEST_REPLAY_SQL = _replay_sql()


def request_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored requests, with every join type and operator, against the fleet tables."""
    return request_replay(*scan_tables(spark, base_dir, "psirts", "assets")).drop("reason")
