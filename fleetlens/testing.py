"""Helpers for comparing a Spark result with a DuckDB result of the same question."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from decimal import Decimal

TABLES = ["assets", "psirts", "bulletins", "field_notices", "notice_bulletins", "finding",
          "assessment", "column_catalog", "traces", "spans", "feedback", "progress",
          "embeddings", "documents", "benchmark", "conversations", "labels", "searches", "passages",
          "match_changes", "components"]


def duckdb_views(con, base_dir: str) -> None:
    """Register each table under ``base_dir`` as a DuckDB view of the same name."""
    for t in TABLES:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, json_columns: tuple[int, ...] = ()) -> list[tuple]:
    out = []
    for r in rows:
        vals = list(r)
        for i in json_columns:
            if vals[i] is not None:
                vals[i] = json.dumps(json.loads(vals[i]), sort_keys=True)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_result, duck_result, json_columns: tuple[int, ...] = ()) -> None:
    a = normalise(spark_result, json_columns)
    b = normalise(duck_result, json_columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} duckdb rows; "
                             f"spark only {only_a}; duckdb only {only_b}")
