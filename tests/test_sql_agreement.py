"""Each job that has a DuckDB statement of its result must agree with it, on clean and odd data.

A module pairs ``name_job`` with ``NAME_SQL``; the SQL is run by DuckDB over
the same Parquet files registered as views under their table names.
"""

import importlib

import pytest

from fleetlens.testing import assert_same

from conftest import duck

MODULES = ["exposure", "lifecycle", "compliance", "routing", "feedback", "spans",
           "conversation", "etl", "graph", "corpus", "catalog", "structured", "retrieval",
           "fleet", "requests", "sessions", "components", "serving", "request_replay", "search_index", "worklist"]


def pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"fleetlens.plans.{m}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower() + "_job", None)
                if job is not None:
                    out.append(pytest.param(job, getattr(mod, attr), id=f"{m}.{attr[:-4].lower()}"))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", pairs())
def test_agrees_with_sql(spark, data_root, dataset, job, sql):
    base = f"{data_root}/{dataset}"
    got = [tuple(r) for r in job(spark, base).collect()]
    want = duck(base).execute(sql).fetchall()
    assert_same(got, want)
