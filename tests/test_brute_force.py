"""Queries without a SQL statement, checked against plain-Python versions on the given tables."""

import json
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
import pytest

from fleetlens.plans import conversation, corpus, retrieval, structured
from fleetlens.operators.knn import cells_needed, cosine_top_k, places_of
from fleetlens.sources.tables import scan_table
from fleetlens.testing import assert_same

from conftest import duck

DATASETS = ["sf0.01", "odd"]
TURN = re.compile(r"\[([^\]]+)\]\s*(.+?)(?=\n\[|\Z)", re.S)


def py_strip(s):
    return s.strip()


@pytest.mark.parametrize("dataset", DATASETS)
def test_history_to_turns_matches_python(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    want = []
    for r in scan_table(spark, base, "traces").select("trace_id", "history").collect():
        if r.history is None:
            continue
        n = 0
        for role, content in TURN.findall(r.history):
            content = py_strip(content)
            if not content:
                continue
            want.append((r.trace_id, n, "user" if role.strip().lower() == "user" else "assistant", content))
            n += 1
    got = [tuple(x) for x in conversation.history_to_turns_job(spark, base).collect()]
    assert_same(got, want)


def _entities(ctx):
    merged = {}
    for source in ("url_params", "page_filters", "call_filters"):
        m = getattr(ctx, source) or {}
        for k, v in m.items():
            merged[k] = v
    return {k: sorted(set(v)) for k, v in merged.items()
            if v is not None and len(v) > 0 and k in conversation.ENTITY_KEYS}


@pytest.mark.parametrize("dataset", DATASETS)
def test_context_switches_match_python(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    rows = scan_table(spark, base, "traces").select("trace_id", "thread_id", "start_time", "context").collect()
    threads = {}
    for r in rows:
        threads.setdefault(r.thread_id, []).append(r)
    want = []
    for tid, items in threads.items():
        items.sort(key=lambda r: (r.start_time, r.trace_id))
        prev = None
        for i, r in enumerate(items):
            cur = _entities(r.context)
            if i == 0 or cur == prev:
                label = "no_switch"
            elif not cur and prev:
                label = "filters_cleared"
            elif all(k in cur and cur[k] == v for k, v in prev.items()):
                label = "filters_narrowed"
            else:
                label = "entity_changed"
            want.append((r.trace_id, tid, label))
            prev = cur
    got = [tuple(x) for x in conversation.context_switches_job(spark, base).collect()]
    assert_same(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_corpus_documents_match_sql(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = [tuple(r) for r in corpus.corpus_build_job(spark, base).collect()]
    want = duck(base).execute(corpus.CORPUS_DOCUMENTS_SQL).fetchall()
    assert_same(got, want, json_columns=(6,))


def test_block_product_matches_sql_with_many_blocks(spark, data_root):
    base = f"{data_root}/sf0.01"
    emb = scan_table(spark, base, "embeddings")
    got = [tuple(r) for r in cosine_top_k(emb, "vec_id", "embedding", 3, block_size=37).collect()]
    want = duck(base).execute(retrieval.VECTOR_TOP_K_SQL).fetchall()
    assert_same(got, want)
    got = [tuple(r) for r in cosine_top_k(emb, "vec_id", "embedding", 3, ["label"], block_size=11).collect()]
    assert_same(got, duck(base).execute(retrieval.FILTERED_TOP_K_SQL).fetchall())


def test_cells_that_are_far_apart_are_not_compared(spark):
    """Tight clusters made up for the test: the results are exact and few pairs of cells are scored."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    made = np.array([centres[i % 20] + 0.02 * rng.normal(size=16) for i in range(1000)])
    df = spark.createDataFrame([(i, v.tolist(), i % 2) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    for match in ([], ["label"]):
        cosine = unit @ unit.T
        cosine[np.eye(1000, dtype=bool) | (bool(match) & ((np.arange(1000)[:, None] - np.arange(1000)) % 2 == 1))] = -2
        got = cosine_top_k(df, "vec_id", "embedding", 3, match, block_size=25).collect()
        want = np.argsort(-cosine, axis=1, kind="stable")[:, :3]
        assert sorted((r.query_id, r.rank, r.doc_id) for r in got) == [(i, n + 1, j) for i, row in enumerate(want.tolist()) for n, j in enumerate(row)]
    cells = np.array([np.flatnonzero(np.arange(1000) % 20 == c) for c in range(20)])
    heads = unit[cells[:, 0]]
    radius = np.array([np.arccos(np.clip(unit[c] @ h, -1, 1)).max() for c, h in zip(cells, heads)])
    needed = cells_needed(heads, radius, np.full(20, 50), 3)
    assert needed.diagonal().all() and needed.mean() < 0.1


def test_vectors_are_sent_equally_often_however_many_there_are():
    """Centres made up for the test, where every cell needs every other; one cell is larger than an area."""
    centres = np.random.default_rng(1).normal(size=(1000, 8))
    for cells in (20, 200, 1000):
        count = np.full(cells, 2048)
        count[3] = 2048 * cells // 4
        places = places_of(centres[:cells], count, np.ones((cells, cells), bool), 2048)
        assert max(len(sees) + len(seen) for at in places for _, sees, seen in at) <= 26
        assert len(places[3]) > 1


def test_equal_vectors_have_equal_scores_in_every_block(spark):
    """Vectors made up for the test: 40 copies of each of 30, one of them with an infinite component."""
    made = np.random.default_rng(2).normal(size=(30, 7)).tolist()
    made[4][0] = float("inf")
    df = spark.createDataFrame([(i, made[i % 30]) for i in range(1200)], "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.doc_id) for r in cosine_top_k(df, "vec_id", "embedding", 3, block_size=100).collect())
    assert got == [(i, n + 1, j) for i in range(1200) if i % 30 != 4
                   for n, j in enumerate([j for j in range(i % 30, 150, 30) if j != i][:3])]


def test_cosine_top_k_small_made_up_vectors(spark):
    # Made-up vectors: a zero vector and a null vector are excluded; ties go to the lower id.
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [2.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): r.doc_id for r in cosine_top_k(df, "vec_id", "embedding", 2).collect()}
    assert got[(1, 1)] == 2 and got[(1, 2)] == 6
    assert got[(3, 1)] == 1
    assert not any(q in (4, 5) or d in (4, 5) for (q, _), d in got.items())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hybrid_top_k_matches_full_ranking(spark, data_root, dataset, monkeypatch):
    from fleetlens.operators import hybrid
    monkeypatch.setattr(hybrid, "DOCS", 100)
    monkeypatch.setattr(hybrid, "QUERIES", 7)
    base = f"{data_root}/{dataset}"
    docs, queries = scan_table(spark, base, "passages").collect(), scan_table(spark, base, "searches").collect()

    def tok(t):
        return [w for w in re.split(r"[^\w]+|_", (t or "").lower()) if w]

    def unit(v):
        return np.array(v, float) / np.linalg.norm(np.array(v, float)) if v and any(v) else None
    words = {d.passage_id: tok(d.body) for d in docs}
    units = {d.passage_id: unit(d.embedding) for d in docs}
    n, mean = len(docs), sum(map(len, words.values())) / len(docs)
    df = Counter(w for ws in words.values() for w in set(ws))
    want = {}
    for q in queries:
        asked, vec, keyword = set(tok(q.query)), unit(q.embedding), {}
        for d, ws in words.items():
            counts = Counter(w for w in ws if w in asked)
            if counts:
                keyword[d] = round(sum(np.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c * 2.2
                                       / (c + 1.2 * (0.25 + 0.75 * len(ws) / mean)) for w, c in counts.items()), 9)
        cosine = {d: round(float(vec @ u), 9) for d, u in units.items() if vec is not None and u is not None}
        score = Counter()
        for found in (keyword, cosine):
            for i, d in enumerate(sorted(found, key=lambda d: (-found[d], d))):
                score[d] += 1 / (61 + i)
        for i, d in enumerate(sorted(score, key=lambda d: (-score[d], d))[:10]):
            want[q.search_id, i + 1] = d
    rows = retrieval.hybrid_top_k_job(spark, base).collect()
    assert {(r.query_id, r.rank): r.doc_id for r in rows} == want
    assert any(r.keyword_rank is None for r in rows)


def test_structured_request_is_validated(spark, data_root):
    base = f"{data_root}/sf0.01"
    bad = [
        structured.Request(source="pages"),
        structured.Request(source="psirts", joins=["assessment"]),
        structured.Request(source="psirts", where=[("no_such_column", "=", 1)]),
        structured.Request(source="psirts", group_by=["psirt_id"], aggregates=[("median", "cvss_score", "m")]),
        structured.Request(source="psirts", select=["psirt_id"], limit=0),
        structured.Request(source="psirts", where=[("psirt_id", "=", [1, 2])], select=["psirt_id"]),
        structured.Request(source="psirts", aggregates=[("count_distinct", "*", "n")]),
    ]
    for req in bad:
        with pytest.raises(structured.InvalidRequest):
            structured.run_request(spark, base, req)
    ok = structured.Request(source="finding", joins=["assessment"], where=[("finding_status", "=", "VIOLATED")],
                            group_by=["assessment_category"], aggregates=[("count", "*", "n")],
                            order_by=[("n", "desc")], limit=5)
    assert structured.run_request(spark, base, ok).count() <= 5


def test_relational_operators_on_made_up_rows(spark):
    from fleetlens.operators.relational import filter_context, filter_date_bucket, scope_tenant, union_distinct
    # Made-up rows covering a null value, a repeated row and two tenants.
    rows = [("PA-1", "S1", 9.8, "2025-01-01 00:00:00"), ("PA-1", "S2", 5.0, "2026-06-01 00:00:00"),
            ("PA-2", "S3", None, None), ("PA-2", "S3", None, None)]
    df = (spark.createDataFrame(rows, "platform_account_id string, serial_number string, cvss double, d string")
          .withColumn("d", F.col("d").cast("timestamp")))
    cols = {"serialNumber": "serial_number", "cvss": "cvss"}
    got = filter_context(df, {"serialNumberEquals": ["S1", "S2"], "cvssGreaterThan": ["6"]}, cols)
    assert [r.serial_number for r in got.collect()] == ["S1"]
    assert filter_context(df, {"serialNumber": None}, cols).count() == 4
    assert scope_tenant(df, ["PA-2"]).count() == 2
    assert scope_tenant(df, df.where("serial_number = 'S1'")).count() == 2
    assert [r.serial_number for r in filter_date_bucket(df, "d", ["0_6_months"]).collect()] == ["S2"]
    assert union_distinct(df, df).count() == 3


def test_resolve_scope_on_made_up_threads(spark):
    from datetime import datetime

    from fleetlens.sources.schemas import SCHEMAS
    # Made-up requests: thread A names a CVE then asks a follow-up; thread B asks fleet-wide, then is vague.
    ctx = (None, None, None, None, None, None, None, None, None)

    def row(tid, thread, minute, text):
        return (tid, thread, 1, datetime(2026, 1, 5).date(), datetime(2026, 1, 5, 10, minute), datetime(2026, 1, 5),
                "assets", text, None, "execute", None, None, ctx, None, None, None, None)

    rows = [row("a1", "A", 1, "Is CVE-2024-12345 affecting me?"), row("a2", "A", 2, "which devices have it?"),
            row("a3", "A", 3, "how many assets across my fleet?"),
            row("b1", "B", 1, "how many assets do I have"), row("b2", "B", 2, "hello"),
            row("b3", "B", 3, "tell me more about this")]
    df = spark.createDataFrame(rows, SCHEMAS["traces"])
    got = {r.trace_id: (r.scope, r.entity) for r in conversation.resolve_scope(df).collect()}
    assert got == {"a1": ("named_entity", "CVE-2024-12345"), "a2": ("history", "CVE-2024-12345"),
                   "a3": ("fleet", None), "b1": ("fleet", None), "b2": ("clarify", None),
                   "b3": ("clarify", None)}


def test_resolve_scope_follows_page_and_wording(spark):
    """Requests made up for the test: each thread has an earlier device, most requests a page about another one."""
    from datetime import datetime

    from fleetlens.sources.schemas import SCHEMAS
    a, b, page = "SAL00000001", "SAL00000002", {"page_filters": {"serialNumber": ["SAL00000002"]}}
    critical = {"page_filters": {"serialNumber": [b], "severityLevelName": ["Critical"]}}
    cases = [("tell me about this vulnerability", page, "page", f"serialNumber={b}"), ("Is CVE-2024-1111 fixed?", page, "named_entity", "CVE-2024-1111"),
             ("how many critical advisories?", page, "fleet", None), ("recommend next steps", page, "page", f"serialNumber={b}"),
             ("is this high?", critical, "clarify", None), ("show the high ones", critical, "clarify", None),
             ("is this critical?", critical, "page", f"serialNumber={b}"), ("and with end of support next year", critical, "page", f"serialNumber={b}"),
             ("what about the previous one?", page, "history", a), ("what about this one?", {}, "history", a),
             ("compare CVE-2024-1111 and CVE-2024-2222", page, "comparison", "CVE-2024-1111;CVE-2024-2222"),
             (f"how does this differ from {a}", page, "comparison", f"serialNumber={b};{a}"),
             ("List all assets that are past support", page, "fleet", None), ("devices that reach end of support: how many", {}, "fleet", None),
             ("can you fix that", page, "page", f"serialNumber={b}"), ("what can you help me with?", page, "page", f"serialNumber={b}")]
    rows = []
    for i, (text, context, _, _) in enumerate(cases):
        rows += [{"trace_id": f"{i}-0", "thread_id": str(i), "start_time": datetime(2026, 1, 5), "input": f"about {a}", "context": {}},
                 {"trace_id": f"{i}-1", "thread_id": str(i), "start_time": datetime(2026, 1, 6), "input": text, "context": context}]
    got = {r.trace_id: (r.scope, r.entity) for r in conversation.resolve_scope(spark.createDataFrame(rows, SCHEMAS["traces"])).collect()}
    for i, (text, _, scope, entity) in enumerate(cases):
        assert got[f"{i}-1"] == (scope, entity), text
    alone = spark.createDataFrame([{**rows[0], "input": "tell me more about that"}], SCHEMAS["traces"])
    assert conversation.resolve_scope(alone).first().scope == "clarify"


def test_response_audit_finds_invented_scores(spark):
    """Answers made up for the test; the tool gave 9.8 in every trace."""
    from fleetlens.plans.spans import response_audit
    from fleetlens.sources.schemas import SCHEMAS
    cases = {"It has CVSS 7.8.": (1, 1), "CVSS 9.8": (1, 0), "CVSS:3.1/AV:N/AC:L": (0, 0), "CVSS v3.1 score of 9.8": (1, 0),
             "CVSS 3.1 base score: 7.5": (1, 1), "cvss score is 5": (1, 1), "7 devices": (0, 0)}
    traces = spark.createDataFrame([{"trace_id": t, "output": t} for t in cases], SCHEMAS["traces"])
    spans = spark.createDataFrame([{"trace_id": t, "name": "tool_call", "output": '{"cvss": 9.8}'} for t in [*cases, "only a tool"]], SCHEMAS["spans"])
    got = {r.trace_id: (r.quoted_scores, r.unsupported_scores) for r in response_audit(traces, spans).collect()}
    assert got == cases


@pytest.mark.parametrize("dataset", DATASETS)
def test_advisory_json_arrays_match_sql(spark, data_root, dataset):
    from fleetlens.plans import exposure
    base = f"{data_root}/{dataset}"
    got = [tuple(r) for r in exposure.advisories_json_per_asset_job(spark, base).collect()]
    want = duck(base).execute(exposure.ADVISORIES_JSON_ARRAYS_SQL).fetchall()
    assert_same(got, want, json_columns=(2,))
