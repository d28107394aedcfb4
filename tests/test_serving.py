"""Serving tables, table differences, replayed requests, sessions and component trees on rows made up for the tests."""

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetlens.operators.differences import differences
from fleetlens.plans import exposure
from fleetlens.plans.components import with_tops
from fleetlens.plans.lifecycle import search_assets
from fleetlens.plans.request_replay import Condition, Replayed, request_replay
from fleetlens.plans.search_index import search_by_index, write_search_index
from fleetlens.plans.serving import clone_table, serving_exposure, serving_table
from fleetlens.plans.sessions import session_build
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import scan_table


def test_joins_of_serving_tables_need_no_shuffle(spark, sf001):
    names = ["assets", "psirts", "field_notices"]
    for name in names:
        clone_table(scan_table(spark, sf001, name), name)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = serving_exposure(*(spark.table(serving_table(name)) for name in names))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    at = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    joins = [i for i, (_, line) in enumerate(at) if "MergeJoin" in line]
    assert len(joins) == 2 and not any(re.search(r"\bExchange\b", line) for _, line in at[joins[0]:])


def test_a_second_clone_replaces_the_first(spark, sf001):
    bulk = scan_table(spark, sf001, "field_notices")
    for _ in range(2):
        assert clone_table(bulk, "twice").count() == bulk.count()
    assert clone_table(bulk.limit(3), "twice").count() == spark.table("serving_twice").count() == 3


def test_differences_count_repeats_and_tell_null_from_empty(spark):
    schema = "g string, a string, b string, tags array<string>"
    old = [("x", None, "v", ["t", None]), ("x", "v", None, [None, "t"]), ("x", "r", "r", []), ("x", "r", "r", []), (None, "n", "n", None), ("same", "s", "s", ["s"])]
    new = [("x", "", "v", ["t", None]), ("x", "v", None, [None, "t"]), ("x", "r", "r", []), (None, "n", "n", []), ("same", "s", "s", ["s"]), ("new", "s", "s", ["s"])]
    got = {tuple(r) for r in differences(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "g").collect()}
    assert got == {("x", 4, 3, 2, 1), (None, 1, 1, 1, 1), ("same", 1, 1, 0, 0), ("new", 0, 1, 0, 1)}
    again = differences(spark.createDataFrame(old, schema), spark.createDataFrame(old[::-1], schema), "g")
    assert {tuple(r) for r in again.collect()} == {("x", 4, 4, 0, 0), (None, 1, 1, 0, 0), ("same", 1, 1, 0, 0)}


def test_equal_ranges_of_two_versions_are_not_joined(spark, sf001, monkeypatch):
    """All but one row of the match table are the same in both versions."""
    joined, states = [], exposure._key_states
    monkeypatch.setattr(exposure, "_key_states", lambda old, new, key: joined.append(new.count()) or states(old, new, key))
    new = scan_table(spark, sf001, "psirts")
    odd = new.where("psirt_id is not null").limit(1).withColumn("vulnerability_status", F.lit("GONE"))
    keys = new.select("platform_account_id", "serial_number", "psirt_id").distinct().count()
    assert {r.state: r["keys"] for r in exposure.reconcile_snapshots(new.unionByName(odd), new).collect()} == {"equal": keys - 1, "changed": 1}
    assert joined[0] < new.count() / 100
    assert [tuple(r) for r in exposure.reconcile_snapshots(new, new).collect()] == [("equal", keys)] and len(joined) == 1


def test_search_by_index_finds_what_a_full_scan_finds(spark, sf001, tmp_path):
    assets = scan_table(spark, sf001, "assets")
    odd = assets.limit(2).withColumns({"id": F.concat("id", F.lit("-odd")), "hostname": F.lit("LAB% Ünit_1"), "location": F.lit(None).cast("string")})
    assets = assets.unionByName(odd)
    write_search_index(assets, str(tmp_path / "index"))
    for term in ("lab", "Plant", "ünit_", "%", "b% ü", "17.3.3", "la", "x", "no such thing", "são paulo edge"):
        got = search_by_index(spark, str(tmp_path / "index"), term)
        assert sorted(got.collect()) == sorted(search_assets(assets, term).collect()), term
    scan = search_by_index(spark, str(tmp_path / "index"), "plant")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in scan and "numPartitions" not in scan


def test_faulty_requests_get_a_reason_and_stop_nobody(spark):
    psirts = spark.createDataFrame([{"serial_number": "a", "psirt_id": 1}, {"serial_number": "b", "psirt_id": None}], SCHEMAS["psirts"])
    assets = spark.createDataFrame([{"serial_number": "a", "role": "core"}], SCHEMAS["assets"])
    cases = [("INNER", Condition("psirts", "psirt_id", "=", "1"), 1), ("LEFT", Condition("assets", "role", "IS NULL"), 1),
             ("NONE", Condition("psirts", "psirt_id", "=", "one"), "no bigint"), ("CROSS", Condition("psirts", "psirt_id", "=", "1"), "join type"),
             ("NONE", Condition("bulletins", "psirt_id", "=", "1"), "unknown table"), ("INNER", Condition("assets", "tags", "IS NULL"), "can't be filtered"),
             ("NONE", Condition("psirts", "psirt_id", "LIKE", "1"), "text column"), ("NONE", Condition("psirts", "psirt_id", "; DROP", "1"), "unknown operator")]
    requests = [Replayed(join, i, (condition,)) for i, (join, condition, _) in enumerate(cases)]
    got = {r["filter"]: r for r in request_replay(psirts, assets, requests).collect()}
    for i, (_, _, expected) in enumerate(cases):
        assert got[i]["row_count"] == expected if isinstance(expected, int) else expected in got[i]["reason"] and got[i]["status"] == "rejected"


def test_a_long_pause_starts_a_new_session(spark):
    minutes = {0: "execute", 5: "error", 15: "execute", 26: "default", 27: None, 90: "guardrails_blocked", 91: "execute", 92: "error"}
    start = datetime(2026, 1, 5)
    rows = [{"thread_id": "h", "trace_id": f"t{m:02}", "start_time": start + timedelta(minutes=m), "routing_decision": d} for m, d in minutes.items()]
    traces = spark.createDataFrame(rows, SCHEMAS["traces"])
    got = [tuple(r)[1:2] + tuple(r)[4:] for r in session_build(traces).orderBy("session_no").collect()]
    assert got == [(1, 3, "execute>error", "recovered"), (2, 2, "default", "given_up"), (3, 3, "guardrails_blocked", "given_up")]
    assert session_build(traces, "2 hours").count() == 1


def test_components_in_circles_hang_from_the_smallest(spark):
    """A deep chain, a circle with a tail whose ids ascend, one component in itself, and one with an unlisted parent."""
    parents = {f"d{i:03}": f"d{i - 1:03}" if i else None for i in range(70)}
    parents |= {"a1": "a2", "a2": "a3", "a3": "a4", "a4": "m2", "m2": "m3", "m3": "m1", "m1": "m2", "self": "self", "below": "self", "lost": "gone"}
    links = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r["id"]: (r["top"], r["steps"]) for r in with_tops(links).collect()}
    want = {f"d{i:03}": ("d000", i) for i in range(70)}
    want |= {"a1": ("m1", 6), "a2": ("m1", 5), "a3": ("m1", 4), "a4": ("m1", 3), "m2": ("m1", 2), "m3": ("m1", 1), "m1": ("m1", 0),
             "self": ("self", 0), "below": ("self", 1), "lost": ("lost", 0)}
    assert got == want
