"""Imports of exported requests, on documents made up for the test."""

import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetlens.plans.requests import export_traces, import_traces, page_filter_results
from fleetlens.sources.schemas import SCHEMAS


def test_import_keeps_values_and_sets_bad_documents_aside(spark, tmp_path):
    at = datetime(2026, 1, 5, 1, 2, 3, 456789, timezone.utc)
    text = ' "quoted"\nline\r\n  tab\t é😀 '
    spans = [("t1", "s1", "p", "tool_call", None, "ok", text, "", at, None, 2**62 + 1, None),
             ("t9", "s9", "p", "tool_call", None, "ok", None, None, at, at, 1, 1)]
    traces = spark.createDataFrame([("t1", text, None, at), ("t2", "", "x", at)],
                                   "trace_id string, input string, output string, start_time timestamp")
    exported = export_traces(traces, spark.createDataFrame(spans, SCHEMAS["spans"]))
    bad = spark.createDataFrame([('{"trace_id": "t3", ',), ("plain words",), ('{"input": "no id"}',)], "value string")
    exported.union(bad).write.text(f"{tmp_path}/json")

    got = import_traces(spark, f"{tmp_path}/json", f"{tmp_path}/out")
    rows = got.withColumn("micros", F.unix_micros("start_time")).collect()
    assert len(rows) == 1
    assert (rows[0].arguments, rows[0].output, rows[0].tool_name, rows[0].end_time) == (text, "", None, None)
    assert (rows[0].tokens_in, rows[0].micros) == (2**62 + 1, int(at.timestamp()) * 1_000_000 + 456789)
    kept = {r.trace_id: r.input for r in spark.read.parquet(f"{tmp_path}/out/traces/*").collect()}
    assert kept == {"t1": text, "t2": ""}
    aside = spark.read.parquet(f"{tmp_path}/out/unreadable/*")
    assert sorted(r.reason for r in aside.collect()) == ["no trace_id", "not valid JSON", "not valid JSON"]


def filtered(spark):
    """Made-up requests and a fleet with repeated rows and missing keys."""
    asked = [("all", None), ("serial", {"serialNumber": [" A1 "]}), ("advisory", {"psirtId": ["7"]}), ("severity", {"severityLevelName": ["high"]}), (None, {"psirtId": ["9", None]})]
    traces = spark.createDataFrame([(i, (None, f, None)) for i, f in asked], "trace_id string, context struct<url_params:map<string,array<string>>, "
                                   "page_filters:map<string,array<string>>, call_filters:map<string,array<string>>>")
    at = datetime(2027, 1, 1)
    assets = [("t", "a1", at), ("t", "a1", None), ("t", "b2", None), ("t", None, at), (None, "a1", at)]
    psirts = [("t", "a1", 7), ("t", "a1", 7), ("t", "a1", 8), ("t", "b2", 7), ("t", "b2", None), ("t", None, 9), ("t", "gone", 9)]
    return (traces, spark.createDataFrame(assets, "platform_account_id string, serial_number string, last_date_of_support timestamp"),
            spark.createDataFrame(psirts, "platform_account_id string, serial_number string, psirt_id bigint"),
            spark.createDataFrame([(7, "High "), (7, "High "), (None, "High")], "psirt_id bigint, severity_level_name string"))


def test_page_filters_with_repeated_rows_and_missing_keys(spark):
    got = {r.trace_id: (r.devices, r.advisories) for r in page_filter_results(*filtered(spark)).collect()}
    assert got == {"all": (4, 2), "serial": (2, 2), "advisory": (2, 1), "severity": (2, 1), None: (0, 0)}


def test_matches_are_dealt_out_once_by_device(spark):
    plan = page_filter_results(*filtered(spark))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(platform_account_id#\d+, serial_number#\d+, psirt_id#", plan)
