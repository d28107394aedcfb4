"""Maintained tables: snapshots, keyed upserts, idempotent merges and quarantined ingestion."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import etl
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.snapshots import committed_versions, read_latest, upsert_snapshot, write_snapshot
from fleetlens.sources.tables import scan_table
from fleetlens.testing import assert_same


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_replaces_keys_and_keeps_absent_ones(spark, tmp_path):
    table = str(tmp_path / "serving")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n long")
    upsert_snapshot(spark, first, table, ["id"])
    update = spark.createDataFrame([("b", 20), ("c", 3)], "id string, n long")
    upsert_snapshot(spark, update, table, ["id"])
    assert_same(rows(read_latest(spark, table)), [("a", 1), ("b", 20), ("c", 3)])
    upsert_snapshot(spark, update, table, ["id"])
    assert_same(rows(read_latest(spark, table)), [("a", 1), ("b", 20), ("c", 3)])
    assert len(committed_versions(spark, table)) == 3


def test_uncommitted_snapshot_is_never_read(spark, tmp_path):
    table = str(tmp_path / "t")
    write_snapshot(spark.createDataFrame([(1,)], "x long"), table)
    os.makedirs(f"{table}/v=999999999999999-partial")  # a writer that died before committing
    assert rows(read_latest(spark, table)) == [(1,)]


def test_notice_merge_twice_changes_nothing(spark, data_root, tmp_path):
    batch = scan_table(spark, f"{data_root}/odd", "field_notices")
    state = str(tmp_path / "notice_state")
    once = rows(etl.merge_notice_matches(spark, batch, state))
    twice = rows(etl.merge_notice_matches(spark, batch, state))
    assert_same(once, twice)
    keys = [r[:3] for r in once]
    assert len(keys) == len(set(keys))


def test_trace_ingest_writes_partitioned_clean_and_quarantine_with_reason(spark, data_root, tmp_path):
    traces = scan_table(spark, f"{data_root}/odd", "traces")
    out = str(tmp_path / "trace_log")
    counts = etl.ingest_traces(spark, traces, out)
    clean_dir = f"{out}/clean/v={committed_versions(spark, out + '/clean')[-1]}"
    assert any(name.startswith("date=") for name in os.listdir(clean_dir))
    bad = read_latest(spark, f"{out}/quarantine")
    assert "reason" in bad.columns and bad.where(F.col("reason").isNull()).count() == 0
    total = counts.agg(F.sum("rows")).first()[0]
    assert total == traces.count()


def test_updates_with_a_repeated_key_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="'a'"):
        upsert_snapshot(spark, spark.createDataFrame([("a", 1), ("a", 2)], "id string, n long"), str(tmp_path / "t"), ["id"])


def test_feedback_without_a_clean_row_is_ingested(spark, tmp_path):
    # Made-up feedback for a trace that nobody logged.
    feedback = spark.createDataFrame([{"trace_id": "t", "score": 1.0, "is_test": False}], SCHEMAS["feedback"])
    got = etl.ingest_feedback(spark, feedback, spark.createDataFrame([], SCHEMAS["traces"]), str(tmp_path))
    assert rows(got) == [("quarantined", False, 1)]
