"""Streaming queries over replayed tables: each event once, counts never doubled, drops only when late."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck
from fleetlens.functions.text import is_prompt
from fleetlens.plans.conversation import context_switches
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import scan_table
from fleetlens.streaming import jobs
from fleetlens.streaming import replay as Q
from fleetlens.streaming.counters import DeviceCounters
from fleetlens.streaming.threads import SwitchLabels
from fleetlens.testing import assert_same


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_progress_dedup_keeps_earliest_copy_once(spark, base):
    got = Q.progress_stream_dedup_job(spark, base).toPandas()
    src = spark.read.parquet(f"{base}/progress.parquet").toPandas()
    assert got["event_id"].is_unique
    first = src.sort_values("received_at").groupby("event_id").head(1).set_index("event_id")
    merged = got.set_index("event_id").join(first, rsuffix="_src")
    assert (merged["received_at"] == merged["received_at_src"]).all()
    # Anything missing must have arrived more than an hour behind the newest event seen before it.
    arrivals = src.sort_values("received_at").reset_index(drop=True)
    arrivals["seen_max"] = arrivals["created_at"].cummax().shift(1)
    missing = set(src["event_id"]) - set(got["event_id"])
    for eid in missing:
        row = arrivals[arrivals["event_id"] == eid].iloc[0]
        assert row["created_at"] < row["seen_max"] - pd.Timedelta(hours=1)


def test_execution_trend_equals_the_batch_counts(spark, base):
    """Each part of the table is taken in by a stream that is started anew from its checkpoint."""
    got = Q.execution_trend_stream_job(spark, base).select("window_start", "app", "prompts")
    batch = (scan_table(spark, base, "traces").where(is_prompt("input"))
             .groupBy(F.window("start_time", "1 day").start.alias("window_start"), "app").agg(F.count("*").alias("prompts")))
    assert_same([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


@pytest.mark.parametrize("chunks", [1, 4])
def test_streamed_context_switches_are_those_of_the_batch_report(spark, data_root, tmp_path, chunks):
    for dataset in ("sf0.01", "odd"):
        # Repeated rows are one request.
        traces = scan_table(spark, f"{data_root}/{dataset}", "traces").dropDuplicates(["trace_id"]).cache()
        got = Q.label_thread_replay(traces, f"{tmp_path}/{dataset}", chunks).select("trace_id", "thread_id", "label").collect()
        assert sorted(got) == sorted(context_switches(traces).collect())


def test_progress_dedup_restart_has_no_duplicate_and_no_loss(spark, base, tmp_path):
    events = scan_table(spark, base, "progress")
    cut = events.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "checkpoint"))

    def run():
        stream = spark.readStream.schema(SCHEMAS["progress"]).parquet(landing)
        jobs.append_to_table(jobs.dedup_progress(stream), sink, ckpt)

    # Each call of run() starts the stream anew from its checkpoint.
    Q.replay(events.where(F.col("received_at") < cut), "received_at", landing, run, chunks=2)
    Q.replay(events.where(F.col("received_at") >= cut), "received_at", landing, run, chunks=2)
    got = jobs.read_file_sink(spark, sink, jobs.PROGRESS_SCHEMA).toPandas()
    assert got["event_id"].is_unique
    assert set(got["event_id"]) <= set(r.event_id for r in events.select("event_id").distinct().collect())
    assert len(got) >= 0.95 * events.select("event_id").distinct().count()


def test_a_request_that_arrives_late_takes_its_place(spark, tmp_path):
    """A thread made up for the test: same filters, one more, another device, none; the second request arrives last."""
    filters = [{"serialNumber": ["A1"]}, {"serialNumber": ["A1"]}, {"serialNumber": ["A1"], "psirtId": ["7"]},
               {"serialNumber": ["B2"], "psirtId": ["7"]}, {}]
    start = datetime(2026, 1, 5)
    rows = [{"trace_id": f"t{i}", "thread_id": "h", "start_time": start + timedelta(minutes=i),
             "ingested_at": start + timedelta(minutes=i, hours=20 * (i == 1)), "context": {"page_filters": f}} for i, f in enumerate(filters)]
    got = Q.label_thread_replay(spark.createDataFrame(rows, SCHEMAS["traces"]), str(tmp_path), chunks=5).orderBy("trace_id").collect()
    assert [r.label for r in got] == ["no_switch", "no_switch", "filters_narrowed", "entity_changed", "filters_cleared"]


def test_counters_equal_a_recount_after_every_part(spark, tmp_path):
    """Made-up changes of two devices: a late one, repeated ones, a deletion, odd operations and spellings."""
    rows = [(1, "insert", "d1", 7, "Critical", "VUL", 10), (2, "insert", "d1", 8, " HIGH ", "vul", 10), (3, "insert", "d2", 7, "High", None, 10),
            (4, "update", "d1", 7, "high", "POTVUL", 30), (4, "update", "d1", 7, "high", "POTVUL", 30),
            (5, "update", "d1", 7, "Critical", "VUL", 20), (6, "delete", "d2", 7, None, None, 40), (7, "DELETE", "d1", 8, None, None, 50),
            (8, None, "d3", 1, "High", "VUL", 50), (9, "update", "d1", 8, None, "VUL", 50), (10, "insert", "d2", 7, "Critical", "VUL", 40)]
    changes = spark.createDataFrame([(i, o, "t", d, p, s, v, datetime(2026, 1, 1) + timedelta(minutes=m)) for i, o, d, p, s, v, m in rows],
                                    SCHEMAS["match_changes"])
    for upto, expected in ((3, {"d1": (1, 1, 2), "d2": (0, 1, 0)}), (6, {"d1": (0, 2, 1), "d2": (0, 0, 0)}), (10, {"d1": (0, 1, 0), "d2": (1, 0, 1)})):
        part = changes.where(F.col("change_id") <= upto)
        got = Q.match_counter_replay(part, f"{tmp_path}/{upto}", chunks=3).collect()
        assert {r.serial_number: (r.critical, r.high, r.affected) for r in got} == expected
    assert {r.change_id for r in spark.read.parquet(f"{tmp_path}/10/unknown").collect()} == {7, 8}


def test_counters_agree_with_sql_after_a_restart(spark, data_root, tmp_path):
    for dataset in ("sf0.01", "odd"):
        changes = scan_table(spark, f"{data_root}/{dataset}", "match_changes")
        got = Q.match_counter_replay(changes, f"{tmp_path}/{dataset}", chunks=3)
        want = duck(f"{data_root}/{dataset}").execute(Q.MATCH_COUNTER_STREAM_SQL).fetchall()
        assert_same([tuple(r) for r in got.collect()], want)


def test_alert_for_the_first_affected_device_only(spark, tmp_path):
    """Matches made up for the test, as a tenant gets one alert per critical advisory however they arrive."""
    bulletins = spark.createDataFrame([{"psirt_id": 1, "advisory_id": "adv-1", "severity_level_name": " Critical"},
                                       {"psirt_id": 2, "advisory_id": "adv-2", "severity_level_name": "High"}], SCHEMAS["bulletins"])
    matches = [("a", "s2", 1, "VUL", 5), ("a", "s1", 1, "vul ", 5), ("a", "s0", 1, "POTVUL", 1), ("a", "s3", 1, "VUL", 9),
               ("b", "s1", 1, "VUL", 7), ("b", "s1", 2, "VUL", 7)]
    rows = spark.createDataFrame([{"platform_account_id": t, "serial_number": s, "psirt_id": p, "vulnerability_status": v,
                                   "updated_at": datetime(2026, 1, d)} for t, s, p, v, d in matches], SCHEMAS["psirts"])
    landing = f"{tmp_path}/landing"
    Q.replay(rows, "updated_at", landing, lambda: jobs.append_to_table(jobs.exposure_alerts(
        spark.readStream.schema(SCHEMAS["psirts"]).parquet(landing), bulletins), f"{tmp_path}/sink", f"{tmp_path}/checkpoint"), 3)
    got = jobs.read_file_sink(spark, f"{tmp_path}/sink", jobs.ALERT_SCHEMA).collect()
    assert sorted((r.platform_account_id, r.advisory_id, r.serial_number) for r in got) == [("a", "adv-1", "s1"), ("b", "adv-1", "s1")]


def test_progress_dedup_needs_no_call_per_request(spark, tmp_path):
    stream = jobs.dedup_progress(spark.readStream.schema(SCHEMAS["progress"]).parquet(str(tmp_path)))
    plan = stream._jdf.queryExecution().analyzed().toString()
    assert "DeduplicateWithinWatermark" in plan and "WithState" not in plan


class Handle:
    """State and clock made up for the test."""
    value, now = None, 0

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def registerTimer(self, at):
        self.timer = at

    def getCurrentWatermarkInMs(self):
        return self.now


def test_one_call_counts_for_many_devices():
    """Changes made up for the test: each of 1000 devices gains a match, then every tenth loses it."""
    counters = DeviceCounters()
    counters.init(Handle())

    def changes(devices, at, high):
        return pd.DataFrame([("t", f"d{i}", 7, at, at, 0, high, 0) for i in devices],
                            columns=["platform_account_id", "serial_number", "psirt_id", "at", "change_id", "critical", "high", "affected"])
    got = pd.concat(counters.handleInputRows((0,), iter([changes(range(1000), 1, 1)]), None))
    assert len(got) == 1000 and set(got["high"]) == {1}
    got = pd.concat(counters.handleInputRows((0,), iter([changes(range(0, 1000, 10), 2, 0), changes(range(5), 0, 0)]), None))
    assert sorted(got["serial_number"]) == sorted(f"d{i}" for i in range(0, 1000, 10)) and set(got["high"]) == {0}


def test_one_call_labels_many_threads():
    """Requests made up for the test: 500 threads of three; the last one waits for the clock."""
    handle, labels = Handle(), SwitchLabels()
    labels.init(handle)
    none, one = "[]", '[{"key":"psirtId","value":["7"]}]'
    rows = [(f"h{i}", at * 1000, f"{i}-{at}", entities) for at, entities in ((3, none), (1, none), (2, one)) for i in range(500)]
    list(labels.handleInputRows((0,), iter([pd.DataFrame(rows, columns=["thread_id", "at", "trace_id", "entities"])]), handle))
    assert handle.timer == 2
    for now, want in ((2, {"1": "no_switch", "2": "filters_narrowed"}), (4, {"3": "filters_cleared"})):
        handle.now = now
        got = pd.concat(labels.handleExpiredTimer((0,), handle, None))
        assert len(got) == 500 * len(want)
        assert all(label == want[trace.split("-")[1]] for trace, label in zip(got["trace_id"], got["label"]))
