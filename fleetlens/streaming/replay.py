"""Stored tables taken through the streaming jobs, for backfills and for comparing them with batch reports.

A table is cut into ranges of arrival time.  Each range is written to a landing folder in
parallel, and the streaming job then takes it in as one micro-batch, resuming from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import run_dir
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import scan_table
from fleetlens.streaming import jobs
from fleetlens.streaming.counters import COUNTER_SCHEMA, DEVICE, known_changes, match_counters
from fleetlens.streaming.threads import SWITCH_SCHEMA, context_switch_labels

CHUNKS = 5


def replay(df: DataFrame, order_col: str, landing_dir: str, run: Callable[[], None], chunks: int = CHUNKS) -> None:
    """Land ``df`` in up to ``chunks`` ranges of ``order_col`` (a time or number), lowest first, and call ``run`` after each.

    Rows of equal value are never parted.
    """
    at = F.unix_micros(order_col) if dict(df.dtypes)[order_col] == "timestamp" else F.col(order_col)
    cuts = df.agg(F.percentile_approx(at, [i / chunks for i in range(1, chunks)], 1000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        part = df if low is None else df.where(at > low)
        part = part if high is None else part.where(at <= high)
        part.write.mode("append").parquet(landing_dir)
        run()


def _stream(spark: SparkSession, table: str, landing: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).parquet(landing)


def progress_stream_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "progress_dedup")
    with jobs.state_on_disk(spark):
        replay(scan_table(spark, base_dir, "progress"), "received_at", f"{run}/landing", lambda: jobs.append_to_table(
            jobs.dedup_progress(_stream(spark, "progress", f"{run}/landing")), f"{run}/sink", f"{run}/checkpoint"))
    return jobs.read_file_sink(spark, f"{run}/sink", jobs.PROGRESS_SCHEMA)


def execution_trend_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_dir(spark, "execution_trend")
    replay(scan_table(spark, base_dir, "traces"), "ingested_at", f"{run}/landing", lambda: jobs.upsert_changes(
        jobs.execution_trend(_stream(spark, "traces", f"{run}/landing")), f"{run}/changes", f"{run}/checkpoint"))
    return jobs.current_rows(spark.read.parquet(f"{run}/changes"), jobs.TREND_KEY)


def label_thread_replay(traces: DataFrame, run: str, chunks: int = CHUNKS) -> DataFrame:
    """Every request's label after taking ``traces`` through the stream in up to ``chunks`` parts, by arrival.

    Requests wait until later ones have come, so one made up request follows the last
    range; it moves the clock on and gets no label itself.
    """
    spark, landing = traces.sparkSession, f"{run}/landing"

    def take_in() -> None:
        with jobs.state_on_disk(spark):
            jobs.append_to_table(context_switch_labels(_stream(spark, "traces", landing)), f"{run}/sink", f"{run}/checkpoint")
    replay(traces, "ingested_at", landing, take_in, chunks)
    if newest := traces.agg(F.max("start_time")).first()[0]:
        tick = {"trace_id": "", "thread_id": "", "start_time": newest + timedelta(days=30)}
        spark.createDataFrame([tick], SCHEMAS["traces"]).write.mode("append").parquet(landing)
        take_in()
    return jobs.read_file_sink(spark, f"{run}/sink", SWITCH_SCHEMA)


def context_switch_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request against the one before it in its thread, labelled as requests arrive."""
    labels = label_thread_replay(scan_table(spark, base_dir, "traces"), run_dir(spark, "context_switch"))
    return labels.select("trace_id", "thread_id", "label")


def match_counter_replay(changes: DataFrame, run: str, chunks: int = CHUNKS) -> DataFrame:
    """Current counters of every device after taking ``changes`` through the stream in the order of their ids.

    The counters are stored in ``run``/changes and current after each part; changes with an
    unknown operation are set aside in ``run``/unknown.
    """
    spark, landing = changes.sparkSession, f"{run}/landing"

    def take_in() -> None:
        arrived = _stream(spark, "match_changes", landing)
        with jobs.state_on_disk(spark):
            jobs.upsert_changes(match_counters(arrived), f"{run}/changes", f"{run}/checkpoint")
        jobs.append_to_table(known_changes(arrived, known=False), f"{run}/unknown", f"{run}/unknown-checkpoint")
    replay(changes, "change_id", landing, take_in, chunks)
    return jobs.current_rows(spark.read.schema(f"{COUNTER_SCHEMA}, _batch long").parquet(f"{run}/changes"), DEVICE)


def match_counter_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counters of serious advisories per device, from the feed of match changes."""
    return match_counter_replay(scan_table(spark, base_dir, "match_changes"), run_dir(spark, "match_counters"))


MATCH_COUNTER_STREAM_SQL = """
WITH n AS (SELECT * FROM match_changes WHERE operation IN ('insert', 'update', 'delete')
  QUALIFY row_number() OVER (PARTITION BY platform_account_id, serial_number, psirt_id ORDER BY changed_at DESC, change_id DESC) = 1),
s AS (SELECT *, CASE WHEN operation <> 'delete' THEN lower(trim(severity_level_name)) END AS severity FROM n)
SELECT platform_account_id, serial_number, count(*) FILTER (severity = 'critical') AS critical,
  count(*) FILTER (severity = 'high') AS high,
  count(*) FILTER (severity IN ('critical', 'high') AND upper(trim(vulnerability_status)) = 'VUL') AS affected
FROM s GROUP BY ALL
"""


def exposure_alert_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run, bulletins = run_dir(spark, "exposure_alerts"), scan_table(spark, base_dir, "bulletins")
    replay(scan_table(spark, base_dir, "psirts"), "updated_at", f"{run}/landing", lambda: jobs.append_to_table(
        jobs.exposure_alerts(_stream(spark, "psirts", f"{run}/landing"), bulletins), f"{run}/sink", f"{run}/checkpoint"))
    return jobs.read_file_sink(spark, f"{run}/sink", jobs.ALERT_SCHEMA)


EXPOSURE_ALERT_STREAM_SQL = """
WITH c AS (SELECT psirt_id, min(advisory_id) AS advisory_id FROM bulletins
           WHERE lower(trim(severity_level_name)) = 'critical' GROUP BY 1)
SELECT platform_account_id, psirt_id, advisory_id, serial_number, updated_at AS first_seen
FROM psirts JOIN c USING (psirt_id) WHERE upper(trim(vulnerability_status)) = 'VUL'
QUALIFY row_number() OVER (PARTITION BY platform_account_id, psirt_id ORDER BY updated_at, serial_number) = 1
"""
