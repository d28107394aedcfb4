"""Structured Streaming jobs over arriving progress events and traces.

Each job is a transformation of a streaming DataFrame plus a sink:

* progress de-duplication keeps the ids of events already
  delivered (the first-arriving copy wins) in state that expires with a
  one-hour event-time watermark, and
  appends to a file sink whose commit log makes a restart resume with no
  duplicate and no loss;
* the execution trend is a windowed aggregation in update mode; every
  micro-batch's changed rows are appended to a change table tagged with the
  batch id, so a replayed batch rewrites identical rows and the current
  table is the newest row per key;
* exposure alerts remember every (tenant, advisory) already alerted, for good.

``threads`` and ``counters`` hold two more, which need timers or large state.  All state lives in the checkpoint folder, which must be on storage shared
by the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.functions.numeric import count_if, percent
from fleetlens.functions.text import is_prompt, norm_lower, norm_upper

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PROGRESS_COLUMNS = ["event_id", "request_id", "context_id", "status", "status_message",
                    "created_at", "received_at"]
PROGRESS_SCHEMA = ("event_id long, request_id string, context_id string, status string, "
                   "status_message string, created_at timestamp, received_at timestamp")


# ------------------------------------------------------------ progress

def _earliest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each event in a partition the copy received first."""
    if held := list(batches):
        rows = pa.Table.from_batches(held).sort_by("received_at")
        first = rows.select(["event_id"]).append_column("at", pa.array(range(len(rows)), pa.int64())).group_by("event_id").aggregate([("at", "min")])
        yield from rows.take(first["at_min"]).to_batches()


def dedup_progress(events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Each progress event once, carrying its earliest-received copy, as events arrive.

    Of copies that come in one micro-batch all but the earliest are left out first.  The
    state holds the ids of delivered events until the watermark has passed them by ``lateness``.
    """
    earliest = events.select(PROGRESS_COLUMNS).repartition("event_id").mapInArrow(_earliest_copies, PROGRESS_SCHEMA)
    return earliest.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["event_id"])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which timers and keyed maps need.

    A stream must always be started this way or never, as its checkpoint holds the state.
    """
    earlier = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, earlier)


def append_to_table(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Run the stream over all available input into an append-only Parquet table."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
             .start(sink_dir))
    query.awaitTermination()


def read_file_sink(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """Committed rows of a streaming file sink (its commit log hides partial output)."""
    return spark.read.schema(schema).parquet(sink_dir)


# ----------------------------------------------------- execution trend

TREND_KEY = ["window_start", "app"]


def execution_trend(traces: DataFrame, lateness: str = "96 hours") -> DataFrame:
    """Per UTC day and app, prompt and routing-decision counts, kept current as traces arrive.

    Traces that come more than ``lateness`` behind the newest one may be left out.
    """
    d = F.col("routing_decision")
    counts = (traces.where(is_prompt("input"))
              .withWatermark("start_time", lateness)
              .groupBy(F.window("start_time", "1 day"), "app")
              .agg(F.count(F.lit(1)).alias("prompts"), count_if(d == "execute").alias("executed"),
                   count_if(d == "error").alias("errors"), count_if(d == "default").alias("defaults"),
                   count_if(d == "guardrails_blocked").alias("blocked")))
    not_exec = F.col("errors") + F.col("defaults") + F.col("blocked")
    return counts.select(F.col("window.start").alias("window_start"), "app", "prompts", "executed",
                         "errors", "defaults", "blocked",
                         percent(not_exec, "prompts").alias("not_executed_pct"))


def upsert_changes(stream: DataFrame, changes_dir: str, checkpoint_dir: str) -> None:
    """Run an update-mode stream; append each batch's changed rows with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("append")
         .partitionBy("_batch").parquet(changes_dir))

    query = (stream.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def current_rows(changes: DataFrame, key: list[str]) -> DataFrame:
    """The newest row per key of a change table (a replayed batch holds identical copies)."""
    newest = Window.partitionBy(*key).orderBy(F.desc("_batch"))
    return (changes.withColumn("_n", F.row_number().over(newest))
            .where(F.col("_n") == 1).drop("_n", "_batch"))


# ----------------------------------------------------- exposure alerts

ALERT_SCHEMA = ("platform_account_id string, psirt_id bigint, advisory_id string, serial_number string, "
                "first_seen timestamp")


def _first_match(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first = None
    for rows in batches:
        if not state.exists:
            least = rows.sort_values(["updated_at", "serial_number"]).iloc[[0]]
            first = least if first is None else pd.concat([first, least]).sort_values(["updated_at", "serial_number"]).iloc[[0]]
    if first is not None:
        state.update((True,))
        yield first.rename(columns={"updated_at": "first_seen"})[
            ["platform_account_id", "psirt_id", "advisory_id", "serial_number", "first_seen"]]


def exposure_alerts(matches: DataFrame, bulletins: DataFrame) -> DataFrame:
    """One alert per tenant and critical advisory, for the first affected device to arrive.

    State is one flag per tenant and critical advisory.  It never expires, so a match
    that comes months later raises no second alert.
    """
    critical = (bulletins.where(norm_lower("severity_level_name") == "critical")
                .groupBy("psirt_id").agg(F.min("advisory_id").alias("advisory_id")))
    return (matches.where(norm_upper("vulnerability_status") == "VUL")
            .select("platform_account_id", "psirt_id", "serial_number", "updated_at").join(critical, "psirt_id")
            .groupBy("platform_account_id", "psirt_id")
            .applyInPandasWithState(_first_match, ALERT_SCHEMA, "alerted boolean", "append", GroupStateTimeout.NoTimeout))
