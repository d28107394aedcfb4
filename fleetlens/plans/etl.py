"""Maintained tables: nightly counters, the asset serving table, notice state, log ingestion.

Every writer reads its sources with declared schemas, writes a complete new
snapshot (see ``fleetlens.sources.snapshots``) and returns what it wrote,
read back from the files.  Reruns on the same input give identical tables;
upserts fold the new rows into the newest committed snapshot by key.
Counters are distinct counts over de-duplicated facts, so repeated match or
bulletin rows never multiply them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if
from fleetlens.functions.text import norm_lower, norm_upper
from fleetlens.session import table_dir
from fleetlens.sources.snapshots import read_latest, spread_by, upsert_snapshot, write_snapshot
from fleetlens.sources.tables import scan_tables

ASSET = ["platform_account_id", "serial_number"]
COUNTERS = ["critical_advisory_count", "high_advisory_count", "critical_field_notice_count",
            "high_field_notice_count", "vul_total", "potvul_total"]
DECISIONS = ["execute", "error", "default", "guardrails_blocked"]


# ------------------------------------------------------ advisory counters

def match_facts(psirts: DataFrame, bulletins: DataFrame, field_notices: DataFrame,
                notice_bulletins: DataFrame) -> DataFrame:
    """Distinct (asset, id, kind, severity, status) facts of critical and high matches."""
    adv = (psirts.join(bulletins.select("psirt_id", "severity_level_name"), "psirt_id")
           .select(*ASSET, F.col("psirt_id").alias("id"), F.lit("advisory").alias("kind"),
                   norm_lower("severity_level_name").alias("severity"),
                   norm_lower("vulnerability_status").alias("status")))
    fn = (field_notices.join(notice_bulletins.select("field_notice_id", "impact_rating"), "field_notice_id")
          .select(*ASSET, F.col("field_notice_id").alias("id"), F.lit("notice").alias("kind"),
                  norm_lower("impact_rating").alias("severity"),
                  norm_lower("vulnerability_status").alias("status")))
    facts = adv.unionByName(fn).where(F.col("severity").isin("critical", "high"))
    for c in [*ASSET, "id", "status"]:
        facts = facts.where(F.col(c).isNotNull())
    return facts.distinct()


def advisory_counters(facts: DataFrame) -> DataFrame:
    """Per device, the six counters over its distinct facts."""
    def is_(kind: str, sev: str) -> Column:
        return (F.col("kind") == kind) & (F.col("severity") == sev)

    return facts.groupBy(*ASSET).agg(
        count_if(is_("advisory", "critical")).alias("critical_advisory_count"),
        count_if(is_("advisory", "high")).alias("high_advisory_count"),
        count_if(is_("notice", "critical")).alias("critical_field_notice_count"),
        count_if(is_("notice", "high")).alias("high_field_notice_count"),
        count_if(F.col("status") == "vul").alias("vul_total"),
        count_if(F.col("status") == "potvul").alias("potvul_total"))


ADVISORY_COUNTS_ETL_SQL = """
WITH f AS (SELECT DISTINCT * FROM (
  SELECT p.platform_account_id, p.serial_number, p.psirt_id AS id, 'advisory' AS kind,
         lower(trim(b.severity_level_name)) AS severity, lower(trim(p.vulnerability_status)) AS status
  FROM psirts p JOIN bulletins b ON b.psirt_id = p.psirt_id
  UNION ALL
  SELECT f.platform_account_id, f.serial_number, f.field_notice_id, 'notice',
         lower(trim(n.impact_rating)), lower(trim(f.vulnerability_status))
  FROM field_notices f JOIN notice_bulletins n ON n.field_notice_id = f.field_notice_id)
  WHERE severity IN ('critical', 'high') AND platform_account_id IS NOT NULL
    AND serial_number IS NOT NULL AND id IS NOT NULL AND status IS NOT NULL)
SELECT platform_account_id, serial_number,
  count(*) FILTER (WHERE kind = 'advisory' AND severity = 'critical') AS critical_advisory_count,
  count(*) FILTER (WHERE kind = 'advisory' AND severity = 'high') AS high_advisory_count,
  count(*) FILTER (WHERE kind = 'notice' AND severity = 'critical') AS critical_field_notice_count,
  count(*) FILTER (WHERE kind = 'notice' AND severity = 'high') AS high_field_notice_count,
  count(*) FILTER (WHERE status = 'vul') AS vul_total,
  count(*) FILTER (WHERE status = 'potvul') AS potvul_total
FROM f GROUP BY 1, 2
"""


def build_advisory_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute the counter table from the four sources and write it as a new snapshot."""
    counters = advisory_counters(match_facts(*scan_tables(
        spark, base_dir, "psirts", "bulletins", "field_notices", "notice_bulletins")))
    path = write_snapshot(counters, table_dir(spark, "advisory_counters", base_dir))
    return spark.read.schema(counters.schema).parquet(path)


# ------------------------------------------------------- serving table

def serving_rows(assets: DataFrame, counters: DataFrame) -> DataFrame:
    """Every inventory asset with its own tenant's counters, zero when it has none."""
    return (assets.select("id", *ASSET, "product_family")
            .join(counters, ASSET, "left")
            .select("id", *ASSET, "product_family",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTERS]))


ASSET_SERVING_BUILD_SQL = "WITH c AS (" + ADVISORY_COUNTS_ETL_SQL + """)
SELECT a.id, a.platform_account_id, a.serial_number, a.product_family, """ + ", ".join(
    f"coalesce(c.{x}, 0) AS {x}" for x in COUNTERS) + """
FROM assets a LEFT JOIN c USING (platform_account_id, serial_number)
"""


def build_asset_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the counters, then upsert every asset's serving row by id into a new snapshot."""
    counters = build_advisory_counters(spark, base_dir)
    (assets,) = scan_tables(spark, base_dir, "assets")
    rows = serving_rows(assets, counters)
    path = upsert_snapshot(spark, rows, table_dir(spark, "asset_serving", base_dir), ["id"])
    return spark.read.schema(rows.schema).parquet(path)


# ------------------------------------------------------ notice state

NOTICE_KEY = ["platform_account_id", "serial_number", "field_notice_id"]


def notice_state_rows(field_notices: DataFrame) -> DataFrame:
    """Match records in state form: upper-cased status, delete rank, reason kept for tie-breaks."""
    rows = field_notices.distinct()
    for c in NOTICE_KEY:
        rows = rows.where(F.col(c).isNotNull())
    return rows.select(*NOTICE_KEY, norm_upper("vulnerability_status").alias("vulnerability_status"),
                       F.col("delete_flag"), "vulnerability_reason", "updated_at")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per key the winning row: latest update, then greatest status, delete true > false > null,
    then greatest reason; nulls lose every tie-break.

    Written as a max over an ordered struct, so Spark combines partial maxima
    map-side and a hot key never lands whole in one task.
    """
    delete_rank = (F.when(F.col("delete_flag"), 2).when(~F.col("delete_flag"), 1).otherwise(0))
    order = F.struct(F.col("updated_at").alias("u"),
                     F.col("vulnerability_status").isNotNull().alias("s0"), F.col("vulnerability_status").alias("s"),
                     delete_rank.alias("d"),
                     F.col("vulnerability_reason").isNotNull().alias("r0"), F.col("vulnerability_reason").alias("r"),
                     "delete_flag")
    best = rows.groupBy(*NOTICE_KEY).agg(F.max(order).alias("w"))
    return best.select(*NOTICE_KEY, F.col("w.s").alias("vulnerability_status"),
                       F.col("w.delete_flag").alias("delete_flag"),
                       F.col("w.r").alias("vulnerability_reason"), F.col("w.u").alias("updated_at"))


def notice_state_view(state: DataFrame) -> DataFrame:
    return state.select(*NOTICE_KEY, "vulnerability_status",
                        F.coalesce("delete_flag", F.lit(False)).alias("is_deleted"), "updated_at")


NOTICE_MATCH_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM field_notices
           WHERE platform_account_id IS NOT NULL AND serial_number IS NOT NULL AND field_notice_id IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY platform_account_id, serial_number, field_notice_id
        ORDER BY updated_at DESC, upper(trim(vulnerability_status)) DESC NULLS LAST,
                 CASE WHEN delete_flag THEN 2 WHEN NOT delete_flag THEN 1 ELSE 0 END DESC,
                 vulnerability_reason DESC NULLS LAST) AS n FROM r)
SELECT platform_account_id, serial_number, field_notice_id, upper(trim(vulnerability_status)) AS vulnerability_status,
       coalesce(delete_flag, false) AS is_deleted, updated_at
FROM w WHERE n = 1
"""


def merge_notice_matches(spark: SparkSession, batch: DataFrame, state_dir: str) -> DataFrame:
    """Merge a batch of match records into the state table by key; same batch twice changes nothing."""
    incoming = notice_state_rows(batch)
    current = read_latest(spark, state_dir)
    combined = incoming if current is None else incoming.unionByName(current.select(*incoming.columns))
    state = latest_per_key(combined)
    path = write_snapshot(state, state_dir)
    return notice_state_view(spark.read.schema(state.schema).parquet(path))


# ---------------------------------------------------------- log ingest

@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` held by the executors, so that several writes compute them once."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def parted(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined with ``reason``) rows."""
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def trace_problems(traces: DataFrame) -> Column:
    """Why a trace record is invalid, or null when it is valid."""
    return (F.when(F.col("trace_id").isNull(), "missing trace_id")
            .when(F.col("start_time").isNull(), "missing start_time")
            .when(~F.col("date").eqNullSafe(F.to_date("start_time")), "date does not match start_time")
            .when(F.col("routing_decision").isNotNull() & ~F.col("routing_decision").isin(DECISIONS),
                  "unknown routing_decision"))


def checked_traces(traces: DataFrame) -> DataFrame:
    """All traces with the ``reason`` to quarantine them, null for clean ones; later copies of a trace id have one.

    The copy ranking is a window per trace id; copies of one id are few, and traces without an
    id are spread by their own columns, so no partition grows with the log.
    """
    problem = trace_problems(traces)
    copies = Window.partitionBy("trace_id", "reason", F.when(F.col("reason").isNotNull(), F.xxhash64("thread_id", "start_time"))).orderBy(
        "ingested_at", "import_index")
    ranked = traces.withColumn("reason", problem).withColumn("copy", F.row_number().over(copies))
    return ranked.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("copy") > 1), "repeated trace_id").otherwise(F.col("reason"))).drop("copy")


def ingest_traces(spark: SparkSession, traces: DataFrame, out_dir: str) -> DataFrame:
    """Write clean traces partitioned by date and quarantined ones with a reason; count per date."""
    with kept(checked_traces(traces)) as checked:
        clean, quarantined = parted(checked)
        clean_path = write_snapshot(spread_by(clean, "date"), f"{out_dir}/clean", partition_by=["date"])
        bad_path = write_snapshot(quarantined, f"{out_dir}/quarantine")
    written_clean = spark.read.schema(clean.schema).parquet(clean_path)
    written_bad = spark.read.schema(quarantined.schema).parquet(bad_path)
    return (written_clean.select("date", F.lit("clean").alias("outcome"))
            .unionByName(written_bad.select("date", F.lit("quarantined").alias("outcome")))
            .groupBy("date", "outcome").agg(F.count(F.lit(1)).alias("rows")))


TRACE_INGEST_SQL = """
WITH c AS (SELECT *, trace_id IS NOT NULL AND start_time IS NOT NULL
             AND date IS NOT DISTINCT FROM CAST(start_time AS DATE)
             AND (routing_decision IS NULL OR routing_decision IN ('execute', 'error', 'default', 'guardrails_blocked'))
             AS ok FROM traces),
r AS (SELECT *, CASE WHEN ok THEN row_number() OVER (PARTITION BY ok, trace_id ORDER BY ingested_at, import_index) END AS n
      FROM c)
SELECT date, CASE WHEN ok AND n = 1 THEN 'clean' ELSE 'quarantined' END AS outcome, count(*) AS rows
FROM r GROUP BY 1, 2
"""


def checked_feedback(feedback: DataFrame, traces: DataFrame) -> DataFrame:
    """Feedback without exact repeats, with the ``reason`` to quarantine it; null for clean rows."""
    rows = feedback.distinct()
    known = traces.select("trace_id").distinct().withColumn("_known", F.lit(True))
    checked = rows.join(known, "trace_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown trace_id")
        .when(F.col("score").isNotNull() & ((F.col("score") < 0) | (F.col("score") > 1)), "score out of range"))
    return checked.select(*feedback.columns, "reason")


def ingest_feedback(spark: SparkSession, feedback: DataFrame, traces: DataFrame, out_dir: str) -> DataFrame:
    """Write clean feedback partitioned by submission date and quarantined rows with a reason."""
    with kept(checked_feedback(feedback, traces)) as checked:
        clean, quarantined = parted(checked)
        clean = clean.withColumn("submitted_date", F.to_date("submitted_at"))
        clean_path = write_snapshot(spread_by(clean, "submitted_date"), f"{out_dir}/clean", partition_by=["submitted_date"])
        bad_path = write_snapshot(quarantined, f"{out_dir}/quarantine")
    written_clean = spark.read.schema(clean.schema).parquet(clean_path)
    written_bad = spark.read.schema(quarantined.schema).parquet(bad_path)
    return (written_clean.select(F.lit("clean").alias("outcome"), "is_test")
            .unionByName(written_bad.select(F.lit("quarantined").alias("outcome"), "is_test"))
            .groupBy("outcome", "is_test").agg(F.count(F.lit(1)).alias("rows")))


FEEDBACK_INGEST_SQL = """
SELECT CASE WHEN t.trace_id IS NULL OR (f.score IS NOT NULL AND (f.score < 0 OR f.score > 1))
            THEN 'quarantined' ELSE 'clean' END AS outcome, f.is_test, count(*) AS rows
FROM (SELECT DISTINCT * FROM feedback) f LEFT JOIN (SELECT DISTINCT trace_id FROM traces) t USING (trace_id)
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ jobs

def advisory_counts_etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_advisory_counters(spark, base_dir)


def asset_serving_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_asset_serving(spark, base_dir)


def notice_match_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (field_notices,) = scan_tables(spark, base_dir, "field_notices")
    return merge_notice_matches(spark, field_notices, table_dir(spark, "notice_state", base_dir))


def trace_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (traces,) = scan_tables(spark, base_dir, "traces")
    return ingest_traces(spark, traces, table_dir(spark, "trace_log", base_dir))


def feedback_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    feedback, traces = scan_tables(spark, base_dir, "feedback", "traces")
    return ingest_feedback(spark, feedback, traces, table_dir(spark, "feedback_log", base_dir))
