"""Assistant requests as tables: one wide row per request, JSON exports, and what a page's filters covered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import DEFAULT_AS_OF, ts
from fleetlens.functions.numeric import count_if
from fleetlens.functions.text import is_prompt, norm_lower
from fleetlens.plans.conversation import MERGE_FILTERS_SQL, merged_filters
from fleetlens.plans.spans import DUCK_ERROR, call_failed
from fleetlens.session import table_dir
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.snapshots import spread_by, write_snapshot
from fleetlens.sources.tables import scan_tables

DEVICE = ["platform_account_id", "serial_number"]


# ------------------------------------------------------------- request mart

def request_mart(traces: DataFrame, spans: DataFrame, feedback: DataFrame, progress: DataFrame) -> DataFrame:
    """One row per request with its tool calls, wall time, tokens, last status and negative feedback.

    Each side table is reduced to one row per request before the joins, which all use the request's id.
    """
    base = traces.select("trace_id", "date", "app", "routing_decision", is_prompt("input").alias("is_prompt")).dropDuplicates(["trace_id"])
    call = F.col("name") == "tool_call"
    steps = spans.select(
        "trace_id", "span_id", call.alias("call"), (call & call_failed()).alias("failed"),
        F.when(F.col("end_time").isNotNull(), F.unix_micros("start_time")).alias("start"), F.unix_micros("end_time").alias("end"),
        (F.coalesce("tokens_in", F.lit(0)) + F.coalesce("tokens_out", F.lit(0))).alias("tokens")).distinct()
    steps = steps.groupBy("trace_id").agg(
        count_if(F.col("call")).alias("tool_calls"), count_if(F.col("failed")).alias("failed_calls"),
        ((F.max("end") - F.min("start")) / 1000).alias("wall_ms"), F.sum("tokens").alias("tokens"))
    last = progress.groupBy(F.col("request_id").alias("trace_id")).agg(
        F.max(F.struct("created_at", "event_id", "status")).alias("last"))
    bad = feedback.where((F.col("score") < 0.5) & ~F.col("is_test")).select("trace_id", F.lit(True).alias("bad")).distinct()
    zero = F.lit(0)
    return (base.join(steps, "trace_id", "left").join(last, "trace_id", "left").join(bad, "trace_id", "left")
            .select("trace_id", "date", "app", "routing_decision", "is_prompt", F.coalesce("tool_calls", zero).alias("tool_calls"),
                    F.coalesce("failed_calls", zero).alias("failed_calls"), "wall_ms", F.coalesce("tokens", zero).alias("tokens"),
                    F.col("last.status").alias("last_status"), F.coalesce("bad", F.lit(False)).alias("negative")))


REQUEST_MART_BUILD_SQL = f"""
WITH s AS (
  SELECT trace_id, count(*) FILTER (name = 'tool_call') AS tool_calls,
    count(*) FILTER (name = 'tool_call' AND (coalesce(status = 'error', false) OR ({DUCK_ERROR}) IS NOT NULL)) AS failed_calls,
    (epoch_us(max(end_time)) - epoch_us(min(start_time) FILTER (end_time IS NOT NULL))) / 1000 AS wall_ms,
    CAST(sum(coalesce(tokens_in, 0) + coalesce(tokens_out, 0)) AS BIGINT) AS tokens
  FROM (SELECT DISTINCT * FROM spans) GROUP BY 1),
p AS (SELECT request_id AS trace_id, status FROM progress
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, event_id DESC, status DESC) = 1),
b AS (SELECT DISTINCT trace_id FROM feedback WHERE score < 0.5 AND NOT is_test)
SELECT t.trace_id, date, app, routing_decision, coalesce(regexp_matches(input, '\\S'), false) AS is_prompt,
  coalesce(tool_calls, 0) AS tool_calls, coalesce(failed_calls, 0) AS failed_calls, wall_ms, coalesce(tokens, 0) AS tokens,
  p.status AS last_status, b.trace_id IS NOT NULL AS negative
FROM traces t LEFT JOIN s USING (trace_id) LEFT JOIN p ON p.trace_id = t.trace_id LEFT JOIN b ON b.trace_id = t.trace_id
"""


def request_mart_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the mart as a new snapshot partitioned by date and return it."""
    rows = request_mart(*scan_tables(spark, base_dir, "traces", "spans", "feedback", "progress"))
    path = write_snapshot(spread_by(rows, "date"), table_dir(spark, "request_mart", base_dir), ["date"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# ------------------------------------------------------------ trace exports

EXPORT_SCHEMA = ("trace_id string, input string, output string, start_time timestamp, "
                 f"spans array<struct<{SCHEMAS['spans'].replace(' ', ':').replace(',:', ', ')}>>")
# Spark writes milliseconds unless told otherwise.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_traces(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """One JSON document (``value``) per request, with the list of its spans."""
    columns = [f.split()[0] for f in SCHEMAS["spans"].split(", ")]
    steps = spans.groupBy("trace_id").agg(F.collect_list(F.struct(*columns)).alias("spans"))
    rows = traces.select("trace_id", "input", "output", "start_time").join(steps, "trace_id", "left")
    return rows.select(F.to_json(F.struct("*"), JSON_OPTIONS).alias("value"))


def import_traces(spark: SparkSession, export_path: str, out_dir: str) -> DataFrame:
    """Read exported documents and write a trace table, a span table and the unreadable documents.

    A document that is no JSON object of the declared schema, or has no ``trace_id``, is
    set aside with its text and the reason.  Returns the span table.
    """
    options = JSON_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"}
    lines = spark.read.text(export_path).withColumn("d", F.from_json("value", f"{EXPORT_SCHEMA}, unreadable string", options))
    reason = (F.when(F.col("d").isNull() | F.col("d.unreadable").isNotNull(), "not valid JSON")
              .when(F.col("d.trace_id").isNull(), "no trace_id"))
    parsed = lines.select("d", reason.alias("reason"), F.when(reason.isNotNull(), F.col("value")).alias("value"))
    # Written once, so that the three tables do not parse the documents again.
    parsed = spark.read.schema(parsed.schema).parquet(write_snapshot(parsed, f"{out_dir}/parsed"))
    good = parsed.where("reason is null")
    write_snapshot(good.select("d.trace_id", "d.input", "d.output", "d.start_time"), f"{out_dir}/traces")
    write_snapshot(parsed.where("reason is not null").select("value", "reason"), f"{out_dir}/unreadable")
    rows = good.select(F.inline("d.spans"))
    return spark.read.schema(rows.schema).parquet(write_snapshot(rows, f"{out_dir}/spans"))


TRACE_EXPORT_IMPORT_SQL = """
SELECT trace_id, span_id, parent_span_id, name, tool_name, status, arguments, output, start_time, end_time, tokens_in, tokens_out
FROM spans WHERE trace_id IN (SELECT trace_id FROM traces)
"""


def trace_export_import_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = table_dir(spark, "trace_exports", base_dir)
    exported = write_snapshot(export_traces(*scan_tables(spark, base_dir, "traces", "spans")), f"{out}/json", fmt="text")
    return import_traces(spark, exported, out)


# ------------------------------------------------------------- page filters

ANY = "*"


def _values(filters: Column, key: str) -> Column:
    """The distinct values of one filter, lower-cased and trimmed, in order; null without the filter."""
    clean = F.transform(F.filter(filters[key], lambda v: v.isNotNull()), lambda v: F.lower(F.trim(v)))
    return F.array_sort(F.array_distinct(clean))


def _meets(allowed: Column, found: Column) -> Column:
    return allowed.isNull() | F.coalesce(F.arrays_overlap(allowed, found), F.lit(False))


def _census(requests: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Per request the number of ``items`` (``tags``, ``reach``) with one of its tags and the asked reach.

    Items are first counted by tags and reach, of which there are few.
    """
    counted = items.groupBy("tags", "reach").agg(F.count("*").alias("n"))
    tagged = counted.select("tags", "reach", "n", F.explode("tags").alias("tag"))
    asked = requests.select("request", "days", F.explode(F.coalesce("severities", F.array(F.lit(ANY)))).alias("tag"))
    found = asked.join(tagged, "tag").where("days is null or reach >= days").select("request", "tags", "reach", "n").distinct()
    return found.groupBy("request").agg(F.sum("n").alias(name))


def page_filter_results(traces: DataFrame, assets: DataFrame, psirts: DataFrame, bulletins: DataFrame,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per request, the devices and advisories that its page filters covered.

    Equal filters are answered once.  Requests that name serial numbers or advisories join
    on these; the others, which cover large parts of the fleet, are answered from counts.
    """
    filters = traces.select("trace_id", merged_filters().alias("f"))
    whole = F.filter(_values(F.col("f"), "ldosGreaterThan"), lambda v: v.rlike(r"^[+-]?\d{1,9}$"))
    # A filter without any whole number asks for more days than there are.
    days = F.when(F.col("f")["ldosGreaterThan"].isNotNull(),
                  F.coalesce(F.array_min(F.transform(whole, lambda v: v.cast("long"))), F.lit((1 << 63) - 1)))
    asked = filters.select("trace_id", _values(F.col("f"), "serialNumber").alias("serials"), days.alias("days"),
                           _values(F.col("f"), "psirtId").alias("psirts"), _values(F.col("f"), "severityLevelName").alias("severities"))
    asked = asked.withColumn("request", F.to_json(F.struct("serials", "days", "psirts", "severities")))
    requests = asked.drop("trace_id").dropDuplicates(["request"])

    # The greatest whole number of days that the device's support lasts beyond as_of, less than fully.
    last = (F.unix_micros(F.max("last_date_of_support")) - F.unix_micros(ts(as_of))) / F.lit(86_400_000_000)
    devices = assets.groupBy(*DEVICE).agg((F.ceil(last) - 1).alias("reach"))
    names = (bulletins.groupBy("psirt_id").agg(F.collect_set(norm_lower("severity_level_name")).alias("found")))

    def named(rows: DataFrame) -> DataFrame:
        return rows.join(names, "psirt_id", "left").withColumn("found", F.coalesce("found", F.array().cast("array<string>")))
    # Gathered by device, the matches are dealt out once for making them distinct and for the join.
    held = (psirts.where(F.col("psirt_id").isNotNull()).groupBy(*DEVICE).agg(F.collect_set("psirt_id").alias("ids"))
            .join(devices, DEVICE).select(*DEVICE, "reach", F.explode("ids").alias("psirt_id")))
    matches = named(held)
    fits = F.col("days").isNull() | (F.col("reach") >= F.col("days"))

    def counts(hits: DataFrame) -> DataFrame:
        per = [hits.where(F.col(c[-1]).isNotNull()).select("request", *c).distinct().groupBy("request").agg(F.count("*").alias(n))
               for n, c in (("devices", DEVICE), ("advisories", ["psirt_id"]))]
        return per[0].join(per[1], "request", "left")

    serial = (requests.where("serials is not null").withColumn("serial", F.explode("serials"))
              .join(devices.withColumn("serial", norm_lower("serial_number")), "serial").where(fits).drop("reach"))
    met = _meets(F.col("psirts"), F.array(F.col("psirt_id").cast("string"))) & _meets(F.col("severities"), F.col("found"))
    by_serial = (serial.join(matches.drop("reach"), DEVICE, "left").withColumn("met", F.col("psirt_id").isNotNull() & met)
                 .where("met or (psirts is null and severities is null)"))
    by_advisory = (requests.where("serials is null and psirts is not null").withColumn("id", F.explode("psirts"))
                   .join(matches.withColumn("id", F.col("psirt_id").cast("string")), "id")
                   .where(fits & _meets(F.col("severities"), F.col("found"))))

    broad = requests.where("serials is null and psirts is null")
    tags = matches.select(*DEVICE, F.explode("found").alias("tag")).distinct().groupBy(*DEVICE).agg(F.collect_set("tag").alias("found"))
    every = F.array_sort(F.concat(F.array(F.lit(ANY)), F.coalesce("found", F.array().cast("array<string>")))).alias("tags")
    fleet = devices.join(tags, DEVICE, "left").select(every, "reach")
    advisories = named(held.groupBy("psirt_id").agg(F.max("reach").alias("reach"))).select(every, "reach")
    census = _census(broad, fleet, "devices").join(_census(broad, advisories, "advisories"), "request", "left")

    results = counts(by_serial).unionByName(counts(by_advisory)).unionByName(census)
    return asked.select("trace_id", "request").join(results, "request", "left").select(
        "trace_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("devices", "advisories")])


PAGE_FILTER_RESULTS_SQL = f"""
WITH m AS ({MERGE_FILTERS_SQL}),
k AS (SELECT trace_id, filter_key, list_transform(filter_values, lambda v: lower(trim(v))) AS v FROM m),
r AS (SELECT t.trace_id, any_value(v) FILTER (filter_key = 'serialNumber') AS s,
        any_value(v) FILTER (filter_key = 'ldosGreaterThan') AS d, any_value(v) FILTER (filter_key = 'psirtId') AS p,
        any_value(v) FILTER (filter_key = 'severityLevelName') AS l FROM traces t LEFT JOIN k USING (trace_id) GROUP BY 1),
q AS (SELECT DISTINCT s, d, p, l FROM r),
a AS (SELECT platform_account_id, serial_number, max(last_date_of_support) AS e FROM assets GROUP BY 1, 2),
x AS (SELECT q.*, a.* FROM q JOIN a ON (s IS NULL OR list_contains(s, lower(trim(serial_number))))
        AND (d IS NULL OR e > TIMESTAMP '2026-04-01' + to_days(CAST(list_min(list_transform(
              list_filter(d, lambda v: regexp_full_match(v, '[+-]?[0-9]+')), lambda v: CAST(v AS INTEGER))) AS INTEGER)))),
y AS (SELECT DISTINCT platform_account_id, serial_number, psirt_id, lower(trim(severity_level_name)) AS sev
      FROM psirts LEFT JOIN bulletins USING (psirt_id) WHERE psirt_id IS NOT NULL),
z AS (SELECT s, d, p, l, count(DISTINCT (x.platform_account_id, x.serial_number))
               FILTER (y.psirt_id IS NOT NULL OR (p IS NULL AND l IS NULL)) AS devices, count(DISTINCT psirt_id) AS advisories
      FROM x LEFT JOIN y ON x.platform_account_id = y.platform_account_id AND x.serial_number = y.serial_number
        AND (p IS NULL OR list_contains(p, CAST(psirt_id AS VARCHAR))) AND (l IS NULL OR list_contains(l, sev)) GROUP BY 1, 2, 3, 4)
SELECT trace_id, coalesce(devices, 0) AS devices, coalesce(advisories, 0) AS advisories
FROM r LEFT JOIN z ON r.s IS NOT DISTINCT FROM z.s AND r.d IS NOT DISTINCT FROM z.d
  AND r.p IS NOT DISTINCT FROM z.p AND r.l IS NOT DISTINCT FROM z.l
"""


def page_filter_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_filter_results(*scan_tables(spark, base_dir, "traces", "assets", "psirts", "bulletins"))
