"""Timed steps of assistant requests: latency, tool-call health and answer audits.

Spans of one trace may overlap, and transport status reports success even
when the tool payload carries an ``error`` field, so payloads are read
with ``try_parse_json`` (plain-text payloads give null instead of failing).
Per-trace windows (previous call, failure runs) partition by trace id; a
trace's steps are bounded by one request, so no window grows with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if
from fleetlens.functions.payload import error_field, parse_payload
from fleetlens.sources.tables import scan_tables

# Error-text keywords and the class each names, checked in this order.
ERROR_CLASSES = [("does not exist", "unknown_column"), ("timeout", "timeout"),
                 ("permission", "permission"), ("syntax", "syntax")]


def _ms(end: Column, start: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)


def span_latency(spans: DataFrame) -> DataFrame:
    """Per trace: spans, open spans, wall time, summed phase time and tokens."""
    closed = F.col("end_time").isNotNull()
    tokens = F.coalesce("tokens_in", F.lit(0)) + F.coalesce("tokens_out", F.lit(0))
    agg = spans.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"),
        count_if(~closed).alias("open_spans"),
        F.max(F.when(closed, F.col("end_time"))).alias("last_end"),
        F.min(F.when(closed, F.col("start_time"))).alias("first_start"),
        F.sum(F.when(closed, F.unix_micros("end_time") - F.unix_micros("start_time"))).alias("phase_us"),
        F.sum(tokens).alias("tokens"))
    return agg.select("trace_id", "spans", "open_spans",
                      _ms(F.col("last_end"), F.col("first_start")).alias("wall_ms"),
                      (F.col("phase_us") / F.lit(1000.0)).alias("phase_ms"), "tokens")


SPAN_LATENCY_SQL = """
SELECT trace_id, count(*) AS spans, count(*) FILTER (WHERE end_time IS NULL) AS open_spans,
  (epoch_us(max(end_time)) - epoch_us(min(start_time) FILTER (WHERE end_time IS NOT NULL))) / 1000.0 AS wall_ms,
  sum(epoch_us(end_time) - epoch_us(start_time)) / 1000.0 AS phase_ms,
  sum(coalesce(tokens_in, 0) + coalesce(tokens_out, 0)) AS tokens
FROM spans GROUP BY 1
"""


def call_failed() -> Column:
    return F.coalesce(F.col("status") == "error", F.lit(False)) | error_field("output").isNotNull()


def tool_call_audit(spans: DataFrame) -> DataFrame:
    """Per trace: tool calls, identical retries, longest failure run and tool calls left in answers."""
    order = Window.partitionBy("trace_id").orderBy("start_time", "span_id")
    calls = (spans.where(F.col("name") == "tool_call")
             .select("trace_id", "span_id", "start_time", "tool_name", "arguments",
                     call_failed().alias("failed"))
             .withColumn("retry", F.lag("tool_name").over(order).eqNullSafe(F.col("tool_name"))
                         & F.lag("arguments").over(order).eqNullSafe(F.col("arguments"))
                         & (F.row_number().over(order) > 1))
             # Consecutive failures share (position - failures so far).
             .withColumn("island", F.row_number().over(order)
                         - F.sum(F.col("failed").cast("int")).over(order)))
    runs = (calls.where("failed").groupBy("trace_id", "island").agg(F.count(F.lit(1)).alias("run"))
            .groupBy("trace_id").agg(F.max("run").alias("max_failure_run")))
    per_call = calls.groupBy("trace_id").agg(F.count(F.lit(1)).alias("tool_calls"),
                                             count_if(F.col("retry")).alias("identical_retries"))
    per_trace = spans.groupBy("trace_id").agg(count_if(
        (F.col("name") == "answer_generation")
        & F.coalesce(F.col("output").contains("<tool_call>"), F.lit(False))).alias("text_tool_calls"))
    return (per_trace.join(per_call, "trace_id", "left").join(runs, "trace_id", "left")
            .select("trace_id", F.coalesce("tool_calls", F.lit(0)).alias("tool_calls"),
                    F.coalesce("identical_retries", F.lit(0)).alias("identical_retries"),
                    F.coalesce("max_failure_run", F.lit(0)).alias("max_failure_run"),
                    "text_tool_calls"))


DUCK_ERROR = ("CASE WHEN json_valid(output) AND json_type(output) = 'OBJECT' "
               "AND json_type(output, '$.error') IS NOT NULL AND json_type(output, '$.error') <> 'NULL' "
               "THEN CASE WHEN json_type(output, '$.error') = 'VARCHAR' THEN json_extract_string(output, '$.error') "
               "ELSE CAST(json_extract(output, '$.error') AS VARCHAR) END END")

TOOL_CALL_AUDIT_SQL = f"""
WITH c AS (SELECT trace_id, span_id, tool_name, arguments,
             coalesce(status = 'error', false) OR ({DUCK_ERROR}) IS NOT NULL AS failed,
             row_number() OVER w AS n,
             lag(tool_name) OVER w IS NOT DISTINCT FROM tool_name
               AND lag(arguments) OVER w IS NOT DISTINCT FROM arguments AND row_number() OVER w > 1 AS retry
           FROM spans WHERE name = 'tool_call'
           WINDOW w AS (PARTITION BY trace_id ORDER BY start_time, span_id)),
i AS (SELECT *, n - sum(CAST(failed AS INTEGER)) OVER (PARTITION BY trace_id ORDER BY n) AS island FROM c),
r AS (SELECT trace_id, max(k) AS max_failure_run FROM
        (SELECT trace_id, island, count(*) AS k FROM i WHERE failed GROUP BY 1, 2) GROUP BY 1),
pc AS (SELECT trace_id, count(*) AS tool_calls, count(*) FILTER (WHERE retry) AS identical_retries FROM c GROUP BY 1),
pt AS (SELECT trace_id, count(*) FILTER (WHERE name = 'answer_generation' AND contains(output, '<tool_call>'))
         AS text_tool_calls FROM spans GROUP BY 1)
SELECT pt.trace_id, coalesce(pc.tool_calls, 0) AS tool_calls, coalesce(pc.identical_retries, 0) AS identical_retries,
  coalesce(r.max_failure_run, 0) AS max_failure_run, pt.text_tool_calls
FROM pt LEFT JOIN pc USING (trace_id) LEFT JOIN r USING (trace_id)
"""


def error_class(text: Column) -> Column:
    low = F.lower(text)
    out = None
    for needle, name in ERROR_CLASSES:
        cond = low.contains(needle)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.otherwise(text)


def tool_error_taxonomy(spans: DataFrame) -> DataFrame:
    """Tool-call errors per tool and class, read from the payload rather than the transport status."""
    payload = parse_payload("output")
    err = error_field("output")
    text = (F.when(err.isNotNull(), err)
            .when(payload.isNull(), F.lit("non_json_output"))
            .when(F.col("status") == "error", F.lit("transport_error")))
    errors = (spans.where(F.col("name") == "tool_call")
              .select("tool_name", "trace_id", text.alias("text"))
              .where(F.col("text").isNotNull()))
    return (errors.groupBy("tool_name", error_class(F.col("text")).alias("error_class"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("trace_id").alias("traces")))


TOOL_ERROR_TAXONOMY_SQL = f"""
WITH e AS (SELECT tool_name, trace_id,
  CASE WHEN ({DUCK_ERROR}) IS NOT NULL THEN ({DUCK_ERROR})
       WHEN output IS NULL OR NOT json_valid(output) THEN 'non_json_output'
       WHEN status = 'error' THEN 'transport_error' END AS text
  FROM spans WHERE name = 'tool_call')
SELECT tool_name,
  CASE WHEN contains(lower(text), 'does not exist') THEN 'unknown_column'
       WHEN contains(lower(text), 'timeout') THEN 'timeout'
       WHEN contains(lower(text), 'permission') THEN 'permission'
       WHEN contains(lower(text), 'syntax') THEN 'syntax' ELSE text END AS error_class,
  count(*) AS calls, count(DISTINCT trace_id) AS traces
FROM e WHERE text IS NOT NULL GROUP BY 1, 2
"""

# Internal identifiers that an answer should not show a user: tenant account
# ids, UUID-shaped record ids and raw key names such as rule_id or ruleId.
INTERNAL_ID_PATTERN = (r"\bPA-[0-9A-F]{8}\b|\b[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\b"
                       r"|\b[a-z]+(?:_[a-z]+)*_id\b|\b[a-z]+(?:[A-Z][a-z]+)*Id\b")
# A quoted score: a number following the word score or CVSS ("CVSS 7.8", "score: 9.8", "the score is 9.8").
SCORE_PATTERN = r"(?i)\b(?:cvss|score)\s*(?:of\b|is\b|was\b|:|=)?\s*(\d+(?:\.\d+)?)"
# A version of the scoring standard is no score ("CVSS:3.1/AV:N", "CVSS v3.1 score").
VERSION_PATTERN = r"(?i)\bcvss[\s:]*v?[234]\.[01]\s*(?:/|(?:base\s+)?(?:score|vector))"
NUMBER_PATTERN = r"\d+(?:\.\d+)?"


def response_audit(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Per trace, answers that expose internal ids or quote scores that no tool output of the trace holds.

    The answer is the trace's output plus the text of its answer-generation spans.  Every number
    becomes a row that tells whether an answer quotes it and whether a tool gave it, so both tables are
    read once and nothing per trace is collected into one value.
    """
    text = F.when(F.col("name") == "tool_call", F.col("output")).otherwise(
        F.coalesce(F.get_json_object("output", "$.text"), F.col("output")))
    said = (traces.select("trace_id", F.col("output").alias("text"), F.lit(False).alias("by_tool"))
            .unionByName(spans.where(F.col("name").isin("tool_call", "answer_generation"))
                         .select("trace_id", text.alias("text"), (F.col("name") == "tool_call").alias("by_tool")))
            .where(F.col("text").isNotNull()))
    scores = F.regexp_extract_all(F.regexp_replace("text", VERSION_PATTERN, "score "), F.lit(SCORE_PATTERN), 1)
    numbers = F.when(F.col("by_tool"), F.regexp_extract_all("text", F.lit(NUMBER_PATTERN), 0)).otherwise(scores)
    exposes = ~F.col("by_tool") & F.col("text").rlike(INTERNAL_ID_PATTERN)
    rows = said.select("trace_id", "by_tool", exposes.alias("exposes"), F.explode_outer(numbers.cast("array<double>")).alias("number"))
    each = rows.groupBy("trace_id", "number").agg(
        F.max(~F.col("by_tool")).alias("answered"), F.max("by_tool").alias("given"), F.max("exposes").alias("exposes"))
    quoted = F.col("answered") & F.col("number").isNotNull()
    out = each.groupBy("trace_id").agg(
        F.max("answered").alias("answered"), F.max("exposes").alias("exposes_internal_id"),
        F.count_if(quoted).alias("quoted_scores"), F.count_if(quoted & ~F.col("given")).alias("unsupported_scores"))
    return out.where("answered").drop("answered").withColumn("flagged", F.col("exposes_internal_id") | (F.col("unsupported_scores") > 0))


RESPONSE_AUDIT_SQL = """
WITH gen AS (SELECT trace_id, coalesce(CASE WHEN json_valid(output) THEN json_extract_string(output, '$.text') END,
                                       output) AS answer
             FROM spans WHERE name = 'answer_generation'),
a AS (SELECT * FROM (SELECT trace_id, output AS answer FROM traces UNION ALL SELECT * FROM gen)
      WHERE answer IS NOT NULL),
quoted AS (SELECT DISTINCT trace_id, CAST(unnest(regexp_extract_all(regexp_replace(answer, '{version}', 'score ', 'g'), '{score}', 1)) AS DOUBLE) AS number FROM a),
tooln AS (SELECT DISTINCT trace_id, CAST(unnest(regexp_extract_all(output, '{number}', 0)) AS DOUBLE) AS number
          FROM spans WHERE name = 'tool_call'),
uns AS (SELECT trace_id, count(*) AS unsupported_scores FROM quoted q
        WHERE NOT EXISTS (SELECT 1 FROM tooln t WHERE t.trace_id = q.trace_id AND t.number = q.number) GROUP BY 1),
qn AS (SELECT trace_id, count(*) AS quoted_scores FROM quoted GROUP BY 1),
ids AS (SELECT trace_id, bool_or(coalesce(regexp_matches(answer, '{ids}'), false)) AS exposes_internal_id
        FROM a GROUP BY 1)
SELECT ids.trace_id, exposes_internal_id, coalesce(quoted_scores, 0) AS quoted_scores,
       coalesce(unsupported_scores, 0) AS unsupported_scores,
       exposes_internal_id OR coalesce(unsupported_scores, 0) > 0 AS flagged
FROM ids LEFT JOIN qn USING (trace_id) LEFT JOIN uns USING (trace_id)
""".replace("{score}", SCORE_PATTERN).replace("{version}", VERSION_PATTERN).replace("{number}", NUMBER_PATTERN).replace("{ids}", INTERNAL_ID_PATTERN)


def span_latency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return span_latency(*scan_tables(spark, base_dir, "spans"))


def tool_call_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tool_call_audit(*scan_tables(spark, base_dir, "spans"))


def tool_error_taxonomy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tool_error_taxonomy(*scan_tables(spark, base_dir, "spans"))


def response_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return response_audit(*scan_tables(spark, base_dir, "traces", "spans"))
