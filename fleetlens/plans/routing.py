"""Routing analysis of assistant requests: gaps, decisions, agents and outcomes.

A *prompt* is a trace whose input, stripped of all leading and trailing
white space, is not empty.  A prompt is *routed* when its routing decision
is ``execute`` and an agent was selected.  Every report here is a single
aggregation over ``traces`` (plus a distinct-key join for spans or
feedback), so Spark combines partial results map-side; reports that list
values per group (dates, agents, apps) collect sets whose size is bounded
by a dimension (days, agents, apps), never by the number of traces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if, percent
from fleetlens.functions.text import (WHITESPACE_CHARS, collapse_spaces, contains_any, is_prompt,
                                      strip_edges)
from fleetlens.sources.tables import scan_tables

DECISIONS = ["execute", "error", "default", "guardrails_blocked"]
NOT_EXECUTED = ["error", "default", "guardrails_blocked"]
# Response phrases that mark a failed answer even when the request executed.
STRONG_FAILURE_PHRASES = ["temporary system issue", "data type mismatch", "no data available",
                          "an error occurred"]
GENERIC_ERROR_PHRASE = "an error occurred while processing your request"


def duck_strip(expr: str) -> str:
    """DuckDB text of ``expr`` with all edge white space removed (same set as strip_edges)."""
    chars = "||".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
    return f"trim({expr}, {chars})"


def routed() -> Column:
    return F.coalesce((F.col("routing_decision") == "execute") & F.col("agent_name").isNotNull(),
                      F.lit(False))


def decision_or_unknown() -> Column:
    return F.coalesce(F.col("routing_decision"), F.lit("UNKNOWN"))


def prompts(traces: DataFrame) -> DataFrame:
    """Traces that carry a prompt, with the stripped text in ``text``."""
    return (traces.where(is_prompt("input"))
            .withColumn("text", strip_edges("input")))


PROMPTS_CTE = f"""
WITH p AS (SELECT *, {duck_strip('input')} AS text FROM traces
           WHERE length({duck_strip('input')}) > 0)
"""
ROUTED_SQL = "(routing_decision = 'execute' AND agent_name IS NOT NULL)"


def _pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN ((2000 * ({part}) + {whole}) // (2 * {whole})) / 10.0 END"


# ------------------------------------------------------------- operators

def unrouted_rate_by_app(traces: DataFrame) -> DataFrame:
    """Per app: prompts, routed, unrouted and the unrouted percentage."""
    counts = prompts(traces).groupBy("app").agg(
        F.count(F.lit(1)).alias("prompts"), count_if(routed()).alias("routed"))
    return counts.select("app", "prompts", "routed",
                         (F.col("prompts") - F.col("routed")).alias("unrouted"),
                         percent(F.col("prompts") - F.col("routed"), "prompts").alias("unrouted_pct"))


UNROUTED_RATE_BY_APP_SQL = PROMPTS_CTE + f"""
SELECT app, count(*) AS prompts, count(*) FILTER (WHERE {ROUTED_SQL}) AS routed,
  count(*) - count(*) FILTER (WHERE {ROUTED_SQL}) AS unrouted,
  {_pct_sql(f"count(*) - count(*) FILTER (WHERE {ROUTED_SQL})", "count(*)")} AS unrouted_pct
FROM p GROUP BY 1
"""


def unrouted_prompts(traces: DataFrame) -> DataFrame:
    """Unrouted prompts per app and stripped text with trace count and the dates seen."""
    return (prompts(traces).where(~routed())
            .groupBy("app", F.col("text").alias("input"))
            .agg(F.count(F.lit(1)).alias("traces"),
                 F.array_join(F.array_sort(F.collect_set(F.date_format("date", "yyyy-MM-dd"))), ",")
                 .alias("dates")))


UNROUTED_PROMPTS_SQL = PROMPTS_CTE + f"""
SELECT app, text AS input, count(*) AS traces,
       array_to_string(list_sort(list_distinct(list(strftime(date, '%Y-%m-%d')))), ',') AS dates
FROM p WHERE NOT coalesce({ROUTED_SQL}, false) GROUP BY 1, 2
"""


def routing_inconsistency(traces: DataFrame) -> DataFrame:
    """Stripped prompts (case kept) routed to more than one agent."""
    outcome = F.concat_ws(" / ", F.col("agent_name"), F.coalesce("agent_skill", F.lit("null")))
    return (prompts(traces).where(routed())
            .groupBy(F.col("text").alias("input"))
            .agg(F.count(F.lit(1)).alias("traces"),
                 F.count_distinct("agent_name").alias("agents"),
                 F.array_join(F.array_sort(F.collect_set(outcome)), ";").alias("outcomes"))
            .where(F.col("agents") >= 2))


ROUTING_INCONSISTENCY_SQL = PROMPTS_CTE + f"""
SELECT text AS input, count(*) AS traces, count(DISTINCT agent_name) AS agents,
  array_to_string(list_sort(list_distinct(list(agent_name || ' / ' || coalesce(agent_skill, 'null')))), ';')
    AS outcomes
FROM p WHERE {ROUTED_SQL} GROUP BY 1 HAVING count(DISTINCT agent_name) >= 2
"""


def failure_phrase_rate(traces: DataFrame) -> DataFrame:
    """Per routed agent and skill, the share of prompts whose answer carries a failure phrase."""
    counts = (prompts(traces).where(routed())
              .groupBy("agent_name", "agent_skill")
              .agg(F.count(F.lit(1)).alias("prompts"),
                   count_if(contains_any("output", STRONG_FAILURE_PHRASES)).alias("strong_failures")))
    return counts.withColumn("strong_failure_pct", percent("strong_failures", "prompts"))


FAILURE_PHRASE_RATE_SQL = PROMPTS_CTE + """
SELECT agent_name, agent_skill, count(*) AS prompts, count(*) FILTER (WHERE {cond}) AS strong_failures,
  {pct} AS strong_failure_pct
FROM p WHERE {routed} GROUP BY 1, 2
""".format(
    cond=" OR ".join(f"contains(lower(output), '{x}')" for x in STRONG_FAILURE_PHRASES),
    pct=_pct_sql("count(*) FILTER (WHERE " + " OR ".join(
        f"contains(lower(output), '{x}')" for x in STRONG_FAILURE_PHRASES) + ")", "count(*)"),
    routed=ROUTED_SQL)

# Phrase rules for prompts asking several things at once: single phrases, one
# exact prompt, and pairs of phrases that must both occur.
MULTI_INTENT_SINGLE = ["report for my management",
                       "past the last date of support milestone and assets that will pass"]
MULTI_INTENT_EXACT = ["provide me the summary, recommendations and steps to implement"]
MULTI_INTENT_PAIRS = [("confirm that i have exposure", "how can i fix"),
                      ("need help troubleshooting", "remediate"),
                      ("impact analysis", "recommendation"),
                      ("which not covered chassis", "what are those field notices")]


def is_multi_intent(t: Column) -> Column:
    cond = F.lit(False)
    for p in MULTI_INTENT_SINGLE:
        cond = cond | t.contains(p)
    for p in MULTI_INTENT_EXACT:
        cond = cond | (t == p)
    for a, b in MULTI_INTENT_PAIRS:
        cond = cond | (t.contains(a) & t.contains(b))
    return F.coalesce(cond, F.lit(False))


def multi_intent_stats(traces: DataFrame) -> DataFrame:
    """One row: multi-intent prompts, distinct texts, executed and not executed."""
    t = F.lower(F.col("text"))
    multi = prompts(traces).where(is_multi_intent(t)).withColumn("t", t)
    counts = multi.agg(
        F.count(F.lit(1)).alias("traces"), F.count_distinct("t").alias("distinct_prompts"),
        count_if(F.col("routing_decision") == "execute").alias("executed"),
        count_if(F.col("routing_decision") != "execute").alias("not_executed"))
    return counts.withColumn("not_executed_pct", percent("not_executed", "traces"))


def _multi_sql() -> str:
    parts = [f"contains(t, '{p}')" for p in MULTI_INTENT_SINGLE]
    parts += [f"t = '{p}'" for p in MULTI_INTENT_EXACT]
    parts += [f"(contains(t, '{a}') AND contains(t, '{b}'))" for a, b in MULTI_INTENT_PAIRS]
    return " OR ".join(parts)


MULTI_INTENT_STATS_SQL = PROMPTS_CTE + f"""
, m AS (SELECT *, lower(text) AS t FROM p)
SELECT count(*) AS traces, count(DISTINCT t) AS distinct_prompts,
  count(*) FILTER (WHERE routing_decision = 'execute') AS executed,
  count(*) FILTER (WHERE routing_decision <> 'execute') AS not_executed,
  {_pct_sql("count(*) FILTER (WHERE routing_decision <> 'execute')", "count(*)")} AS not_executed_pct
FROM m WHERE {_multi_sql()}
"""


def decision_distribution(traces: DataFrame) -> DataFrame:
    """Traces and prompts per routing decision (null shown as UNKNOWN)."""
    return traces.groupBy(decision_or_unknown().alias("routing_decision")).agg(
        F.count(F.lit(1)).alias("traces"), count_if(is_prompt("input")).alias("non_empty_prompts"))


DECISION_DISTRIBUTION_SQL = f"""
SELECT coalesce(routing_decision, 'UNKNOWN') AS routing_decision, count(*) AS traces,
  count(*) FILTER (WHERE length({duck_strip('input')}) > 0) AS non_empty_prompts
FROM traces GROUP BY 1
"""


def _decision_counts(df: DataFrame, key: str) -> DataFrame:
    names = {"execute": "executed", "error": "errors", "default": "defaults",
             "guardrails_blocked": "guardrails_blocked"}
    counts = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("prompts"),
        *[count_if(F.col("routing_decision") == d).alias(n) for d, n in names.items()])
    not_exec = F.col("errors") + F.col("defaults") + F.col("guardrails_blocked")
    return counts.withColumn("not_executed_pct", percent(not_exec, "prompts"))


def _decision_counts_sql(key: str) -> str:
    c = {d: f"count(*) FILTER (WHERE routing_decision = '{d}')" for d in DECISIONS}
    return PROMPTS_CTE + f"""
SELECT {key}, count(*) AS prompts, {c['execute']} AS executed, {c['error']} AS errors,
  {c['default']} AS defaults, {c['guardrails_blocked']} AS guardrails_blocked,
  {_pct_sql(f"{c['error']} + {c['default']} + {c['guardrails_blocked']}", "count(*)")} AS not_executed_pct
FROM p GROUP BY 1
"""


def execution_by_app(traces: DataFrame) -> DataFrame:
    """Per app, prompts and counts of each routing decision, with percent not executed."""
    return _decision_counts(prompts(traces), "app")


EXECUTION_BY_APP_SQL = _decision_counts_sql("app")


def daily_execution_trend(traces: DataFrame) -> DataFrame:
    """Per date, prompts and routing decision counts with percent not executed."""
    return _decision_counts(prompts(traces), "date")


DAILY_EXECUTION_TREND_SQL = _decision_counts_sql("date")


def selection_by_decision(traces: DataFrame) -> DataFrame:
    """Traces and prompts per routing decision and selected agent and skill."""
    return (traces.where(F.col("agent_name").isNotNull())
            .groupBy(decision_or_unknown().alias("routing_decision"),
                     F.col("agent_name").alias("selected_agent"),
                     F.col("agent_skill").alias("selected_skill"))
            .agg(F.count(F.lit(1)).alias("traces"),
                 count_if(is_prompt("input")).alias("non_empty_prompts")))


SELECTION_BY_DECISION_SQL = f"""
SELECT coalesce(routing_decision, 'UNKNOWN') AS routing_decision, agent_name AS selected_agent,
  agent_skill AS selected_skill, count(*) AS traces,
  count(*) FILTER (WHERE length({duck_strip('input')}) > 0) AS non_empty_prompts
FROM traces WHERE agent_name IS NOT NULL GROUP BY 1, 2, 3
"""


def generic_errors_by_decision(traces: DataFrame) -> DataFrame:
    """Generic processing-error answers per decision and execution status, empty inputs included."""
    status = F.when(routed(), "executed").otherwise("not_executed")
    return (traces.where(contains_any("output", [GENERIC_ERROR_PHRASE]))
            .groupBy(decision_or_unknown().alias("routing_decision"), status.alias("execution_status"))
            .agg(F.count(F.lit(1)).alias("traces")))


GENERIC_ERRORS_BY_DECISION_SQL = f"""
SELECT coalesce(routing_decision, 'UNKNOWN') AS routing_decision,
  CASE WHEN coalesce({ROUTED_SQL}, false) THEN 'executed' ELSE 'not_executed' END AS execution_status,
  count(*) AS traces
FROM traces WHERE contains(lower(output), '{GENERIC_ERROR_PHRASE}') GROUP BY 1, 2
"""


def routing_mix(traces: DataFrame) -> DataFrame:
    """Routed traffic per app, agent and skill, and its share of the app's routed traffic."""
    counts = (prompts(traces).where(routed())
              .groupBy("app", "agent_name", "agent_skill").agg(F.count(F.lit(1)).alias("traces")))
    # One row per (app, agent, skill): the per-app window is bounded by agents x skills.
    app_total = F.sum("traces").over(Window.partitionBy("app"))
    return counts.withColumn("share_pct", percent("traces", app_total))


ROUTING_MIX_SQL = PROMPTS_CTE + f"""
SELECT app, agent_name, agent_skill, count(*) AS traces,
  {_pct_sql("count(*)", "sum(count(*)) OVER (PARTITION BY app)")} AS share_pct
FROM p WHERE {ROUTED_SQL} GROUP BY 1, 2, 3
"""

# Keyword rules that label unexecuted prompts by the capability they ask for;
# the first matching rule wins and anything else is 'other'.
GAP_RULES = [
    ("field_notice", ["field notice", "fn"]),
    ("advisory", ["advisory", "advisories", "psirt", "cve", "vulnerab"]),
    ("lifecycle", ["last date of support", "ldos", "end of life", "eol", "milestone"]),
    ("coverage", ["contract", "coverage", "warranty", "covered"]),
    ("compliance", ["compliance", "violation", "rule", "posture", "assessment"]),
    ("rating", ["rating", "risk"]),
    ("inventory", ["asset", "device", "inventory", "chassis", "serial"]),
    ("report", ["report", "summary", "export", "download"]),
]


def _gap_pattern(words: list[str]) -> str:
    """Regex: one of ``words`` (letters, digits and spaces only) starting at a word boundary."""
    return r"(^|[^\p{L}\p{N}])(" + "|".join(words) + ")"


def gap_label(t: Column) -> Column:
    """Label of the first rule whose keyword occurs as a word prefix of the lower-cased text."""
    out = None
    for label, words in GAP_RULES:
        cond = F.coalesce(t.rlike(_gap_pattern(words)), F.lit(False))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise("other")


def gap_clusters(traces: DataFrame) -> DataFrame:
    """Unexecuted prompts labelled by keyword rules: traces, distinct prompts and apps per label."""
    gaps = prompts(traces).where(F.coalesce(F.col("routing_decision"), F.lit("")) != "execute")
    labelled = gaps.withColumn("label", gap_label(F.lower("text")))
    return labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("traces"),
        F.count_distinct(F.lower("text")).alias("distinct_prompts"),
        F.array_join(F.array_sort(F.collect_set("app")), ",").alias("apps"))


GAP_CLUSTERS_SQL = PROMPTS_CTE + """
, l AS (SELECT lower(text) AS t, app, CASE {cases} ELSE 'other' END AS label
        FROM p WHERE coalesce(routing_decision, '') <> 'execute')
SELECT label, count(*) AS traces, count(DISTINCT t) AS distinct_prompts,
       array_to_string(list_sort(list_distinct(list(app))), ',') AS apps
FROM l GROUP BY 1
""".replace("{cases}", " ".join(
    "WHEN regexp_matches(lower(text), '" + _gap_pattern(words).replace("\\p{L}", "\\pL").replace("\\p{N}", "\\pN")
    + "') THEN '" + label + "'" for label, words in GAP_RULES))


def recurring_prompts(traces: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Per agent, templated prompts asked at least ``min_repeats`` times versus one-off prompts."""
    per_text = (prompts(traces).where(routed())
                .groupBy("agent_name", collapse_spaces("text").alias("t"))
                .agg(F.count(F.lit(1)).alias("n")))
    return per_text.groupBy("agent_name").agg(
        F.sum("n").alias("traces"),
        count_if(F.col("n") >= min_repeats).alias("recurring_texts"),
        F.coalesce(F.sum(F.when(F.col("n") >= min_repeats, F.col("n"))), F.lit(0)).alias("recurring_traces"),
        count_if(F.col("n") == 1).alias("one_off_texts"))


RECURRING_PROMPTS_SQL = PROMPTS_CTE + f"""
, c AS (SELECT agent_name, regexp_replace(lower(text), '[{WHITESPACE_CHARS}]+', ' ', 'g') AS t, count(*) AS n
        FROM p WHERE {ROUTED_SQL} GROUP BY 1, 2)
SELECT agent_name, sum(n) AS traces, count(*) FILTER (WHERE n >= 3) AS recurring_texts,
  coalesce(sum(n) FILTER (WHERE n >= 3), 0) AS recurring_traces, count(*) FILTER (WHERE n = 1) AS one_off_texts
FROM c GROUP BY 1
"""


def label_outcomes(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Every trace relabelled as blocked, error, out of scope or answered."""
    failed = (spans.where(F.col("status") == "error").select("trace_id").distinct()
              .withColumn("span_error", F.lit(True)))
    d = F.col("routing_decision")
    outcome = (F.when(d == "guardrails_blocked", "blocked")
               .when((d == "error") | F.coalesce(F.col("span_error"), F.lit(False)), "error")
               .when((d == "default") | F.col("agent_name").isNull(), "out_of_scope")
               .otherwise("answered"))
    return (traces.select("trace_id", "routing_decision", "agent_name")
            .join(failed, "trace_id", "left")
            .select("trace_id", outcome.alias("outcome")))


LABEL_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT trace_id FROM spans WHERE status = 'error')
SELECT t.trace_id,
  CASE WHEN t.routing_decision = 'guardrails_blocked' THEN 'blocked'
       WHEN t.routing_decision = 'error' OR e.trace_id IS NOT NULL THEN 'error'
       WHEN t.routing_decision = 'default' OR t.agent_name IS NULL THEN 'out_of_scope'
       ELSE 'answered' END AS outcome
FROM traces t LEFT JOIN e ON e.trace_id = t.trace_id
"""


def session_journeys(traces: DataFrame) -> DataFrame:
    """Per thread with a failed turn, the decisions up to and including the first failure.

    The grouping is per conversation, whose turn count is bounded by the
    conversation, not by the size of the log.
    """
    turns = traces.select("thread_id", "trace_id", "start_time",
                          decision_or_unknown().alias("decision"),
                          F.coalesce(F.col("routing_decision").isin(NOT_EXECUTED), F.lit(False))
                          .alias("failed"))
    first = (turns.where("failed").groupBy("thread_id")
             .agg(F.min(F.struct("start_time", "trace_id")).alias("first")))
    upto = (turns.join(first, "thread_id")
            .where(F.struct("start_time", "trace_id") <= F.col("first")))
    return (upto.groupBy("thread_id")
            .agg(F.array_sort(F.collect_list(F.struct("start_time", "trace_id", "decision"))).alias("p"),
                 F.first("first.trace_id").alias("first_failure_trace"))
            .select("thread_id", F.array_join(F.transform("p", lambda x: x["decision"]), ">").alias("path"),
                    (F.size("p") - 1).alias("turns_before"), "first_failure_trace"))


SESSION_JOURNEYS_SQL = """
WITH t AS (SELECT thread_id, trace_id, start_time, coalesce(routing_decision, 'UNKNOWN') AS decision,
             coalesce(routing_decision IN ('error', 'guardrails_blocked', 'default'), false) AS failed,
             row_number() OVER (PARTITION BY thread_id ORDER BY start_time, trace_id) AS n
           FROM traces),
f AS (SELECT thread_id, min(n) AS fn FROM t WHERE failed GROUP BY 1)
SELECT t.thread_id, string_agg(decision, '>' ORDER BY n) AS path, CAST(max(f.fn) - 1 AS INTEGER) AS turns_before,
  max(CASE WHEN t.n = f.fn THEN t.trace_id END) AS first_failure_trace
FROM t JOIN f ON f.thread_id = t.thread_id AND t.n <= f.fn GROUP BY 1
"""


def routing_eval(traces: DataFrame, feedback: DataFrame) -> DataFrame:
    """Confusion counts of logged routing against reviewer-labelled expected agents."""
    labels = (feedback.where(F.col("expected_agent").isNotNull() & ~F.coalesce("is_test", F.lit(False)))
              .groupBy("trace_id")
              .agg(F.min(F.struct((-F.unix_micros("submitted_at")).alias("t"), "expected_agent"))
                   .alias("m"))
              .select("trace_id", F.col("m.expected_agent").alias("expected")))
    actual = F.when(F.col("routing_decision") == "execute", F.col("agent_name")).otherwise("NONE")
    return (traces.select("trace_id", actual.alias("actual")).join(labels, "trace_id")
            .groupBy("expected", "actual")
            .agg(F.count(F.lit(1)).alias("traces"))
            .withColumn("correct", F.col("expected") == F.col("actual"))
            .select("expected", "actual", "traces", "correct"))


ROUTING_EVAL_SQL = """
WITH l AS (SELECT trace_id, arg_min(expected_agent, (-epoch_us(submitted_at), expected_agent)) AS expected
           FROM feedback WHERE expected_agent IS NOT NULL AND is_test IS NOT TRUE GROUP BY 1)
SELECT l.expected, CASE WHEN t.routing_decision = 'execute' THEN t.agent_name ELSE 'NONE' END AS actual,
  count(*) AS traces,
  l.expected = CASE WHEN t.routing_decision = 'execute' THEN t.agent_name ELSE 'NONE' END AS correct
FROM traces t JOIN l USING (trace_id) GROUP BY 1, 2
"""


def language_mismatch(traces: DataFrame) -> DataFrame:
    """Per app, answers given in a different language from the question."""
    i, o = F.lower(strip_edges("input_language")), F.lower(strip_edges("output_language"))
    return (traces.where(F.col("input_language").isNotNull() & F.col("output_language").isNotNull())
            .groupBy("app").agg(F.count(F.lit(1)).alias("traces"), count_if(i != o).alias("mismatched"))
            .withColumn("mismatch_pct", percent("mismatched", "traces")))


LANGUAGE_MISMATCH_SQL = f"""
SELECT app, count(*) AS traces,
  count(*) FILTER (WHERE lower({duck_strip('input_language')}) <> lower({duck_strip('output_language')}))
    AS mismatched,
  {_pct_sql(f"count(*) FILTER (WHERE lower({duck_strip('input_language')}) <> lower({duck_strip('output_language')}))", "count(*)")}
    AS mismatch_pct
FROM traces WHERE input_language IS NOT NULL AND output_language IS NOT NULL GROUP BY 1
"""

# Id patterns mentioned in prompts (matched case-insensitively, never
# followed by another digit).
ENTITY_PATTERNS = {"cve": r"CVE-\d{4}-\d{4,7}", "notice": r"FN\d{3,6}", "rule": r"rule-\d{5}"}


def entity_mentions(traces: DataFrame) -> DataFrame:
    """CVE, field-notice and rule ids mentioned in prompts: traces and total mentions per id."""
    found = traces.select("trace_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"),
                 F.regexp_extract_all("input", F.lit(f"(?i)({pattern})(?!\\d)"), 1).alias("m"))
        for kind, pattern in ENTITY_PATTERNS.items()])).alias("k"))
    mentions = found.select("trace_id", "k.kind", F.explode("k.m").alias("entity"))
    return (mentions.groupBy("kind", F.upper("entity").alias("entity"))
            .agg(F.count_distinct("trace_id").alias("traces"), F.count(F.lit(1)).alias("mentions")))


ENTITY_MENTIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, upper(e) AS entity, count(DISTINCT trace_id) AS traces, count(*) AS mentions
FROM (SELECT trace_id, unnest(regexp_extract_all(input, '(?i)({pattern})(\\D|$)', 1)) AS e FROM traces)
GROUP BY 1, 2""" for kind, pattern in ENTITY_PATTERNS.items())


def route_of(url: Column) -> Column:
    """'seg1:/seg2' (lower-cased) from the first two path segments after the host, else null."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.when(F.size(segs) >= 2, F.lower(F.concat(segs[0], F.lit(":/"), segs[1])))


def route_tiers(traces: DataFrame) -> DataFrame:
    """Requests per route and filter source tier."""
    tier = (F.when(F.coalesce(F.size("context.app_tags"), F.lit(0)) > 1, "tag_restricted")
            .when(F.coalesce(F.size("context.page_filters"), F.lit(0)) > 0, "page_preferred")
            .otherwise("fallback"))
    return (traces.groupBy(route_of(F.col("context.url")).alias("route"), tier.alias("tier"))
            .agg(F.count(F.lit(1)).alias("requests")))


ROUTE_TIERS_SQL = r"""
WITH r AS (SELECT list_filter(string_split(regexp_extract(context.url,
             '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), '/'), lambda s: s <> '') AS segs,
           context.app_tags AS tags, context.page_filters AS pf FROM traces)
SELECT CASE WHEN len(segs) >= 2 THEN lower(segs[1] || ':/' || segs[2]) END AS route,
  CASE WHEN coalesce(len(tags), 0) > 1 THEN 'tag_restricted'
       WHEN coalesce(cardinality(pf), 0) > 0 THEN 'page_preferred' ELSE 'fallback' END AS tier,
  count(*) AS requests
FROM r GROUP BY 1, 2
"""


# ------------------------------------------------------------------ jobs

def _traces(spark: SparkSession, base_dir: str) -> DataFrame:
    (traces,) = scan_tables(spark, base_dir, "traces")
    return traces


def unrouted_rate_by_app_job(spark, base_dir):
    return unrouted_rate_by_app(_traces(spark, base_dir))


def unrouted_prompts_job(spark, base_dir):
    return unrouted_prompts(_traces(spark, base_dir))


def routing_inconsistency_job(spark, base_dir):
    return routing_inconsistency(_traces(spark, base_dir))


def failure_phrase_rate_job(spark, base_dir):
    return failure_phrase_rate(_traces(spark, base_dir))


def multi_intent_stats_job(spark, base_dir):
    return multi_intent_stats(_traces(spark, base_dir))


def decision_distribution_job(spark, base_dir):
    return decision_distribution(_traces(spark, base_dir))


def execution_by_app_job(spark, base_dir):
    return execution_by_app(_traces(spark, base_dir))


def daily_execution_trend_job(spark, base_dir):
    return daily_execution_trend(_traces(spark, base_dir))


def selection_by_decision_job(spark, base_dir):
    return selection_by_decision(_traces(spark, base_dir))


def generic_errors_by_decision_job(spark, base_dir):
    return generic_errors_by_decision(_traces(spark, base_dir))


def routing_mix_job(spark, base_dir):
    return routing_mix(_traces(spark, base_dir))


def gap_clusters_job(spark, base_dir):
    return gap_clusters(_traces(spark, base_dir))


def recurring_prompts_job(spark, base_dir):
    return recurring_prompts(_traces(spark, base_dir))


def label_outcomes_job(spark, base_dir):
    return label_outcomes(*scan_tables(spark, base_dir, "traces", "spans"))


def session_journeys_job(spark, base_dir):
    return session_journeys(_traces(spark, base_dir))


def routing_eval_job(spark, base_dir):
    return routing_eval(*scan_tables(spark, base_dir, "traces", "feedback"))


def language_mismatch_job(spark, base_dir):
    return language_mismatch(_traces(spark, base_dir))


def entity_mentions_job(spark, base_dir):
    return entity_mentions(_traces(spark, base_dir))


def route_tiers_job(spark, base_dir):
    return route_tiers(_traces(spark, base_dir))
