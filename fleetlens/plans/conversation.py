"""Conversation state of assistant requests: history turns, effective filters, switches, scope.

Each request carries the thread's earlier turns as ``[role] text`` lines
and up to three filter maps (URL, page, call site).  Everything here is
row-local column work (regex extraction, map higher-order functions) or a
window over one thread ordered by time; a thread is one conversation, so
the window size is bounded by the conversation, not the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import WHITESPACE_CHARS, strip_edges, word_count
from fleetlens.sources.schemas import FILTER_MAP
from fleetlens.sources.tables import scan_tables

# A turn: '[role]', optional white space, then the shortest non-empty text
# that ends at a newline followed by '[' or at the end of the text.
TURN_PATTERN = r"(?s)\[([^\]]+)\]\s*(.+?)(?=\n\[|\z)"
# Filter keys that name the entity a request is about.
ENTITY_KEYS = ["serialNumber", "psirtId", "savId", "assetId", "ruleId", "checkId"]


def history_turns(history: Column) -> Column:
    """Array of (turn, role, content) structs parsed from a history text; empty turns skipped."""
    roles = F.regexp_extract_all(history, F.lit(TURN_PATTERN), 1)
    contents = F.regexp_extract_all(history, F.lit(TURN_PATTERN), 2)
    pairs = F.arrays_zip(roles.alias("r"), contents.alias("c"))
    cleaned = F.transform(pairs, lambda p: F.struct(
        F.when(F.lower(F.trim(p["r"])) == "user", "user").otherwise("assistant").alias("role"),
        strip_edges(p["c"]).alias("content")))
    return F.filter(cleaned, lambda t: F.length(t["content"]) > 0)


def history_to_turns(traces: DataFrame) -> DataFrame:
    """One row per turn of each request's carried history, numbered from 0."""
    return (traces.where(F.col("history").isNotNull())
            .select("trace_id", F.posexplode(history_turns(F.col("history"))).alias("turn", "t"))
            .select("trace_id", F.col("turn").cast("int").alias("turn"), "t.role", "t.content"))


def turns_to_history(conversations: DataFrame) -> DataFrame:
    """One newline-joined ``[role] text`` transcript per conversation; a missing role reads assistant."""
    rows = conversations.where(F.col("text").isNotNull()).distinct()
    line = F.concat(F.lit("["), F.coalesce("role", F.lit("assistant")), F.lit("] "), F.col("text"))
    return (rows.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
                 .alias("rows"))
            .select("conv_id", F.filter(F.transform("rows", lambda r: r["line"]), lambda x: x.isNotNull())
                    .alias("lines"))
            .where(F.size("lines") > 0)
            .select("conv_id", F.size("lines").cast("long").alias("turns"),
                    F.array_join("lines", "\n").alias("history")))


TURNS_TO_HISTORY_SQL = """
SELECT conv_id, count(line) AS turns,
  string_agg(line, chr(10) ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS history
FROM (SELECT DISTINCT conv_id, turn, role, text, '[' || coalesce(role, 'assistant') || '] ' || text AS line
      FROM conversations WHERE text IS NOT NULL)
GROUP BY 1 HAVING count(line) > 0
"""


def _map_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.create_map().cast(FILTER_MAP))


def overlay(base: Column, top: Column) -> Column:
    """``base`` with every key of ``top`` replaced by top's value (null values included)."""
    top_keys = F.map_keys(top)
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(top_keys, k))
    return F.map_concat(kept, top)


def merged_filters(context: str = "context") -> Column:
    """URL params, then page filters, then call filters; null or empty values drop out."""
    url = _map_or_empty(F.col(f"{context}.url_params"))
    page = _map_or_empty(F.col(f"{context}.page_filters"))
    call = _map_or_empty(F.col(f"{context}.call_filters"))
    merged = overlay(overlay(url, page), call)
    return F.map_filter(merged, lambda k, v: v.isNotNull() & (F.size(v) > 0))


def merge_filters(traces: DataFrame) -> DataFrame:
    """One row per (trace, effective filter key) with the winning values."""
    return traces.select("trace_id", F.explode(merged_filters()).alias("filter_key", "filter_values"))


MERGE_FILTERS_SQL = """
WITH e AS (
  SELECT trace_id, 1 AS src, unnest(map_entries(context.url_params)) AS kv FROM traces UNION ALL
  SELECT trace_id, 2, unnest(map_entries(context.page_filters)) FROM traces UNION ALL
  SELECT trace_id, 3, unnest(map_entries(context.call_filters)) FROM traces),
w AS (SELECT trace_id, kv.key AS filter_key, kv.value AS filter_values,
             row_number() OVER (PARTITION BY trace_id, kv.key ORDER BY src DESC) AS n FROM e)
SELECT trace_id, filter_key, filter_values FROM w
WHERE n = 1 AND filter_values IS NOT NULL AND len(filter_values) > 0
"""


def entity_filters(merged: Column) -> Column:
    """Entity keys of the merged filters as a sorted array of (key, sorted distinct values)."""
    ent = F.map_filter(merged, lambda k, v: k.isin(ENTITY_KEYS))
    as_sets = F.transform_values(ent, lambda k, v: F.array_sort(F.array_distinct(v)))
    return F.array_sort(F.map_entries(as_sets))


def switch_label(prev: Column, cur: Column, first: Column) -> Column:
    return (F.when(first, "no_switch")
            .when(cur == prev, "no_switch")
            .when((F.size(cur) == 0) & (F.size(prev) > 0), "filters_cleared")
            .when(F.forall(prev, lambda e: F.array_contains(cur, e)), "filters_narrowed")
            .otherwise("entity_changed"))


def context_switches(traces: DataFrame) -> DataFrame:
    """Label each request against the previous request of its thread."""
    order = Window.partitionBy("thread_id").orderBy("start_time", "trace_id")
    ents = traces.select("trace_id", "thread_id", "start_time", entity_filters(merged_filters()).alias("cur"))
    with_prev = ents.withColumn("prev", F.lag("cur").over(order)).withColumn(
        "first", F.row_number().over(order) == 1)
    return with_prev.select("trace_id", "thread_id",
                            switch_label(F.col("prev"), F.col("cur"), F.col("first")).alias("label"))


CONTEXT_SWITCHES_SQL = """
WITH e AS (
  SELECT trace_id, 1 AS src, unnest(map_entries(context.url_params)) AS kv FROM traces UNION ALL
  SELECT trace_id, 2, unnest(map_entries(context.page_filters)) FROM traces UNION ALL
  SELECT trace_id, 3, unnest(map_entries(context.call_filters)) FROM traces),
w AS (SELECT trace_id, kv.key AS k, kv.value AS v,
             row_number() OVER (PARTITION BY trace_id, kv.key ORDER BY src DESC) AS n FROM e),
m AS (SELECT trace_id, list({'key': k, 'value': list_sort(list_distinct(v))} ORDER BY k) AS ent
      FROM w WHERE n = 1 AND v IS NOT NULL AND len(v) > 0 AND k IN ({keys}) GROUP BY 1),
t AS (SELECT tr.trace_id, tr.thread_id,
        coalesce(m.ent, CAST([] AS STRUCT(key VARCHAR, value VARCHAR[])[])) AS cur,
        row_number() OVER (PARTITION BY tr.thread_id ORDER BY tr.start_time, tr.trace_id) AS n,
        lag(coalesce(m.ent, CAST([] AS STRUCT(key VARCHAR, value VARCHAR[])[])))
          OVER (PARTITION BY tr.thread_id ORDER BY tr.start_time, tr.trace_id) AS prev
      FROM traces tr LEFT JOIN m USING (trace_id))
SELECT trace_id, thread_id,
  CASE WHEN n = 1 OR cur = prev THEN 'no_switch'
       WHEN len(cur) = 0 AND len(prev) > 0 THEN 'filters_cleared'
       WHEN len(list_filter(prev, lambda x: list_contains(cur, x))) = len(prev) THEN 'filters_narrowed'
       ELSE 'entity_changed' END AS label
FROM t
""".replace("{keys}", "'serialNumber', 'psirtId', 'savId', 'assetId', 'ruleId', 'checkId'")


def trim_history(traces: DataFrame, n: int = 5, budget: int = 200) -> DataFrame:
    """Per thread, the newest ``n`` turns whose running word count stays within ``budget``.

    Word counts are never negative, so the running sum only grows and a turn
    dropped for the budget drops every older one with it.
    """
    newest = Window.partitionBy("thread_id").orderBy(F.desc("start_time"), F.desc("trace_id"))
    ranked = (traces.select("thread_id", "trace_id", "start_time", word_count("input").cast("int").alias("words"))
              .withColumn("rank", F.row_number().over(newest))
              .where(F.col("rank") <= n)
              .withColumn("running", F.sum("words").over(
                  newest.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return ranked.where(F.col("running") <= budget).select("thread_id", "trace_id", "rank", "words")


TRIM_HISTORY_SQL = """
WITH r AS (SELECT thread_id, trace_id,
  CAST(len(list_filter(regexp_split_to_array(coalesce(input, ''), '[{ws}]+'), lambda x: x <> '')) AS INTEGER) AS words,
  row_number() OVER (PARTITION BY thread_id ORDER BY start_time DESC, trace_id DESC) AS rank FROM traces)
SELECT thread_id, trace_id, CAST(rank AS INTEGER) AS rank, words FROM (
  SELECT *, sum(words) OVER (PARTITION BY thread_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS s
  FROM r WHERE rank <= 5) WHERE s <= 200
""".replace("{ws}", WHITESPACE_CHARS)


# Request wording that asks about the whole fleet rather than one entity.
FLEET_WORDING = (r"(?i)\b(all|fleet|across|every|how many|total|overall|my (network|devices|assets))\b"
                 r"|\bwhich ([\w-]+ ){0,4}(assets|devices|chassis|modules|routers|switches|products)\b")
# Entity ids a prompt or history can name directly: CVE ids, field notices,
# rules, advisory ids and device serial numbers (upper case, with a digit).
NAMED_ENTITY = (r"((?i:CVE-\d{4}-\d{4,7}|FN\d{3,6}|rule-\d{5}|\bfsa-[a-z0-9-]+-\d{5}\b)"
                r"|\b[A-Z]{3}(?=[A-Z]*[0-9])[0-9A-Z]{8}\b)")


# Words that point at the entity in view ("this", "it") rather than naming one.
# "These" and "those" after an "and" point back into the sentence itself, and so does "that"
# after a noun ("assets that are past support").
NOUNS = "assets?|devices?|chassis|modules?|routers?|switch(?:es)?|products?|advisor(?:y|ies)|vulnerabilit(?:y|ies)|notices?|rules?|ones?|everything|all"
DEICTIC = rf"(?is)\b(this|it)\b|(?<!\b(?:{NOUNS})\s)\bthat\b|^((?!\band\b).)*\b(these|those)\b"
# Wording that sets two entities side by side.
COMPARING = r"(?i)\b(compare|compared|versus|vs|difference|differ)\b"
SEVERITIES = ["critical", "high", "medium", "low", "informational"]
# Words that point at the entity before the one in view.
PREVIOUS = r"(?i)\b(the )?(previous|earlier|last) (one|asset|device|advisory)\b"


def resolve_scope(traces: DataFrame) -> DataFrame:
    """Which entity each request is about: named in it, the page, the history, the fleet, or unclear.

    A request that names several ids, or compares the one it names with the one it points
    at, is a ``comparison`` of all of them, joined by ``;``.  A request that asks about another severity than the
    page is filtered by contradicts the page, and needs clarification before the page is used.

    Precedence: an id named in the prompt wins.  "The previous one" is the
    thread's earlier entity, if there is one.  A prompt that points at
    something ("this", "it") takes the page's entity filters, else the
    thread's earlier entity, else asks for clarification.  Fleet-wide
    wording then drops any scope.  Otherwise the page applies, else the
    thread's earlier entity, else clarification.  The earlier entity is the
    latest one of the thread's earlier requests (a window over one thread,
    bounded by the conversation), or an id named in the carried history.
    """
    ids = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("input", F.lit("")), F.lit(NAMED_ENTITY), 1), F.upper))
    named = F.when(F.size(ids) > 0, F.array_join(ids, ";"))
    page = entity_filters(merged_filters())
    shown = F.transform(F.coalesce(F.element_at(merged_filters(), "severityLevelName"), F.array()), F.lower)
    asked = F.array_intersect(F.split(F.lower(F.coalesce("input", F.lit(""))), r"[^\p{L}]+"), F.array(*map(F.lit, SEVERITIES)))
    page_entity = F.when(F.size(page) > 0, F.concat_ws(
        ";", F.transform(page, lambda e: F.concat(e["key"], F.lit("="), F.array_join(e["value"], ",")))))
    own = F.when(named.isNotNull(), named).when(F.size(page) > 0, page_entity)
    earlier = Window.partitionBy("thread_id").orderBy("start_time", "trace_id").rowsBetween(
        Window.unboundedPreceding, -1)
    hist_text = F.regexp_extract(F.coalesce("history", F.lit("")), NAMED_ENTITY, 1)
    text = F.coalesce("input", F.lit(""))
    steps = (traces.select("trace_id", "thread_id", "start_time", own.alias("own"),
                           named.alias("named"), (F.size(ids) > 1).alias("several"), page_entity.alias("page"),
                           text.rlike(COMPARING).alias("comparing"),
                           ((F.size(shown) > 0) & (F.size(asked) > 0) & ~F.arrays_overlap(shown, asked)).alias("contradicts"),
                           hist_text.alias("hist_text"), text.rlike(FLEET_WORDING).alias("fleet"),
                           text.rlike(DEICTIC).alias("deictic"), text.rlike(PREVIOUS).alias("previous"))
             .withColumn("prior", F.last("own", ignorenulls=True).over(earlier)))
    history = F.coalesce(F.col("prior"), F.when(F.col("hist_text") != "", F.upper("hist_text")))
    has_page, has_history = F.col("page").isNotNull(), history.isNotNull()
    pointed_at = F.when(F.col("comparing") & F.col("deictic"), F.coalesce("page", history))
    scope = (F.when(F.col("several") | (F.col("named").isNotNull() & pointed_at.isNotNull()), "comparison")
             .when(F.col("named").isNotNull(), "named_entity")
             .when(F.col("previous") & has_history, "history")
             .when(F.col("deictic") & has_page & F.col("contradicts"), "clarify")
             .when(F.col("deictic") & has_page, "page")
             .when(F.col("deictic") & has_history, "history")
             .when(F.col("deictic"), "clarify")
             .when(F.col("fleet"), "fleet")
             .when(has_page & F.col("contradicts"), "clarify")
             .when(has_page, "page")
             .when(has_history, "history")
             .otherwise("clarify"))
    entity = (F.when(scope == "comparison", F.concat_ws(";", pointed_at, "named")).when(scope == "named_entity", F.col("named")).when(scope == "page", F.col("page"))
              .when(scope == "history", history))
    return steps.select("trace_id", "thread_id", scope.alias("scope"), entity.alias("entity"))


def history_to_turns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_to_turns(*scan_tables(spark, base_dir, "traces"))


def turns_to_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return turns_to_history(*scan_tables(spark, base_dir, "conversations"))


def merge_filters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_filters(*scan_tables(spark, base_dir, "traces"))


def context_switches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return context_switches(*scan_tables(spark, base_dir, "traces"))


def trim_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trim_history(*scan_tables(spark, base_dir, "traces"))


def resolve_scope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_scope(*scan_tables(spark, base_dir, "traces"))
