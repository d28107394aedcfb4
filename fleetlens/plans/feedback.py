"""User feedback on assistant answers: negatives, triage, categories and defects.

Feedback holds exact repeated rows and traces with two entries, so
reports de-duplicate first where the question counts rows, and count
distinct traces otherwise.  Categories and defects are small dimensions:
exploding them multiplies a feedback row by the length of its arrays, and
the per-group lists collected here are bounded by those dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if, percent
from fleetlens.sources.tables import scan_tables

ACCEPTED = ["accepted", "accepted-with-edits"]
LONG_MAX = 9223372036854775807


def clean_feedback(feedback: DataFrame, drop_tests: bool = False) -> DataFrame:
    """Feedback without exact repeated rows (and without test rows when asked)."""
    out = feedback.distinct()
    if drop_tests:
        out = out.where(~F.coalesce(F.col("is_test"), F.lit(False)))
    return out


def latest_verdicts(feedback: DataFrame) -> DataFrame:
    """Per triaged trace, the verdict of its latest review (ties to the smallest verdict)."""
    newest_first = F.coalesce(-F.unix_micros("reviewed_at"), F.lit(LONG_MAX))
    return (feedback.where(F.col("verdict").isNotNull())
            .groupBy("trace_id")
            .agg(F.min(F.struct(newest_first.alias("k"), "verdict")).alias("m"))
            .select("trace_id", F.col("m.verdict").alias("verdict")))


def feedback_summary(feedback: DataFrame) -> DataFrame:
    """One row: negative and triaged traces, category and defect counts, acceptance rate.

    All five counts are distinct counts; they are computed as one stream of
    (kind, value) pairs, de-duplicated once and counted in a single global
    aggregation, so no per-count pass or join of one-row results is needed.
    """
    fb = clean_feedback(feedback, drop_tests=True)

    def kind(name: str, value) -> Column:
        return F.struct(F.lit(name).alias("kind"), value.alias("value"))

    def each(name: str, values: str) -> Column:
        return F.coalesce(F.transform(values, lambda v: kind(name, v)), F.array().cast("array<struct<kind:string,value:string>>"))

    facts = F.concat(F.array(kind("negative", F.when(F.col("score") < 0.5, F.col("trace_id"))),
                             kind("triaged", F.when(F.col("verdict").isNotNull(), F.col("trace_id")))),
                     each("category", "categories"), each("defect", "defects"))
    accepted = latest_verdicts(fb).where(F.col("verdict").isin(ACCEPTED)).select(F.lit("accepted").alias("kind"), F.col("trace_id").alias("value"))
    # Repeated rows do not matter here, as each pair counts once.
    rows = feedback.where(~F.coalesce("is_test", F.lit(False)))
    stream = rows.select(F.inline(facts)).unionByName(accepted).where(F.col("value").isNotNull()).distinct()
    counts = stream.agg(*[count_if(F.col("kind") == k).alias(n) for k, n in [
        ("negative", "negative_traces"), ("triaged", "triaged"), ("category", "categories"),
        ("defect", "defects"), ("accepted", "accepted")]])
    return counts.withColumn("acceptance_pct", percent("accepted", "triaged"))


FEEDBACK_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM feedback), g AS (SELECT * FROM f WHERE is_test IS NOT TRUE),
v AS (SELECT trace_id, arg_min(verdict, (coalesce(-epoch_us(reviewed_at), 9223372036854775807), verdict)) AS verdict
      FROM g WHERE verdict IS NOT NULL GROUP BY 1),
s AS (SELECT
  (SELECT count(DISTINCT trace_id) FROM g WHERE score < 0.5) AS negative_traces,
  (SELECT count(DISTINCT trace_id) FROM g WHERE verdict IS NOT NULL) AS triaged,
  (SELECT count(DISTINCT c) FROM (SELECT unnest(categories) AS c FROM g)) AS categories,
  (SELECT count(DISTINCT d) FROM (SELECT unnest(defects) AS d FROM g)) AS defects,
  (SELECT count(*) FROM v WHERE verdict IN ('accepted', 'accepted-with-edits')) AS accepted)
SELECT *, CASE WHEN triaged > 0 THEN ((2000 * accepted + triaged) // (2 * triaged)) / 10.0 END AS acceptance_pct
FROM s
"""


def feedback_breakdown(feedback: DataFrame, traces: DataFrame) -> DataFrame:
    """Feedback rows and mean score per trace date and selected agent."""
    return (clean_feedback(feedback)
            .join(traces.select("trace_id", "date", "agent_name"), "trace_id")
            .groupBy("date", "agent_name")
            .agg(F.count(F.lit(1)).alias("feedback"), F.avg("score").alias("mean_score")))


FEEDBACK_BREAKDOWN_SQL = """
SELECT t.date, t.agent_name, count(*) AS feedback, avg(f.score) AS mean_score
FROM (SELECT DISTINCT * FROM feedback) f JOIN traces t USING (trace_id) GROUP BY 1, 2
"""


def failure_categories(feedback: DataFrame) -> DataFrame:
    """Distinct traces per failure category (trimmed, lower-cased)."""
    pairs = (feedback.select("trace_id", F.explode("categories").alias("c"))
             .where(F.col("c").isNotNull())
             .select(F.lower(F.trim("c")).alias("category"), "trace_id").distinct())
    return pairs.groupBy("category").agg(F.count(F.lit(1)).alias("traces"))


FAILURE_CATEGORIES_SQL = """
SELECT category, count(DISTINCT trace_id) AS traces FROM (
  SELECT trace_id, lower(trim(unnest(categories))) AS category FROM feedback)
WHERE category IS NOT NULL GROUP BY 1
"""


def defect_rollup(feedback: DataFrame, traces: DataFrame) -> DataFrame:
    """Per selected agent (or NO_AGENT), distinct defects, traces with defects and the defect list."""
    pairs = (feedback.select("trace_id", F.explode("defects").alias("defect"))
             .where(F.col("defect").isNotNull()).distinct()
             .join(traces.select("trace_id", "agent_name"), "trace_id")
             .select(F.coalesce("agent_name", F.lit("NO_AGENT")).alias("agent"), "defect", "trace_id"))
    return pairs.groupBy("agent").agg(
        F.count_distinct("defect").alias("defects"),
        F.count_distinct("trace_id").alias("traces"),
        F.array_join(F.array_sort(F.collect_set("defect")), ",").alias("defect_list"))


DEFECT_ROLLUP_SQL = """
SELECT coalesce(t.agent_name, 'NO_AGENT') AS agent, count(DISTINCT d.defect) AS defects,
  count(DISTINCT d.trace_id) AS traces,
  array_to_string(list_sort(list_distinct(list(d.defect))), ',') AS defect_list
FROM (SELECT trace_id, unnest(defects) AS defect FROM feedback) d JOIN traces t USING (trace_id)
WHERE d.defect IS NOT NULL GROUP BY 1
"""


def feedback_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedback_summary(*scan_tables(spark, base_dir, "feedback"))


def feedback_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedback_breakdown(*scan_tables(spark, base_dir, "feedback", "traces"))


def failure_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return failure_categories(*scan_tables(spark, base_dir, "feedback"))


def defect_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return defect_rollup(*scan_tables(spark, base_dir, "feedback", "traces"))
