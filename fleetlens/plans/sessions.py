"""Sessions within conversations, and the prompts that routing has to get right next time.

A conversation may go on for days.  A session is a part of it without a long pause, and its
outcome tells whether the user got on after a failure.  Turns are ordered within a
conversation, whose length doesn't depend on the size of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if
from fleetlens.plans.routing import NOT_EXECUTED, PROMPTS_CTE, decision_or_unknown, prompts
from fleetlens.session import table_dir
from fleetlens.sources.snapshots import write_snapshot
from fleetlens.sources.tables import scan_tables

GAP = "10 minutes"


def session_build(traces: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per session: its turns, the decisions up to its first failure, and its outcome.

    A turn that starts more than ``gap`` after the one before it opens a new session.  A session is
    ``clean`` without a failed turn, ``recovered`` if a request was executed after the last one, else ``given_up``.
    """
    order = Window.partitionBy("thread_id").orderBy("start_time", "trace_id")
    pause = F.col("start_time") > F.lag("start_time").over(order) + F.expr(f"INTERVAL {gap}")
    turns = (traces.select("thread_id", "trace_id", "start_time", decision_or_unknown().alias("decision"))
             .withColumn("opens", F.coalesce(pause, F.lit(False)).cast("int"))
             .withColumn("session_no", (1 + F.sum("opens").over(order)).cast("int")))
    sessions = turns.groupBy("thread_id", "session_no").agg(
        F.min("start_time").alias("started_at"), F.max("start_time").alias("ended_at"), F.count("*").alias("turns"),
        F.array_sort(F.collect_list(F.struct("start_time", "trace_id", "decision"))).alias("ordered"))
    failed = F.transform("decisions", lambda d: d.isin(NOT_EXECUTED))
    sessions = (sessions.withColumn("decisions", F.transform("ordered", lambda t: t["decision"]))
                .withColumn("first", F.array_position(failed, True))
                .withColumn("after", F.array_position(F.reverse(failed), True)))  # counted from the end
    path = F.when(F.col("first") > 0, F.slice("decisions", 1, F.greatest("first", F.lit(1)))).otherwise(F.col("decisions"))
    # What follows the last failure are the last ``after - 1`` decisions.
    rest = F.slice(F.reverse("decisions"), 1, F.greatest(F.col("after") - 1, F.lit(0)))
    outcome = F.when(F.col("first") == 0, "clean").when(F.array_contains(rest, "execute"), "recovered").otherwise("given_up")
    return sessions.select("thread_id", "session_no", "started_at", "ended_at", "turns", F.array_join(path, ">").alias("path"),
                           outcome.alias("outcome"))


SESSION_BUILD_SQL = """
WITH t AS (SELECT thread_id, trace_id, start_time, coalesce(routing_decision, 'UNKNOWN') AS d,
    start_time > lag(start_time) OVER w + INTERVAL 10 MINUTE AS opens
  FROM traces WINDOW w AS (PARTITION BY thread_id ORDER BY start_time, trace_id)),
s AS (SELECT *, CAST(1 + count(*) FILTER (opens) OVER (PARTITION BY thread_id ORDER BY start_time, trace_id) AS INTEGER) AS session_no FROM t),
n AS (SELECT *, d IN ('error', 'guardrails_blocked', 'default') AS failed,
    row_number() OVER (PARTITION BY thread_id, session_no ORDER BY start_time, trace_id) AS i FROM s),
f AS (SELECT *, min(i) FILTER (failed) OVER p AS first, max(i) FILTER (failed) OVER p AS last
  FROM n WINDOW p AS (PARTITION BY thread_id, session_no))
SELECT thread_id, session_no, min(start_time) AS started_at, max(start_time) AS ended_at, count(*) AS turns,
  string_agg(d, '>' ORDER BY i) FILTER (first IS NULL OR i <= first) AS path,
  CASE WHEN max(first) IS NULL THEN 'clean' WHEN bool_or(d = 'execute' AND i > last) THEN 'recovered' ELSE 'given_up' END AS outcome
FROM f GROUP BY 1, 2
"""


def joined_names(column: Column) -> Column:
    """The distinct non-null values of a group, sorted, with semicolons between them."""
    return F.array_join(F.array_sort(F.collect_set(column)), ";")


def regression_set(traces: DataFrame, feedback: DataFrame) -> DataFrame:
    """Every prompt that was not executed at least once, with the agent that should take it.

    The agent is the one a reviewer named last for the prompt; without a review it is the one that
    executed the prompt most often.  Prompts are compared without case and edge white space.
    """
    asked = prompts(traces).select("trace_id", F.lower("text").alias("prompt"), "routing_decision", "app", "agent_name")
    missed = F.col("routing_decision") != "execute"
    misses = asked.groupBy("prompt").agg(
        count_if(missed).alias("misses"), joined_names(F.when(missed, F.col("routing_decision"))).alias("decisions"),
        joined_names(F.when(missed, F.col("app"))).alias("apps")).where("misses > 0")

    # Of the latest reviews, and of the agents with most executions, the smallest name counts.
    reviews = feedback.where(~F.col("is_test") & F.col("expected_agent").isNotNull()).select(
        "trace_id", F.struct((-F.unix_micros("submitted_at")).alias("at"), "expected_agent").alias("review"))
    reviewed = asked.join(reviews, "trace_id").groupBy("prompt").agg(F.min("review")["expected_agent"].alias("reviewer"))
    executed = (asked.where((F.col("routing_decision") == "execute") & F.col("agent_name").isNotNull())
                .groupBy("prompt", "agent_name").agg((-F.count("*")).alias("n"))
                .groupBy("prompt").agg(F.min(F.struct("n", "agent_name"))["agent_name"].alias("executed")))
    source = F.when(F.col("reviewer").isNotNull(), "reviewer").when(F.col("executed").isNotNull(), "executed").otherwise("none")
    return misses.join(reviewed, "prompt", "left").join(executed, "prompt", "left").select(
        "prompt", "misses", "decisions", "apps", F.coalesce("reviewer", "executed").alias("expected_agent"), source.alias("source"))


REGRESSION_SET_BUILD_SQL = PROMPTS_CTE + """
, q AS (SELECT *, lower(text) AS prompt FROM p),
m AS (SELECT prompt, count(*) AS misses, string_agg(DISTINCT routing_decision, ';' ORDER BY routing_decision) AS decisions,
        coalesce(string_agg(DISTINCT app, ';' ORDER BY app), '') AS apps FROM q WHERE routing_decision <> 'execute' GROUP BY 1),
r AS (SELECT prompt, expected_agent FROM q JOIN feedback f USING (trace_id) WHERE NOT is_test AND expected_agent IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY prompt ORDER BY submitted_at DESC, expected_agent) = 1),
e AS (SELECT prompt, agent_name FROM q WHERE routing_decision = 'execute' AND agent_name IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY prompt ORDER BY count(*) DESC, agent_name) = 1)
SELECT m.*, coalesce(r.expected_agent, e.agent_name) AS expected_agent,
  CASE WHEN r.prompt IS NOT NULL THEN 'reviewer' WHEN e.prompt IS NOT NULL THEN 'executed' ELSE 'none' END AS source
FROM m LEFT JOIN r USING (prompt) LEFT JOIN e USING (prompt)
"""


def session_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_build(*scan_tables(spark, base_dir, "traces"))


def regression_set_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the set as a new version of the table ``regression_set``, and returns what was written."""
    made = regression_set(*scan_tables(spark, base_dir, "traces", "feedback"))
    return spark.read.schema(made.schema).parquet(write_snapshot(made, table_dir(spark, "regression_set", base_dir)))
