"""The trace graph: questions, UI contexts, agents and responses, and the edges between them.

Nodes and edges are plain DataFrames written as one table each, so a graph
store can bulk-load them.  Every edge comes from one trace row, so building
the graph is a set of projections and filters over ``traces`` with no join;
node tables of contexts and agents are distinct values of small dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if
from fleetlens.session import table_dir
from fleetlens.plans.etl import kept
from fleetlens.sources.snapshots import write_snapshot
from fleetlens.sources.tables import scan_tables

EDGE_TYPES = ["OCCURRED_IN", "HAS_RESPONSE", "SELECTED", "ROUTED_TO", "PRODUCED"]
# Question properties profiled by graph_profile, in the (alphabetical) order reported.
QUESTION_PROPS = ["date", "import_index", "input", "output", "routing_decision", "start_time", "thread_id"]


def _edges(df: DataFrame, edge_type: str, dst: str, skill: str | None) -> DataFrame:
    return df.select(F.lit(edge_type).alias("edge_type"), F.col("trace_id").alias("src"),
                     F.col(dst).alias("dst"),
                     (F.col(skill) if skill else F.lit(None).cast("string")).alias("skill"))


def graph_edges(traces: DataFrame) -> dict[str, DataFrame]:
    """One DataFrame of (edge_type, src, dst, skill) per edge type."""
    executed = traces.where(F.col("routing_decision") == "execute")
    selected = traces.where(F.col("agent_name").isNotNull())
    return {
        "OCCURRED_IN": _edges(traces.where(F.col("app").isNotNull()), "OCCURRED_IN", "app", None),
        "HAS_RESPONSE": _edges(traces.where(F.col("output").isNotNull()), "HAS_RESPONSE", "trace_id", None),
        "SELECTED": _edges(selected, "SELECTED", "agent_name", "agent_skill"),
        "ROUTED_TO": _edges(executed.where(F.col("agent_name").isNotNull()), "ROUTED_TO", "agent_name",
                            "agent_skill"),
        "PRODUCED": executed.where(F.col("agent_name").isNotNull() & F.col("output").isNotNull()).select(
            F.lit("PRODUCED").alias("edge_type"), F.col("agent_name").alias("src"), F.col("trace_id").alias("dst"),
            F.col("agent_skill").alias("skill")),
    }


def graph_nodes(traces: DataFrame) -> dict[str, DataFrame]:
    return {
        "questions": traces.select("trace_id", "thread_id", "input", "routing_decision", "date",
                                   "start_time", "import_index"),
        "contexts": traces.where(F.col("app").isNotNull()).select("app").distinct(),
        "agents": (traces.where(F.col("agent_name").isNotNull())
                   .groupBy("agent_name").agg(F.array_sort(F.collect_set("agent_skill")).alias("skills"))),
        "responses": traces.where(F.col("output").isNotNull()).select("trace_id", "output"),
    }


def build_trace_graph(spark: SparkSession, traces: DataFrame, out_dir: str) -> DataFrame:
    """Write node and edge tables from one scan; return all edges read back from the edge tables."""
    with kept(traces.select("trace_id", *QUESTION_PROPS, "app", "agent_name", "agent_skill")) as held:
        for name, df in graph_nodes(held).items():
            write_snapshot(df, f"{out_dir}/nodes/{name}")
        paths = [write_snapshot(df, f"{out_dir}/edges/{name.lower()}") for name, df in graph_edges(held).items()]
    schema = "edge_type string, src string, dst string, skill string"
    return spark.read.schema(schema).parquet(*paths)


TRACE_GRAPH_BUILD_SQL = """
SELECT 'OCCURRED_IN' AS edge_type, trace_id AS src, app AS dst, NULL AS skill FROM traces WHERE app IS NOT NULL
UNION ALL SELECT 'HAS_RESPONSE', trace_id, trace_id, NULL FROM traces WHERE output IS NOT NULL
UNION ALL SELECT 'SELECTED', trace_id, agent_name, agent_skill FROM traces WHERE agent_name IS NOT NULL
UNION ALL SELECT 'ROUTED_TO', trace_id, agent_name, agent_skill FROM traces
  WHERE agent_name IS NOT NULL AND routing_decision = 'execute'
UNION ALL SELECT 'PRODUCED', agent_name, trace_id, agent_skill FROM traces
  WHERE agent_name IS NOT NULL AND routing_decision = 'execute' AND output IS NOT NULL
"""


def graph_summary(traces: DataFrame) -> DataFrame:
    """One row of node counts and routed versus unrouted questions."""
    routed = F.coalesce((F.col("routing_decision") == "execute") & F.col("agent_name").isNotNull(), F.lit(False))
    counts = traces.agg(F.count(F.lit(1)).alias("questions"), F.count_distinct("app").alias("ui_contexts"),
                        F.count_distinct("agent_name").alias("agents"),
                        F.count("output").alias("responses"), count_if(routed).alias("routed"))
    return counts.withColumn("unrouted", F.col("questions") - F.col("routed"))


GRAPH_SUMMARY_SQL = """
SELECT count(*) AS questions, count(DISTINCT app) AS ui_contexts, count(DISTINCT agent_name) AS agents,
  count(output) AS responses,
  count(*) FILTER (WHERE routing_decision = 'execute' AND agent_name IS NOT NULL) AS routed,
  count(*) - count(*) FILTER (WHERE routing_decision = 'execute' AND agent_name IS NOT NULL) AS unrouted
FROM traces
"""


def graph_profile(traces: DataFrame) -> DataFrame:
    """Questions per set of non-null properties, and selection edges by whether they carry a skill."""
    props = F.concat_ws(",", *[F.when(F.col(c).isNotNull(), F.lit(c)) for c in QUESTION_PROPS])
    questions = traces.select(F.lit("Question").alias("kind"), props.alias("props"))
    selected = (traces.where(F.col("agent_name").isNotNull())
                .select(F.lit("SELECTED").alias("kind"),
                        F.when(F.col("agent_skill").isNotNull(), "skill").otherwise("").alias("props")))
    return questions.unionByName(selected).groupBy("kind", "props").agg(F.count(F.lit(1)).alias("count"))


GRAPH_PROFILE_SQL = "SELECT 'Question' AS kind, concat_ws(',', " + ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN '{c}' END" for c in QUESTION_PROPS) + """) AS props, count(*) AS count
FROM traces GROUP BY 2
UNION ALL
SELECT 'SELECTED', CASE WHEN agent_skill IS NOT NULL THEN 'skill' ELSE '' END, count(*)
FROM traces WHERE agent_name IS NOT NULL GROUP BY 2
"""


def trace_graph_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (traces,) = scan_tables(spark, base_dir, "traces")
    return build_trace_graph(spark, traces, table_dir(spark, "trace_graph", base_dir))


def graph_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph_summary(*scan_tables(spark, base_dir, "traces"))


def graph_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph_profile(*scan_tables(spark, base_dir, "traces"))
