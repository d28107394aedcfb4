"""Installed components rolled up to the device that finally holds them.

Parents are followed by doubling: each round joins every open component with the one that it has
reached so far, so nesting of depth *d* takes about log2(*d*) joins.  A round that settles nobody shows
that the rest runs in circles.  A circle is then cut at its smallest component, which becomes
the top of all that hangs from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import DEFAULT_AS_OF, ts
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_tables


def with_tops(links: DataFrame) -> DataFrame:
    """``id, top, steps`` for each of ``links`` (``id``, ``parent``), whose ids are unique.

    A component without a listed parent is its own top; ``steps`` counts the parents up to the top.
    """
    spark, path = links.sparkSession, run_dir(links.sparkSession, "components")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def climb(steps: DataFrame, name: str) -> DataFrame:
        """Follows parents until all components are settled, or those that are left run in circles."""
        before, number = None, 0
        while (left := steps.where("not settled").count()) not in (0, before):
            before, number = left, number + 1
            ahead = steps.select(F.col("id").alias("at"), F.col("next").alias("then"), F.col("steps").alias("more"), F.col("settled").alias("ends"))
            moved = steps.where("not settled").join(ahead, F.col("next") == F.col("at")).select(
                "id", F.col("then").alias("next"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("settled"))
            steps = write(steps.where("settled").unionByName(moved), f"{name}-{number}")
        return steps

    ids = links.select(F.col("id").alias("listed"))
    first = links.join(ids, links["parent"] == ids["listed"], "left").select(
        "id", F.coalesce("listed", "id").alias("next"), F.when(F.col("listed").isNull(), 0).otherwise(1).alias("steps"),
        F.col("listed").isNull().alias("settled"))
    first = write(first, "first")
    climbed = climb(first, "climb")
    circling = climbed.where("not settled").select("id")
    if rest := circling.count():
        first = write(first.join(circling, "id", "left_semi"), "circling")
        around = first.select("id", "next", F.col("id").alias("least"))
        # After as many steps as there are components, each stands on its circle, and those there have seen all of it.
        for number in range(rest.bit_length()):
            ahead = around.select(F.col("id").alias("at"), F.col("next").alias("then"), F.col("least").alias("seen"))
            around = write(around.join(ahead, F.col("next") == F.col("at")).select(
                "id", F.col("then").alias("next"), F.least("least", "seen").alias("least")), f"around-{number}")
        reached = around.select(F.col("next").alias("on_circle")).distinct()
        tops = around.join(reached, F.col("id") == F.col("on_circle"), "left_semi").select(F.col("least").alias("top")).distinct()
        is_top = F.col("top").isNotNull()
        cut = first.join(tops, F.col("id") == F.col("top"), "left").select(
            "id", F.when(is_top, F.col("id")).otherwise(F.col("next")).alias("next"),
            F.when(is_top, 0).otherwise(F.col("steps")).alias("steps"), is_top.alias("settled"))
        climbed = climbed.where("settled").unionByName(climb(write(cut, "cut"), "cut-climb"))
    return climbed.select("id", F.col("next").alias("top"), "steps")


def component_rollup(components: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per top device: how many components it holds, how deep, and their support and price, its own included."""
    tops = with_tops(components.select(F.col("component_id").alias("id"), F.col("parent_id").alias("parent")))
    rows = components.join(tops, components["component_id"] == tops["id"])
    return rows.groupBy("top").agg(
        F.max(F.when(F.col("id") == F.col("top"), F.col("platform_account_id"))).alias("platform_account_id"),
        (F.count("*") - 1).alias("components"), F.max("steps").alias("depth"),
        F.count_if(F.col("last_date_of_support") < ts(as_of)).alias("past_support"),
        F.min("last_date_of_support").alias("first_support_end"),
        F.coalesce(F.sum("list_price"), F.lit(0.0)).alias("list_price")).withColumnRenamed("top", "component_id")


COMPONENT_ROLLUP_SQL = """
WITH RECURSIVE up AS (
  SELECT component_id, component_id AS at, [component_id] AS path FROM components UNION ALL
  SELECT u.component_id, p.component_id, list_append(u.path, p.component_id)
  FROM up u JOIN components c ON c.component_id = u.at JOIN components p ON p.component_id = c.parent_id
  WHERE NOT list_contains(u.path, p.component_id)),
ends AS (
  SELECT u.component_id, u.path, CASE WHEN p.component_id IS NULL THEN u.at
    ELSE list_min(u.path[list_position(u.path, p.component_id):]) END AS top
  FROM up u JOIN components c ON c.component_id = u.at LEFT JOIN components p ON p.component_id = c.parent_id
  WHERE p.component_id IS NULL OR list_contains(u.path, p.component_id))
SELECT e.top AS component_id, max(c.platform_account_id) FILTER (c.component_id = e.top) AS platform_account_id,
  count(*) - 1 AS components, CAST(max(list_position(e.path, e.top) - 1) AS INTEGER) AS depth,
  count(*) FILTER (last_date_of_support < TIMESTAMP '2026-04-01') AS past_support,
  min(last_date_of_support) AS first_support_end, coalesce(sum(list_price), 0) AS list_price
FROM ends e JOIN components c USING (component_id) GROUP BY 1
"""


def component_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return component_rollup(*scan_tables(spark, base_dir, "components"))
