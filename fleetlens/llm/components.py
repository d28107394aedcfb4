"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (``a``, ``b``); the component is its smallest id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The links of a
    component so turn into a star within about the logarithm of its size in rounds.
    A node's smallest neighbour comes from an aggregate and is joined back, so a
    node with very many neighbours is never gathered in one place.  Each round is
    written to shared storage, which survives lost executors.
    """
    spark, path = links.sparkSession, run_dir(links.sparkSession, "components")
    kind = dict(links.dtypes)["a"]
    schema = f"a {kind}, b {kind}"

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(schema).parquet(f"{path}/{name}")

    def tidy(df: DataFrame) -> DataFrame:
        """Links from the larger to the smaller end, each once."""
        return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def smallest(df: DataFrame, node: str, other: str) -> DataFrame:
        return df.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("low"))

    edges = write(tidy(links), "0")
    step = 0
    while True:
        step += 1
        # Large star: what is larger than a node links to the smallest around it.
        low = smallest(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))), "a", "b")
        low = low.select("node", F.least("node", "low").alias("low"))
        large = tidy(edges.join(low, edges["b"] == low["node"]).select("a", F.col("low").alias("b")))
        large = write(large, f"{step}-large")
        # Small star: a node and all its smaller neighbours link to the smallest of them.
        low = smallest(large, "a", "b")
        joined = large.join(low, large["a"] == low["node"])
        small = tidy(joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("node", "low")))
        small = write(small, f"{step}-small")
        digest = [df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for df in (edges, small)]
        edges = small
        if digest[0] == digest[1]:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct())
