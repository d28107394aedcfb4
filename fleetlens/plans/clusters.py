"""Clusters of failed prompts by their embeddings (k-means with several seeded starts).

Spark ML's k-means runs distributed: each iteration assigns points to the
nearest centre inside the tasks and aggregates new centres with a tree
reduce, so only the ``k`` centres travel to the driver.  Several seeds are
fitted and the lowest within-cluster cost wins, which keeps the result
close to the best clustering that restarts can find.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import scan_tables


def failed_prompt_vectors(traces: DataFrame) -> DataFrame:
    """Traces not executed (null decision included) that carry a complete input embedding."""
    emb = F.col("input_embedding")
    return (traces.where(F.coalesce(F.col("routing_decision"), F.lit("")) != "execute")
            .where(emb.isNotNull() & (F.size(emb) > 0) & F.forall(emb, lambda x: x.isNotNull()))
            .select("trace_id", array_to_vector(emb).alias("features")))


def kmeans_clusters(points: DataFrame, k: int = 8, seeds: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
                    max_iter: int = 50) -> DataFrame:
    """(trace_id, cluster) from the lowest-cost fit among ``seeds`` whose clusters are all non-empty."""
    points = points.persist()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(points)
        summary = model.summary
        if len(summary.clusterSizes) < k or min(summary.clusterSizes) == 0:
            continue
        if best is None or summary.trainingCost < best.summary.trainingCost:
            best = model
    points.unpersist()
    if best is None:
        raise ValueError(f"no fit produced {k} non-empty clusters")
    out = best.transform(points).select("trace_id", F.col("prediction").cast("int").alias("cluster"))
    return out


def prompt_clusters(traces: DataFrame, k: int = 8) -> DataFrame:
    return kmeans_clusters(failed_prompt_vectors(traces), k)


def prompt_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompt_clusters(*scan_tables(spark, base_dir, "traces"))
