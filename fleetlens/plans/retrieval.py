"""Vector and keyword retrieval over stored embeddings and support passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.hybrid import hybrid_top_k
from fleetlens.operators.knn import cosine_top_k
from fleetlens.sources.tables import scan_tables


def vector_top_k(embeddings: DataFrame, k: int = 3) -> DataFrame:
    """For every usable vector, its ``k`` most cosine-similar other vectors."""
    return cosine_top_k(embeddings, "vec_id", "embedding", k)


def filtered_top_k(embeddings: DataFrame, k: int = 3) -> DataFrame:
    """As vector_top_k, with candidates restricted to the query's label."""
    return cosine_top_k(embeddings, "vec_id", "embedding", k, match_cols=["label"])


_VALID = ("embedding IS NOT NULL AND len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL)) = 0 "
          "AND len(list_filter(embedding, lambda x: x <> 0)) > 0")


def _top_k_sql(extra: str) -> str:
    return f"""
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE {_VALID}),
s AS (SELECT q.vec_id AS query_id, c.vec_id AS doc_id, list_cosine_similarity(q.v, c.v) AS score
      FROM e q JOIN e c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id {extra})
SELECT query_id, rank, doc_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank FROM s)
WHERE rank <= 3
"""


VECTOR_TOP_K_SQL = _top_k_sql("")
FILTERED_TOP_K_SQL = _top_k_sql("AND q.label = c.label")


def hybrid_top_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored search against all support passages, by words and by vector."""
    passages, searches = scan_tables(spark, base_dir, "passages", "searches")
    return hybrid_top_k(passages.select(F.col("passage_id").alias("id"), F.col("body").alias("text"), "embedding"),
                        searches.select(F.col("search_id").alias("id"), F.col("query").alias("text"), "embedding"))


def vector_top_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vector_top_k(*scan_tables(spark, base_dir, "embeddings"))


def filtered_top_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filtered_top_k(*scan_tables(spark, base_dir, "embeddings"))
