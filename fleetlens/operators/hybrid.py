"""Hybrid search: a BM25 ranking and a cosine ranking of all documents, fused by reciprocal rank.

Blocks of queries meet blocks of documents, and one task scores one pair of blocks with
NumPy, so a word that most documents hold costs no more than another.  Ranks are exact
and lists are not cut: with ``k`` results wanted, only a document among the first
``RRF + 2 * k`` of one list can be among them.  Those are found first; a second pass counts
how many documents outrank each of them in either list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.knn import usable_vector
from fleetlens.session import run_dir

# Okapi BM25 parameters and the constant of reciprocal rank fusion.
BM25_K1 = 1.2
BM25_B = 0.75
RRF = 60
# Decimal places kept of scores, so that copies of a text tie; ties go to the lower id.
DIGITS = 9
QUERIES, DOCS, TERMS = 256, 2048, 4_000_000


def terms(text: Column) -> Column:
    """Lower-cased runs of letters and digits, as an array."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def block_scores(queries: pd.DataFrame, docs: pd.DataFrame, mean_length: float) -> list[np.ndarray]:
    """BM25 and cosine of each query (row) and document; minus infinity where no word is shared or a vector lacks."""
    length = docs["terms"].map(len).to_numpy()
    found = np.stack([np.concatenate(docs["terms"].to_list()).astype(np.int64), np.repeat(np.arange(len(docs)), length)])
    (words, owner), counts = np.unique(found, axis=1, return_counts=True)
    weight = counts * (BM25_K1 + 1) / (counts + BM25_K1 * (1 - BM25_B + BM25_B * length[owner] / mean_length))
    keyword = np.zeros((len(queries), len(docs)))
    for row, asked, idf in zip(keyword, queries["terms"], queries["idf"]):
        for low, high, w in zip(np.searchsorted(words, asked), np.searchsorted(words, asked, "right"), idf):
            row[owner[low:high]] += w * weight[low:high]
    keyword[keyword == 0] = -np.inf
    cosine = np.full(keyword.shape, -np.inf)
    sizes = [side["vec"].map(lambda v: 0 if v is None else len(v)).to_numpy() for side in (queries, docs)]
    for size in set(sizes[0]) & set(sizes[1]) - {0}:
        at = [np.flatnonzero(s == size) for s in sizes]
        a, b = (np.stack(side["vec"].iloc[i]).astype(float) for side, i in zip((queries, docs), at))
        made = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T
        cosine[np.ix_(*at)] = np.where(np.isfinite(made), made, -np.inf)
    return [keyword.round(DIGITS), cosine.round(DIGITS)]


def _leaders(mean_length: float, depth: int):
    def leaders(queries: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or docs.empty:
            return pd.DataFrame(columns=["query_id", "doc_id", "keyword", "cosine"])
        docs = docs.sort_values("id")
        scores = block_scores(queries, docs, mean_length)
        kept = np.zeros(scores[0].shape, bool)
        for s in scores:
            first = np.argsort(-s, axis=1, kind="stable")[:, :depth]
            leads = np.zeros(s.shape, bool)
            np.put_along_axis(leads, first, True, 1)
            kept |= leads & (s > -np.inf)
        q, d = np.nonzero(kept)
        return pd.DataFrame({"query_id": queries["id"].to_numpy()[q], "doc_id": docs["id"].to_numpy()[d],
                             "keyword": scores[0][q, d], "cosine": scores[1][q, d]})
    return leaders


def _outranking(mean_length: float):
    def outranking(queries: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or docs.empty:
            return pd.DataFrame(columns=["query_id", "doc_id", "keyword_above", "cosine_above"])
        docs = docs.sort_values("id")
        ids, made, scores = docs["id"].to_numpy(), [], block_scores(queries, docs, mean_length)
        for i, (query, cands, *own) in enumerate(zip(*(queries[c] for c in ("id", "cands", "keywords", "cosines")))):
            lower = ids[None, :] < cands[:, None]
            above = [((s[i] > o[:, None]) | ((s[i] == o[:, None]) & lower)).sum(1) for s, o in zip(scores, own)]
            made.append(pd.DataFrame({"query_id": query, "doc_id": cands, "keyword_above": above[0], "cosine_above": above[1]}))
        return pd.concat(made)
    return outranking


def hybrid_top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Per query its best ``k`` documents: ``query_id, rank, doc_id, score, keyword_rank, vector_rank``.

    Both tables have ``id``, ``text`` and ``embedding``.  The score is the sum of
    ``1 / (60 + rank)`` over both rankings.  A document that shares no word with the query has
    no keyword rank, one without a usable vector no vector rank.  A query without words is
    ranked by its vector alone, and the other way round; one with neither gives no row.
    """
    spark, path, depth = docs.sparkSession, run_dir(docs.sparkSession, "hybrid"), RRF + 2 * k

    def hashed(df: DataFrame) -> DataFrame:
        words = F.coalesce(F.transform(terms(F.col("text")), lambda t: F.xxhash64(t)), F.array().cast("array<bigint>"))
        return df.where("id is not null").select("id", words.alias("terms"), F.when(usable_vector(F.col("embedding")), F.col("embedding")).alias("vec"))

    docs, queries = hashed(docs), hashed(queries)
    n, total = docs.agg(F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    mean_length = total / n if total else 1.0
    asked = queries.select("id", F.explode(F.array_distinct("terms")).alias("term"))
    held = (docs.select(F.explode(F.array_distinct("terms")).alias("term")).join(asked.select("term").distinct(), "term", "left_semi")
            .groupBy("term").agg(F.count("*").alias("df")))
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weights = (asked.join(held, "term").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("term", idf.alias("idf")))).alias("w"))
               .select("id", F.col("w.term").alias("terms"), F.col("w.idf").alias("idf")))
    queries = queries.drop("terms").join(weights, "id", "left").withColumns(
        {"terms": F.coalesce("terms", F.array().cast("array<bigint>")), "idf": F.coalesce("idf", F.array().cast("array<double>"))})
    doc_blocks, query_blocks = max(-(-n // DOCS), -(-total // TERMS), 1), max(-(-queries.count() // QUERIES), 1)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int):
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>"))).groupBy("q", "d"))

    def scored(asking: DataFrame, function, schema: str) -> DataFrame:
        return dealt(asking, "q", query_blocks, "d", doc_blocks).cogroup(
            dealt(docs, "d", doc_blocks, "q", query_blocks)).applyInPandas(function, schema)

    scored(queries, _leaders(mean_length, depth), "query_id long, doc_id long, keyword double, cosine double").write.parquet(f"{path}/leaders")
    leaders = spark.read.parquet(f"{path}/leaders")

    def first(score: str) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc(score), "doc_id")
        return leaders.where(F.col(score) > float("-inf")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= depth).drop("n")

    cands = first("keyword").union(first("cosine")).distinct().groupBy(F.col("query_id").alias("id")).agg(
        F.collect_list(F.struct("doc_id", "keyword", "cosine")).alias("c"))
    asking = queries.join(cands, "id").select("*", F.col("c.doc_id").alias("cands"), F.col("c.keyword").alias("keywords"),
                                              F.col("c.cosine").alias("cosines")).drop("c")
    above = scored(asking, _outranking(mean_length), "query_id long, doc_id long, keyword_above long, cosine_above long")
    ranks = above.groupBy("query_id", "doc_id").agg(F.sum("keyword_above").alias("a"), F.sum("cosine_above").alias("b")).join(
        leaders, ["query_id", "doc_id"])
    ranks = ranks.select("query_id", "doc_id", *[F.when(F.col(s) > float("-inf"), F.col(c) + 1).alias(r) for s, c, r in
                                                 (("keyword", "a", "keyword_rank"), ("cosine", "b", "vector_rank"))])
    score = sum(F.coalesce(1 / (RRF + F.col(r)), F.lit(0.0)) for r in ("keyword_rank", "vector_rank"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (ranks.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score", "keyword_rank", "vector_rank"))
