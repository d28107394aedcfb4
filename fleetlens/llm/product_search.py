"""Exact search for the vectors with the highest inner product, by a Voronoi join.

Queries and data are grouped around pivots, which are vectors taken from both sides.  For
each group only a summary is gathered: how many vectors it holds, how far the farthest lies
from the pivot, and how far the closest few do.  With a query *p + u* and a vector *r + v*,
where *p* and *r* are the pivots, the product is

    p r + u r + p v + u v,

and the last three terms are at most the product of the lengths.  So the summaries tell for
each two groups the highest product possible, and for each group of queries a product that
the last of its results reaches at least.  Vectors are only sent to groups of
queries that they could matter to.  There they are solved block by block with exact whole numbers,
and a block returns the best few of each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

#: Rows that a block holds on average; groups have about as many, and larger ones are split.
BLOCK = 4096
#: Pivots on each side; they are kept on the driver, so there is a bound for them.
MAX_PIVOTS = 1024
SCALE = 256
NEIGHBOURS = 5


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``id, size, vector`` with each component times ``scale``, rounded down; unusable vectors are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return vectors.where(finite & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).select(
        F.col("vec_id").alias("id"), F.size("embedding").alias("size"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def pivots_of(rows: DataFrame, block: int) -> dict[int, np.ndarray]:
    """Pivots for each vector size: one for ``block`` rows, taken at random but alike in every run."""
    wanted = min(MAX_PIVOTS, -(-rows.count() // block))
    chosen: dict[int, list] = {}
    for r in rows.orderBy(F.xxhash64("id"), "id").select("size", "vector").limit(wanted).collect():
        chosen.setdefault(r["size"], []).append(r["vector"])
    return {size: np.unique(np.array(v, float), axis=0) for size, v in chosen.items()}


def grouped(rows: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """The rows with their closest pivot as ``cell``, and how ``far`` it is."""
    def run(batches):
        for batch in batches:
            sizes, vectors = batch.column(1).to_numpy(), batch.column(2)
            cell, far = np.zeros(len(sizes), np.int32), np.zeros(len(sizes))
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                held = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size).astype(float)
                near = pivots.get(int(size), np.zeros((1, size)))  # any point will do as a pivot
                cell[at] = ((near ** 2).sum(1) - 2 * held @ near.T).argmin(1)
                far[at] = np.linalg.norm(held - near[cell[at]], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far)], names=["id", "size", "vector", "cell", "far"])
    return rows.mapInArrow(run, "id long, size int, vector array<long>, cell int, far double")


def summaries(cells: DataFrame, closest: int) -> pd.DataFrame:
    """Per group its number of vectors ``n``, the largest distance and the ``closest``-th smallest (infinite if it has fewer)."""
    group = ["size", "cell"]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("far"))
    near = cells.select(*group, "far").withColumn("rank", rank).where(F.col("rank") <= closest).groupBy(*group).agg(
        F.max("far").alias("near"), F.max("rank").alias("held"))
    every = cells.groupBy(*group).agg(F.count("*").alias("n"), F.max("far").alias("radius"))
    rows = every.join(near, group).select(*group, "n", "radius", F.when(F.col("held") == closest, F.col("near")).alias("near")).collect()
    made = pd.DataFrame([r.asDict() for r in rows], columns=[*group, "n", "radius", "near"])
    return made.astype({"near": float}).fillna({"near": np.inf})


def needed(queries: pd.DataFrame, data: pd.DataFrame, query_pivots: np.ndarray, data_pivots: np.ndarray) -> np.ndarray:
    """Which groups of ``data`` (columns) may hold results for which groups of ``queries`` (rows)."""
    p, r = query_pivots[queries["cell"]], data_pivots[data["cell"]]
    u, v, near = queries["radius"].to_numpy()[:, None], data["radius"].to_numpy(), data["near"].to_numpy()
    of_p, of_r, middle = np.linalg.norm(p, axis=1)[:, None], np.linalg.norm(r, axis=1), p @ r.T
    most = middle + u * of_r + (of_p + u) * v
    reached = (middle - u * of_r - (of_p + u) * near).max(1, keepdims=True)
    slack = 1e-9 * (1 + np.abs(most))  # for rounding
    return most + slack >= reached


def best_products(k: int):
    """The ``k`` highest products of each query within a block, equal ones by smaller id."""
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", kind="stable")
        asks = rows["query"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"])
        q, x, own, other = vectors[asks], vectors[~asks], ids[asks], ids[~asks]
        largest = float(np.abs(q).max()) * float(np.abs(x).max()) * q.shape[1]
        # Products of floating-point numbers are exact, and fast, up to 2 ** 53.
        scores = (q.astype(float) @ x.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else q @ x.T
        barred = np.isin(other, own)
        if largest * len(other) < 2 ** 62:
            # One number for score and place; ids ascend, so of equal scores the first has the highest.
            scores = scores * len(other) - np.arange(len(other))
            scores[:, barred] = np.where(own[:, None] == other[barred], np.iinfo(np.int64).min, scores[:, barred])
            kept = np.argpartition(-(scores + 1), min(k, len(other)) - 1, axis=1)[:, :k]
            found = np.take_along_axis(scores, kept, 1)
            usable, found = found > np.iinfo(np.int64).min, -(-found // len(other))
        else:
            order = np.argsort(~scores, axis=1, kind="stable")[:, :k + int(barred.sum())]
            usable = own[:, None] != other[order]
            kept, found = order, np.take_along_axis(scores, order, 1)
            usable &= np.cumsum(usable, axis=1) <= k
        return pd.DataFrame({"query_id": np.repeat(own, usable.sum(1)), "vec_id": other[kept][usable], "score": found[usable]})
    return solve


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the highest product.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  A vector isn't a result of
    a query with its own id.  Equal scores are ordered by smaller id.  A query with fewer than ``k``
    candidates gets them all; only vectors of one size are compared.  Vectors that are null or empty, or
    hold null or non-finite components, take no part, and neither do rows without an id.  Repeated rows of
    ``vectors`` count each time; of queries with the same id the smallest vector is taken.  Products must fit into 64 bits.
    An empty table gives an empty result.
    """
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "product_search")
    sides, groups, pivots = {}, {}, {}
    for name, rows in (("data", vectors), ("queries", queries)):
        whole = whole_vectors(rows, scale)
        if name == "queries":
            whole = whole.groupBy("id").agg(F.min(F.struct("size", "vector")).alias("one")).select("id", "one.*")
        whole.write.parquet(f"{path}/{name}")
        whole = spark.read.parquet(f"{path}/{name}")
        pivots[name] = pivots_of(whole, block)
        grouped(whole, pivots[name]).write.parquet(f"{path}/{name}-cells")
        sides[name] = spark.read.parquet(f"{path}/{name}-cells")
        # A query's own vector may be among the closest.
        groups[name] = summaries(sides[name], k + 1)

    pairs = []
    for size in sorted(set(groups["queries"]["size"]) & set(groups["data"]["size"])):
        asked, held = (groups[n][groups[n]["size"] == size] for n in ("queries", "data"))
        centres = [pivots[n].get(size, np.zeros((1, size))) for n in ("queries", "data")]
        for i, j in zip(*np.nonzero(needed(asked, held, *centres)), strict=True):
            pairs.append((int(size), int(asked["cell"].iloc[i]), int(held["cell"].iloc[j]),
                          *(max(1, round(int(g["n"].iloc[at]) / block)) for g, at in ((asked, i), (held, j)))))
    plan = spark.createDataFrame(pairs, "size int, of_query int, of_data int, query_blocks int, data_blocks int")

    def sent(name: str, cell: str, blocks: str, others: str) -> DataFrame:
        """Vectors with all pairs of blocks in which they take part."""
        rows = sides[name].join(plan.withColumnRenamed(cell, "cell"), ["size", "cell"]).withColumnRenamed("cell", cell)
        mine, theirs = ("query_block", "data_block") if name == "queries" else ("data_block", "query_block")
        return (rows.withColumn(mine, F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int"))
                .withColumn(theirs, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                .select("size", "of_query", "query_block", "of_data", "data_block", "id", "vector", F.lit(name == "queries").alias("query")))
    together = sent("queries", "of_query", "query_blocks", "data_blocks").unionByName(sent("data", "of_data", "data_blocks", "query_blocks"))
    solved = together.groupBy("size", "of_query", "query_block", "of_data", "data_block").applyInPandas(
        best_products(k), "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return solved.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def product_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five stored vectors with the highest product for every vector whose id is divisible by 50."""
    vectors = scan_table(spark, base_dir, "embeddings")
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"))
