"""Near-duplicate vectors by cross-polytope hashing, with every candidate pair verified.

A vector is turned by a fast random rotation (three rounds of random signs and a
Hadamard transform); its hash is the axis it then lies closest to.  With multiprobe it
also enters the bucket of the second closest axis.  Vectors with the same label that
share a bucket have their cosine computed.

A bucket is cut into blocks of bounded size, and a task compares two blocks by one
matrix product.  It returns two numbers for each linked vector, never the pairs: how many
links it found that no earlier bucket finds too, and the smallest vector reachable
within the blocks.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_columns
from fleetlens.llm.components import connected_components
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

SIMILARITY = 0.93
BLOCK = 512
#: Buckets are meant to hold about so many vectors of one label.
BUCKET = 256
SEED = 5
#: Share of the pairs at the least similarity that may be missed.
MISSED = 1e-4
#: Numbers in one trial of random vectors.
TRIAL = 1 << 20


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random rotation of the columns of ``x``, whose length is a power of two."""
    for flip in signs:
        x, step = x * flip[:, None], 1
        while step < len(x):
            pairs = x.reshape(-1, 2, step, x.shape[1])
            x = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], 1).reshape(x.shape)
            step *= 2
    return x


def padded_size(length: int) -> int:
    return 1 << max(1, int(np.ceil(np.log2(length))))


@cache
def tables_needed(size: int, hashes: int, similarity: float = SIMILARITY) -> int:
    """How many tables let a pair of this ``similarity`` share a bucket but for one in ``1 / MISSED`` cases.

    A hash agrees if the two closest axes of one vector and of the other have one in common.  How
    often they do depends on the length of the vectors, and is measured on random pairs.
    """
    rng, agree, tried = np.random.default_rng(SEED), 0, 0
    while tried < 20_000:
        a, b = rng.normal(size=(2, max(1, TRIAL // size), size))
        b = similarity * a + (1 - similarity ** 2) ** 0.5 * b
        near = [2 * (top := np.argpartition(-np.abs(x), 1, axis=1)[:, :2]) + (np.take_along_axis(x, top, 1) > 0) for x in (a, b)]
        agree += (near[0][:, :, None] == near[1][:, None, :]).any((1, 2)).sum()
        tried += len(a)
    chance = min((agree / tried) ** hashes, 1 - 1e-9)
    return max(3 + 2 * hashes, int(np.ceil(np.log(MISSED) / np.log(1 - chance))))


def bucket_numbers(vectors: np.ndarray, hashes: int) -> np.ndarray:
    """The buckets of each row: for each table all mixtures of the two closest axes of each hash.

    More hashes make smaller buckets, and more tables make up for it.
    """
    size, each = padded_size(vectors.shape[1]), np.arange(len(vectors))
    padded = np.zeros((size, len(vectors)))
    padded[:vectors.shape[1]] = vectors.T
    rng, made = np.random.default_rng(SEED), []
    for table in range(tables_needed(size, hashes)):
        mixed = np.full((len(vectors), 1), table, np.int64)
        for _ in range(hashes):
            turned = rotate(padded, rng.choice([-1.0, 1.0], (3, size)))
            extent = np.abs(turned)
            first = extent.argmax(0)
            extent[first, each] = -1
            axes = np.stack([first, extent.argmax(0)], 1)
            axes = 2 * axes + (turned[axes, each[:, None]] > 0)
            mixed = (mixed[:, :, None] * (2 * size + 1) + axes[:, None, :]).reshape(len(vectors), -1)
        made.append(mixed)
    return np.hstack(made)


def usable_vectors(vectors: DataFrame, hashes: int) -> DataFrame:
    """``vec_id, label, unit, buckets`` of the vectors that can be linked, scaled to length 1."""
    def make():
        def apply(ids, embeddings, labels):
            lengths = embeddings.value_lengths().fill_null(0).to_numpy()
            starts = np.cumsum(lengths) - lengths
            parts = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float)  # null parts become NaN
            known = pc.and_(ids.is_valid(), labels.is_valid()).to_numpy(zero_copy_only=False) & (lengths > 0)
            kept, units, numbers = [], [], []
            for length in np.unique(lengths[known]):
                at = np.flatnonzero(known & (lengths == length))
                rows = parts[starts[at][:, None] + np.arange(length)]
                top = np.abs(rows).max(1)
                usable = np.isfinite(top) & (top > 0)
                if usable.any():
                    rows = rows[usable] / top[usable, None]
                    rows /= np.sqrt(np.vecdot(rows, rows))[:, None]
                    kept += at[usable].tolist()
                    units += list(rows)
                    numbers += list(bucket_numbers(rows, hashes))
            at = pa.array(kept, pa.int64())
            return {"vec_id": ids.take(at), "label": labels.take(at), "unit": units, "buckets": numbers}
        return apply
    return map_columns(vectors.select("vec_id", "embedding", F.col("label").cast("long")), make,
                       "vec_id long, label long, unit array<double>, buckets array<long>", lists=False)


def _compare(similarity: float, mixtures: int):
    """Compare the vectors of two blocks of one bucket, or of one block; vectors without a link are left out.

    A vector is in ``mixtures`` buckets of each table.
    """
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        bucket, i, j = (k.as_py() for k in key[2:])
        rows = rows.sort_by("vec_id").combine_chunks()
        ids, sides = rows["vec_id"].to_numpy(), rows["block"].to_numpy()
        unit, numbers = (rows[c].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("unit", "buckets"))
        linked = unit @ unit.T >= similarity
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= sides[:, None] != sides[None, :]
        # Most vectors of a bucket have no link, and the rest looks at pairs several times.
        some = np.flatnonzero(linked.any(1))
        linked, ids, numbers = linked[np.ix_(some, some)], ids[some], numbers[some]
        reach = np.arange(len(ids))
        while True:
            lower = np.minimum(reach, np.where(linked, reach[None, :], len(ids)).min(1, initial=len(ids)))
            lower = lower[lower]
            if (lower == reach).all():
                break
            reach = lower
        # A pair counts in the smallest bucket number that it shares; numbers of different tables differ.
        earlier = np.zeros(linked.shape, bool)
        for k, a in enumerate(numbers.T):
            if (a < bucket).any():
                table = k - k % mixtures
                for b in numbers.T[table:table + mixtures]:
                    earlier |= np.where(a < bucket, a, -1)[:, None] == b[None, :]
        return pa.table({"vec_id": ids, "links": (linked & ~earlier).sum(1), "low": ids[reach]})
    return compare


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors are linked if their labels are equal and their cosine is at least
    ``similarity``.  Null, empty, zero or non-finite vectors, those with null parts and those without a
    label are linked with nothing.  ``component_id`` is the smallest id reachable.
    ``vec_id`` must be unique; other columns are ignored; an empty table gives an
    empty result.
    """
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "vector_dedup")
    most = vectors.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 1
    hashes = max(1, int(np.ceil(np.log(most / BUCKET) / np.log(128))))
    usable_vectors(vectors, hashes).write.parquet(f"{path}/units")
    units = spark.read.parquet(f"{path}/units").withColumn("length", F.size("unit"))

    group = ["label", "length", "bucket"]
    entries = units.select("label", "length", "vec_id", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
    placed = (entries.join(sizes, group)
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*group, "vec_id", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    compared = (placed.join(units.select("vec_id", "unit", "buckets"), "vec_id")
                .groupBy(*group, "i", "j").applyInArrow(_compare(similarity, 2 ** hashes), "vec_id long, links long, low long"))
    compared.groupBy("vec_id", "low").agg(F.sum("links").alias("links")).write.parquet(f"{path}/compared")
    found = spark.read.parquet(f"{path}/compared")
    part = connected_components(found.where("vec_id != low").select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(part, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def vector_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups among all stored vectors; the smallest id of each group is kept."""
    return linked_vectors(scan_table(spark, base_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
