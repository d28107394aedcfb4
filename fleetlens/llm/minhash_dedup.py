"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A text is the set of its runs of ``WORDS`` words.  Two documents are linked if
``100 * |intersection| >= SIMILARITY * |union|``; groups are the connected components
of these links.

Ordinary banding needs fresh MinHash values for each of its L tables.  Here two
collections of about sqrt(L) short bands each are made, and every pair of a band of
the first and a band of the second keys a table: ``2 * SIDE`` bands give ``SIDE ** 2``
tables.  A document enters only tables of bands that it shares with another one.

Documents with equal sets are merged first, so any number of copies costs as much as
one.  In a bucket every member is compared with the smallest one instead of with all.
That leaves few groups in several parts.  Pairs of documents from different parts of
such a group are compared too, block by block, and so are the members of a bucket if
some are far from its smallest one.  So no pair that shares a bucket loses its link;
only the links found leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetlens.llm.batches import map_columns
from fleetlens.llm.components import connected_components
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

WORDS, SIMILARITY = 4, 80
#: Bands of each collection, and MinHash values of each band.  A pair of similarity 0.8 is
#: missed with a chance of 2 * (1 - 0.8 ** ROWS) ** SIDE, 4 in 10,000; one of 0.2, which long
#: shared passages give, is looked at as rarely.
SIDE, ROWS, SEED = 16, 4, 11
CHUNK = 1 << 15
#: Documents this similar to the smallest of a bucket may belong to one group.
LOOSE = 60
BLOCK = 256


def distinct(values: np.ndarray) -> np.ndarray:
    """The values sorted, each once; for numbers much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of all distinct runs of ``words`` words.

    Words end at white space and A-Z counts as a-z.  A text of fewer words is one
    run; one without words has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        runs ^= hashed[i:i + len(runs)]
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    return distinct(runs)


@cache
def hash_numbers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of ``size`` hash functions, as columns."""
    rng = np.random.default_rng(SEED)
    times = rng.integers(0, 1 << 31, size, np.uint32) * np.uint32(2) + np.uint32(1)
    return times[:, None], rng.integers(0, 1 << 32, size, np.uint32)[:, None]


def bands(found: np.ndarray, side: int = SIDE, rows: int = ROWS) -> np.ndarray:
    """``2 * side`` band values of a non-empty set, each from ``rows`` MinHash values."""
    size = 2 * side * rows
    times, plus = hash_numbers(size)
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), CHUNK):
        hashed = short[i:i + CHUNK] ^ plus
        hashed *= times
        least = np.minimum(least, hashed.min(1))
    made = np.zeros(2 * side, np.uint64)
    for column in least.reshape(2 * side, rows).T:
        made = (made ^ column) * np.uint64(0xD6E8FEB86659FD93)
        made ^= made >> np.uint64(32)
    return made


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest`` of the set, and its band values of both collections."""
    def make():
        def apply(ids, texts):
            sets = [shingles(t, words) for t in texts]
            made = [bands(s).view(np.int64).tolist() if len(s) else [] for s in sets]
            return {"doc_id": ids, "n_shingles": [len(s) for s in sets],
                    "digest": [hashlib.md5(s.tobytes()).digest() for s in sets],
                    "one": [b[:SIDE] for b in made], "two": [b[SIDE:] for b in made]}
        return apply
    return map_columns(docs.select("doc_id", F.col("text").cast("binary")), make,
                       "doc_id long, n_shingles long, digest binary, one array<long>, two array<long>")


def buckets(sets: DataFrame) -> DataFrame:
    """``bucket, id, n`` of all sets that share a band of each collection with another set."""
    def shared(side: str) -> DataFrame:
        band = sets.select("id", F.posexplode(side).alias("at", "band")).select("id", F.xxhash64("at", "band").alias("band"))
        again = band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
        return band.join(again, "band").groupBy("id").agg(F.collect_list("band").alias(side))
    keys = (shared("one").join(shared("two"), "id").select("id", "two", F.explode("one").alias("a"))
            .select("id", "a", F.explode("two").alias("b")).select("id", F.xxhash64("a", "b").alias("bucket")))
    again = keys.groupBy("bucket").agg(F.count("*").alias("members"), F.min("id").alias("hub")).where("members > 1")
    return keys.join(again.select("bucket", "hub"), "bucket").select("bucket", "id", "hub")


def similarities(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """``a, b, inter, total`` of all pairs whose sizes allow at least ``LOOSE``: sizes of intersection and union."""
    def end(name: str) -> DataFrame:
        return full.select(F.col("id").alias(name), F.col("items").alias(f"items_{name}"), F.col("n").alias(f"n_{name}"))
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * LOOSE
    sized = pairs.join(end("a").drop("items_a"), "a").join(end("b").drop("items_b"), "b").where(fits).select("a", "b")
    both = F.size(F.array_intersect("items_a", "items_b"))
    return (sized.join(end("a"), "a").join(end("b"), "b").select("a", "b", both.alias("inter"), "n_a", "n_b")
            .select("a", "b", "inter", (F.col("n_a") + F.col("n_b") - F.col("inter")).alias("total")))


def far_members(bucket: DataFrame, near: DataFrame, similarity: int, loose: int) -> DataFrame:
    """``cluster, id`` of bucket members that the smallest one doesn't lead to each other.

    These are the members less than ``loose`` similar to the smallest one, and the others that may be linked with
    them: Jaccard distances obey the triangle inequality, so those closer to the smallest one can't be.
    Buckets with the same such members give one cluster.
    """
    found = near.select(F.col("a").alias("hub"), F.col("b").alias("id"), "inter", "total")
    left = (bucket.where("id != hub").join(found, ["hub", "id"], "left")
            .where(F.col("total").isNull() | (F.col("inter") * 100 < F.col("total") * (loose + 100 - similarity))))
    groups = left.groupBy("bucket").agg(
        F.count("*").alias("n"), F.count("total").alias("n_near"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    once = groups.where("n > 1 and n_near < n").groupBy("n", "least", "mark").agg(F.min("bucket").alias("bucket")).select("bucket")
    return left.join(once, "bucket").select(F.col("bucket").alias("cluster"), "id")


def _across(similarity: int):
    """Links between two blocks of a group, one at most for each document and other part."""
    def across(rows: pa.Table) -> pa.Table:
        ids, parts, sides = (rows[c].to_numpy() for c in ("id", "part", "side"))
        lists = rows["items"].combine_chunks()
        items, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        # Each item is looked up once, among those of side 0; its place there then stands for it, and the last place for all others.
        known = distinct(items[np.repeat(sides == 0, sizes)])
        places = np.searchsorted(known, items)
        places[np.append(known, 0)[places] != items] = len(known)
        held = np.zeros(len(known) + 1, np.int64)
        found_a, found_b = [], []
        for x in np.flatnonzero((sides == 0) & (sizes > 0)):
            mine = places[starts[x]:ends[x]]
            held[mine] = 1
            both = np.add.reduceat(held[places], starts)
            held[mine] = 0
            linked = (both * 100 >= (sizes + sizes[x] - both) * similarity) & (parts != parts[x])
            if linked.any():
                _, one = np.unique(parts[linked], return_index=True)
                found_a += [ids[x]] * len(one)
                found_b += ids[linked][one].tolist()
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})
    return across


def links_across(placed: DataFrame, full: DataFrame, similarity: int) -> DataFrame:
    """Links between different parts of a group, for ``placed`` documents (``id``, ``part``, ``cluster``).

    The largest part of a group is only compared with the rest, not with itself.
    """
    parts = placed.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    torn = parts.groupBy("cluster").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("all"), F.count("*").alias("k")).where("k > 1")
    torn = torn.select("cluster", F.col("main.part").alias("main"), F.ceil(F.col("main.n") / BLOCK).cast("int").alias("main_blocks"),
                       F.ceil((F.col("all") - F.col("main.n")) / BLOCK).cast("int").alias("rest_blocks"))
    rows = placed.join(torn, "cluster").withColumn("in_main", F.col("part") == F.col("main"))

    def block(n: str):
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # Side 0 holds a block of the rest, side 1 what it is compared with: blocks of the main part, then of the rest.
    rest = rows.where("not in_main")
    first = rest.select("cluster", "id", "part", F.lit(0).alias("side"), block("rest_blocks").alias("i"),
                        F.explode(F.sequence(F.lit(0), F.col("main_blocks") + F.col("rest_blocks") - 1)).alias("j"))
    main = rows.where("in_main").select("cluster", "id", "part", F.lit(1).alias("side"), every("rest_blocks").alias("i"), block("main_blocks").alias("j"))
    others = rest.select("cluster", "id", "part", F.lit(1).alias("side"), every("rest_blocks").alias("i"),
                         (F.col("main_blocks") + block("rest_blocks")).alias("j"))
    return (first.union(main).union(others).join(full.select("id", "items"), "id")
            .groupBy("cluster", "i", "j").applyInArrow(_across(similarity), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of near duplicates: ``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  ``component_id`` is the
    smallest id of the group.  Null, empty and blank texts are linked with nothing.  Rows
    repeated under one id are one document; rows without an id form no link.  An empty table
    gives an empty result.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "minhash")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    sketch = written(sketches(docs, words), "sketches")
    usable = sketch.where("n_shingles > 0 and doc_id is not null")
    copies = usable.groupBy("digest").agg(F.min("doc_id").alias("id"))
    first = copies.select("id").distinct()
    sets = usable.join(first, F.col("doc_id") == F.col("id")).select("id", "one", "two").dropDuplicates(["id"])
    bucket = written(buckets(sets), "buckets")
    members = bucket.select("id").distinct()

    def make():
        def apply(ids, texts):
            found = [shingles(t, words) for t in texts]
            return {"id": ids, "n": [len(s) for s in found], "items": [np.sort(s.view(np.int64)) for s in found]}
        return apply
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(members, F.col("doc_id") == F.col("id"))
    full = written(map_columns(texts.select("id", "text"), make, "id long, n long, items array<long>"), "sets")
    stars = bucket.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    loose = min(LOOSE, similarity)
    near = written(similarities(stars, full).where(F.col("inter") * 100 >= F.col("total") * loose), "near")
    links = near.where(F.col("inter") * 100 >= F.col("total") * similarity).select("a", "b")
    part = connected_components(links)
    clusters = connected_components(near.select("a", "b")).select(F.col("component_id").alias("cluster"), "id")
    placed = clusters.union(far_members(bucket, near, similarity, loose)).join(part, "id", "left").select("cluster", "id", F.coalesce("component_id", "id").alias("part"))
    late = written(links_across(written(placed, "placed"), full, similarity), "late")
    if not late.isEmpty():
        part = connected_components(links.union(late))
    ids = copies.join(part, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return (sketch.join(ids, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("found"))
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id")))


def near_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents; the smallest id of each group is kept."""
    return near_duplicates(scan_table(spark, base_dir, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
