"""Interleave the documents of several sources so that every stretch of the result has the target weights.

The text of each source, in random order, is cut into blocks of equal size.  Block *j* of a
source with weight *w* may not start before slot *j / w* and must be done by slot
*(j + 1) / w* (Pfair scheduling).  Taking the released block with the earliest deadline in
each slot keeps every source within one block of its target at any time.

Weights are whole parts, so the order repeats after as many slots as there are parts.
One such period is worked out on the driver, and the slot of any block follows by
arithmetic.  When a source is used up, the others go on with their weights in
proportion; no document is dropped or repeated.

There may be any number of small sources.  Those of about equal size are scheduled as one,
with the sum of their weights, and take turns within it: a document that comes after *t*
characters of a source with weight *w* is released at time *(t + x) / w*, where *x* differs by source and is at
most the length of a document.  So each of them stays within one block of its own weight too.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

BLOCK_CHARS = 1 << 16
PARTS = 1000
TEMPER = 0.5
SLICES = 1024
#: Stands for all sources without a weight, and for null.
OTHER = "(other)"
#: Stands for the small sources with at least 2 ** k documents and fewer than 2 ** (k + 1).
SMALL = "(small {})"


def period(weights: list[int]) -> list[np.ndarray]:
    """For each weight the slots of its blocks within one period, by earliest deadline first."""
    total = sum(weights)
    released: list[list[tuple[int, int]]] = [[] for _ in range(total)]
    for i, w in enumerate(weights):
        for j in range(w):
            released[j * total // w].append((-(-(j + 1) * total // w), i))
    waiting: list[tuple[int, int]] = []
    slots: list[list[int]] = [[] for _ in weights]
    for slot in range(total):
        for job in released[slot]:
            heapq.heappush(waiting, job)
        slots[heapq.heappop(waiting)[1]].append(slot)
    return [np.array(s, np.int64) for s in slots]


@dataclass
class Schedule:
    """Slots of all blocks of one source: parts of its blocks with the period that holds for each."""

    first_block: list[int]
    first_slot: list[int]
    length: list[int]
    slots: list[np.ndarray]

    def slot(self, blocks: np.ndarray) -> np.ndarray:
        made = np.zeros(len(blocks), np.int64)
        phase = np.searchsorted(self.first_block, blocks, side="right") - 1
        for p in np.unique(phase):
            at = phase == p
            k = blocks[at] - self.first_block[p]
            made[at] = self.first_slot[p] + k // len(self.slots[p]) * self.length[p] + self.slots[p][k % len(self.slots[p])]
        return made


def schedule(weights: dict[str, int], blocks: dict[str, int]) -> dict[str, Schedule]:
    """Slots for ``blocks[source]`` blocks of each source; every source needs a weight of at least 1."""
    made = {s: Schedule([], [], [], []) for s, n in blocks.items() if n}
    done, now = dict.fromkeys(made, 0), 0
    while active := sorted(s for s in made if done[s] < blocks[s]):
        slots = period([weights[s] for s in active])
        length = sum(weights[s] for s in active)
        ends = []
        for s, mine in zip(active, slots, strict=True):
            turns, rest = divmod(blocks[s] - done[s] - 1, len(mine))
            ends.append(turns * length + int(mine[rest]) + 1)
            plan = made[s]
            plan.first_block.append(done[s])
            plan.first_slot.append(now)
            plan.length.append(length)
            plan.slots.append(mine)
        turns, rest = divmod(min(ends), length)
        for s, mine in zip(active, slots, strict=True):
            done[s] += turns * len(mine) + int(np.searchsorted(mine, rest))
        now += min(ends)
    return made


def tempered_weights(docs: DataFrame, parts: int = PARTS, temper: float = TEMPER) -> dict[str, int]:
    """Weights in about ``parts`` parts, from each source's share of documents to the power ``temper``.

    Small sources so count for more than their size, large ones for less.  Sources below one
    part of all documents are put together by size, as ``SMALL``, with the sum of their weights,
    so little more than ``parts`` rows are collected.
    """
    sizes = docs.groupBy("source").count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    large = F.col("source").isNull() | (F.col("count") * parts >= total)
    counts: dict[str, int] = {}
    for r in sizes.where(large).collect():
        source = OTHER if r["source"] is None else r["source"]
        counts[source] = counts.get(source, 0) + r["count"]
    shares = {s: n ** temper for s, n in counts.items()}
    small = sizes.where(~large).groupBy(size_class("count").alias("k")).agg(F.sum(F.pow("count", F.lit(temper))).alias("share"))
    shares |= {SMALL.format(r["k"]): r["share"] for r in small.collect()}
    return {s: max(1, round(parts * x / sum(shares.values()))) for s, x in shares.items()} | (
        {} if OTHER in shares else {OTHER: 1})


def size_class(count: str) -> Column:
    """The k for which a count is at least 2 ** k and less than 2 ** (k + 1)."""
    return F.length(F.bin(count)) - 1


def taking_turns(sized: DataFrame, weights: dict[str, int], temper: float) -> DataFrame:
    """Documents of small sources, ``shuffled`` anew so that those put together take turns by their weights.

    Each document is released when its source's weight asks for the text before it.  Sources begin at
    different points, up to the length of one of their documents.
    """
    weight = F.pow("count", F.lit(temper))
    sources = sized.groupBy("source").agg(F.count("*").alias("count"), F.sum("size").alias("total"))
    sources = sources.select(F.col("source").alias("of"), "count", size_class("count").alias("k"), "total")
    ends = {r["k"]: r["end"] for r in sources.groupBy("k").agg(F.max(F.col("total") * (1 + 1 / F.col("count")) / weight).alias("end")).collect()}
    if not ends:
        return sized.select("doc_id", F.lit(OTHER).alias("mixed_source"), "size", "shuffled")
    end = F.create_map(*(F.lit(x) for pair in ends.items() for x in pair))[F.col("k")]
    first = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / float(1 << 20)
    before = F.sum("size").over(Window.partitionBy("source").orderBy("shuffled", "doc_id")) - F.col("size")
    time = (before + first * F.col("total") / F.col("count")) / weight / end
    name = F.concat(F.lit(SMALL.split("{")[0]), F.col("k").cast("string"), F.lit(SMALL.split("}")[1]))
    known = name.isin(*weights)
    return sized.join(sources, sized["source"] == sources["of"]).withColumn("turn", ((time - 0.5) * 2.0 ** 64).cast("long")).select(
        "doc_id", F.when(known, name).otherwise(OTHER).alias("mixed_source"), "size",
        F.when(known, F.col("turn")).otherwise(F.col("shuffled")).alias("shuffled"))


def mixed_order(docs: DataFrame, weights: dict[str, int], block_chars: int = BLOCK_CHARS, temper: float = TEMPER) -> DataFrame:
    """``doc_id, mixed_source, block, slot, start``: reading by ``slot`` and ``start`` gives the mixture.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  A document belongs to
    the block in which it starts; null and empty texts take up one character.  Sources
    without a weight, and null, are mixed as ``OTHER``, with one part if that has none; if there
    are weights for ``SMALL`` ones, made with the same ``temper``, they are mixed by these.
    Repeated rows each have their place; an empty table gives an empty result.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "mixing")
    weights = {OTHER: 1} | weights
    rows = docs.select(
        "doc_id", "source", F.when(F.col("source").isin(*weights), F.col("source")).otherwise(OTHER).alias("mixed_source"),
        F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit("order")).alias("shuffled"))
    if any(SMALL.format(k) in weights for k in range(64)):
        small = F.col("source").isNotNull() & ~F.col("source").isin(*weights)
        rows = rows.where(~small).drop("source").unionByName(taking_turns(rows.where(small), weights, temper))
    else:
        rows = rows.drop("source")
    rows.write.parquet(path)
    sized = spark.read.parquet(path).withColumn("slice", F.floor(F.col("shuffled") / F.lit(2.0 ** 64 / SLICES)))
    # Sums up to each document: first over slices of a source, then within each slice.
    before = Window.partitionBy("mixed_source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("mixed_source", "slice").agg(F.sum("size").alias("sum")).select(
        F.col("mixed_source").alias("of"), F.col("slice").alias("part"), "sum", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    blocks = {r["of"]: -(-r["total"] // block_chars) for r in sums.groupBy("of").agg(F.sum("sum").alias("total")).collect()}
    plans = schedule(weights, blocks)
    within = Window.partitionBy("mixed_source", "slice").orderBy("shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumn("upto", F.sum("size").over(within))
              .join(sums.drop("sum"), (F.col("mixed_source") == F.col("of")) & (F.col("slice") == F.col("part")))
              .select("doc_id", "mixed_source", (F.col("before") + F.col("upto") - F.col("size")).alias("start")))

    def run(batches):
        for batch in batches:
            sources = np.array(batch.column(1).to_pylist(), object)
            start = batch.column(2).to_numpy()
            block, slot = start // block_chars, np.zeros(len(start), np.int64)
            for source in set(sources.tolist()):
                at = sources == source
                slot[at] = plans[source].slot(block[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(block), pa.array(slot), batch.column(2)],
                                             names=["doc_id", "mixed_source", "block", "slot", "start"])
    return placed.mapInArrow(run, "doc_id long, mixed_source string, block long, slot long, start long")


def mix_documents(docs: DataFrame, weights: dict[str, int], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All documents with all their columns, sorted into the mixture; written files keep that order."""
    order = (mixed_order(docs, weights, block_chars).groupBy(F.col("doc_id").alias("id"))
             .agg(F.min(F.struct("slot", "start")).alias("place")))
    rows = docs.select(F.struct("*").alias("document"))
    joined = rows.join(order, F.col("document.doc_id").eqNullSafe(F.col("id")))
    return joined.repartitionByRange("place").sortWithinPartitions("place").select("document.*")


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in a mixture of all sources by tempered weights."""
    docs = scan_table(spark, base_dir, "documents")
    return mixed_order(docs, tempered_weights(docs))
