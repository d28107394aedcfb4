"""Pack tokenized documents into as few sequences of bounded length as possible.

Only the lengths matter for the packing, and there are at most ``capacity`` of them, so
the problem is solved on their histogram and costs the same for any number of
documents.  A configuration is a set of lengths that fits into one sequence.  The
configuration linear program asks how often to use each so that all documents are
covered by the fewest sequences:

* every length has a price, at first its share of a sequence;
* dynamic programming (a knapsack) finds the configurations of the highest price;
* these are used for a fraction of what is left, and the prices of lengths that lag
  behind the others are multiplied up, of those ahead down;
* the fractions are rounded to whole sequences.  What rounding leaves over is solved again, and
  the few documents that fill no sequence in the end are put in place by best fit.

Documents then get their places by their rank among those of equal length.  If the
documents have an order, they are ranked by it and each stretch of sequences uses the
configurations in equal shares, so that the sequences follow the order of the documents.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.batches import release_memory, slices
from fleetlens.llm.tokens import WordTokenizer, special_tokens, vocabulary
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

CAPACITY = 2048
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
ROUNDS, STEP, RATE, NEAR_BEST = 60, 0.2, 0.3, 1 - 1e-6
#: Shares of the documents that are left to best fit, which needs lengths of all kinds.  Each is tried until
#: one is within ``GOOD`` of what the total length asks for; the fewest sequences win.
LAST, GOOD = (0.25, 0.5, 0.75), 1.0001
#: Amounts of documents below this count as none.
LEAST = 1e-3
SLICE_BYTES = 12 << 20
SALTS, SALTED_ROWS = 64, 1_000_000
#: Into how many stretches of sequences a configuration is dealt out; single ones lie a golden section apart.
STRETCHES, GOLDEN = 4096, (5 ** 0.5 - 1) / 2

Configuration = tuple[int, ...]


def knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """The highest total price within each space, and the length to take first there (0: none)."""
    worth, take = np.zeros(capacity + 1), [0] * (capacity + 1)
    counts = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    priced = prices[lengths]
    for space in range(1, capacity + 1):
        if n := counts[space]:
            totals = worth[space - lengths[:n]] + priced[:n]
            best = n - 1 - int(totals[::-1].argmax())  # of equals the longest, as short ones fit anywhere later
            worth[space], take[space] = totals[best], int(lengths[best])
    return worth, take


def fill(space: int, take: list[int]) -> list[int]:
    """The lengths that the knapsack puts into ``space``."""
    made = []
    while take[space]:
        made.append(take[space])
        space -= take[space]
    return made


def best_fit(left: np.ndarray, capacity: int) -> dict[Configuration, int]:
    """Longest first, each into the fullest sequence with room; equal sequences are handled at once."""
    open_by_space: dict[int, list[list]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            space = min((s for s in open_by_space if s >= length), default=None)
            if space is None:
                each = min(n, capacity // length)
                held, times, space = (), n // each, capacity
            else:
                held, times = open_by_space[space].pop()
                if not open_by_space[space]:
                    del open_by_space[space]
                each = min(n, space // length)
                if times > n // each:
                    open_by_space.setdefault(space, []).append([held, times - n // each])
                    times = n // each
            n -= times * each
            open_by_space.setdefault(space - each * length, []).append([held + (length,) * each, times])
    made: dict[Configuration, int] = {}
    for kinds in open_by_space.values():
        for held, times in kinds:
            made[held] = made.get(held, 0) + times
    return made


def fractional_cover(histogram: np.ndarray, capacity: int, rest: float) -> dict[Configuration, float]:
    """How often to use which full configuration, in fractions, to cover all documents but a share of ``rest``."""
    left, wanted = histogram.astype(float), np.maximum(histogram, 1)
    prices = np.arange(capacity + 1) / capacity
    made: dict[Configuration, float] = {}
    for _ in range(ROUNDS):
        if left.sum() <= rest * histogram.sum():
            break
        lengths, before = np.flatnonzero(left > LEAST), left.sum()
        worth, take = knapsack(prices, lengths, capacity)
        for length in lengths[::-1].tolist():
            if prices[length] + worth[capacity - length] < NEAR_BEST * worth[capacity]:
                continue
            held = tuple(sorted([length, *fill(capacity - length, take)], reverse=True))
            if sum(held) == capacity:
                each = Counter(held)
                times = STEP * min(left[k] / n for k, n in each.items())
                for k, n in each.items():
                    left[k] -= n * times
                made[held] = made.get(held, 0) + times
        if left.sum() > (1 - LEAST) * before:
            break
        lag = left / wanted - left.sum() / wanted.sum()
        prices *= np.exp(RATE * np.where(histogram > 0, lag, 0))
    return made


def rounded(cover: dict[Configuration, float], left: np.ndarray) -> dict[Configuration, int]:
    """The same configurations in whole numbers, of documents that are ``left``, which are taken from there.

    First come the whole parts.  Then as many more as the fractions add up to are used once each, the
    largest fractions first, as long as there are documents for them.
    """
    made: dict[Configuration, int] = {}
    by_fraction = sorted(cover.items(), key=lambda x: (-(x[1] % 1), x[0]))
    more = round(sum(x % 1 for x in cover.values()))
    for held, times in [*((h, int(x)) for h, x in by_fraction), *((h, 1) for h, _ in by_fraction[:more])]:
        each = Counter(held)
        if times := min(times, *(int(left[k]) // n for k, n in each.items())):
            for k, n in each.items():
                left[k] -= n * times
            made[held] = made.get(held, 0) + times
    return made


def solve_program(histogram: np.ndarray, capacity: int = CAPACITY, last: float = LAST[0]) -> tuple[dict[Configuration, int], np.ndarray]:
    """Full sequences from the linear program, and the lengths that are left over.

    What rounding leaves is solved again, until a share of ``last`` is left or no sequence can be filled.
    """
    left, made = histogram.astype(np.int64).copy(), {}
    while left.sum() > last * histogram.sum():
        used = rounded(fractional_cover(left, capacity, 0.6 * last), left)
        for held, times in used.items():
            made[held] = made.get(held, 0) + times
        if not used:
            break
    return made, left


def solve(histogram: np.ndarray, capacity: int = CAPACITY) -> dict[Configuration, int]:
    """How often to use which configuration, for ``histogram[length]`` documents of each length."""
    fewest: dict[Configuration, int] = {}
    wanted = -(-int(histogram @ np.arange(len(histogram))) // capacity)
    for last in LAST:
        made, left = solve_program(histogram, capacity, last)
        for held, times in best_fit(left, capacity).items():
            made[held] = made.get(held, 0) + times
        if not fewest or sum(made.values()) < sum(fewest.values()):
            fewest = made
        if sum(fewest.values()) <= GOOD * wanted:
            break
    return fewest


def dealt(made: dict[Configuration, int]) -> list[tuple[Configuration, int]]:
    """The same configurations in parts, so ordered that every stretch of sequences has its share of each."""
    most, parts = -(-sum(made.values()) // STRETCHES), []
    for i, (held, times) in enumerate(sorted(made.items(), reverse=True)):
        n, first = -(-times // most), i * GOLDEN % 1
        parts += [((k + first) / n, held, times * (k + 1) // n - times * k // n) for k in range(n)]
    return [(held, times) for _, held, times in sorted(parts)]


def places(made: list[tuple[Configuration, int]]) -> np.ndarray:
    """Where documents go by length and rank: rows of length, first rank, first sequence, documents in each
    sequence, offset of the first; ordered by length and rank."""
    rows, used, sequence = [], {}, 0
    for held, times in made:
        offset = 0
        for length in sorted(set(held), reverse=True):
            each = held.count(length)
            rows.append((length, used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + times * each
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Start and ids of a document's pieces; only the first may be shorter than ``capacity`` if there are several."""
    first = (len(ids) - 1) % capacity + 1
    bounds = [0, *range(first, len(ids) + 1, capacity)]
    return [(a, ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of all pieces, and on request their ``ids``.

    A document is its token ids and one ``END_ID``; null counts as an empty text.  Special tokens that a text
    spells out have their own ids, as the tokenizer file asks for.
    ``tokenizer`` is a tokenizer file, which only the driver reads.
    """
    ranks, special = vocabulary(tokenizer), special_tokens(tokenizer)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches):
        words = WordTokenizer(ranks, special)
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                rows = [(doc, k, start, len(ids), zlib.crc32(ids.tobytes()), *[ids] * with_ids)
                        for doc, found in zip(part.column(0).to_pylist(), words.ids(part.column(1)), strict=True)
                        for k, (start, ids) in enumerate(cut(np.append(found, np.uint32(END_ID)), capacity))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_pydict({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=False)})
            release_memory()
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def numbered_by_slot(placed: DataFrame, slots: int, parts: int) -> DataFrame:
    """``placed`` pieces with their sequences numbered anew, by the mean ``slot`` of the tokens."""
    mean = placed.groupBy("sequence_id").agg((F.sum(F.col("slot") * F.col("length")) / F.sum("length")).alias("mean"))
    mean = mean.withColumn("part", F.floor(F.col("mean") * parts / slots))
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)  # over ``parts`` rows
    starts = mean.groupBy(F.col("part").alias("of")).agg(F.count("*").alias("n")).select(
        "of", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("part").orderBy("mean", "sequence_id"))
    numbers = mean.withColumn("number", number).join(starts, F.col("part") == F.col("of")).select(
        "sequence_id", (F.col("before") + F.col("number") - 1).alias("by_slot"))
    return placed.join(numbers, "sequence_id").withColumn("sequence_id", F.col("by_slot"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, order: DataFrame | None = None) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset``, without gaps.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Every row is packed,
    repeated rows and empty texts too.  An empty table gives an empty result.  The sequences
    follow the ``order`` of the documents (``doc_id, slot, start``) if there is one; it
    doesn't change how many there are.  Documents without a place in it come first.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "packing")
    pieces, ranking = tokenized_pieces(docs, tokenizer, capacity), ["doc_id", "piece"]
    if order is not None:
        place = order.groupBy(F.col("doc_id").alias("id")).agg(F.min(F.struct("slot", "start")).alias("place"))
        pieces = pieces.join(place, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
            *pieces.columns, F.coalesce("place.slot", F.lit(0)).alias("slot"), F.coalesce("place.start", F.lit(-1)).alias("at"))
        ranking = ["slot", "at", *ranking]
    pieces.write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    made = solve(np.array([counts.get(i, 0) for i in range(capacity + 1)]), capacity)
    table = places(sorted(made.items(), reverse=True) if order is None else dealt(made))

    # Equal lengths are numbered in many parts at once, as one length may hold a large share of all rows.
    salts = max(SALTS, sum(counts.values()) // SALTED_ROWS)
    slots = 0 if order is None else (pieces.agg(F.max("slot")).first()[0] or 0) + 1
    salted = pieces.withColumn("salt", F.floor(F.col("slot") * salts / slots) if slots else F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "salt").agg(F.count("*").alias("n")).select(
        F.col("length").alias("of"), F.col("salt").alias("part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy(*ranking))
    ranked = (salted.withColumn("number", number)
              .join(starts, (F.col("length") == F.col("of")) & (F.col("salt") == F.col("part")))
              .withColumn("rank", F.col("before") + F.col("number") - 1))

    def run(batches):
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            row = table[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            within = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + within // row[:, 3]), pa.array(row[:, 4] + within % row[:, 3] * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    if order is None:
        return ranked.select(*columns, "rank").mapInArrow(run, schema)
    ranked.select("slot", *columns, "rank").mapInArrow(run, f"slot long, {schema}").write.parquet(f"{path}/placed")
    return numbered_by_slot(spark.read.parquet(f"{path}/placed"), slots, salts).select(*columns, "sequence_id", "offset")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its token ``ids``.  ``doc_id`` must be unique."""
    placed = pack_documents(docs, tokenizer, capacity).select("doc_id", "piece", "sequence_id", "offset")
    ids = tokenized_pieces(docs, tokenizer, capacity, with_ids=True).select("doc_id", "piece", "ids")
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(scan_table(spark, base_dir, "documents"), default_tokenizer())
