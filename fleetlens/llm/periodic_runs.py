"""Passages that repeat themselves with a fixed period, such as one phrase many times over.

A run is a stretch of words in which words ``period`` apart are the same, that can't be
extended on either side and holds its period at least four times.  Periods may be as long as
a quarter of the document, so documents are solved by scale:

* the periods from 2 ** k to 2 ** (k + 1) form an octave, and for each octave a document
  is cut into overlapping tiles of a length in proportion to it;
* in a tile, boundaries are set 2 ** k words apart.  From each boundary a Z-function tells how
  far the text agrees with itself, moved by each period of the octave, forwards and
  backwards.  All of this is arithmetic on whole arrays;
* the fragments of all tiles are shuffled by document and period, where those that
  overlap by a period or more are one run.

A document that fits into one tile is solved where it is read.  The tiles of longer ones are
spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from fleetlens.llm.batches import slices
from fleetlens.session import run_dir

TIMES = 4
MIN_WORDS = 6
#: Words in the tiles of small periods; those of octave k hold at least ``SCALE * 2 ** k`` words.
TILE_WORDS = 1 << 16
SCALE = 32
#: Neighbouring tiles share so many words for each 2 ** k; a run that crosses both is then found in both.
SHARED = 5
SLICE_BYTES = 2 << 20
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_123)


class Repeats:
    """Compares stretches of a text with stretches after them, by sums of the words times powers of a base."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.sums, self.powers = [], []
        for prime, base in zip(PRIMES, BASES, strict=True):
            power = np.ones(1, np.int64)
            while len(power) <= self.size:
                power = np.concatenate((power, power * (int(power[-1]) * base % prime) % prime))
            power = power[:self.size + 1]
            self.sums.append(np.concatenate(([0], np.cumsum((codes.astype(np.int64) + 1) * power[:-1] % prime) % prime)))
            self.powers.append(power)

    def same(self, at: np.ndarray, later: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the words from ``at`` on equal those from ``later`` on; all must lie within the text."""
        agree = np.ones(len(at), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers, strict=True):
            one, two = (sums[at + length] - sums[at]) % prime, (sums[later + length] - sums[later]) % prime
            agree &= one * powers[later - at] % prime == two
        return agree

    def agreement(self, at: np.ndarray, later: np.ndarray, step: int) -> np.ndarray:
        """For how many words the text agrees from two places on (``step`` 1) or before them (-1)."""
        found = np.zeros(len(at), np.int64)
        room = self.size - later if step > 0 else at
        for size in (1 << j for j in reversed(range(self.size.bit_length()))):
            fits = np.flatnonzero(found + size <= room)
            shift = found[fits] if step > 0 else -found[fits] - size
            found[fits[self.same(at[fits] + shift, later[fits] + shift, size)]] += size
        return found

    def octave(self, k: int, upto: int) -> np.ndarray:
        """Rows of start, end and period of the stretches with a period of octave ``k`` within the first ``upto`` words.

        Finds every stretch of at least ``SHARED * 2 ** k`` words or of four periods.
        """
        step = 1 << k
        if upto < TIMES * step:
            return np.zeros((0, 3), np.int64)
        # Each block's sum, moved to a common power, so that equal blocks anywhere have equal sums.
        prime, sums, powers = PRIMES[0], self.sums[0], self.powers[0]
        marks = (sums[step:upto + 1] - sums[:upto + 1 - step]) % prime * powers[upto - np.arange(upto + 1 - step)] % prime
        rows = -(-(len(marks) - step) // step)
        later = np.full(rows * step, -1)
        later[:len(marks) - step] = marks[step:]
        equal = later.reshape(rows, step) == marks[:rows * step:step, None]
        # A long stretch holds two boundaries one after another that agree with the words a period later.
        row, shift = np.nonzero(equal[:-1] & equal[1:])
        at, later = row * step, row * step + step + shift
        end = later + self.agreement(at, later, 1)
        start = at - self.agreement(at, later, -1)
        return np.unique(np.stack([start, end, later - at], 1), axis=0)


def long_enough(found: np.ndarray) -> np.ndarray:
    size = found[:, 1] - found[:, 0]
    return size >= np.maximum(MIN_WORDS, TIMES * found[:, 2])


def octaves(words: int) -> range:
    """The octaves that hold a period which fits four times."""
    return range((words // TIMES).bit_length())


def runs_of_many(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The runs of whole texts, whose word codes lie one after another; texts without any are left out."""
    # Longest first, so that the texts that have an octave at all come before the others.
    order = np.argsort(-sizes, kind="stable")
    parts, first = [], np.zeros(len(sizes) + 1, np.int64)
    for n, i in enumerate(order):
        # A code of its own ends each text, so that nothing reaches across.
        parts += [codes[starts[i]:starts[i] + sizes[i]], np.array([-1 - n], np.int64)]
        first[n + 1] = first[n] + sizes[i] + 1
    joined = np.concatenate([np.zeros(0, np.int64), *parts])
    # Codes are made different from those of the ends.
    repeats, found = Repeats(joined + len(sizes) + 1), []
    for k in octaves(int(sizes.max(initial=0))):
        texts = int(np.count_nonzero(sizes >= TIMES << k))
        made = repeats.octave(k, int(first[texts]))
        found.append(made[long_enough(made)])
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    # A stretch has all multiples of its period too; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    text = np.searchsorted(first, runs[:, 0], side="right") - 1
    cuts = np.flatnonzero(np.diff(text)) + 1
    for held, n in zip(np.split(runs, cuts), text[np.append(0, cuts)] if len(text) else [], strict=False):
        yield int(order[n]), held - [first[n], first[n], 0]


def tiles(words: int, tile_words: int) -> Iterator[dict[str, int]]:
    """The tiles of a text: the octaves from ``low`` to ``high`` they are for, ``start`` and ``end``."""
    all_octaves = octaves(words)
    shared = [k for k in all_octaves if SCALE << k <= tile_words]  # these have tiles of the same length
    for low, high in [(shared[0], shared[-1]), *((k, k) for k in all_octaves[len(shared):])]:
        size, overlap = max(tile_words, SCALE << high), SHARED << high
        for start in range(0, max(1, words - overlap), size - overlap):
            yield {"low": low, "high": high, "start": start, "end": min(words, start + size)}


FOUND = ("row long, words long, plain_sha256 string, text binary, runs array<struct<start:long,end:long,period:long>>, "
         "codes binary, tiles array<struct<low:int,high:int,start:int,end:int>>")


def _read_texts(part: pa.RecordBatch, kinds: pa.Schema, tile_words: int) -> pa.RecordBatch:
    """Words of each text; the runs of short ones, codes and tiles of long ones."""
    # White space is what ASCII calls so, which is how bytes are split.
    texts = [(t or b"").split() for t in part.column("text").to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    short = np.flatnonzero(sizes <= tile_words)
    found = {int(short[i]): r for i, r in runs_of_many(codes, starts[short], sizes[short])}
    rows = []
    for i, words in enumerate(texts):
        plain, n = b" ".join(words), len(words)
        cut = list(tiles(n, tile_words)) if n > tile_words else None
        runs = [dict(zip(("start", "end", "period"), r, strict=True)) for r in found[i].tolist()] if i in found else None
        rows.append({"words": n, "plain_sha256": hashlib.sha256(plain).hexdigest(), "text": plain if cut or runs else None, "runs": runs,
                     "codes": codes[starts[i]:starts[i] + n].astype("<i4").tobytes() if cut else None, "tiles": cut})
    made = pa.RecordBatch.from_pylist(rows, schema=kinds)
    return pa.RecordBatch.from_arrays([part.column("row"), *made.columns, part.column("document")],
                                      names=["row", *made.schema.names, "document"])


def _solve_tiles(batches):
    """Fragments of runs in tiles: those of four periods, and all that reach an inner edge."""
    for batch in batches:
        for at in range(batch.num_rows):
            row, words, low, high, start, codes = (c[at].as_py() for c in batch.columns)
            codes = np.frombuffer(codes, "<i4")
            repeats = Repeats(codes)
            found = np.concatenate([repeats.octave(k, len(codes)) for k in range(low, high + 1)])
            inner = (found[:, 0] == 0) & (start > 0) | (found[:, 1] == len(codes)) & (start + len(codes) < words)
            found = found[long_enough(found) | inner] + [start, start, 0]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row)), *(pa.array(c) for c in found.T)],
                                             names=["row", "start", "end", "period"])


def stitched(fragments: DataFrame) -> DataFrame:
    """Whole runs (``row, start, end, period``) from fragments; each stretch has its smallest period."""
    by_start = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") + F.col("period") <= reached, 0).otherwise(1)
    joined = (fragments.distinct().withColumn("new", new).withColumn("part", F.sum("new").over(by_start))
              .groupBy("row", "period", "part").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    size = F.col("end") - F.col("start")
    return (joined.where((size >= TIMES * F.col("period")) & (size >= MIN_WORDS))
            .groupBy("row", "start", "end").agg(F.min("period").alias("period")))


def periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Every row of ``docs`` with its runs: ``document`` (a struct of all other columns), ``words``, ``plain_sha256``, ``text``, ``runs``.

    Words are divided by ASCII white space, and a null text has none.  ``text`` is the
    words joined by one space, as bytes, for documents with runs and null for others;
    ``plain_sha256`` is its digest for all.  ``runs`` is a list of ``start``, ``end`` (exclusive)
    and ``period`` in words, ordered by start and period; null stands for none.  Repeated rows and
    ids are handled one by one, other columns are kept as they are, and an empty table gives an
    empty result.  ``tile_words`` (at least ``SCALE``) doesn't change the result.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "periodic_runs")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    # Row numbers hold only within one evaluation, so texts and numbers are read in one pass and written.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"),
                           F.struct(*rest).alias("document"))
    columns = _parse_datatype_string(FOUND)
    schema, kinds = StructType([*columns, numbered.schema["document"]]), to_arrow_schema(columns).remove(0)

    def read(batches):
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                yield _read_texts(part, kinds, tile_words)
    numbered.mapInArrow(read, schema).write.parquet(f"{path}/found")
    found = spark.read.schema(schema).parquet(f"{path}/found")

    cut = found.where("tiles is not null").select("row", "words", "codes", F.explode("tiles").alias("tile")).select(
        "row", "words", "tile.low", "tile.high", "tile.start", F.expr("substring(codes, 4 * tile.start + 1, 4 * (tile.end - tile.start)) AS codes"))
    # Every tile may go to any task.
    fragments = cut.repartition("row", "high", "start").mapInArrow(_solve_tiles, "row long, start long, end long, period long")
    whole = found.where("runs is not null").select("row", F.explode("runs").alias("run")).select("row", "run.*")
    runs = stitched(fragments.unionByName(whole)).groupBy(F.col("row").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "end"))).alias("runs"))
    columns = ["document", "words", "plain_sha256"]
    with_runs = found.where("text is not null").select("row", "text", *columns).join(runs, F.col("row") == F.col("of"), "left")
    without = found.where("text is null").select(*columns, F.lit(None).cast("binary").alias("text"), F.lit(None).cast(
        runs.schema["runs"].dataType).alias("runs"))
    return with_runs.select(*columns, "text", "runs").unionByName(without)


REPORT = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


def run_report(found: DataFrame) -> DataFrame:
    """Per document its ``doc_id``, the number of runs, the one with the most periods, and digests.

    ``collapsed_sha256`` is of the text in which every run is cut down to its first period.
    """
    @F.pandas_udf(REPORT)
    def report(text, runs, plain):
        rows = []
        for words, held, digest in zip(text, runs, plain, strict=True):
            held = [] if held is None else [(r["start"], r["end"] - r["start"], r["period"]) for r in held]
            listed = "".join(f"{s},{n},{p}\n" for s, n, p in held)
            best = (None, None, None, None)
            if held:
                words = words.split(b" ")
                change = np.zeros(len(words) + 1, np.int64)
                for s, n, p in held:
                    change[s + p] += 1
                    change[s + n] -= 1
                digest = hashlib.sha256(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)])).hexdigest()
                # Fractions are compared without rounding; the list is ordered by start and period.
                top = held[0]
                for run in held[1:]:
                    if run[1] * top[2] > top[1] * run[2]:
                        top = run
                best = (*top, 1000 * top[1] // top[2])
            rows.append((len(held), *best, hashlib.sha256(listed.encode()).hexdigest(), digest))
        made = pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")], dtype=object)
        return made.astype({c: "Int64" for c in made.columns[:5]})
    return found.select("document.doc_id", report("text", "runs", "plain_sha256").alias("report")).select("doc_id", "report.*")
