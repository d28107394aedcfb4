"""Which tokens of one tokenizer stand where another one has which, over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two
are linked, and the text between two such places is a group.  How often two ids are linked in
all documents tells which token of the one best stands for a token of the other.

* Of two linked tokens one ends with the bytes of the other.  So the vocabularies tell all
  pairs that can occur, and there are no more than the vocabularies have bytes, however
  large the corpus is.
* A minimal perfect hash function numbers these pairs without gaps.  Each task counts in a dense vector,
  and the vectors are summed as a tree.
* A second pass aligns the documents again and looks the counts up.  A pair's key is kept at its
  number and compared on each use.

Tokens don't reach across single spaces, so each different word of a batch is aligned once.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import slices
from fleetlens.llm.tokens import BLANK, PATTERN, vocabulary
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Texts that can't be cut at spaces: one at either end or beside another, or with other blanks on both sides.
UNCUT = rf"\A | \z|  |[\n{BLANK}] [\n{BLANK}]"
ROOM = 1.5
#: Vectors are sent in pieces of so many counts, and so many are summed at once.
PIECE, FAN_IN = 1 << 16, 16


class PerfectHash:
    """Numbers the keys it was made from, 0 to their number less one; other keys get any number or -1.

    In each level a key's place follows from its hash.  Keys that are alone in their place are
    settled there, the others go on to the next level.  A key's number is the count of settled places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.size = [], len(keys)
        while len(keys):
            places = self._places(keys, len(self.levels), int(ROOM * len(keys)) + 8)
            alone = np.bincount(places, minlength=int(ROOM * len(keys)) + 8) == 1
            self.levels.append(alone)
            keys = keys[~alone[places]]
        self.before = np.cumsum([0, *(int(x.sum()) for x in self.levels)])

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, alone in enumerate(self.levels):
            places = self._places(keys[rest], level, len(alone))
            settled = alone[places]
            ranks = np.cumsum(alone) - 1
            found[rest[settled]] = self.before[level] + ranks[places[settled]]
            rest = rest[~settled]
        return found


def gathered(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Stretches of ``pool``, one after another."""
    moved = starts - np.cumsum(lengths) + lengths
    return pool[np.repeat(moved, lengths) + np.arange(int(lengths.sum()))]


class Strings:
    """Byte strings by number, for putting many together at once."""

    def __init__(self, strings: list[bytes]):
        self.pool = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(x) for x in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        return gathered(self.pool, self.starts[numbers], self.lengths[numbers])


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of the next ``sizes[i]`` values for each i."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[np.append(0, np.cumsum(sizes))])


class Units(NamedTuple):
    """Stretches of text cut by both tokenizers: their numbers of tokens, and of links, which are pairs of ids as keys.

    ``good`` are those that both tokenizers give back.  ``ends`` tells which tokens end a group.
    """

    good: np.ndarray
    tokens: tuple[np.ndarray, np.ndarray]
    sizes: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    links: np.ndarray
    n_links: np.ndarray


class Tokenizers(NamedTuple):
    """Two vocabularies, the files they are read from being needed on the driver only."""

    ranks: dict[bytes, int]
    model: bytes

    @classmethod
    def read(cls, first: str, second: str) -> Tokenizers:
        """``first`` is a byte-level BPE file, ``second`` a model of sentence pieces with byte fallback."""
        return cls(vocabulary(first), Path(second).read_bytes())

    def pieces(self) -> list[bytes]:
        """The bytes of each id of the second vocabulary; control pieces have none."""
        held = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return [b"" if held.is_control(i) or held.is_unknown(i) else bytes([int(held.id_to_piece(i)[3:-1], 16)]) if held.is_byte(i)
                else held.id_to_piece(i).replace("▁", " ").encode() for i in range(held.get_piece_size())]

    def possible_links(self) -> np.ndarray:
        """Keys of all pairs of which one ends with the bytes of the other."""
        by_bytes = defaultdict(list)
        for i, piece in enumerate(pieces := self.pieces()):
            by_bytes[piece].append(i)
        keys = {a << 32 | b for token, a in self.ranks.items() for at in range(len(token)) for b in by_bytes.get(token[at:], ())}
        keys |= {self.ranks[piece[at:]] << 32 | b for b, piece in enumerate(pieces) for at in range(1, len(piece)) if piece[at:] in self.ranks}
        return np.array(sorted(keys), np.int64)


class Aligner:
    """Aligns the tokens of texts, a batch at a time."""

    def __init__(self, tokenizers: Tokenizers):
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=tokenizers.ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.model)
        tokens = {i: t for t, i in tokenizers.ranks.items()}
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.pieces = Strings(tokenizers.pieces())
        # Each id of either side as text, with what stands behind it within a group and at its end.
        self.written = Strings([f"{i}{mark}".encode() for n, marks in ((len(self.lengths), ",|"), (len(self.pieces.lengths), ",;"))
                                for i in range(n) for mark in marks])

    def align(self, texts: list[str]) -> Units:
        """Tokens of a space and each text."""
        encoded = [self.first.encode_ordinary(" " + t) for t in texts], self.second.encode(texts, num_threads=1)
        sizes = [np.fromiter(map(len, x), np.int64, len(texts)) for x in encoded]
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, int(n.sum())) for x, n in zip(encoded, sizes, strict=True))
        raw = [(" " + t).encode() for t in texts]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        good = (sums(self.lengths[a], sizes[0]) == lengths) & (sums(self.pieces.lengths[b], sizes[1]) == lengths)
        # The first tokenizer gives all bytes back; those of the second are compared where there are as many.
        a, b = a[np.repeat(good, sizes[0])], b[np.repeat(good, sizes[1])]
        sizes, lengths = [n * good for n in sizes], lengths * good
        wrong = np.frombuffer(b"".join([r for r, g in zip(raw, good, strict=True) if g]), np.uint8) != self.pieces.joined(b)
        good &= sums(wrong, lengths) == 0
        ends_a, ends_b = np.cumsum(self.lengths[a]), np.cumsum(self.pieces.lengths[b])
        at = np.searchsorted(ends_b, ends_a)
        ends = np.append(ends_b, -1)[at] == ends_a
        other = np.zeros(len(b), bool)
        other[at[ends]] = True
        return Units(good, (a, b), (sizes[0], sizes[1]), (ends, other), a[ends] << 32 | b[other], sums(ends, sizes[0]))

    def groups(self, units: Units) -> list[bytes]:
        """The groups of each unit as text, with a semicolon behind each."""
        (a, b), (ends_a, ends_b) = units.tokens, units.ends
        upto_a, upto_b = (np.append(0, np.flatnonzero(e) + 1) for e in (ends_a, ends_b))
        order = np.zeros(len(a) + len(b), np.int64)
        # Before a token come the tokens of its own side, and of the other side those of the groups before it, or its own too.
        order[np.arange(len(a)) + upto_b[np.cumsum(ends_a) - ends_a]] = 2 * a + ends_a
        order[np.arange(len(b)) + upto_a[np.cumsum(ends_b) - ends_b + 1]] = 2 * (b + len(self.lengths)) + ends_b
        text = self.written.joined(order).tobytes()
        cuts = np.append(0, np.cumsum(sums(self.written.lengths[order], units.sizes[0] + units.sizes[1]))).tolist()
        return [text[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

    def units(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, Units, np.ndarray, np.ndarray]]:
        """Numbers of texts, the different units in them, and the units of one text after another, as codes, with how many each has.

        Texts are left out if they are null or empty, or aren't given back by both tokenizers.
        """
        usable = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).to_numpy(zero_copy_only=False)
        uncut = pc.fill_null(pc.match_substring_regex(texts, UNCUT), False).to_numpy(zero_copy_only=False)
        for chosen, whole in ((usable & uncut, True), (usable & ~uncut, False)):
            if not chosen.any():
                continue
            held, at = texts.filter(pa.array(chosen)), np.flatnonzero(chosen)
            words = None if whole else pc.split_pattern(held, " ")
            coded = (held if whole else words.flatten()).dictionary_encode()
            sizes = np.ones(len(at), np.int64) if whole else np.diff(words.offsets.to_numpy()).astype(np.int64)
            units, codes = self.align(coded.dictionary.to_pylist()), coded.indices.to_numpy()
            good = sums(~units.good[codes], sizes) == 0
            if good.any():
                yield at[good], units, codes[np.repeat(good, sizes)], sizes[good]


def summed(vectors: DataFrame) -> DataFrame:
    """Sums of ``vectors`` (``part``, ``piece``, ``counts``) with the same piece, ``FAN_IN`` parts at once."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in rows["counts"]], axis=0)
        return pd.DataFrame({"part": rows["part"].iloc[:1] // FAN_IN, "piece": rows["piece"].iloc[:1], "counts": [total.tobytes()]})
    return vectors.groupBy("piece", F.floor(F.col("part") / FAN_IN)).applyInPandas(add, vectors.schema)


def link_counts(docs: DataFrame, tokenizers: Tokenizers, numbered: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """For each number the links of its pair in all documents."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "token_alignment")

    def count(batches):
        aligner, counts = Aligner(tokenizers), np.zeros(len(keys), np.int64)
        for batch in batches:
            for part in slices(batch):
                for _, units, codes, _ in aligner.units(part.column(0)):
                    times = np.repeat(np.bincount(codes, minlength=len(units.good)), units.n_links)
                    np.add.at(counts, checked_numbers(numbered, keys, units.links[times > 0]), times[times > 0])
        if counts.any():
            rows = [counts[at:at + PIECE].tobytes() for at in range(0, len(counts), PIECE)]
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()] * len(rows), pa.int32()),
                                              "piece": pa.array(range(len(rows)), pa.int32()), "counts": pa.array(rows, pa.binary())})
    docs.select("text").mapInArrow(count, "part int, piece int, counts binary").write.parquet(path)
    vectors = spark.read.parquet(path)
    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        vectors, parts = summed(vectors), -(-parts // FAN_IN)
    made = np.zeros(-(-len(keys) // PIECE) * PIECE, np.int64)
    for row in vectors.collect():  # a few pieces, whose size the vocabularies set
        held = np.frombuffer(row["counts"], np.int64)
        made[row["piece"] * PIECE:row["piece"] * PIECE + len(held)] = held
    return made[:len(keys)]


def checked_numbers(numbered: PerfectHash, keys: np.ndarray, links: np.ndarray) -> np.ndarray:
    numbers = numbered.numbers(links)
    if not (keys[numbers] == links).all():
        raise ValueError("a link joins two tokens of which neither ends with the other")
    return numbers


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_tokens(docs: DataFrame, tokenizers: Tokenizers, with_groups: bool = False) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its tokens, groups and links, and how usual these are in all of ``docs``.

    ``n_a`` and ``n_b`` are the tokens of either tokenizer.  ``count_sum`` adds up, over the links, how often each pair of
    ids is linked in all documents; ``n_best`` counts the links whose second id has no pair with a higher count.
    ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``, which ``with_groups`` returns as ``groups``.

    Both tokenizers read a space and the text, where strings of special tokens are ordinary text.  Texts that are null or empty,
    or aren't given back by both, have zeros and an empty digest.  Repeated rows count each time, other columns are
    ignored, and an empty table gives an empty result.
    """
    keys = tokenizers.possible_links()
    numbered = PerfectHash(keys)
    ordered = np.zeros(len(keys), np.int64)
    ordered[numbered.numbers(keys)] = keys
    counts = link_counts(docs, tokenizers, numbered, ordered)
    of_second = ordered & 0xFFFFFFFF
    highest = np.zeros(int(of_second.max()) + 1, np.int64)
    np.maximum.at(highest, of_second, counts)
    best = counts == highest[of_second]

    def look_up(batches):
        aligner = Aligner(tokenizers)
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        for batch in batches:
            for part in slices(batch):
                figures = np.zeros((part.num_rows, 6), np.int64)
                digests, texts = [""] * part.num_rows, [""] * part.num_rows
                for at, units, codes, sizes in aligner.units(part.column(1)):
                    numbers = checked_numbers(numbered, ordered, units.links)
                    each = [*units.sizes, units.n_links, units.n_links, *(sums(x[numbers], units.n_links) for x in (best, counts))]
                    for i, column in enumerate(each):
                        figures[at, i] = sums(column[codes], sizes)
                    groups, ends = aligner.groups(units), np.cumsum(sizes).tolist()
                    written = [groups[c] for c in codes.tolist()]
                    for n, start, end in zip(at.tolist(), [0, *ends], ends, strict=False):
                        text = b"".join(written[start:end])[:-1]
                        digests[n] = hashlib.sha256(text).hexdigest()
                        texts[n] = text.decode() if with_groups else ""
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c) for c in figures.T), pa.array(digests), *[pa.array(texts)] * with_groups],
                    names=["doc_id", *names, *["groups"] * with_groups])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        look_up, f"doc_id long, {ALIGNED}{', groups string' * with_groups}")


def default_tokenizers() -> Tokenizers:
    """The two tokenizers in the folder that ``TOKENIZER_DIR`` names."""
    return Tokenizers.read(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZERS))


def token_alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of the two default tokenizers over all documents."""
    return align_tokens(scan_table(spark, base_dir, "documents"), default_tokenizers())
