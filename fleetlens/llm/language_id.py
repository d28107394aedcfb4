"""Language of a text by bit-sliced Bloom filters of letter n-grams.

Every language has a Bloom filter of its typical n-grams.  The filters share
their hash functions and are stored across languages: entry *i* of the table is
a mask with bit *l* set when bit *i* of language *l*'s filter is set.  The AND of
the few entries that an n-gram hashes to is then the mask of all languages that
contain it.  Counting each bit over a text, less the hits that a filter gives to
unknown n-grams by chance, decides the language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_columns, slices
from fleetlens.sources.tables import scan_table

UNKNOWN = "und"
N = 3
PIECE = 1 << 20
#: Labelled documents for each language that the filters are made from.
TRAIN_DOCS = 5000
#: An n-gram is typical of a language if its share of the n-grams there is at least
#: this large, and at least so many times its largest share in any language.
MIN_SHARE, MIN_OF_LARGEST = 1e-5, 0.5
BITS_PER_GRAM, HASHES = 12, 3
LETTER = regex.compile(r"\p{L}")


@cache
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashes of all ``N``-grams of a text around a letter; whatever isn't a letter counts as a blank."""
    codes = np.zeros(len(text) + 2, np.uint64)
    codes[1:-1] = letters[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    hashed = ((codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:])[codes[1:-1] > 0]
    hashed *= np.uint64(0x9E3779B97F4A7C15)
    return hashed ^ (hashed >> np.uint64(29))


def pieces(text: str) -> list[str]:
    """A long text in parts of bounded size."""
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)]


@dataclass
class LanguageFilters:
    """Bloom filters of several languages, sliced by bit position."""

    languages: list[str]
    table: np.ndarray
    #: For each language the chance that its filter holds an n-gram it never got.
    chance: np.ndarray

    @classmethod
    def build(cls, typical: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(typical)
        most = max([1, *map(len, typical.values())])
        size = 1 << int(np.ceil(np.log2(BITS_PER_GRAM * most)))
        table = np.zeros((size, -(-len(languages) // 64)), np.uint64)
        for i, language in enumerate(languages):
            for at in cls.places(typical[language], size):
                table[at, i // 64] |= np.uint64(1 << i % 64)
        self = cls(languages, table, np.zeros(len(languages)))
        self.chance = np.array([self.bits(table, i).mean() ** HASHES for i in range(len(languages))])
        return self

    @staticmethod
    def places(hashed: np.ndarray, size: int) -> list[np.ndarray]:
        """Where ``HASHES`` hash functions put each n-gram."""
        step = (hashed >> np.uint64(32)) | np.uint64(1)
        return [((hashed + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]

    @staticmethod
    def bits(masks: np.ndarray, i: int) -> np.ndarray:
        return (masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)

    def counts(self, hashed: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language contains, without those expected by chance."""
        first, *rest = self.places(hashed, len(self.table))
        masks = self.table[first]
        for at in rest:
            masks &= self.table[at]
        hits = np.array([self.bits(masks, i).sum() for i in range(len(self.languages))], float)
        return np.maximum(0, (hits - len(hashed) * self.chance) / np.maximum(1e-9, 1 - self.chance))

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """The language and how far it leads, from 0 (no evidence) to 1."""
        if not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        if not self.languages:
            return UNKNOWN, 0.0
        total = sum(self.counts(grams(p, letters)) for p in pieces(text))
        best = int(np.argmax(total))
        return self.languages[best], float(total[best] / total.sum()) if total[best] > 0 else 0.0


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: occurrences in the labelled documents, summed in each task before the shuffle."""
    def run(batches):
        letters, seen = letter_table(), {}
        for batch in batches:
            for piece in slices(batch):
                for lang, text in zip(*(c.to_pylist() for c in piece.columns), strict=True):
                    for part in pieces(text):
                        found, n = np.unique(grams(part, letters), return_counts=True)
                        mine = seen.setdefault(lang, {})
                        for g, k in zip(found.view(np.int64).tolist(), n.tolist(), strict=True):
                            mine[g] = mine.get(g, 0) + k
        for lang, mine in seen.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(mine), pa.string()),
                "gram": pa.array(list(mine), pa.int64()), "n": pa.array(list(mine.values()), pa.int64())})
    return (docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def fit_filters(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageFilters:
    """Filters from documents with a known ``lang``.

    About ``train_docs`` documents of each language are read, chosen by a hash of
    their ``doc_id``; a language with fewer gives them all.  Rows with a null
    ``lang`` or text teach nothing.
    """
    labelled = labelled.where("lang is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count().collect()  # one row for each language
    if not sizes:
        return LanguageFilters.build({})
    share = F.element_at(F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], train_docs / r["count"]))), F.col("lang"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    counts = gram_counts(labelled.where(part < share).where("text is not null")).persist()
    shares = counts.join(counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang").select(
        "lang", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= MIN_SHARE)
    largest = shares.groupBy("gram").agg(F.max("share").alias("largest"))
    typical = (shares.join(largest, "gram").where(F.col("share") >= MIN_OF_LARGEST * F.col("largest"))
               .select("lang", "gram").toPandas())
    counts.unpersist()
    # At most 1 / MIN_SHARE n-grams of each language came to the driver.
    return LanguageFilters.build({lang: g.to_numpy().view(np.uint64) for lang, g in typical.groupby("lang")["gram"]})


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text alone.

    ``lang_pred`` is ``und`` if the text is null or has no letter.  On a tie the
    language that comes first by name wins.  Other columns are ignored, repeated
    rows are predicted one by one, and an empty table gives an empty result.
    """
    def make():
        letters = letter_table()

        def apply(ids, texts):
            made = [filters.predict(t, letters) for t in texts]
            return {"doc_id": ids, "lang_pred": [m[0] for m in made], "score": [m[1] for m in made]}
        return apply
    return map_columns(docs.select("doc_id", "text"), make, "doc_id long, lang_pred string, score double")


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all documents.

    A quarter of the documents, by checksum of their id, is held out of the training.
    """
    docs = scan_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = predict_language(docs, fit_filters(docs.where(~held_out)))
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
