"""Quality of documents: random Fourier features of text statistics, ridge regression, isotonic calibration.

Random Fourier features approximate a Gaussian kernel over the statistics of a
text, so that a linear model can follow curved borders.  Its normal equations are
sums over rows: each partition adds up its own, and only those sums reach the
driver.  A part of the labelled documents stays out of the regression and maps its
scores to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import release_memory, slices
from fleetlens.sources.tables import scan_table

#: Labelled documents that the classifier is fitted on, at most (about).
TRAIN_DOCS = 60_000
#: Fits run over so many partitions; each sends its sums to the driver.
FIT_PARTITIONS = 24
FEATURES, WIDTH, RIDGE, SEED = 256, 3.0, 1e-3, 7
#: A document is rejected if the probability of a good label is lower.
THRESHOLD = 0.3

UPPER, LOWER, DIGIT, BLANK, PROSE, SYMBOL = range(6)
N_STATISTICS = 17


@cache
def character_classes() -> np.ndarray:
    """The class of each code point: letters by case, digits, blanks, marks usual in prose, other symbols."""
    table = np.full(0x110000, SYMBOL, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            table[i] = DIGIT
        elif c.isspace():
            table[i] = BLANK
    table[[ord(c) for c in ".,;:'\"-()?’“”«»¿¡"]] = PROSE
    return table


def statistics(text: str | None) -> np.ndarray:
    """``N_STATISTICS`` numbers about a whole text; a null text counts as empty."""
    text = text or ""
    classes = character_classes()
    counts, starts, after_blank = np.zeros(6), np.zeros(6), True
    for i in range(0, len(text), 1 << 20):
        kinds = classes[np.frombuffer(text[i:i + (1 << 20)].encode("utf-32-le", "replace"), np.uint32)]
        counts += np.bincount(kinds, minlength=6)
        first = np.concatenate(([after_blank], kinds[:-1] == BLANK)) & (kinds != BLANK)
        starts += np.bincount(kinds[first], minlength=6)
        after_blank = kinds[-1] == BLANK
    words, lines = text.split(), text.split("\n")
    n, n_words, letters = max(1, len(text)), max(1, len(words)), max(1.0, counts[UPPER] + counts[LOWER])
    return np.array([
        np.log1p(len(text)), letters / n, counts[UPPER] / letters, counts[DIGIT] / n, counts[BLANK] / n,
        counts[PROSE] / n, counts[SYMBOL] / n, counts[SYMBOL] / n_words, starts[UPPER] / n_words,
        (starts[DIGIT] + starts[SYMBOL]) / n_words, n / n_words,
        np.log(max(1, len(set(words)))) / np.log(n_words + 1), len(set(lines)) / len(lines),
        np.log1p(n / len(lines)), np.log1p(len(words)), sum(x[-1:] in ".!?" for x in lines) / len(lines),
        sum(map(eq, words, words[1:])) / n_words])


@dataclass
class QualityModel:
    """Centre and spread of the statistics, the random features' weights and the calibration steps."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    @staticmethod
    def features(scaled: np.ndarray) -> np.ndarray:
        """Random Fourier features of scaled statistics, a constant first."""
        rng = np.random.default_rng(SEED)
        turn = rng.normal(0, 1 / WIDTH, (scaled.shape[1], FEATURES))
        waves = np.cos(scaled @ turn + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.hstack([np.ones((len(scaled), 1)), waves])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(scale(stats, self.centre, self.spread)) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probabilities of a good label, one for each row of statistics."""
        return np.interp(self.raw(stats), self.steps, self.chances)


def scale(stats: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((stats - centre) / spread, -6, 6)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the labels: each step's mean score and mean label."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of scores, sum of labels, size
    for s, y in zip(scores[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([s, y, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    # One good and one bad label are added to each step, so no step is quite certain.
    table = np.array([[s / n, (y + 0.5) / (n + 1)] for s, y, n in blocks])
    return table[:, 0], np.maximum.accumulate(table[:, 1])


def _sums(table: DataFrame, add) -> list[np.ndarray]:
    """Apply ``add`` to each partition's (statistics, labels) and sum the results over all partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.array(b.column(0).to_pylist(), float), np.array(b.column(1).to_pylist(), float))
                 for b in batches if b.num_rows]
        if parts:
            made = add(np.vstack([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            yield pa.RecordBatch.from_pydict({"sums": pa.array([[m.astype(float).ravel().tolist() for m in made]],
                                                               pa.list_(pa.list_(pa.float64())))})
    rows = table.select("stats", "label").mapInArrow(run, "sums array<array<double>>").collect()
    return [np.sum([r["sums"][i] for r in rows], axis=0) for i in range(len(rows[0]["sums"]))] if rows else []


def fit_quality(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> QualityModel | None:
    """A classifier from ``labels`` (``doc_id``, ``quality`` 1 or 0) of some documents.

    Takes about ``train_docs`` labelled documents, chosen by a hash of their id, or
    all if there are fewer.  Labels that are null or without a document teach
    nothing.  Without any labelled document there is no model (None).
    """
    labels = labels.where("quality is not null").select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
    part = F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = labels.where(part < train_docs / max(1, labels.count()))

    def run(batches):
        for batch in batches:
            for piece in slices(batch):
                ids, texts, marks = (c.to_pylist() for c in piece.columns)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids, pa.int64()), "label": pa.array(marks, pa.float64()),
                    "stats": pa.array([statistics(t).tolist() for t in texts], pa.list_(pa.float64()))})
    # The chosen labels number train_docs at most, so sending them to every task is safe.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
              .select("doc_id", "text", "label").mapInArrow(run, "doc_id long, label double, stats array<double>")
              .repartition(FIT_PARTITIONS).persist())
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(4)) == 0
    moments = _sums(sample, lambda x, y: (np.array([len(x)]), x.sum(0), (x * x).sum(0)))
    if not moments:
        return None
    (n,), total, squares = moments
    centre = total / n
    spread = np.sqrt(np.maximum(squares / n - centre ** 2, 1e-6))

    def normal_equations(x, y):
        z = QualityModel.features(scale(x, centre, spread))
        return z.T @ z, z.T @ y
    fitted = _sums(sample.where(~calibrates), normal_equations) or _sums(sample, normal_equations)
    size = FEATURES + 1
    weights = np.linalg.solve(fitted[0].reshape(size, size) + RIDGE * n * np.eye(size) / size, fitted[1])
    model = QualityModel(centre, spread, weights, np.zeros(1), np.zeros(1))
    rest = sample.where(calibrates).select("stats", "label").toPandas()  # a quarter of train_docs
    if rest.empty:
        rest = sample.select("stats", "label").toPandas()
    sample.unpersist()
    model.steps, model.chances = isotonic(model.raw(np.array(rest["stats"].tolist())), rest["label"].to_numpy())
    return model


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is good, from the whole text; 1 where no model could be fitted."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(np.ones(len(texts)))
        scores = model.score(np.array([statistics(t) for t in texts]))
        release_memory()
        return pd.Series(scores)
    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns.

    Null and empty texts are scored like any other; repeated rows stay or go
    together; an empty table stays empty.
    """
    return docs.where(quality_score(docs["text"], fit_quality(docs, labels)) >= THRESHOLD)


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of all documents; a fifth, by checksum of the id, is held out of the training."""
    docs = scan_table(spark, base_dir, "documents")

    def held_out():
        return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, scan_table(spark, base_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
