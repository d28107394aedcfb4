"""Training corpus from raw documents: five stages, each over all that the one before it kept.

Low-quality documents go, lines that repeat across documents stay in one of them, documents
left without text go, one document of each near-duplicate group stays, the sources are interleaved by weight,
and the result is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.line_dedup import drop_repeated_lines
from fleetlens.llm.minhash_dedup import near_duplicates
from fleetlens.llm.mixing import mix_documents, mixed_order, tempered_weights
from fleetlens.llm.packing import default_tokenizer, pack_documents
from fleetlens.llm.quality import keep_good
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

SHINGLE_WORDS = 5


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the ``labels`` table accepts."""
    return keep_good(docs, scan_table(spark, sf_dir, "labels"))


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that one with a smaller id holds; ``n_chars`` follows the text.

    A document of which no text is left was a copy of others, and goes.
    """
    document, emptied = F.col("document"), (F.col("n_dropped") > 0) & ~F.col("document.text").rlike(r"[^\x20\x09-\x0D]")
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("document.text").cast(docs.schema["n_chars"].dataType))
    return drop_repeated_lines(docs).where(~emptied).select(document.alias("document")).select("document.*")


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = near_duplicates(docs, words=SHINGLE_WORDS)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    rows = docs.select(F.struct("*").alias("document"))
    return rows.join(gone, F.col("document.doc_id") == F.col("gone_id"), "left_anti").select("document.*")


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, ordered so that each stretch holds the sources by their weights."""
    return mix_documents(docs, tempered_weights(docs))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 2048 tokens, which follow the mixture of the sources."""
    return pack_documents(docs, default_tokenizer(), order=mixed_order(docs, tempered_weights(docs)))


STAGES = [
    ("quality", quality_stage),
    ("repeated lines", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result but the last is written and read again."""
    docs, path = scan_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return STAGES[-1][1](spark, docs, sf_dir)
