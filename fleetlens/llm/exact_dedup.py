"""Exact de-duplication of documents by content hash, with a byte comparison inside each group.

Texts count as equal when they are identical after removing white space
(space, tab, line feed, vertical tab, form feed, carriage return).  A 128-bit
hash of what is left finds the groups; copies then have their bytes compared, so
two different texts that share a hash are never merged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_columns
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

BLANKS = b" \t\n\x0b\x0c\r"


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, hash, text_sha256, length`` of every document; a null text counts as empty.

    ``hash`` is the 128-bit hash of the text without white space, ``length`` the
    number of code points of the whole text.
    """
    def make():
        def apply(ids, texts):
            bare = [(t or "").encode().translate(None, BLANKS) for t in texts]
            return {"doc_id": ids,
                    "hash": [hashlib.md5(b).digest() for b in bare],
                    "text_sha256": [hashlib.sha256(b).hexdigest() for b in bare],
                    "length": [len(t or "") for t in texts]}
        return apply
    return map_columns(docs.select("doc_id", "text"), make,
                       "doc_id long, hash binary, text_sha256 string, length long")


def clashing_hashes(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Hashes that stand for more than one text, found by comparing bytes.

    Only documents whose hash occurs again are read.  Grouping by the text itself
    compares bytes, and merges copies within each task before anything is
    shuffled, so a group of any size leaves one row per task.
    """
    again = prints.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    members = prints.join(again, "hash").select(F.col("doc_id").alias("member_id"), "hash").distinct()
    text = F.translate(F.coalesce("text", F.lit("")), BLANKS.decode(), "")
    texts = (docs.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("member_id")))
             .select("hash", text.alias("bare")).distinct())
    return texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which copy of each text stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  One row comes back
    for each input row.  Of equal texts the one with the most code points stays,
    then the smallest ``doc_id``; null and blank texts are equal to each other.
    Rows repeated under one ``doc_id`` count in ``group_size`` and share their
    verdict.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "exact_dedup")
    fingerprints(docs).write.parquet(path)
    prints = spark.read.parquet(path)
    clashing = clashing_hashes(docs, prints).withColumn("clash", F.lit(True))
    # A clashing hash is replaced by the longer one, so its texts part again.
    keyed = (prints.join(clashing, "hash", "left")
             .withColumn("key", F.when(F.col("clash"), F.col("text_sha256")).otherwise(F.hex("hash")))
             .drop("hash", "clash"))
    groups = keyed.groupBy("key").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id")).alias("best"))
    groups = groups.select("key", "group_size", F.col("best.doc_id").alias("keep_id"))
    return keyed.join(groups, "key").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(scan_table(spark, base_dir, "documents"))
