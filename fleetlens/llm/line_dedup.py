"""Line de-duplication across documents that can be extended and undone.

A line's key is the line without white space at its ends, with A-Z in lower case.
Keys of at least ``MIN_LENGTH`` code points that occur in several documents are
kept only in the document with the smallest id.

``LineIndex`` holds the state in three append-only tables:

* ``postings``: which document gained or lost which key;
* ``references``: exact counts of the documents holding a key, for repeated keys;
* ``filters``: for each shard of the keys a cuckoo filter of the repeated ones.  Lines are sent to the
  filter of their shard, and the number of shards grows with the repeated keys.

Documents can be inserted and deleted at any time.  A deletion lowers the counts, so
that lines come back once no other document holds them.  The filters are a few
bytes for each repeated key.  They sort out lines that occur once before the exact
counts are joined, which most lines then never reach.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.batches import map_columns, release_memory
from fleetlens.llm.cuckoo import CuckooFilter
from fleetlens.session import run_dir
from fleetlens.sources.snapshots import committed_versions, new_version, snapshot_path
from fleetlens.sources.tables import scan_table

MIN_LENGTH = 10
#: There are 2 ** BITS shards at least, and more as soon as one would hold more repeated keys than this.
BITS, SHARD_KEYS = 6, 1 << 16
#: The lines of a shard are looked up in so many parts, as one line may be in very many documents.
PARTS = 16
BLANKS = b" \t\n\x0b\x0c\r"

POSTING = "key binary, doc_id long, change int"
REFERENCE = "key binary, n_docs long, keep_id long, was_docs long, version string"
FILTER = "bits int, shard int, tables array<binary>"


def line_key(line: bytes) -> bytes | None:
    """Hash of a line's key, or None if the key is too short."""
    bare = line.strip(BLANKS).lower()
    if len(bare) < MIN_LENGTH or len(bare) < 4 * MIN_LENGTH and len(bare.decode("utf-8", "replace")) < MIN_LENGTH:
        return None
    return hashlib.blake2b(bare, digest_size=16).digest()


def _hashes(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def shard_of(key: str, bits: int) -> Column:
    """The shard of a key: the last bits of its last three bytes."""
    return (F.conv(F.hex(F.substring(key, -3, 3)), 16, 10).cast("int") % (1 << bits)).alias("shard")


class LineIndex:
    """The lines of a changing collection of documents, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, table: str, schema: str, versions: list[str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(snapshot_path(f"{self.path}/{table}", v) for v in versions))

    def insert(self, docs: DataFrame) -> None:
        """Add documents (``doc_id``, ``text``).  An id that is held already must be deleted first."""
        self._update(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out again; their texts must be those that were inserted."""
        self._update(docs, -1)

    def _update(self, docs: DataFrame, change: int) -> None:
        # The filters are written last: an update counts from then on, and one that broke off never does.
        earlier, version = committed_versions(self.spark, f"{self.path}/filters"), new_version()

        def make():
            def apply(ids, texts):
                rows = [(i, k) for i, t in zip(ids, texts, strict=True)
                        for k in {line_key(x) for x in (t or b"").split(b"\n")} - {None}]
                return {"key": [k for _, k in rows], "doc_id": [i for i, _ in rows], "change": [change] * len(rows)}
            return apply
        map_columns(docs.select("doc_id", F.col("text").cast("binary")), make, POSTING).write.parquet(
            snapshot_path(f"{self.path}/postings", version))

        new = self._read("postings", POSTING, [version]).withColumn("was", F.lit(0))
        if earlier:
            old = self._read("postings", POSTING, earlier).withColumn("was", F.col("change"))
            new = new.unionByName(old.join(new.select("key").distinct(), "key", "left_semi"))
        held = new.groupBy("key", "doc_id").agg(F.sum("change").alias("now"), F.sum("was").alias("was"))
        counts = held.groupBy("key").agg(
            F.count_if(F.col("now") > 0).alias("n_docs"), F.min(F.when(F.col("now") > 0, F.col("doc_id"))).alias("keep_id"),
            F.count_if(F.col("was") > 0).alias("was_docs")).where("n_docs > 1 or was_docs > 1")
        counts.withColumn("version", F.lit(version)).write.parquet(snapshot_path(f"{self.path}/references", version))

        filters = self._read("filters", FILTER, earlier[-1:])
        held = self._read("references", REFERENCE, [*earlier, version]).where("n_docs > 1").count()
        old_bits = getattr(filters.first(), "bits", BITS)
        bits = max(old_bits, (held // SHARD_KEYS).bit_length())
        moved = (self._read("references", REFERENCE, [version]).where("(n_docs > 1) != (was_docs > 1)")
                 .select(shard_of("key", bits), "key", (F.col("n_docs") > 1).alias("repeats")))
        if change < 0 or bits > old_bits:
            # A filter can't tell its keys apart, so one that loses keys or is divided is made anew from the exact counts.
            stay = self.references().select(shard_of("key", bits), "key", F.lit(True).alias("repeats"))
            if bits > old_bits:
                filters = filters.limit(0)
            else:
                stay = stay.join(moved.where("not repeats").select("shard").distinct(), "shard", "left_semi")
            moved = moved.unionByName(stay.join(moved.select("key"), "key", "left_anti"))

        def renew(shard: tuple, old: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
            repeats = moved["repeats"].astype(bool)
            made = CuckooFilter(list(old["tables"].iloc[0]) if len(old) and repeats.all() else None)
            made.add(_hashes(moved["key"][repeats]))
            return pd.DataFrame({"bits": [bits], "shard": [int(shard[0])], "tables": [made.dump()]})
        filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(renew, FILTER).write.parquet(
            snapshot_path(f"{self.path}/filters", version))

    def references(self) -> DataFrame:
        """Exact counts now: ``key, n_docs, keep_id`` of each key that several documents hold."""
        versions = committed_versions(self.spark, f"{self.path}/filters")
        newest = self._read("references", REFERENCE, versions)
        if len(versions) > 1:
            newest = newest.groupBy("key").agg(F.max(F.struct("version", "n_docs", "keep_id")).alias("last")).select("key", "last.*")
        return newest.where("n_docs > 1").select("key", "n_docs", "keep_id")

    def maybe_repeated(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` (``key``, ``doc_id``) that the filters can't rule out."""
        filters = self._read("filters", FILTER, committed_versions(self.spark, f"{self.path}/filters")[-1:])
        bits = getattr(filters.first(), "bits", BITS)

        def look_up(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if keys.empty or held.empty:
                return keys[:0][["key", "doc_id"]]
            return keys[CuckooFilter(list(held["tables"].iloc[0])).contains(_hashes(keys["key"]))][["key", "doc_id"]]
        asked = keys.select("key", "doc_id", shard_of("key", bits), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
        spread = filters.select("shard", "tables", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
        return asked.groupBy("shard", "part").cogroup(spread.groupBy("shard", "part")).applyInPandas(look_up, "key binary, doc_id long")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Take repeated lines out of documents that are in the index.

        Returns ``document`` (a struct of all columns, with the new ``text``),
        ``n_lines`` (before) and ``n_dropped``.  All documents stay, even if no line
        does.  A null text counts as one empty line and becomes an empty text.  Rows
        that share an id count as one document; a null id yields to any other.
        """
        postings = self._read("postings", POSTING, committed_versions(self.spark, f"{self.path}/filters"))
        repeated = self.maybe_repeated(postings.where("change > 0").select("key", "doc_id")).join(self.references(), "key")
        drops = (repeated.where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
                 .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("keys")))
        rows = docs.select(F.struct("*").alias("document")).join(drops, F.col("document.doc_id").eqNullSafe(F.col("id")), "left")

        @F.pandas_udf("text binary, n_lines long, n_dropped long")
        def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
            out = []
            for text, drop in zip(texts, keys, strict=True):
                lines = (text or b"").split(b"\n")
                gone = set() if drop is None else set(drop)
                kept = [x for x in lines if line_key(x) not in gone] if gone else lines
                out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
            release_memory()
            return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])
        made = rows.withColumn("made", without(F.col("document.text").cast("binary"), F.col("keys")))
        return made.select(F.col("document").withField("text", F.col("made.text").cast("string")).alias("document"),
                           "made.n_lines", "made.n_dropped")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Index ``docs`` anew and take their repeated lines out; returns what ``LineIndex.clean`` does."""
    index = LineIndex(docs.sparkSession, run_dir(docs.sparkSession, "line_index"))
    index.insert(docs)
    return index.clean(docs)


def line_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its lines, those dropped, and a digest of the text that stays."""
    cleaned = drop_repeated_lines(scan_table(spark, base_dir, "documents"))
    return cleaned.select("document.doc_id", "n_lines", "n_dropped",
                          F.sha2(F.col("document.text").cast("binary"), 256).alias("kept_sha256"))
