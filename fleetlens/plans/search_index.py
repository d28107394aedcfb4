"""A stored index of all runs of three letters in the inventory's texts, for searching it again and again.

The index is partitioned by a checksum of the three letters.  A search reads the partition
of the term's first three, and then tests the whole term on the texts found there, so it
never reads the inventory.  For shorter terms all partitions are read.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.lifecycle import ASSET, SEARCH_ASSETS_SQL, SEARCH_COLUMNS
from fleetlens.session import table_dir
from fleetlens.sources.snapshots import read_latest, spread_by, write_snapshot
from fleetlens.sources.tables import scan_tables

LETTERS = 3
PARTS = 64
#: Follows each text, so that its last letters begin a run too.
END = "\0" * (LETTERS - 1)


def write_search_index(assets: DataFrame, index_dir: str, parts: int = PARTS) -> str:
    """Index ``assets`` as a new snapshot under ``index_dir``; searches use the newest one."""
    texts = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.lower(c).alias("text")) for c in SEARCH_COLUMNS)))
    rows = assets.select("id", *ASSET, texts.alias("t")).select("id", *ASSET, "t.*").where(F.col("text").isNotNull())
    at = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)))
    runs = F.array_distinct(F.transform(at, lambda i: F.concat("text", F.lit(END)).substr(i, F.lit(LETTERS))))
    rows = rows.withColumn("run", F.explode(runs)).withColumn("part", (F.crc32(F.col("run").cast("binary")) % parts).cast("int"))
    return write_snapshot(spread_by(rows.withColumn("parts", F.lit(parts)), "part"), index_dir, ["part"])


def search_by_index(spark: SparkSession, index_dir: str, term: str) -> DataFrame:
    """What ``search_assets`` finds in the indexed inventory: assets with ``term`` in one of their texts, in any case."""
    index, term = read_latest(spark, index_dir), term.lower()
    if index is None:
        raise ValueError(f"no search index in {index_dir}")
    first = term[:LETTERS]
    if len(first) == LETTERS:
        parts = index.select("parts").first()
        index = index.where((F.col("part") == zlib.crc32(first.encode()) % (parts["parts"] if parts else PARTS)) & (F.col("run") == first))
    else:
        index = index.where(F.col("run").startswith(first))
    found = index.where(F.col("text").contains(term)).groupBy("id", *ASSET).agg(F.array_sort(F.collect_set("column")).alias("columns"))
    return found.select("id", *ASSET, F.array_join("columns", ",").alias("matched"))


def indexed_asset_search_job(spark: SparkSession, base_dir: str, term: str = "lab") -> DataFrame:
    """Index the inventory anew and search it for ``term``."""
    index_dir = table_dir(spark, "search_index", base_dir)
    write_search_index(*scan_tables(spark, base_dir, "assets"), index_dir)
    return search_by_index(spark, index_dir, term)


INDEXED_ASSET_SEARCH_SQL = SEARCH_ASSETS_SQL
