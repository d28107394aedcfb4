"""Row-by-row differences between two tables, looking only where their digests differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from fleetlens.session import run_dir

#: Each group is cut into so many parts, which are compared by themselves.
PARTS = 64


def row_hash(df: DataFrame, salt: int) -> Column:
    """64 bits of all columns; null differs from any value, and its place counts."""
    nested = {f.name for f in df.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))}
    held = [F.to_json(f"`{c}`") if c in nested else F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(F.lit(salt), *(x for c in held for x in (c.isNull(), c)))


def compared_ranges(old: DataFrame, new: DataFrame, ranges: list[str]) -> DataFrame:
    """Every range of either table with ``same``: whether both hold the same rows there, repeats included.

    ``ranges`` are the columns that make up a range.  Both tables have the same columns.  Only a
    count and sums of hashes for each range are shuffled, whatever the tables' size.
    """
    def digest(df: DataFrame, side: int) -> DataFrame:
        hashes = [F.sum(row_hash(df, salt).cast("decimal(38,0)") * side).alias(f"h{salt}") for salt in (1, 2)]
        return df.groupBy(*ranges).agg((F.count("*") * side).alias("n"), *hashes)
    both = digest(old, 1).unionByName(digest(new.select(old.columns), -1)).groupBy(*ranges).agg(*(F.sum(c).alias(c) for c in ("n", "h1", "h2")))
    return both.select(*ranges, ((F.col("n") == 0) & (F.col("h1") == 0) & (F.col("h2") == 0)).alias("same"))


def differences(old: DataFrame, new: DataFrame, group: str) -> DataFrame:
    """Per value of ``group``: ``old_rows``, ``new_rows``, and the rows ``missing`` in ``new`` and ``extra`` there.

    Both tables have the same columns.  Repeated rows count each time, and null equals null.  Each
    group is cut into parts by the rows' hashes, and only parts whose counts or sums of hashes differ are
    compared row by row; for tables that agree no row is shuffled.
    """
    spark, path = old.sparkSession, run_dir(old.sparkSession, "differences")
    part = F.pmod(row_hash(old, 0), F.lit(PARTS)).alias("_part")
    sides = [df.select("*", F.lit(side).alias("_side"), part) for df, side in ((old, 1), (new.select(old.columns), -1))]

    def digest(df: DataFrame) -> DataFrame:
        hashes = [F.sum(row_hash(old, salt).cast("decimal(38,0)") * F.col("_side")).alias(f"h{salt}") for salt in (1, 2)]
        return df.groupBy(F.col(group).alias("group"), F.col("_part").alias("part")).agg(
            F.count_if(F.col("_side") == 1).alias("old_rows"), F.count_if(F.col("_side") == -1).alias("new_rows"), *hashes)
    digest(sides[0]).unionByName(digest(sides[1])).groupBy("group", "part").agg(
        *(F.sum(c).alias(c) for c in ("old_rows", "new_rows", "h1", "h2"))).write.parquet(path)
    digests = spark.read.parquet(path)
    counts = digests.groupBy("group").agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))
    suspect = digests.where("old_rows != new_rows or h1 != 0 or h2 != 0").select("group", "part")
    if suspect.isEmpty():
        return counts.select(F.col("group").alias(group), "old_rows", "new_rows", F.lit(0).cast("long").alias("missing"), F.lit(0).cast("long").alias("extra"))
    rows = sides[0].unionByName(sides[1])
    rows = rows.join(suspect, F.col(group).eqNullSafe(F.col("group")) & (F.col("_part") == F.col("part")), "left_semi")
    uneven = rows.groupBy(*(f"`{c}`" for c in old.columns)).agg(F.sum("_side").alias("_more")).groupBy(F.col(group).alias("of")).agg(
        F.sum(F.greatest("_more", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("extra"))
    return counts.join(uneven, F.col("group").eqNullSafe(F.col("of")), "left").select(
        F.col("group").alias(group), "old_rows", "new_rows", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("missing", "extra")))
