"""Versioned Parquet snapshots: whole-table replacement and keyed upserts without partial reads.

A table is a folder of snapshot folders ``v=<version>``.  A writer always
writes a complete new snapshot; Spark's file commit protocol makes the
folder appear only when every task has committed, so a reader that opens
the newest committed snapshot never sees a partial table, and a job that
dies mid-write leaves nothing a reader would pick.  Nothing is deleted:
old snapshots stay for audit and rollback, and their cleanup is left to the
table's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "v="


def new_version() -> str:
    """Sortable, unique snapshot version: zero-padded epoch milliseconds plus a random tag."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Versions of the table whose write has committed (a ``_SUCCESS`` marker is present)."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name[len(SNAPSHOT_PREFIX):])
    return sorted(out)


def snapshot_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/{SNAPSHOT_PREFIX}{version}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                   version: str | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new snapshot of the table; returns the snapshot's path."""
    path = snapshot_path(table_dir, version or new_version())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest committed snapshot of the table, or None when it has none yet."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snapshot_path(table_dir, versions[-1]))


def upsert_snapshot(spark: SparkSession, updates: DataFrame, table_dir: str,
                    key: list[str]) -> str:
    """New snapshot = ``updates`` plus every current row whose key ``updates`` lacks.

    Rows of ``updates`` replace current rows with the same key; absent keys
    stay.  Applying the same updates again yields the same table.  Updates that hold
    a key twice are refused, as it would be left open which row counts.  The
    anti-join shuffles both sides on the key, so neither side is collected.
    """
    if repeated := updates.groupBy(*key).count().where("count > 1").first():
        raise ValueError(f"the updates hold {tuple(repeated)[:-1]} {repeated['count']} times")
    current = read_latest(spark, table_dir, updates.schema)
    merged = updates if current is None else updates.unionByName(
        current.select(*updates.columns).join(updates.select(*key), key, "left_anti"))
    return write_snapshot(merged, table_dir)


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """Bring each ``key`` value's rows together for a table partitioned by ``key``.

    Spark splits a value with very many rows (a hot tenant) over as many tasks
    as its size asks for, and joins small ones.
    """
    return df.hint("rebalance", key)
