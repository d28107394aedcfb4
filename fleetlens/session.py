"""Session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every fleetlens job relies on: UTC wall clock (the tables carry
# timestamps without a zone), adaptive execution so joins against the small
# dimension tables become broadcasts only after their size is measured, and
# skew-join splitting for the hot tenant and hot advisory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  Where that is unset, a folder
    in the warehouse, which a cluster shares as well, takes its place.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None) or sc.getCheckpointDir()
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/.work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, table: str, source: str) -> str:
    """Folder of a maintained table built from the dataset at ``source``.

    Each source dataset gets its own copy, so upserts from one dataset never
    mix with rows built from another.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/fleetlens/tables/{table}/{tag}"
