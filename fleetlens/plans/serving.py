"""Named serving tables: exact clones of the lake's inventory, matches and findings.

The clones are bucketed by device, so joins between them need no shuffle.  A rebuild writes
new files and then points the name at them; readers of the old ones aren't disturbed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import norm_upper
from fleetlens.operators.differences import differences
from fleetlens.session import run_dir
from fleetlens.sources.tables import scan_table

CLONED = ["assets", "psirts", "field_notices", "finding"]
DEVICE = ["platform_account_id", "serial_number"]
BUCKETS = 16


def serving_table(name: str) -> str:
    """The name under which jobs read the clone of table ``name``."""
    return f"serving_{name}"


def clone_table(df: DataFrame, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``df`` as the serving table of ``name``, in place of an earlier one, and return what is stored.

    Choose ``buckets`` so that one of them fits into a task; tables that are joined need the same number.
    """
    spark, table = df.sparkSession, serving_table(name)
    (df.repartition(buckets, *DEVICE).write.mode("overwrite").format("parquet").bucketBy(buckets, *DEVICE)
     .option("path", run_dir(spark, table)).saveAsTable(table))
    return spark.table(table)


def clone_report(source: DataFrame, clone: DataFrame, name: str) -> DataFrame:
    """Per tenant, the rows of a table and of its clone, and those that one has and the other lacks."""
    return differences(source, clone, "platform_account_id").select(
        F.lit(name).alias("table_name"), "platform_account_id", F.col("old_rows").alias("source_rows"),
        F.col("new_rows").alias("clone_rows"), "missing", "extra")


SERVING_CLONE_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, platform_account_id, count(*) AS source_rows, count(*) AS clone_rows, 0 AS missing, 0 AS extra "
    f"FROM {name} GROUP BY 2" for name in CLONED)


def serving_exposure(assets: DataFrame, psirts: DataFrame, field_notices: DataFrame) -> DataFrame:
    """Per tenant and importance, devices, those with an affected advisory match and those with an active field notice."""
    advised = psirts.where(norm_upper("vulnerability_status") == "VUL").select(*DEVICE).distinct().withColumn("advised", F.lit(True))
    noticed = field_notices.where(~F.coalesce("delete_flag", F.lit(False))).select(*DEVICE).distinct().withColumn("noticed", F.lit(True))
    devices = assets.groupBy(*DEVICE).agg(F.max("importance").alias("importance"))
    return (devices.join(advised, DEVICE, "left").join(noticed, DEVICE, "left").groupBy("platform_account_id", "importance")
            .agg(F.count("*").alias("devices"), F.count("advised").alias("advised"), F.count("noticed").alias("noticed"),
                 F.count_if(F.col("advised") & F.col("noticed")).alias("both")))


SERVING_EXPOSURE_SQL = """
WITH d AS (SELECT platform_account_id, serial_number, max(importance) AS importance FROM assets GROUP BY 1, 2),
a AS (SELECT DISTINCT platform_account_id, serial_number, true AS advised FROM psirts WHERE upper(trim(vulnerability_status)) = 'VUL'),
n AS (SELECT DISTINCT platform_account_id, serial_number, true AS noticed FROM field_notices WHERE delete_flag IS NOT TRUE)
SELECT platform_account_id, importance, count(*) AS devices, count(advised) AS advised, count(noticed) AS noticed,
  count(*) FILTER (advised AND noticed) AS both
FROM d LEFT JOIN a USING (platform_account_id, serial_number) LEFT JOIN n USING (platform_account_id, serial_number) GROUP BY 1, 2
"""


def serving_clone_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clones all four tables, then compares what is stored with the source."""
    reports = []
    for name in CLONED:
        source = scan_table(spark, base_dir, name)
        reports.append(clone_report(source, clone_table(source, name), name))
    return reduce(DataFrame.unionByName, reports)


def serving_exposure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exposure of devices from freshly cloned serving tables, joined bucket by bucket."""
    return serving_exposure(*(clone_table(scan_table(spark, base_dir, name), name) for name in CLONED[:3]))
