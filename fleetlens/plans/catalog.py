"""Schema drift between the columns serving views declare in code and those found live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if
from fleetlens.sources.tables import scan_tables


def catalog_drift(column_catalog: DataFrame) -> DataFrame:
    """Per view: shared, declared-only and live-only column names, and shared names whose type differs."""
    per_name = (column_catalog
                .select("table_name", "catalog", F.lower(F.trim("column_name")).alias("name"),
                        F.lower("data_type").alias("t"))
                .groupBy("table_name", "name")
                .agg(F.array_sort(F.collect_set(F.when(F.col("catalog") == "declared", F.col("t")))).alias("d"),
                     F.array_sort(F.collect_set(F.when(F.col("catalog") == "live", F.col("t")))).alias("l")))
    has_d, has_l = F.size("d") > 0, F.size("l") > 0
    return per_name.groupBy("table_name").agg(
        count_if(has_d & has_l).alias("shared"),
        count_if(has_d & ~has_l).alias("declared_only"),
        count_if(~has_d & has_l).alias("live_only"),
        count_if(has_d & has_l & (F.col("d") != F.col("l"))).alias("type_mismatch"))


CATALOG_DRIFT_SQL = """
WITH n AS (SELECT table_name, lower(trim(column_name)) AS name,
  list_sort(list_distinct(list(lower(data_type)) FILTER (WHERE catalog = 'declared'))) AS d,
  list_sort(list_distinct(list(lower(data_type)) FILTER (WHERE catalog = 'live'))) AS l
  FROM column_catalog GROUP BY 1, 2)
SELECT table_name,
  count(*) FILTER (WHERE coalesce(len(d), 0) > 0 AND coalesce(len(l), 0) > 0) AS shared,
  count(*) FILTER (WHERE coalesce(len(d), 0) > 0 AND coalesce(len(l), 0) = 0) AS declared_only,
  count(*) FILTER (WHERE coalesce(len(d), 0) = 0 AND coalesce(len(l), 0) > 0) AS live_only,
  count(*) FILTER (WHERE coalesce(len(d), 0) > 0 AND coalesce(len(l), 0) > 0 AND d <> l) AS type_mismatch
FROM n GROUP BY 1
"""


def catalog_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_drift(*scan_tables(spark, base_dir, "column_catalog"))
