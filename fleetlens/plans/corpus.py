"""Retrieval corpus: one JSON document per advisory, with the number of assets it hits.

Bulletins are a dimension (one row per advisory, a few repeats), so the
per-advisory pick of the first row is a small aggregation; the asset count
is a distinct count over the match table, reduced to distinct
(advisory, asset) keys before grouping by advisory so the hot advisory is
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import table_dir
from fleetlens.sources.snapshots import write_snapshot
from fleetlens.sources.tables import scan_tables

ORDER_FIELDS = ["advisory_id", "headline_name", "summary_text", "cve_id"]
OTHER_FIELDS = ["severity_level_name", "cvss_score"]


def cve_list(c: Column) -> Column:
    """Sorted distinct trimmed non-empty items of a comma list (null stays null)."""
    items = F.filter(F.transform(F.split(c, ","), lambda x: F.trim(x)), lambda x: x != "")
    return F.array_sort(F.array_distinct(items))


def first_bulletins(bulletins: DataFrame) -> DataFrame:
    """Per advisory, the fields of its first row by advisory id, headline, summary, CVE list (nulls last)."""
    key = []
    for f in ORDER_FIELDS + OTHER_FIELDS:
        key += [F.col(f).isNull().alias(f"{f}_null"), F.col(f).alias(f)]
    first = (bulletins.where(F.col("psirt_id").isNotNull())
             .groupBy("psirt_id").agg(F.min(F.struct(*key)).alias("b")))
    return first.select("psirt_id", *[F.col(f"b.{f}").alias(f) for f in ORDER_FIELDS + OTHER_FIELDS])


def corpus_documents(bulletins: DataFrame, psirts: DataFrame) -> DataFrame:
    counts = (psirts.where(F.col("psirt_id").isNotNull())
              .select("psirt_id", "platform_account_id", "serial_number").distinct()
              .groupBy("psirt_id").agg(F.count(F.lit(1)).alias("asset_count")))
    docs = (first_bulletins(bulletins).join(counts, "psirt_id", "left")
            .withColumn("asset_count", F.coalesce("asset_count", F.lit(0))))
    body = F.to_json(F.struct("psirt_id", "advisory_id", "headline_name", "summary_text",
                              cve_list(F.col("cve_id")).alias("cve_ids"), "cvss_score", "asset_count"),
                     {"ignoreNullFields": "false"})
    return docs.select("psirt_id", "advisory_id", "headline_name", "cve_id", "severity_level_name",
                       "asset_count", body.alias("body"))


# The same documents in DuckDB; ``body`` compares as parsed JSON.
CORPUS_DOCUMENTS_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY psirt_id ORDER BY
             advisory_id NULLS LAST, headline_name NULLS LAST, summary_text NULLS LAST, cve_id NULLS LAST,
             severity_level_name NULLS LAST, cvss_score NULLS LAST) AS n FROM bulletins) WHERE n = 1),
c AS (SELECT psirt_id, count(DISTINCT (platform_account_id, serial_number)) AS asset_count FROM psirts GROUP BY 1)
SELECT b.psirt_id, advisory_id, headline_name, cve_id, severity_level_name, coalesce(c.asset_count, 0) AS asset_count,
  json_object('psirt_id', b.psirt_id, 'advisory_id', advisory_id, 'headline_name', headline_name,
    'summary_text', summary_text,
    'cve_ids', CASE WHEN cve_id IS NOT NULL THEN list_sort(list_distinct(list_filter(
       list_transform(string_split(cve_id, ','), lambda x: trim(x)), lambda x: x <> ''))) END,
    'cvss_score', cvss_score, 'asset_count', coalesce(c.asset_count, 0))::VARCHAR AS body
FROM b LEFT JOIN c USING (psirt_id)
"""


def build_corpus(spark: SparkSession, bulletins: DataFrame, psirts: DataFrame, out_dir: str) -> DataFrame:
    docs = corpus_documents(bulletins, psirts)
    path = write_snapshot(docs, out_dir)
    return spark.read.schema(docs.schema).parquet(path)


def corpus_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    bulletins, psirts = scan_tables(spark, base_dir, "bulletins", "psirts")
    return build_corpus(spark, bulletins, psirts, table_dir(spark, "advisory_corpus", base_dir))
