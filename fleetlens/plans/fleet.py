"""Fleet-wide directories, group comparisons and management reports built from several tables.

A device is (platform_account_id, serial_number).  Facts are first reduced to one row
per device and group, with map-side combining, and then counted, so repeated rows and
hot tenants cost no more than their distinct devices.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import DEFAULT_AS_OF, date_bucket, in_range, shift_months
from fleetlens.functions.numeric import count_if
from fleetlens.functions.text import norm_lower, norm_upper
from fleetlens.plans.compliance import RATINGS_CTE, asset_rating, is_failure, latest_execution
from fleetlens.session import table_dir
from fleetlens.sources.snapshots import spread_by, write_snapshot
from fleetlens.sources.tables import scan_tables

DEVICE = ["platform_account_id", "serial_number"]
# Worst first.
SEVERITIES = ["critical", "high", "medium", "low", "informational"]


def severity_order(c: Column) -> Column:
    """5 for critical down to 1 for informational, 0 for any other name."""
    return reduce(lambda out, s: F.when(c == s[1], 5 - s[0]).otherwise(out), enumerate(SEVERITIES), F.lit(0))


# ------------------------------------------------------- device directory

def advisory_device_directory(psirts: DataFrame, bulletins: DataFrame, assets: DataFrame) -> DataFrame:
    """Every device hit by every advisory, under the advisory's public id and worst severity.

    Devices missing from the inventory stay, with null names.
    """
    named = bulletins.select("psirt_id", "advisory_id", F.nullif(norm_lower("severity_level_name"), F.lit("")).alias("s"))
    worst = named.groupBy("advisory_id").agg(F.max(F.struct(severity_order(F.col("s")).alias("o"), "s")).alias("w"))
    ids = named.where(F.col("psirt_id").isNotNull()).select("psirt_id", "advisory_id").distinct()
    status = norm_upper("vulnerability_status")
    hits = (psirts.select("psirt_id", *DEVICE, F.when(status == "VUL", 2).when(status == "POTVUL", 1).alias("r"))
            .join(ids, "psirt_id").groupBy("advisory_id", *DEVICE).agg(F.max("r").alias("r")))
    names = (assets.groupBy(*DEVICE).agg(F.min(F.struct("id", "hostname", "product_name", "location")).alias("a"))
             .select(*DEVICE, "a.hostname", "a.product_name", "a.location"))
    return (hits.join(worst, "advisory_id").join(names, DEVICE, "left")
            .select("advisory_id", *DEVICE, F.col("w.s").alias("severity"),
                    F.when(F.col("r") == 2, "VUL").when(F.col("r") == 1, "POTVUL").alias("status"),
                    "hostname", "product_name", "location"))


_ORDER_SQL = ("CASE s WHEN 'critical' THEN 5 WHEN 'high' THEN 4 WHEN 'medium' THEN 3 WHEN 'low' THEN 2 "
              "WHEN 'informational' THEN 1 ELSE 0 END")
ADVISORY_DEVICE_DIRECTORY_SQL = f"""
WITH n AS (SELECT psirt_id, advisory_id, nullif(lower(trim(severity_level_name)), '') AS s FROM bulletins),
w AS (SELECT advisory_id, s AS severity FROM n
      QUALIFY row_number() OVER (PARTITION BY advisory_id ORDER BY {_ORDER_SQL} DESC, s DESC NULLS LAST) = 1),
h AS (SELECT advisory_id, platform_account_id, serial_number,
        max(CASE upper(trim(vulnerability_status)) WHEN 'VUL' THEN 2 WHEN 'POTVUL' THEN 1 END) AS r
      FROM psirts JOIN (SELECT DISTINCT psirt_id, advisory_id FROM n) USING (psirt_id) GROUP BY ALL),
a AS (SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY platform_account_id, serial_number ORDER BY id) = 1)
SELECT h.advisory_id, h.platform_account_id, h.serial_number, w.severity,
       CASE r WHEN 2 THEN 'VUL' WHEN 1 THEN 'POTVUL' END AS status, a.hostname, a.product_name, a.location
FROM h JOIN w USING (advisory_id) LEFT JOIN a USING (platform_account_id, serial_number)
"""


def advisory_device_directory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the directory partitioned by severity, so one severity is read alone, and return it."""
    rows = advisory_device_directory(*scan_tables(spark, base_dir, "psirts", "bulletins", "assets"))
    path = write_snapshot(spread_by(rows, "severity"), table_dir(spark, "advisory_devices", base_dir), ["severity"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# ----------------------------------------------------------- advisory reach

def advisory_reach(bulletins: DataFrame, psirts: DataFrame, software: str = "netos", prefix: str = "fsa-") -> DataFrame:
    """Devices hit by each advisory of medium or higher severity for one software line; 0 when none is."""
    kept = (bulletins.where(F.lower("headline_name").contains(software) & F.col("advisory_id").startswith(prefix)
                            & ~norm_lower("severity_level_name").isin("low", "informational"))
            .select("psirt_id", "advisory_id").distinct())
    devices = psirts.join(kept, "psirt_id", "left_semi").groupBy("psirt_id", *DEVICE).agg(F.max("updated_at").alias("at"))
    reach = devices.groupBy("psirt_id").agg(F.count("*").alias("devices"), F.max("at").alias("last_match"))
    return kept.join(reach, "psirt_id", "left").select(
        "psirt_id", "advisory_id", F.coalesce("devices", F.lit(0)).alias("devices"), "last_match")


ADVISORY_REACH_SQL = """
SELECT b.psirt_id, b.advisory_id,
       count(DISTINCT CASE WHEN p.psirt_id IS NOT NULL THEN (p.platform_account_id, p.serial_number) END) AS devices,
       max(p.updated_at) AS last_match
FROM (SELECT DISTINCT psirt_id, advisory_id FROM bulletins
      WHERE contains(lower(headline_name), 'netos') AND starts_with(advisory_id, 'fsa-')
        AND lower(trim(severity_level_name)) NOT IN ('low', 'informational')) b
LEFT JOIN psirts p USING (psirt_id) GROUP BY 1, 2
"""


def advisory_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisory_reach(*scan_tables(spark, base_dir, "bulletins", "psirts"))


# ------------------------------------------------------------ group profile

GROUPINGS = ["software_type", "partner_name", "location", "data_source"]


def matched_devices(psirts: DataFrame, bulletins: DataFrame, severities: list[str]) -> DataFrame:
    """Distinct devices with a match, of any status, to an advisory of one of ``severities``."""
    ids = bulletins.where(norm_lower("severity_level_name").isin(severities)).select("psirt_id")
    return psirts.join(ids, "psirt_id", "left_semi").select(*DEVICE).distinct()


def fleet_group_profile(assets: DataFrame, psirts: DataFrame, bulletins: DataFrame,
                        dimensions: list[str] = GROUPINGS, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and value of each of ``dimensions``, devices by support, coverage and serious advisories.

    ``dimensions`` may name any text columns of the inventory.
    """
    year = shift_months(as_of, 12)
    exposed = matched_devices(psirts, bulletins, ["critical", "high"]).withColumn("hit", F.lit(True))
    flags = {"past_support": in_range("last_date_of_support", None, as_of),
             "ending_support": in_range("last_date_of_support", as_of, year),
             "not_covered": F.col("coverage_status") == "NOT_COVERED"}
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.nullif(F.trim(d), F.lit("")).alias("value"))
                                 for d in dimensions]))
    device = (assets.select(*DEVICE, values.alias("g"), *[c.alias(n) for n, c in flags.items()])
              .groupBy(*DEVICE, "g.dimension", "g.value").agg(*[F.max(n).alias(n) for n in flags])
              .join(exposed, DEVICE, "left"))
    return device.groupBy("platform_account_id", "dimension", "value").agg(
        F.count("*").alias("devices"), *[count_if(F.col(n)).alias(n) for n in flags], count_if(F.col("hit")).alias("exposed"))


FLEET_GROUP_PROFILE_SQL = """
WITH g AS (""" + " UNION ALL ".join(
    f"SELECT *, '{d}' AS dimension, nullif(trim({d}), '') AS value FROM assets" for d in GROUPINGS) + """),
x AS (SELECT DISTINCT platform_account_id, serial_number, true AS hit FROM psirts
      WHERE psirt_id IN (SELECT psirt_id FROM bulletins WHERE lower(trim(severity_level_name)) IN ('critical', 'high')))
SELECT g.platform_account_id, dimension, value, count(DISTINCT serial_number) AS devices,
  count(DISTINCT serial_number) FILTER (last_date_of_support < TIMESTAMP '2026-04-01') AS past_support,
  count(DISTINCT serial_number) FILTER (last_date_of_support >= TIMESTAMP '2026-04-01'
                                        AND last_date_of_support < TIMESTAMP '2027-04-01') AS ending_support,
  count(DISTINCT serial_number) FILTER (coverage_status = 'NOT_COVERED') AS not_covered,
  count(DISTINCT serial_number) FILTER (hit) AS exposed
FROM g LEFT JOIN x USING (platform_account_id, serial_number) GROUP BY 1, 2, 3
"""


def fleet_group_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fleet_group_profile(*scan_tables(spark, base_dir, "assets", "psirts", "bulletins"))


# -------------------------------------------------------- management report

SUPPORT_ITEMS = ["past", "next_12_months", "later", "unknown"]
RATING_ITEMS = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE"]


def _all_items(tenants: DataFrame, counts: DataFrame, section: str, items: list[str]) -> DataFrame:
    """Every tenant with every item in the order given, 0 where ``counts`` has none."""
    listed = tenants.select("platform_account_id", F.posexplode(F.array(*map(F.lit, items))).alias("at", "item"))
    return listed.join(counts, ["platform_account_id", "item"], "left").select(
        "platform_account_id", F.lit(section).alias("section"), "item", (F.col("at") + 1).alias("position"),
        F.coalesce("devices", F.lit(0)).alias("devices"))


def _most_devices(tenants: DataFrame, hits: DataFrame, section: str, k: int) -> DataFrame:
    """Per tenant the ``k`` items with most devices; ``hits`` holds one row per tenant, item and device."""
    order = Window.partitionBy("platform_account_id").orderBy(F.desc("devices"), "item")
    return (hits.distinct().groupBy("platform_account_id", "item").agg(F.count("*").alias("devices"))
            .join(tenants, "platform_account_id", "left_semi")
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("platform_account_id", F.lit(section).alias("section"), "item", "position", "devices"))


def management_report(assets: DataFrame, psirts: DataFrame, bulletins: DataFrame, finding: DataFrame,
                      as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Per tenant: devices by support status and by rating, top critical advisories and most failed rules."""
    tenants, year = assets.select("platform_account_id").distinct(), shift_months(as_of, 12)
    key = ["platform_account_id", "item"]
    ends = assets.groupBy(*DEVICE).agg(F.min("last_date_of_support").alias("end"))
    bucket = date_bucket("end", [("past", None, as_of), ("next_12_months", as_of, year), ("later", year, None)], "unknown")
    support = ends.groupBy("platform_account_id", bucket.alias("item")).agg(F.count("*").alias("devices"))
    rating = asset_rating(finding).groupBy("platform_account_id", F.col("rating").alias("item")).agg(F.count("*").alias("devices"))
    critical = (bulletins.where(norm_lower("severity_level_name") == "critical")
                .select("psirt_id", F.col("advisory_id").alias("item")).distinct())
    advisories = psirts.join(critical, "psirt_id").select(*key, "serial_number")
    rules = latest_execution(finding).where(is_failure()).select(
        "platform_account_id", F.col("source_id").alias("item"), "serial_number")
    return (_all_items(tenants, support, "support", SUPPORT_ITEMS)
            .unionByName(_all_items(tenants, rating, "rating", RATING_ITEMS))
            .unionByName(_most_devices(tenants, advisories, "advisory", k))
            .unionByName(_most_devices(tenants, rules, "rule", k)))


def report_documents(report: DataFrame) -> DataFrame:
    """One row per tenant holding all sections of its report in order."""
    line = F.struct("section", "position", "item", "devices")
    return report.groupBy("platform_account_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))


MANAGEMENT_REPORT_BUILD_SQL = RATINGS_CTE.rstrip() + """,
tn AS (SELECT DISTINCT platform_account_id FROM assets),
d AS (SELECT platform_account_id, serial_number, min(last_date_of_support) AS e FROM assets GROUP BY 1, 2),
c AS (SELECT platform_account_id, 'support' AS section, CASE WHEN e IS NULL THEN 'unknown' WHEN e < TIMESTAMP '2026-04-01'
        THEN 'past' WHEN e < TIMESTAMP '2027-04-01' THEN 'next_12_months' ELSE 'later' END AS item FROM d
      UNION ALL SELECT platform_account_id, 'rating', rating FROM rated),
i(section, item, position) AS (VALUES ('support', 'past', 1), ('support', 'next_12_months', 2), ('support', 'later', 3),
  ('support', 'unknown', 4), ('rating', 'CRITICAL', 1), ('rating', 'HIGH', 2), ('rating', 'MEDIUM', 3), ('rating', 'LOW', 4),
  ('rating', 'NONE', 5)),
h AS (SELECT p.platform_account_id, 'advisory' AS section, advisory_id AS item, count(DISTINCT serial_number) AS devices
      FROM psirts p JOIN bulletins b ON p.psirt_id = b.psirt_id AND lower(trim(severity_level_name)) = 'critical'
      GROUP BY 1, 2, 3
      UNION ALL SELECT platform_account_id, 'rule', source_id, count(DISTINCT serial_number) FROM f
      WHERE finding_status = 'VIOLATED' GROUP BY 1, 2, 3)
SELECT tn.platform_account_id, i.section, i.item, i.position, count(c.item) AS devices
FROM tn CROSS JOIN i LEFT JOIN c ON c.platform_account_id = tn.platform_account_id AND c.section = i.section AND c.item = i.item
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT platform_account_id, section, item, n, devices FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_account_id, section ORDER BY devices DESC, item) AS n
  FROM h WHERE platform_account_id IN (SELECT platform_account_id FROM tn)) WHERE n <= 5
"""


def management_report_build_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report table and, from it, one JSON document per tenant; return the table."""
    rows = management_report(*scan_tables(spark, base_dir, "assets", "psirts", "bulletins", "finding"))
    out = table_dir(spark, "management_report", base_dir)
    report = spark.read.schema(rows.schema).parquet(write_snapshot(rows, f"{out}/lines"))
    write_snapshot(report_documents(report), f"{out}/documents", fmt="json")
    return report
