"""Advisory and field-notice exposure of the fleet.

Grain rules used throughout:

* an asset is (platform_account_id, serial_number): a serial can exist in
  two tenants, so joins and distinct counts always carry both columns;
* match tables hold exact repeats and both statuses for one pair, so every
  count is a distinct count over de-duplicated keys, never a sum of
  per-row counters;
* bulletins and notice bulletins are small dimensions whose size does not
  grow with the fleet; joins against them are planned by adaptive
  execution, which broadcasts them once their measured size allows.

Heavy aggregations first reduce to distinct keys (a shuffle on the full
key, which spreads the hot tenant and hot advisory evenly) and only then
group by the coarser key, where map-side partial aggregation has already
collapsed each hot group to one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import DEFAULT_AS_OF, in_range, parse_iso, shift_months, whole_days
from fleetlens.functions.numeric import count_if, percent
from fleetlens.functions.text import contains_word, norm_lower, norm_upper
from fleetlens.operators.differences import compared_ranges
from fleetlens.session import run_dir
from fleetlens.sources.snapshots import spread_by
from fleetlens.sources.tables import scan_tables

ASSET = ["platform_account_id", "serial_number"]
HOT_TENANT = "PA-7F3A0C11"


# ---------------------------------------------------------------- helpers

def asset_keys(assets: DataFrame) -> DataFrame:
    """Distinct inventory assets."""
    return assets.select(*ASSET).where(F.col("serial_number").isNotNull()).distinct()


def matched_assets(psirts: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Distinct assets with a match to a known advisory id, optionally of given statuses."""
    m = psirts.where(F.col("psirt_id").isNotNull())
    if statuses is not None:
        m = m.where(norm_upper("vulnerability_status").isin([s.upper() for s in statuses]))
    return m.select(*ASSET).distinct()


def severity_dim(bulletins: DataFrame) -> DataFrame:
    """Distinct (psirt_id, severity) of bulletins, severity lower-cased and trimmed."""
    return (bulletins.where(F.col("psirt_id").isNotNull())
            .select("psirt_id", norm_lower("severity_level_name").alias("severity"))
            .distinct())


def split_cves(c: str = "cve_id"):
    """The comma list as an array of trimmed, non-empty items."""
    return F.filter(F.transform(F.split(F.col(c), ","), lambda x: F.trim(x)), lambda x: x != "")


# ------------------------------------------------------------- operators

def top_advisories(psirts: DataFrame, bulletins: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` advisories hitting the most distinct assets, any match status."""
    dim = bulletins.select("psirt_id", "headline_name", "severity_level_name").distinct()
    hits = (psirts.where(F.col("psirt_id").isNotNull())
            .select("psirt_id", *ASSET).distinct()
            .join(dim, "psirt_id"))
    counted = (hits.groupBy("psirt_id", "headline_name", "severity_level_name")
               .agg(F.count_distinct(*ASSET).alias("impacted_assets_count")))
    return (counted.orderBy(F.desc("impacted_assets_count"), F.asc("psirt_id"),
                            F.asc_nulls_last("headline_name"), F.asc_nulls_last("severity_level_name"))
            .limit(k))


TOP_ADVISORIES_SQL = """
SELECT b.psirt_id, b.headline_name, b.severity_level_name,
       count(DISTINCT (p.platform_account_id, p.serial_number)) AS impacted_assets_count
FROM (SELECT DISTINCT psirt_id, headline_name, severity_level_name FROM bulletins) b
JOIN psirts p ON p.psirt_id = b.psirt_id
GROUP BY 1, 2, 3
ORDER BY impacted_assets_count DESC, psirt_id ASC, headline_name ASC NULLS LAST,
         severity_level_name ASC NULLS LAST
LIMIT 5
"""


def advisory_status_split(psirts: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Distinct affected (VUL) and potentially affected (POTVUL) assets per advisory."""
    ids = bulletins.select("psirt_id").where(F.col("psirt_id").isNotNull()).distinct()
    facts = (psirts.where(F.col("psirt_id").isNotNull())
             .select("psirt_id", *ASSET, norm_upper("vulnerability_status").alias("status"))
             .distinct())
    per_id = facts.groupBy("psirt_id").agg(
        count_if(F.col("status") == "VUL").alias("affected_assets"),
        count_if(F.col("status") == "POTVUL").alias("potentially_affected_assets"))
    return per_id.join(ids, "psirt_id", "left_semi")


ADVISORY_STATUS_SPLIT_SQL = """
SELECT p.psirt_id,
  count(DISTINCT CASE WHEN upper(trim(vulnerability_status)) = 'VUL'
        THEN (platform_account_id, serial_number) END) AS affected_assets,
  count(DISTINCT CASE WHEN upper(trim(vulnerability_status)) = 'POTVUL'
        THEN (platform_account_id, serial_number) END) AS potentially_affected_assets
FROM psirts p WHERE p.psirt_id IN (SELECT psirt_id FROM bulletins)
GROUP BY 1
"""


def impacted_asset_count(assets: DataFrame, psirts: DataFrame,
                         statuses: list[str] | None = None) -> DataFrame:
    """Per tenant, distinct inventory assets with a match of the given statuses (default VUL)."""
    hit = matched_assets(psirts, statuses or ["VUL"]).withColumn("hit", F.lit(1))
    return (asset_keys(assets).join(hit, ASSET, "left")
            .groupBy("platform_account_id")
            .agg(F.count("hit").alias("impacted_assets")))


IMPACTED_ASSET_COUNT_SQL = """
SELECT a.platform_account_id, count(m.serial_number) AS impacted_assets
FROM (SELECT DISTINCT platform_account_id, serial_number FROM assets) a
LEFT JOIN (SELECT DISTINCT platform_account_id, serial_number FROM psirts
           WHERE psirt_id IS NOT NULL AND upper(trim(vulnerability_status)) IN ('VUL')) m
  USING (platform_account_id, serial_number)
GROUP BY 1
"""


def advisories_by_severity(psirts: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Per tenant and severity, distinct advisories matched to its assets."""
    pairs = (psirts.where(F.col("psirt_id").isNotNull())
             .select("platform_account_id", "psirt_id").distinct()
             .join(severity_dim(bulletins), "psirt_id"))
    return (pairs.groupBy("platform_account_id", "severity")
            .agg(F.count_distinct("psirt_id").alias("advisories")))


ADVISORIES_BY_SEVERITY_SQL = """
SELECT p.platform_account_id, lower(trim(b.severity_level_name)) AS severity,
       count(DISTINCT p.psirt_id) AS advisories
FROM psirts p JOIN bulletins b ON p.psirt_id = b.psirt_id
GROUP BY 1, 2
"""


def advisories_for_assets(assets: DataFrame, psirts: DataFrame, bulletins: DataFrame,
                          tenant: str = HOT_TENANT, equipment_type: str = "CHASSIS",
                          severities: tuple[str, ...] = ("critical", "high")) -> DataFrame:
    """Bulletin details of each critical or high advisory matched to a tenant's chassis."""
    targets = (assets.where((F.col("platform_account_id") == tenant)
                            & (F.col("equipment_type") == equipment_type))
               .select(*ASSET).distinct())
    b = (bulletins.where(norm_lower("severity_level_name").isin(list(severities)))
         .select("psirt_id", "advisory_id", "headline_name", "severity_level_name", "cvss_score"))
    return (psirts.where(F.col("platform_account_id") == tenant)
            .join(targets, ASSET, "left_semi")
            .join(b, "psirt_id")
            .select("serial_number", "psirt_id", norm_upper("vulnerability_status").alias("status"),
                    "advisory_id", "headline_name", "severity_level_name", "cvss_score")
            .distinct())


ADVISORIES_FOR_ASSETS_SQL = """
SELECT DISTINCT p.serial_number, p.psirt_id, upper(trim(p.vulnerability_status)) AS status,
       b.advisory_id, b.headline_name, b.severity_level_name, b.cvss_score
FROM assets a
JOIN psirts p ON p.platform_account_id = a.platform_account_id AND p.serial_number = a.serial_number
JOIN bulletins b ON b.psirt_id = p.psirt_id
WHERE a.platform_account_id = 'PA-7F3A0C11' AND a.equipment_type = 'CHASSIS'
  AND lower(trim(b.severity_level_name)) IN ('critical', 'high')
"""


def advisories_json_per_asset(psirts: DataFrame, bulletins: DataFrame,
                              severities: tuple[str, ...] = ("critical", "high")) -> DataFrame:
    """Per asset, its distinct critical and high advisories as one JSON array.

    The array per asset is bounded by the number of advisories, a dimension
    that does not grow with the fleet.
    """
    facts = (psirts.where(F.col("psirt_id").isNotNull())
             .select(*ASSET, "psirt_id", norm_upper("vulnerability_status").alias("status"))
             .distinct()
             .join(severity_dim(bulletins).where(F.col("severity").isin(list(severities))),
                   "psirt_id"))
    return facts.groupBy(*ASSET).agg(
        F.to_json(F.array_sort(F.collect_set(F.struct("psirt_id", "severity", "status"))),
                  {"ignoreNullFields": "false"}).alias("advisories"))


# The same arrays in DuckDB; ``advisories`` compares as parsed JSON.
ADVISORIES_JSON_ARRAYS_SQL = """
WITH f AS (SELECT DISTINCT p.platform_account_id, p.serial_number, p.psirt_id,
             lower(trim(b.severity_level_name)) AS severity, upper(trim(p.vulnerability_status)) AS status
           FROM psirts p JOIN bulletins b ON b.psirt_id = p.psirt_id
           WHERE lower(trim(b.severity_level_name)) IN ('critical', 'high'))
SELECT platform_account_id, serial_number,
  to_json(list({'psirt_id': psirt_id, 'severity': severity, 'status': status}
               ORDER BY psirt_id, severity, status NULLS FIRST))::VARCHAR AS advisories
FROM f GROUP BY 1, 2
"""


def advisories_published_within(bulletins: DataFrame, months: int = 12,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Advisories published in the ``months`` before ``as_of``; bad date text drops out."""
    parsed = bulletins.select("psirt_id", parse_iso("publish_date").alias("published"),
                              "severity_level_name")
    return (parsed.where(in_range("published", shift_months(as_of, -months), as_of))
            .distinct())


ADVISORIES_PUBLISHED_WITHIN_SQL = r"""
SELECT DISTINCT psirt_id, published, severity_level_name FROM (
  SELECT psirt_id, severity_level_name,
    CASE WHEN regexp_full_match(trim(publish_date), '\d{4}-\d{2}-\d{2}')
           THEN try_strptime(trim(publish_date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(publish_date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
           THEN try_strptime(trim(publish_date), '%Y-%m-%dT%H:%M:%S') END AS published
  FROM bulletins)
WHERE published >= TIMESTAMP '2025-04-01 00:00:00' AND published < TIMESTAMP '2026-04-01 00:00:00'
"""


def critical_devices(psirts: DataFrame, bulletins: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct critical-advisory matches with the device's host name and family."""
    crit = severity_dim(bulletins).where(F.col("severity") == "critical").select("psirt_id").distinct()
    rows = (psirts.where(F.col("psirt_id").isNotNull())
            .select(*ASSET, "psirt_id", norm_upper("vulnerability_status").alias("status"))
            .where(F.col("status").isNotNull())
            .join(crit, "psirt_id", "left_semi")
            .distinct())
    first_asset = (assets.groupBy(*ASSET)
                   .agg(F.min(F.struct("id", "hostname", "product_family")).alias("a"))
                   .select(*ASSET, "a.hostname", "a.product_family"))
    return (rows.join(first_asset, ASSET, "left")
            .select(*ASSET, "psirt_id", "status", "hostname", "product_family"))


ADVISORY_ASSET_EXPORT_SQL = """
WITH r AS (
  SELECT DISTINCT p.platform_account_id, p.serial_number, p.psirt_id,
         upper(trim(p.vulnerability_status)) AS status
  FROM psirts p
  WHERE p.psirt_id IN (SELECT psirt_id FROM bulletins
                       WHERE lower(trim(severity_level_name)) = 'critical')
    AND upper(trim(p.vulnerability_status)) IS NOT NULL),
a AS (
  SELECT platform_account_id, serial_number,
         arg_min(hostname, id) AS hostname, arg_min(product_family, id) AS product_family
  FROM assets GROUP BY 1, 2)
SELECT r.*, a.hostname, a.product_family FROM r LEFT JOIN a USING (platform_account_id, serial_number)
"""


def export_critical_devices(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows as one CSV folder per tenant (with header) and as Parquet.

    The CSV copy and the returned rows come from the Parquet copy, so the joins
    run once.
    """
    rows.write.mode("errorifexists").parquet(f"{out_dir}/parquet")
    written = spark.read.schema(rows.schema).parquet(f"{out_dir}/parquet")
    (spread_by(written, "platform_account_id").write.mode("errorifexists")
     .partitionBy("platform_account_id").option("header", True).csv(f"{out_dir}/csv"))
    return written


def assets_for_advisory(bulletins: DataFrame, psirts: DataFrame, cve: str | None = None) -> DataFrame:
    """Devices hit by advisories listing a CVE id, matched as a whole id.

    Without ``cve``, the id used is the smallest first comma item among the
    rows of the lowest advisory id that lists any CVE.
    """
    cves = (bulletins.where(F.col("psirt_id").isNotNull())
            .select("psirt_id", F.explode(split_cves()).alias("cve"))
            .select("psirt_id", F.upper("cve").alias("cve")))
    if cve is None:
        param = (bulletins.where(F.col("cve_id").isNotNull() & F.col("psirt_id").isNotNull())
                 .agg(F.min(F.struct("psirt_id", F.trim(F.split("cve_id", ",")[0]).alias("c"))).alias("m"))
                 .select(F.upper("m.c").alias("cve")))
    else:
        param = bulletins.sparkSession.createDataFrame([(cve.strip().upper(),)], "cve string")
    ids = cves.join(param, "cve", "left_semi").select("psirt_id").distinct()
    return (psirts.join(ids, "psirt_id", "left_semi")
            .select(*ASSET, "psirt_id", norm_upper("vulnerability_status").alias("status"),
                    "vulnerability_reason")
            .distinct())


ASSETS_FOR_ADVISORY_SQL = """
WITH lo AS (SELECT min(psirt_id) AS id FROM bulletins WHERE cve_id IS NOT NULL AND psirt_id IS NOT NULL),
param AS (SELECT upper(min(trim(string_split(cve_id, ',')[1]))) AS cve FROM bulletins
          WHERE cve_id IS NOT NULL AND psirt_id = (SELECT id FROM lo)),
items AS (SELECT psirt_id, upper(trim(unnest(string_split(cve_id, ',')))) AS cve FROM bulletins
          WHERE psirt_id IS NOT NULL),
ids AS (SELECT DISTINCT psirt_id FROM items WHERE cve <> '' AND cve = (SELECT cve FROM param))
SELECT DISTINCT platform_account_id, serial_number, psirt_id, upper(trim(vulnerability_status)) AS status,
       vulnerability_reason
FROM psirts WHERE psirt_id IN (SELECT psirt_id FROM ids)
"""


def assets_for_field_notice(field_notices: DataFrame, notice_bulletins: DataFrame,
                            assets: DataFrame) -> DataFrame:
    """Which active field notices hit which devices, with notice name and rating."""
    nb = notice_bulletins.select("field_notice_id", "name",
                                 norm_lower("impact_rating").alias("impact_rating"))
    inv = asset_keys(assets).withColumn("in_inventory", F.lit(True))
    facts = (field_notices.where(~F.coalesce(F.col("delete_flag"), F.lit(False)))
             .select(*ASSET, "field_notice_id", norm_upper("vulnerability_status").alias("status"))
             .distinct()
             .join(nb, "field_notice_id"))
    return (facts.join(inv, ASSET, "left")
            .select(*ASSET, "field_notice_id", "status", "name", "impact_rating",
                    F.coalesce("in_inventory", F.lit(False)).alias("in_inventory")))


ASSETS_FOR_FIELD_NOTICE_SQL = """
SELECT DISTINCT f.platform_account_id, f.serial_number, f.field_notice_id,
       upper(trim(f.vulnerability_status)) AS status, n.name, lower(trim(n.impact_rating)) AS impact_rating,
       EXISTS (SELECT 1 FROM assets a WHERE a.platform_account_id = f.platform_account_id
               AND a.serial_number = f.serial_number) AS in_inventory
FROM field_notices f JOIN notice_bulletins n ON n.field_notice_id = f.field_notice_id
WHERE f.delete_flag IS NOT TRUE
"""


def vulnerable_share(assets: DataFrame, psirts: DataFrame, by: str = "product_type") -> DataFrame:
    """Per group, inventory assets, how many are vulnerable (VUL) and the share."""
    vul = (psirts.where(norm_upper("vulnerability_status") == "VUL")
           .select(*ASSET).distinct().withColumn("vul", F.lit(True)))
    return (assets.select(by, *ASSET).join(vul, ASSET, "left")
            .groupBy(by)
            .agg(F.count(F.lit(1)).alias("assets"), count_if(F.col("vul")).alias("vulnerable"))
            .withColumn("vulnerable_pct", percent("vulnerable", "assets")))


VULNERABLE_SHARE_SQL = """
SELECT product_type, count(*) AS assets,
       count(*) FILTER (WHERE v.serial_number IS NOT NULL) AS vulnerable,
       CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE v.serial_number IS NOT NULL)
            + count(*)) // (2 * count(*))) / 10.0 END AS vulnerable_pct
FROM assets a LEFT JOIN (SELECT DISTINCT platform_account_id, serial_number FROM psirts
                         WHERE upper(trim(vulnerability_status)) = 'VUL') v
USING (platform_account_id, serial_number)
GROUP BY 1
"""


def cve_lookup(bulletins: DataFrame) -> DataFrame:
    """One row per (CVE id, advisory) with the advisory's greatest CVSS score."""
    pairs = (bulletins.select(F.explode(split_cves()).alias("cve"), "psirt_id")
             .select(F.upper("cve").alias("cve"), "psirt_id").distinct())
    score = bulletins.groupBy("psirt_id").agg(F.max("cvss_score").alias("cvss_score"))
    return pairs.join(score, "psirt_id", "left").select("cve", "psirt_id", "cvss_score")


CVE_LOOKUP_SQL = """
WITH items AS (SELECT psirt_id, upper(trim(unnest(string_split(cve_id, ',')))) AS cve FROM bulletins)
SELECT DISTINCT i.cve, i.psirt_id, s.cvss_score
FROM items i LEFT JOIN (SELECT psirt_id, max(cvss_score) AS cvss_score FROM bulletins GROUP BY 1) s
  ON i.psirt_id IS NOT DISTINCT FROM s.psirt_id
WHERE i.cve <> ''
"""


def preview_with_total(psirts: DataFrame, bulletins: DataFrame, n: int = 30) -> DataFrame:
    """Per tenant, the first ``n`` critical-advisory devices plus the total matched.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per tenant in each
    map task before the shuffle, so the hot tenant never lands whole in one task.
    """
    crit = severity_dim(bulletins).where(F.col("severity") == "critical").select("psirt_id").distinct()
    devices = (psirts.join(crit, "psirt_id", "left_semi").select(*ASSET).distinct())
    totals = devices.groupBy("platform_account_id").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("platform_account_id").orderBy("serial_number")
    first = (devices.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).drop("rn"))
    return first.join(totals, "platform_account_id").select(*ASSET, "total")


PREVIEW_WITH_TOTAL_SQL = """
WITH d AS (SELECT DISTINCT platform_account_id, serial_number FROM psirts
           WHERE psirt_id IN (SELECT psirt_id FROM bulletins WHERE lower(trim(severity_level_name)) = 'critical')),
r AS (SELECT *, row_number() OVER (PARTITION BY platform_account_id ORDER BY serial_number) AS rn,
             count(*) OVER (PARTITION BY platform_account_id) AS total FROM d)
SELECT platform_account_id, serial_number, total FROM r WHERE rn <= 30
"""


def resolve_names(psirts: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Advisory matches with advisory id and headline instead of the numeric id."""
    dim = (bulletins.where(F.col("psirt_id").isNotNull())
           .groupBy("psirt_id")
           .agg(F.min(F.struct("advisory_id", "headline_name")).alias("d"))
           .select("psirt_id", "d.advisory_id", "d.headline_name"))
    return (psirts.join(dim, "psirt_id", "left")
            .select(*ASSET, "vulnerability_status", "advisory_id", "headline_name")
            .distinct())


RESOLVE_NAMES_SQL = """
WITH d AS (SELECT psirt_id, min((advisory_id, headline_name)) AS m FROM bulletins
           WHERE psirt_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT p.platform_account_id, p.serial_number, p.vulnerability_status,
       d.m[1] AS advisory_id, d.m[2] AS headline_name
FROM psirts p LEFT JOIN d ON p.psirt_id = d.psirt_id
"""


def notice_age_buckets(field_notices: DataFrame, notice_bulletins: DataFrame,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, active field-notice matches by the notice's age in days."""
    age = whole_days(F.col("publish_date"), F.lit(as_of).cast("timestamp"))
    bucket = (F.when(F.col("publish_date").isNull(), "unknown")
              .when(age < 30, "<30").when(age < 60, "30-60").when(age < 90, "60-90")
              .otherwise("90+"))
    nb = notice_bulletins.select("field_notice_id", bucket.alias("bucket"))
    return (field_notices.where(~F.coalesce(F.col("delete_flag"), F.lit(False)))
            .select("platform_account_id", "serial_number", "field_notice_id")
            .join(nb, "field_notice_id")
            .groupBy("platform_account_id", "bucket")
            .agg(F.count_distinct("serial_number", "field_notice_id").alias("matches")))


NOTICE_AGE_BUCKETS_SQL = """
SELECT f.platform_account_id,
  CASE WHEN n.publish_date IS NULL THEN 'unknown'
       WHEN date_diff('day', CAST(n.publish_date AS DATE), DATE '2026-04-01') < 30 THEN '<30'
       WHEN date_diff('day', CAST(n.publish_date AS DATE), DATE '2026-04-01') < 60 THEN '30-60'
       WHEN date_diff('day', CAST(n.publish_date AS DATE), DATE '2026-04-01') < 90 THEN '60-90'
       ELSE '90+' END AS bucket,
  count(DISTINCT (f.serial_number, f.field_notice_id)) AS matches
FROM field_notices f JOIN notice_bulletins n ON n.field_notice_id = f.field_notice_id
WHERE f.delete_flag IS NOT TRUE
GROUP BY 1, 2
"""


def topic_exposure(bulletins: DataFrame, psirts: DataFrame, topic: str = "ssh") -> DataFrame:
    """Advisories whose headline or summary mentions ``topic`` as a word, and the assets they hit."""
    ids = (bulletins.where(contains_word("headline_name", topic) | contains_word("summary_text", topic))
           .where(F.col("psirt_id").isNotNull()).select("psirt_id").distinct())
    hits = psirts.join(ids, "psirt_id", "left_semi").select("platform_account_id", "psirt_id", "serial_number")
    return hits.groupBy("platform_account_id").agg(
        F.count_distinct("psirt_id").alias("advisories"),
        F.count_distinct("serial_number").alias("assets"))


TOPIC_EXPOSURE_SQL = """
WITH ids AS (SELECT DISTINCT psirt_id FROM bulletins
  WHERE regexp_matches(lower(headline_name), '(^|[^[:alnum:]])ssh([^[:alnum:]]|$)')
     OR regexp_matches(lower(summary_text), '(^|[^[:alnum:]])ssh([^[:alnum:]]|$)'))
SELECT platform_account_id, count(DISTINCT psirt_id) AS advisories, count(DISTINCT serial_number) AS assets
FROM psirts WHERE psirt_id IN (SELECT psirt_id FROM ids) GROUP BY 1
"""


def asset_match_coverage(assets: DataFrame, psirts: DataFrame) -> DataFrame:
    """Inventory against match keys: both, inventory only, matches only, per tenant."""
    a = asset_keys(assets).withColumn("in_a", F.lit(True))
    m = psirts.select(*ASSET).distinct().withColumn("in_m", F.lit(True))
    side = (F.when(F.col("in_a") & F.col("in_m"), "both")
            .when(F.col("in_a"), "inventory_only").otherwise("matches_only"))
    return (a.join(m, ASSET, "full")
            .groupBy("platform_account_id", side.alias("side"))
            .agg(F.count(F.lit(1)).alias("keys")))


ASSET_MATCH_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT platform_account_id, serial_number FROM assets),
m AS (SELECT DISTINCT platform_account_id, serial_number FROM psirts)
SELECT coalesce(a.platform_account_id, m.platform_account_id) AS platform_account_id,
  CASE WHEN a.serial_number IS NOT NULL AND m.serial_number IS NOT NULL THEN 'both'
       WHEN a.serial_number IS NOT NULL THEN 'inventory_only' ELSE 'matches_only' END AS side,
  count(*) AS keys
FROM a FULL OUTER JOIN m ON a.platform_account_id = m.platform_account_id AND a.serial_number = m.serial_number
GROUP BY 1, 2
"""


#: Parts into which each tenant's keys are cut; a part without a change isn't joined.
KEY_PARTS = 256


def reconcile_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed, changed or equal between two versions of the match table.

    Keys compare null-safely; a version's value per key is its sorted set of statuses.  Key ranges in which
    both versions hold the same rows are found by their digests.  Their keys are only counted, and
    the versions are joined in the other ranges.
    """
    spark, path = old.sparkSession, run_dir(old.sparkSession, "reconcile")
    key, ranges = ["platform_account_id", "serial_number", "psirt_id"], ["platform_account_id", "part"]
    old, new = (df.select(*key, norm_upper("vulnerability_status").alias("s"), F.pmod(F.xxhash64(*key), F.lit(KEY_PARTS)).alias("part"))
                for df in (old, new))
    compared_ranges(old, new, ranges).write.parquet(path)
    compared = spark.read.parquet(path)
    states = []
    for same in (True, False):
        chosen = compared.where(F.col("same") == same).select(F.col("platform_account_id").alias("tenant"), F.col("part").alias("range"))
        if chosen.isEmpty():
            continue
        within = F.col("platform_account_id").eqNullSafe(F.col("tenant")) & (F.col("part") == F.col("range"))
        states.append(_equal_keys(new.join(chosen, within, "left_semi"), key) if same else
                      _key_states(*(df.join(chosen, within, "left_semi") for df in (old, new)), key))
    if not states:
        return spark.createDataFrame([], "state string, keys long")
    return reduce(DataFrame.unionByName, states).groupBy("state").agg(F.sum("keys").alias("keys"))


def _equal_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.select(*key).distinct().groupBy(F.lit("equal").alias("state")).agg(F.count("*").alias("keys"))


def _key_states(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Number of keys in each state, from a join of both versions."""
    o, n = (df.groupBy(*key).agg(F.array_sort(F.collect_set("s")).alias(name)) for df, name in ((old, "o"), (new, "n")))
    cond = [o[k].eqNullSafe(n[k]) for k in key]
    state = (F.when(o["o"].isNull(), "added").when(n["n"].isNull(), "removed")
             .when(o["o"] == n["n"], "equal").otherwise("changed"))
    return o.join(n, cond, "full").groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("keys"))


RECONCILE_SNAPSHOTS_SQL = """
WITH o AS (SELECT platform_account_id, serial_number, psirt_id,
             list_sort(list_distinct(list(upper(trim(vulnerability_status))))) AS s
           FROM psirts WHERE updated_at < TIMESTAMP '2026-02-01 00:00:00' GROUP BY 1, 2, 3),
n AS (SELECT platform_account_id, serial_number, psirt_id,
             list_sort(list_distinct(list(upper(trim(vulnerability_status))))) AS s
      FROM psirts GROUP BY 1, 2, 3)
SELECT CASE WHEN o.s IS NULL THEN 'added' WHEN n.s IS NULL THEN 'removed'
            WHEN o.s = n.s THEN 'equal' ELSE 'changed' END AS state, count(*) AS keys
FROM o FULL OUTER JOIN n ON o.platform_account_id IS NOT DISTINCT FROM n.platform_account_id
  AND o.serial_number IS NOT DISTINCT FROM n.serial_number AND o.psirt_id IS NOT DISTINCT FROM n.psirt_id
GROUP BY 1
"""


# ------------------------------------------------------------------ jobs

def top_advisories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    psirts, bulletins = scan_tables(spark, base_dir, "psirts", "bulletins")
    return top_advisories(psirts, bulletins)


def advisory_status_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisory_status_split(*scan_tables(spark, base_dir, "psirts", "bulletins"))


def impacted_asset_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return impacted_asset_count(*scan_tables(spark, base_dir, "assets", "psirts"))


def advisories_by_severity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisories_by_severity(*scan_tables(spark, base_dir, "psirts", "bulletins"))


def advisories_for_assets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisories_for_assets(*scan_tables(spark, base_dir, "assets", "psirts", "bulletins"))


def advisories_json_per_asset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisories_json_per_asset(*scan_tables(spark, base_dir, "psirts", "bulletins"))


def advisories_published_within_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return advisories_published_within(*scan_tables(spark, base_dir, "bulletins"))


def advisory_asset_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    psirts, bulletins, assets = scan_tables(spark, base_dir, "psirts", "bulletins", "assets")
    rows = critical_devices(psirts, bulletins, assets)
    return export_critical_devices(spark, rows, run_dir(spark, "advisory_asset_export"))


def assets_for_advisory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return assets_for_advisory(*scan_tables(spark, base_dir, "bulletins", "psirts"))


def assets_for_field_notice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return assets_for_field_notice(*scan_tables(spark, base_dir, "field_notices",
                                                "notice_bulletins", "assets"))


def vulnerable_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return vulnerable_share(*scan_tables(spark, base_dir, "assets", "psirts"))


def cve_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cve_lookup(*scan_tables(spark, base_dir, "bulletins"))


def preview_with_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return preview_with_total(*scan_tables(spark, base_dir, "psirts", "bulletins"))


def resolve_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_names(*scan_tables(spark, base_dir, "psirts", "bulletins"))


def notice_age_buckets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return notice_age_buckets(*scan_tables(spark, base_dir, "field_notices", "notice_bulletins"))


def topic_exposure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_exposure(*scan_tables(spark, base_dir, "bulletins", "psirts"))


def asset_match_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return asset_match_coverage(*scan_tables(spark, base_dir, "assets", "psirts"))


def reconcile_snapshots_job(spark: SparkSession, base_dir: str,
                            cutoff: str = "2026-02-01 00:00:00") -> DataFrame:
    (psirts,) = scan_tables(spark, base_dir, "psirts")
    old = psirts.where(F.col("updated_at") < F.lit(cutoff).cast("timestamp"))
    return reconcile_snapshots(old, psirts)
