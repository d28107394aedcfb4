"""Inventory and lifecycle reports: last date of support, coverage, tags, peer ratios.

The ``assets`` table grows with the fleet and one tenant holds about a
tenth of it, so every per-tenant report is a plain aggregation (Spark
combines map-side before the shuffle, so the hot tenant arrives as one
partial row per task) and every per-tenant top-k is a ranked window with a
``rank <= k`` filter, which Spark turns into a group limit applied before
the shuffle as well as after it.  Advisory and notice flags are first
reduced to distinct asset keys and then joined, never exploded per row.

All relative dates take an explicit ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import DEFAULT_AS_OF, in_range, shift_days, shift_months, ts
from fleetlens.functions.numeric import count_if, percent
from fleetlens.functions.text import norm_lower, norm_upper
from fleetlens.sources.tables import scan_tables

ASSET = ["platform_account_id", "serial_number"]
# Importance names and their refresh weights.
IMPORTANCE_SCORE = {"Critical": 4, "High": 3, "Medium": 2, "Low": 1}


def _flag_keys(keys: DataFrame, name: str) -> DataFrame:
    """Distinct asset keys carrying a ``True`` flag column, ready for a left join."""
    return keys.select(*ASSET).distinct().withColumn(name, F.lit(True))


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def critical_advisory_keys(psirts: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Assets matched to at least one advisory rated critical."""
    crit = (bulletins.where(norm_lower("severity_level_name") == "critical")
            .select("psirt_id").distinct())
    return psirts.join(crit, "psirt_id", "left_semi").select(*ASSET)


def active_notice_keys(field_notices: DataFrame) -> DataFrame:
    """Assets with a field-notice match that is not soft-deleted."""
    return field_notices.where(~_flag("delete_flag")).select(*ASSET)


# ------------------------------------------------------------- operators

def inventory_breakdown(assets: DataFrame) -> DataFrame:
    """Distinct devices per (coverage status, telemetry status)."""
    return (assets.select("coverage_status", "telemetry_status", *ASSET).distinct()
            .groupBy("coverage_status", "telemetry_status")
            .agg(F.count(F.lit(1)).alias("devices")))


INVENTORY_BREAKDOWN_SQL = """
SELECT coverage_status, telemetry_status,
       count(DISTINCT (platform_account_id, serial_number)) AS devices
FROM assets GROUP BY 1, 2
"""


def milestone_window(assets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows past support, past it within 12 months, or reaching it within 12 months."""
    ldos = F.col("last_date_of_support")
    window = (F.when(ldos >= ts(as_of), "upcoming")
              .when(ldos >= ts(shift_months(as_of, -12)), "past_recent")
              .otherwise("past"))
    return (assets.where(ldos < ts(shift_months(as_of, 12)))
            .select("id", *ASSET, window.alias("window"),
                    F.datediff(F.to_date(ldos), F.to_date(ts(as_of))).alias("days_remaining"),
                    F.col("parent_id").isNotNull().alias("is_subcomponent")))


MILESTONE_WINDOW_SQL = """
SELECT id, platform_account_id, serial_number,
  CASE WHEN last_date_of_support >= TIMESTAMP '2026-04-01' THEN 'upcoming'
       WHEN last_date_of_support >= TIMESTAMP '2025-04-01' THEN 'past_recent' ELSE 'past' END AS window,
  CAST(date_diff('day', DATE '2026-04-01', CAST(last_date_of_support AS DATE)) AS INTEGER) AS days_remaining,
  parent_id IS NOT NULL AS is_subcomponent
FROM assets WHERE last_date_of_support < TIMESTAMP '2027-04-01'
"""


def ldos_summary(assets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, chassis past last date of support with coverage split and top family and site.

    One scan: grouping sets produce the tenant totals and the per-family and
    per-site counts in one aggregation, and a second aggregation per tenant
    picks the most frequent family and site (ties to the smallest name).
    """
    past = (assets.where((F.col("equipment_type") == "CHASSIS")
                         & (F.col("last_date_of_support") < ts(as_of)))
            .select("platform_account_id", "product_family", F.trim("location").alias("site"),
                    "coverage_status", "last_date_of_support"))
    keys = ["platform_account_id", "product_family", "site"]
    g = (past.groupingSets([["platform_account_id"], ["platform_account_id", "product_family"],
                            ["platform_account_id", "site"]], *keys)
         .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n"),
              count_if(F.col("coverage_status") == "COVERED").alias("covered"),
              count_if(F.col("coverage_status") == "EXTENDED").alias("extended"),
              F.min("last_date_of_support").alias("oldest_ldos")))
    # grouping_id sets a bit for each missing column: tenant only 3, family grain 1, site grain 2.
    tenant, family, site = F.col("gid") == 3, F.col("gid") == 1, F.col("gid") == 2

    def mode(cond, col: str):
        pick = F.when(cond & F.col(col).isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col(col).alias("v")))
        return F.min(pick)["v"]

    out = g.groupBy("platform_account_id").agg(
        F.max(F.when(tenant, F.col("n"))).alias("total"),
        F.max(F.when(tenant, F.col("covered"))).alias("covered"),
        F.max(F.when(tenant, F.col("extended"))).alias("extended"),
        F.max(F.when(tenant, F.col("oldest_ldos"))).alias("oldest_ldos"),
        mode(family, "product_family").alias("top_family"),
        mode(site, "site").alias("top_location"))
    return out.select("platform_account_id", "total", "covered", "extended",
                      (F.col("total") - F.col("covered") - F.col("extended")).alias("uncovered"),
                      "oldest_ldos", "top_family", "top_location")


LDOS_SUMMARY_SQL = """
WITH p AS (SELECT * FROM assets WHERE equipment_type = 'CHASSIS'
           AND last_date_of_support < TIMESTAMP '2026-04-01'),
fam AS (SELECT platform_account_id, arg_min(product_family, (-n, product_family)) AS top_family
        FROM (SELECT platform_account_id, product_family, count(*) AS n FROM p
              WHERE product_family IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
loc AS (SELECT platform_account_id, arg_min(l, (-n, l)) AS top_location
        FROM (SELECT platform_account_id, trim(location) AS l, count(*) AS n FROM p
              WHERE location IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT t.platform_account_id, t.total, t.covered, t.extended,
       t.total - t.covered - t.extended AS uncovered, t.oldest_ldos, fam.top_family, loc.top_location
FROM (SELECT platform_account_id, count(*) AS total,
             count(*) FILTER (WHERE coverage_status = 'COVERED') AS covered,
             count(*) FILTER (WHERE coverage_status = 'EXTENDED') AS extended,
             min(last_date_of_support) AS oldest_ldos
      FROM p GROUP BY 1) t
LEFT JOIN fam USING (platform_account_id) LEFT JOIN loc USING (platform_account_id)
"""


def ldos_ranking(assets: DataFrame, k: int = 5, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, the ``k`` product families with most assets past or near last date of support."""
    counted = (assets.where((F.col("last_date_of_support") < ts(shift_months(as_of, 12)))
                            & F.col("product_family").isNotNull())
               .groupBy("platform_account_id", "product_family")
               .agg(F.count(F.lit(1)).alias("assets")))
    w = Window.partitionBy("platform_account_id").orderBy(F.desc("assets"), "product_family")
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


LDOS_RANKING_SQL = """
SELECT * FROM (
  SELECT platform_account_id, product_family, count(*) AS assets,
         CAST(row_number() OVER (PARTITION BY platform_account_id
                                 ORDER BY count(*) DESC, product_family) AS INTEGER) AS rank
  FROM assets WHERE last_date_of_support < TIMESTAMP '2027-04-01' AND product_family IS NOT NULL
  GROUP BY 1, 2) WHERE rank <= 5
"""


def refresh_calendar(assets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and location, assets past support (period ``past``) or losing it in a month of the next 12, with list price.

    ``location_rank`` puts the locations with most assets first, once for the past and once for
    all twelve months together.  Assets without a location form one group.
    """
    ldos, site = F.col("last_date_of_support"), F.trim("location")
    period = F.when(ldos < ts(as_of), "past").otherwise(F.date_format(ldos, "yyyy-MM"))
    key = ["platform_account_id", "location", "period"]
    counted = (assets.where(ldos < ts(shift_months(as_of, 12)))
               .select("platform_account_id", F.when(site != "", site).alias("location"), period.alias("period"), "list_price")
               .groupBy(*key).agg(F.count("*").alias("assets"), F.coalesce(F.sum("list_price"), F.lit(0.0)).alias("list_price")))
    past = (F.col("period") == "past").alias("past")
    total = F.sum("assets").over(Window.partitionBy("platform_account_id", "location", past))
    order = Window.partitionBy("platform_account_id", past).orderBy(F.desc("total"), F.asc_nulls_last("location"))
    return counted.withColumn("total", total).select(*key, "assets", "list_price", F.dense_rank().over(order).alias("location_rank"))


REFRESH_CALENDAR_SQL = """
WITH c AS (SELECT platform_account_id, nullif(trim(location), '') AS location,
    CASE WHEN last_date_of_support < TIMESTAMP '2026-04-01' THEN 'past' ELSE strftime(last_date_of_support, '%Y-%m') END AS period,
    count(*) AS assets, coalesce(sum(list_price), 0) AS list_price
  FROM assets WHERE last_date_of_support < TIMESTAMP '2027-04-01' GROUP BY 1, 2, 3),
l AS (SELECT platform_account_id, location, period = 'past' AS past, sum(assets) AS n FROM c GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY platform_account_id, past ORDER BY n DESC, location ASC NULLS LAST) AS INTEGER) AS location_rank FROM l)
SELECT c.*, location_rank FROM c JOIN r ON r.platform_account_id = c.platform_account_id
  AND r.location IS NOT DISTINCT FROM c.location AND r.past = (c.period = 'past')
"""


def opportunity_size(assets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and family, summed list price of assets already past last date of support."""
    return (assets.where(F.col("last_date_of_support") < ts(as_of))
            .groupBy("platform_account_id", "product_family")
            .agg(F.count(F.lit(1)).alias("assets"), F.count("list_price").alias("priced_assets"),
                 F.sum("list_price").alias("total_price")))


OPPORTUNITY_SIZE_SQL = """
SELECT platform_account_id, product_family, count(*) AS assets, count(list_price) AS priced_assets,
       sum(list_price) AS total_price
FROM assets WHERE last_date_of_support < TIMESTAMP '2026-04-01' GROUP BY 1, 2
"""


def coverage_windows(assets: DataFrame, days: int = 90, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, contracts and warranties ending within ``days`` and extended support in effect."""
    end = shift_days(as_of, days)
    return assets.groupBy("platform_account_id").agg(
        count_if(in_range("coverage_end_date", as_of, end)).alias("contracts_expiring"),
        count_if(in_range("warranty_end_date", as_of, end)).alias("warranties_expiring"),
        count_if((F.col("last_date_of_support") < ts(as_of))
                 & (F.col("mss_extended_support_end_date") >= ts(as_of))).alias("extended_in_effect"))


COVERAGE_WINDOWS_SQL = """
SELECT platform_account_id,
  count(*) FILTER (WHERE coverage_end_date >= TIMESTAMP '2026-04-01'
                   AND coverage_end_date < TIMESTAMP '2026-06-30') AS contracts_expiring,
  count(*) FILTER (WHERE warranty_end_date >= TIMESTAMP '2026-04-01'
                   AND warranty_end_date < TIMESTAMP '2026-06-30') AS warranties_expiring,
  count(*) FILTER (WHERE last_date_of_support < TIMESTAMP '2026-04-01'
                   AND mss_extended_support_end_date >= TIMESTAMP '2026-04-01') AS extended_in_effect
FROM assets GROUP BY 1
"""


def signal_recency(assets: DataFrame, days: int = 30, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and product type, connected assets and assets heard from in the last ``days``."""
    return assets.groupBy("platform_account_id", "product_type").agg(
        F.count(F.lit(1)).alias("assets"),
        count_if(F.col("connectivity") == "CONNECTED").alias("connected"),
        count_if(in_range("last_signal_date", shift_days(as_of, -days), as_of)).alias("recent"))


SIGNAL_RECENCY_SQL = """
SELECT platform_account_id, product_type, count(*) AS assets,
  count(*) FILTER (WHERE connectivity = 'CONNECTED') AS connected,
  count(*) FILTER (WHERE last_signal_date >= TIMESTAMP '2026-03-02'
                   AND last_signal_date < TIMESTAMP '2026-04-01') AS recent
FROM assets GROUP BY 1, 2
"""


def split_tag(c: Column) -> tuple[Column, Column]:
    """(key, value) of a ``key:value`` tag, split at the first colon and trimmed."""
    has_colon = F.instr(c, ":") > 0
    key = F.trim(F.when(has_colon, F.substring_index(c, ":", 1)).otherwise(c))
    value = F.when(has_colon, F.trim(F.substr(c, F.instr(c, ":") + 1)))
    return key, value


def tag_rollup(assets: DataFrame) -> DataFrame:
    """Assets rows per tag key and value; untagged rows form one null group.

    Tags are split and trimmed before repeats are removed, so an asset that
    carries ``env:prod`` and ``env: prod`` counts once.
    """
    def parts(tag):
        key, value = split_tag(tag)
        return F.struct(key.alias("tag_key"), value.alias("tag_value"))
    tags = F.transform(F.filter("tags", lambda t: t.isNotNull()), parts)
    pairs = assets.select(F.explode(F.array_distinct(tags)).alias("tag")).select("tag.*")
    untagged = (assets.where(F.coalesce(F.size("tags"), F.lit(0)) <= 0)
                .select(F.lit(None).cast("string").alias("tag_key"),
                        F.lit(None).cast("string").alias("tag_value")))
    return (pairs.unionByName(untagged).groupBy("tag_key", "tag_value")
            .agg(F.count(F.lit(1)).alias("assets")))


TAG_ROLLUP_SQL = """
WITH t AS (SELECT id, unnest(tags) AS t FROM assets WHERE len(tags) > 0)
SELECT tag_key, tag_value, count(*) AS assets FROM (
  SELECT DISTINCT id, trim(CASE WHEN instr(t, ':') > 0 THEN split_part(t, ':', 1) ELSE t END) AS tag_key,
         CASE WHEN instr(t, ':') > 0 THEN trim(substr(t, instr(t, ':') + 1)) END AS tag_value
  FROM t WHERE t IS NOT NULL
  UNION ALL
  SELECT id, NULL, NULL FROM assets WHERE tags IS NULL OR len(tags) = 0)
GROUP BY 1, 2
"""


def risk_overlap(assets: DataFrame, psirts: DataFrame, bulletins: DataFrame,
                 field_notices: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant, assets rows by how many of five risks they meet at once."""
    adv = _flag_keys(critical_advisory_keys(psirts, bulletins), "adv")
    fn = _flag_keys(active_notice_keys(field_notices), "fn")
    flags = [F.col("last_date_of_support") < ts(as_of), _flag("adv"), _flag("fn"),
             F.col("coverage_status") == "NOT_COVERED", F.col("role") == "CORE"]
    risks = sum((F.coalesce(f, F.lit(False)).cast("int") for f in flags), F.lit(0))
    return (assets.select(*ASSET, "last_date_of_support", "coverage_status", "role")
            .join(adv, ASSET, "left").join(fn, ASSET, "left")
            .groupBy("platform_account_id", risks.alias("risks"))
            .agg(F.count(F.lit(1)).alias("assets")))


RISK_OVERLAP_SQL = """
WITH adv AS (SELECT DISTINCT p.platform_account_id, p.serial_number FROM psirts p
             JOIN bulletins b ON b.psirt_id = p.psirt_id
             WHERE lower(trim(b.severity_level_name)) = 'critical'),
fn AS (SELECT DISTINCT platform_account_id, serial_number FROM field_notices
       WHERE delete_flag IS NOT TRUE)
SELECT a.platform_account_id,
  CAST(coalesce(a.last_date_of_support < TIMESTAMP '2026-04-01', false) AS INTEGER)
  + CAST(adv.serial_number IS NOT NULL AS INTEGER) + CAST(fn.serial_number IS NOT NULL AS INTEGER)
  + CAST(coalesce(a.coverage_status = 'NOT_COVERED', false) AS INTEGER)
  + CAST(coalesce(a.role = 'CORE', false) AS INTEGER) AS risks,
  count(*) AS assets
FROM assets a LEFT JOIN adv USING (platform_account_id, serial_number)
LEFT JOIN fn USING (platform_account_id, serial_number)
GROUP BY 1, 2
"""


def importance_score(c: str = "importance") -> Column:
    out = F.lit(0)
    for name, score in IMPORTANCE_SCORE.items():
        out = F.when(F.col(c) == name, score).otherwise(out)
    return out


def advisory_counts_by_severity(psirts: DataFrame, bulletins: DataFrame,
                                severities: tuple[str, ...] = ("critical", "high")) -> DataFrame:
    """Per asset, distinct matched advisories of each severity in ``severities``."""
    sev = (bulletins.where(F.col("psirt_id").isNotNull())
           .select("psirt_id", norm_lower("severity_level_name").alias("sev"))
           .where(F.col("sev").isin(list(severities))).distinct())
    pairs = (psirts.where(F.col("psirt_id").isNotNull())
             .select(*ASSET, "psirt_id").distinct()
             .join(sev, "psirt_id"))
    # The same advisory may carry two severities across repeated bulletin rows;
    # it then counts once under each, as a distinct count per severity does.
    return pairs.groupBy(*ASSET).agg(
        *[count_if(F.col("sev") == s).alias(s) for s in severities])


def refresh_priority(assets: DataFrame, psirts: DataFrame, bulletins: DataFrame,
                     k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` assets to refresh first."""
    counts = advisory_counts_by_severity(psirts, bulletins)
    rows = (assets.select("id", *ASSET, "importance", "last_date_of_support")
            .join(counts, ASSET, "left")
            .select("platform_account_id", "id", importance_score().alias("importance_score"),
                    F.coalesce("critical", F.lit(0)).alias("critical"),
                    F.coalesce("high", F.lit(0)).alias("high"), "last_date_of_support"))
    w = Window.partitionBy("platform_account_id").orderBy(
        F.desc("importance_score"), F.desc("critical"), F.desc("high"),
        F.asc_nulls_last("last_date_of_support"), "id")
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("platform_account_id", "id", "rank", "importance_score", "critical", "high"))


REFRESH_PRIORITY_SQL = """
WITH c AS (SELECT p.platform_account_id, p.serial_number,
             count(DISTINCT p.psirt_id) FILTER (WHERE lower(trim(b.severity_level_name)) = 'critical') AS critical,
             count(DISTINCT p.psirt_id) FILTER (WHERE lower(trim(b.severity_level_name)) = 'high') AS high
           FROM psirts p JOIN bulletins b ON b.psirt_id = p.psirt_id GROUP BY 1, 2),
r AS (SELECT a.platform_account_id, a.id,
        CASE a.importance WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2
                          WHEN 'Low' THEN 1 ELSE 0 END AS importance_score,
        coalesce(c.critical, 0) AS critical, coalesce(c.high, 0) AS high, a.last_date_of_support
      FROM assets a LEFT JOIN c USING (platform_account_id, serial_number))
SELECT platform_account_id, id, rank, importance_score, critical, high FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY platform_account_id ORDER BY importance_score DESC,
    critical DESC, high DESC, last_date_of_support ASC NULLS LAST, id) AS INTEGER) AS rank FROM r)
WHERE rank <= 10
"""


def field_notice_priority(field_notices: DataFrame, assets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` field notices hitting the most critical, then high-importance devices."""
    hits = (field_notices.where(~_flag("delete_flag"))
            .select("field_notice_id", *ASSET).distinct()
            .join(assets.select(*ASSET, "importance"), ASSET)
            .groupBy("field_notice_id", *ASSET)
            .agg(F.max(F.col("importance") == "Critical").alias("crit"),
                 F.max(F.col("importance") == "High").alias("high")))
    counted = hits.groupBy("field_notice_id").agg(
        count_if(F.col("crit")).alias("critical_assets"),
        count_if(F.col("high")).alias("high_assets"),
        F.count(F.lit(1)).alias("assets"))
    return counted.orderBy(F.desc("critical_assets"), F.desc("high_assets"), F.desc("assets"),
                           "field_notice_id").limit(k)


FIELD_NOTICE_PRIORITY_SQL = """
SELECT f.field_notice_id,
  count(DISTINCT (f.platform_account_id, f.serial_number)) FILTER (WHERE a.importance = 'Critical') AS critical_assets,
  count(DISTINCT (f.platform_account_id, f.serial_number)) FILTER (WHERE a.importance = 'High') AS high_assets,
  count(DISTINCT (f.platform_account_id, f.serial_number)) AS assets
FROM field_notices f JOIN assets a USING (platform_account_id, serial_number)
WHERE f.delete_flag IS NOT TRUE
GROUP BY 1 ORDER BY 2 DESC, 3 DESC, 4 DESC, 1 LIMIT 20
"""

# Lifecycle milestones of a product and the asset date each is the minimum of.
MILESTONES = {"warranty_end": "warranty_end_date", "coverage_end": "coverage_end_date",
              "ldos": "last_date_of_support", "extended_end": "mss_extended_support_end_date"}


def product_milestones(assets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per product, the latest milestone already reached and the next one ahead."""
    mins = assets.groupBy("product_id").agg(
        *[F.min(src).alias(name) for name, src in MILESTONES.items()])
    items = F.array(*[F.struct(F.col(n).alias("d"), F.lit(n).alias("n")) for n in MILESTONES])
    known = F.filter(items, lambda x: x["d"].isNotNull())
    past = F.filter(known, lambda x: x["d"] < ts(as_of))
    ahead = F.filter(known, lambda x: x["d"] >= ts(as_of))
    # Latest past date, ties to the smallest name: sort by date descending, name ascending.
    cur = F.get(F.array_sort(past, lambda a, b: F.when(a["d"] > b["d"], -1).when(a["d"] < b["d"], 1)
                             .when(a["n"] < b["n"], -1).when(a["n"] > b["n"], 1).otherwise(0)), F.lit(0))
    nxt = F.array_min(ahead)
    return mins.select("product_id", cur["n"].alias("current_milestone"),
                       cur["d"].alias("current_date"), nxt["n"].alias("next_milestone"),
                       nxt["d"].alias("next_date"), F.col("ldos"))


PRODUCT_MILESTONES_SQL = """
WITH m AS (SELECT product_id, min(warranty_end_date) AS warranty_end, min(coverage_end_date) AS coverage_end,
             min(last_date_of_support) AS ldos, min(mss_extended_support_end_date) AS extended_end
           FROM assets GROUP BY 1),
u AS (SELECT product_id, 'warranty_end' AS n, warranty_end AS d FROM m UNION ALL
      SELECT product_id, 'coverage_end', coverage_end FROM m UNION ALL
      SELECT product_id, 'ldos', ldos FROM m UNION ALL
      SELECT product_id, 'extended_end', extended_end FROM m),
x AS (SELECT product_id, arg_min(n, (d, n)) AS n1, min(d) AS d1 FROM u
      WHERE d >= TIMESTAMP '2026-04-01' GROUP BY 1),
c2 AS (SELECT product_id, min(n) AS n0, max(d) AS d0 FROM u u1
       WHERE d < TIMESTAMP '2026-04-01'
         AND d = (SELECT max(d) FROM u u2 WHERE u2.product_id = u1.product_id AND u2.d < TIMESTAMP '2026-04-01')
       GROUP BY 1)
SELECT m.product_id, c2.n0 AS current_milestone, c2.d0 AS current_date,
       x.n1 AS next_milestone, x.d1 AS next_date, m.ldos
FROM m LEFT JOIN c2 USING (product_id) LEFT JOIN x USING (product_id)
"""


def tenant_kpis(assets: DataFrame, psirts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per tenant percentages used to compare tenants with their peers."""
    # One pass over the matches gives both flags per asset, then one join.
    flags = (psirts.select(*ASSET, F.col("psirt_id").isNotNull().alias("e"),
                           F.coalesce(norm_upper("vulnerability_status") == "VUL", F.lit(False)).alias("v"))
             .where(F.col("e") | F.col("v"))
             .groupBy(*ASSET).agg(F.max("e").alias("exposed"), F.max("v").alias("vul")))
    ldos = F.col("last_date_of_support")
    six, twelve = ts(shift_months(as_of, 6)), ts(shift_months(as_of, 12))
    counts = (assets.select(*ASSET, "telemetry_status", "last_date_of_support")
              .join(flags, ASSET, "left")
              .groupBy("platform_account_id").agg(
                  F.count(F.lit(1)).alias("assets"),
                  count_if(_flag("exposed")).alias("exposed"),
                  count_if(_flag("vul")).alias("vulnerable"),
                  count_if(F.col("telemetry_status") == "ACTIVE").alias("telemetry"),
                  count_if(ldos < ts(as_of)).alias("past_ldos"),
                  count_if((ldos >= ts(as_of)) & (ldos < six)).alias("ldos_0_6"),
                  count_if((ldos >= six) & (ldos < twelve)).alias("ldos_6_12")))
    return counts.select(
        "platform_account_id", "assets",
        *[percent(c, "assets").alias(f"{c}_pct")
          for c in ("exposed", "vulnerable", "telemetry", "past_ldos", "ldos_0_6", "ldos_6_12")])


KPI_METRICS = ["exposed_pct", "vulnerable_pct", "telemetry_pct", "past_ldos_pct",
               "ldos_0_6_pct", "ldos_6_12_pct"]


def _pct_sql(c: str) -> str:
    return f"CASE WHEN assets > 0 THEN ((2000 * {c} + assets) // (2 * assets)) / 10.0 END"


TENANT_KPIS_SQL = """
WITH e AS (SELECT DISTINCT platform_account_id, serial_number FROM psirts WHERE psirt_id IS NOT NULL),
v AS (SELECT DISTINCT platform_account_id, serial_number FROM psirts
      WHERE upper(trim(vulnerability_status)) = 'VUL'),
c AS (SELECT a.platform_account_id, count(*) AS assets,
        count(e.serial_number) AS exposed, count(v.serial_number) AS vulnerable,
        count(*) FILTER (WHERE telemetry_status = 'ACTIVE') AS telemetry,
        count(*) FILTER (WHERE last_date_of_support < TIMESTAMP '2026-04-01') AS past_ldos,
        count(*) FILTER (WHERE last_date_of_support >= TIMESTAMP '2026-04-01'
                         AND last_date_of_support < TIMESTAMP '2026-10-01') AS ldos_0_6,
        count(*) FILTER (WHERE last_date_of_support >= TIMESTAMP '2026-10-01'
                         AND last_date_of_support < TIMESTAMP '2027-04-01') AS ldos_6_12
      FROM assets a LEFT JOIN e USING (platform_account_id, serial_number)
      LEFT JOIN v USING (platform_account_id, serial_number) GROUP BY 1)
SELECT platform_account_id, assets, """ + ", ".join(
    f"{_pct_sql(c)} AS {c}_pct" for c in
    ("exposed", "vulnerable", "telemetry", "past_ldos", "ldos_0_6", "ldos_6_12")) + " FROM c"


def peer_benchmark(kpis: DataFrame, groups: int = 4) -> DataFrame:
    """Each tenant ratio against its peer group's mean, exact median and percentile rank.

    ``kpis`` has one row per tenant, so the ordering window over all tenants
    holds one row per tenant, not per asset.
    """
    pos = F.row_number().over(Window.orderBy("platform_account_id")) - 1
    long = (kpis.withColumn("peer_group", (pos % groups).cast("int"))
            .unpivot(["platform_account_id", "peer_group"], KPI_METRICS, "metric", "value"))
    g = Window.partitionBy("peer_group", "metric")
    return long.select(
        "platform_account_id", "metric", "value", "peer_group",
        F.avg("value").over(g).alias("peer_mean"),
        F.median("value").over(g).alias("peer_median"),
        F.percent_rank().over(g.orderBy("value")).alias("pct_rank"))


PEER_BENCHMARK_SQL = "WITH k AS (" + TENANT_KPIS_SQL + """),
g AS (SELECT *, CAST((row_number() OVER (ORDER BY platform_account_id) - 1) % 4 AS INTEGER) AS peer_group FROM k),
l AS (UNPIVOT g ON exposed_pct, vulnerable_pct, telemetry_pct, past_ldos_pct, ldos_0_6_pct, ldos_6_12_pct
      INTO NAME metric VALUE value)
SELECT platform_account_id, metric, value, peer_group,
  avg(value) OVER (PARTITION BY peer_group, metric) AS peer_mean,
  median(value) OVER (PARTITION BY peer_group, metric) AS peer_median,
  percent_rank() OVER (PARTITION BY peer_group, metric ORDER BY value) AS pct_rank
FROM l
"""

# Columns searched by search_assets, in the (alphabetical) order they are reported.
SEARCH_COLUMNS = ["hostname", "location", "product_family", "serial_number", "software_version"]


def search_assets(assets: DataFrame, term: str = "lab") -> DataFrame:
    """Assets whose host name, site, family, serial or software contains ``term``, any case."""
    t = term.lower()
    hits = [F.when(F.lower(F.col(c)).contains(t), F.lit(c)) for c in SEARCH_COLUMNS]
    matched = F.concat_ws(",", *hits)
    return (assets.select("id", *ASSET, matched.alias("matched"))
            .where(F.col("matched") != ""))


SEARCH_ASSETS_SQL = "SELECT id, platform_account_id, serial_number, matched FROM (SELECT *, concat_ws(',', " + \
    ", ".join(f"CASE WHEN contains(lower({c}), 'lab') THEN '{c}' END" for c in SEARCH_COLUMNS) + \
    ") AS matched FROM assets) WHERE matched <> ''"


def assets_by_tag(assets: DataFrame, exact: str = "env:prod", key: str = "env") -> DataFrame:
    """Assets with an exact tag, a tag of a given key (any case), or no tag."""
    def key_of(t: Column) -> Column:
        return F.lower(F.trim(F.substring_index(t, ":", 1)))

    flags = assets.select(
        "id",
        F.coalesce(F.array_contains("tags", exact), F.lit(False)).alias("exact"),
        F.coalesce(F.exists("tags", lambda t: F.coalesce(key_of(t) == key.lower(), F.lit(False))),
                   F.lit(False)).alias("key_match"),
        (F.coalesce(F.size("tags"), F.lit(0)) <= 0).alias("untagged"))
    return flags.where(F.col("exact") | F.col("key_match") | F.col("untagged"))


ASSETS_BY_TAG_SQL = """
SELECT * FROM (SELECT id,
  coalesce(list_contains(tags, 'env:prod'), false) AS exact,
  coalesce(len(list_filter(tags, lambda t: lower(trim(split_part(t, ':', 1))) = 'env')) > 0, false) AS key_match,
  coalesce(len(tags), 0) = 0 AS untagged FROM assets)
WHERE exact OR key_match OR untagged
"""


# ------------------------------------------------------------------ jobs

def inventory_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory_breakdown(*scan_tables(spark, base_dir, "assets"))


def milestone_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return milestone_window(*scan_tables(spark, base_dir, "assets"))


def ldos_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ldos_summary(*scan_tables(spark, base_dir, "assets"))


def ldos_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ldos_ranking(*scan_tables(spark, base_dir, "assets"))


def refresh_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_calendar(*scan_tables(spark, base_dir, "assets"))


def opportunity_size_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return opportunity_size(*scan_tables(spark, base_dir, "assets"))


def coverage_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage_windows(*scan_tables(spark, base_dir, "assets"))


def signal_recency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return signal_recency(*scan_tables(spark, base_dir, "assets"))


def tag_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_rollup(*scan_tables(spark, base_dir, "assets"))


def risk_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk_overlap(*scan_tables(spark, base_dir, "assets", "psirts", "bulletins", "field_notices"))


def refresh_priority_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_priority(*scan_tables(spark, base_dir, "assets", "psirts", "bulletins"))


def field_notice_priority_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return field_notice_priority(*scan_tables(spark, base_dir, "field_notices", "assets"))


def product_milestones_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_milestones(*scan_tables(spark, base_dir, "assets"))


def tenant_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tenant_kpis(*scan_tables(spark, base_dir, "assets", "psirts"))


def peer_benchmark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return peer_benchmark(tenant_kpis_job(spark, base_dir))


def search_assets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_assets(*scan_tables(spark, base_dir, "assets"))


def assets_by_tag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return assets_by_tag(*scan_tables(spark, base_dir, "assets"))
