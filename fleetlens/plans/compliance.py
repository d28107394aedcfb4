"""Compliance findings: latest-execution scoping, posture, breakdowns and ratings.

Each assessment of each tenant runs weekly and older executions stay in
the ``finding`` table, so every report except the trend first scopes the
table to each (tenant, assessment)'s latest execution: the execution of the
row with the greatest ``detected_at``, ties to the greatest execution id.
That is one partial-then-final aggregation (the per-assessment result is
tiny) and a semi-join back, planned as a broadcast once adaptive execution
has measured it.

A failure is ``finding_status = 'VIOLATED'`` and a pass ``'NOT_VIOLATED'``;
other statuses are neither.  An asset is (platform_account_id, serial_number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import count_if, percent
from fleetlens.functions.payload import field, is_json_object, parse_payload
from fleetlens.functions.text import norm_upper
from fleetlens.session import run_dir
from fleetlens.sources.snapshots import spread_by
from fleetlens.sources.tables import scan_table, scan_tables

ASSET = ["platform_account_id", "serial_number"]
RUN_KEY = ["platform_account_id", "assessment_id"]
HOT_TENANT = "PA-7F3A0C11"
FAIL = "VIOLATED"
PASS = "NOT_VIOLATED"
# Severity order used for ratings, worst first.
SEVERITY_RANK = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}
# Column prefixes of the four assessment categories in the rating table.
CATEGORY_PREFIX = {"security_hardening": "sh", "configuration_best_practice": "cbp",
                   "field_notice_check": "fnc", "software_compliance": "swc"}


def is_failure() -> Column:
    return F.coalesce(F.col("finding_status") == FAIL, F.lit(False))


def is_pass() -> Column:
    return F.coalesce(F.col("finding_status") == PASS, F.lit(False))


def latest_executions(finding: DataFrame) -> DataFrame:
    """(tenant, assessment, execution_id) of each assessment's latest execution."""
    return (finding.groupBy(*RUN_KEY)
            .agg(F.max(F.struct("detected_at", "execution_id")).alias("m"))
            .select(*RUN_KEY, F.col("m.execution_id").alias("execution_id")))


def latest_execution(finding: DataFrame) -> DataFrame:
    """Only the findings of each (tenant, assessment)'s latest execution."""
    return finding.join(latest_executions(finding), [*RUN_KEY, "execution_id"], "left_semi")


LATEST_CTE = """
WITH lx AS (
  SELECT platform_account_id, assessment_id, execution_id FROM (
    SELECT platform_account_id, assessment_id, execution_id,
           row_number() OVER (PARTITION BY platform_account_id, assessment_id
                              ORDER BY detected_at DESC, execution_id DESC) AS rn
    FROM finding) WHERE rn = 1),
f AS (SELECT finding.* FROM finding JOIN lx USING (platform_account_id, assessment_id, execution_id))
"""


def severity_rank(c: Column) -> Column:
    out = F.lit(0)
    for name, rank in SEVERITY_RANK.items():
        out = F.when(c == name, F.lit(rank)).otherwise(out)
    return out


def rank_name(c: Column) -> Column:
    out = F.lit("NONE")
    for name, rank in SEVERITY_RANK.items():
        out = F.when(c == rank, F.lit(name)).otherwise(out)
    return out


def with_severity(df: DataFrame) -> DataFrame:
    return df.withColumn("sev", norm_upper("severity"))


def asset_ratings(scoped: DataFrame) -> DataFrame:
    """Per asset in ``scoped``: rating (worst failing severity or NONE), failures at it, all failures."""
    f = with_severity(scoped).withColumn("r", F.when(is_failure(), severity_rank(F.col("sev"))))
    ranks = sorted(SEVERITY_RANK.values())
    per = f.groupBy(*ASSET).agg(F.max(F.coalesce("r", F.lit(0))).alias("rank"), count_if(is_failure()).alias("failures"),
                                F.array(F.lit(0), *[count_if(F.col("r") == r) for r in ranks]).alias("by_rank"))
    return per.select(*ASSET, "rank", rank_name(F.col("rank")).alias("rating"),
                      F.col("by_rank")[F.col("rank")].alias("rating_failures"), "failures")


# ------------------------------------------------------------- operators

def compliance_posture(finding: DataFrame) -> DataFrame:
    """Per tenant: assets and rules evaluated and failing, checks and pass rate.

    One scan: grouping sets reduce the scoped rows to (tenant, asset) and
    (tenant, rule) grains in the same aggregation (both combined map-side),
    and a second aggregation counts each grain per tenant.
    """
    def flag(test):
        return F.coalesce(test.cast("int"), F.lit(0))
    # Rows that neither pass nor fail stay: a tenant with nothing else still gets its row, with 0 checks.
    f = latest_execution(finding).select("platform_account_id", "serial_number", "source_id",
                                         flag(is_failure()).alias("fail"), flag(is_pass()).alias("ok"))
    keys = ["platform_account_id", "serial_number", "source_id"]
    grains = (f.groupingSets([["platform_account_id", "serial_number"], ["platform_account_id", "source_id"]],
                             *keys)
              .agg(F.grouping_id().alias("gid"), F.max("fail").alias("fail"),
                   F.sum(F.col("fail") + F.col("ok")).alias("n"), F.sum("ok").alias("ok")))
    # grouping_id sets a bit for each missing column: the asset grain lacks source_id (1),
    # the rule grain lacks serial_number (2).
    asset, rule = F.col("gid") == 1, (F.col("gid") == 2) & F.col("source_id").isNotNull()
    counts = grains.groupBy("platform_account_id").agg(
        count_if(asset & (F.col("n") > 0)).alias("assets_evaluated"),
        count_if(asset & (F.col("fail") == 1)).alias("assets_failing"),
        count_if(rule & (F.col("n") > 0)).alias("rules_evaluated"),
        count_if(rule & (F.col("fail") == 1)).alias("rules_failing"),
        F.sum(F.when(asset, F.col("n"))).alias("checks"),
        F.sum(F.when(asset, F.col("ok"))).alias("passes"))
    return counts.select("platform_account_id", "assets_evaluated", "assets_failing", "rules_evaluated",
                         "rules_failing", "checks", percent("passes", "checks").alias("pass_pct"))


COMPLIANCE_POSTURE_SQL = LATEST_CTE + """
, e AS (SELECT *, finding_status IN ('VIOLATED', 'NOT_VIOLATED') AS counts FROM f)
SELECT platform_account_id,
  count(DISTINCT CASE WHEN counts THEN (platform_account_id, serial_number) END) AS assets_evaluated,
  count(DISTINCT CASE WHEN finding_status = 'VIOLATED' THEN (platform_account_id, serial_number) END) AS assets_failing,
  count(DISTINCT CASE WHEN counts THEN source_id END) AS rules_evaluated,
  count(DISTINCT CASE WHEN finding_status = 'VIOLATED' THEN source_id END) AS rules_failing,
  count(*) FILTER (WHERE counts) AS checks,
  CASE WHEN count(*) FILTER (WHERE counts) > 0 THEN
    ((2000 * count(*) FILTER (WHERE finding_status = 'NOT_VIOLATED') + count(*) FILTER (WHERE counts))
      // (2 * count(*) FILTER (WHERE counts))) / 10.0 END AS pass_pct
FROM e GROUP BY 1
"""


def violation_breakdown(finding: DataFrame) -> DataFrame:
    """Latest-execution failures by severity, by technology and by functional category."""
    f = (with_severity(latest_execution(finding)).where(is_failure())
         .select(F.col("sev").alias("severity"), "technology", "functional_category", *ASSET))
    dims = ["severity", "technology", "functional_category"]
    g = (f.groupingSets([[d] for d in dims], *dims)
         .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("failures"),
              F.count_distinct(*ASSET).alias("assets")))
    # grouping_id has one bit per column, the first column highest; the kept column's bit is 0
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        bit_clear = (F.col("gid") == (7 - (1 << (len(dims) - 1 - i))))
        dimension = F.when(bit_clear, F.lit(d)).otherwise(dimension)
        value = F.when(bit_clear, F.col(d)).otherwise(value)
    return g.select(dimension.alias("dimension"), value.alias("value"), "failures", "assets")


VIOLATION_BREAKDOWN_SQL = LATEST_CTE + """
, v AS (SELECT upper(trim(severity)) AS severity, technology, functional_category,
               platform_account_id, serial_number FROM f WHERE finding_status = 'VIOLATED')
SELECT 'severity' AS dimension, severity AS value, count(*) AS failures,
       count(DISTINCT (platform_account_id, serial_number)) AS assets FROM v GROUP BY 2
UNION ALL
SELECT 'technology', technology, count(*), count(DISTINCT (platform_account_id, serial_number)) FROM v GROUP BY 2
UNION ALL
SELECT 'functional_category', functional_category, count(*),
       count(DISTINCT (platform_account_id, serial_number)) FROM v GROUP BY 2
"""


def violations_by_asset(finding: DataFrame, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` assets with the most critical and high failures."""
    f = (with_severity(latest_execution(finding))
         .where(is_failure() & F.col("sev").isin("CRITICAL", "HIGH")))
    per = f.groupBy(*ASSET).agg(
        count_if(F.col("sev") == "CRITICAL").alias("critical"),
        count_if(F.col("sev") == "HIGH").alias("high"),
        F.array_join(F.array_sort(F.collect_set("source_id")), ",").alias("rules"),
        F.array_join(F.array_sort(F.collect_set("remediation")), " | ").alias("remediations"))
    w = Window.partitionBy("platform_account_id").orderBy(
        F.desc("critical"), F.desc("high"), F.asc("serial_number"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*ASSET, "rank", "critical", "high", "rules", "remediations"))


VIOLATIONS_BY_ASSET_SQL = LATEST_CTE + """
, p AS (SELECT platform_account_id, serial_number,
   count(*) FILTER (WHERE upper(trim(severity)) = 'CRITICAL') AS critical,
   count(*) FILTER (WHERE upper(trim(severity)) = 'HIGH') AS high,
   array_to_string(list_sort(list_distinct(list(source_id))), ',') AS rules,
   array_to_string(list_sort(list_distinct(list(remediation))), ' | ') AS remediations
  FROM f WHERE finding_status = 'VIOLATED' AND upper(trim(severity)) IN ('CRITICAL', 'HIGH')
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY platform_account_id
        ORDER BY critical DESC, high DESC, serial_number ASC) AS INTEGER) AS rank FROM p)
SELECT platform_account_id, serial_number, rank, critical, high, rules, remediations FROM r WHERE rank <= 10
"""


def rule_impact(finding: DataFrame) -> DataFrame:
    """Per failing rule: failures, affected assets and the technology failing most."""
    f = latest_execution(finding).where(is_failure())
    per_rule = f.groupBy("source_id").agg(F.count(F.lit(1)).alias("failures"),
                                          F.count_distinct(*ASSET).alias("assets"))
    per_tech = f.groupBy("source_id", "technology").agg(F.count(F.lit(1)).alias("n"))
    top = (per_tech.groupBy("source_id")
           .agg(F.min(F.struct(F.col("technology").isNull().alias("tn"), (-F.col("n")).alias("neg"),
                               F.col("technology").alias("t"))).alias("m"))
           .select("source_id", F.col("m.t").alias("top_technology")))
    return per_rule.join(top, per_rule.source_id.eqNullSafe(top.source_id)).select(
        per_rule.source_id, "failures", "assets", "top_technology")


RULE_IMPACT_SQL = LATEST_CTE + """
, v AS (SELECT * FROM f WHERE finding_status = 'VIOLATED'),
t AS (SELECT source_id, technology, count(*) AS n FROM v GROUP BY 1, 2),
tt AS (SELECT source_id, technology FROM (SELECT *, row_number() OVER (PARTITION BY source_id
        ORDER BY technology IS NULL, n DESC, technology) AS rn FROM t) WHERE rn = 1)
SELECT v.source_id, count(*) AS failures, count(DISTINCT (platform_account_id, serial_number)) AS assets,
       any_value(tt.technology) AS top_technology
FROM v JOIN tt ON v.source_id IS NOT DISTINCT FROM tt.source_id GROUP BY 1
"""


def violation_trend(finding: DataFrame) -> DataFrame:
    """Failures per ISO week (Monday 00:00 UTC) and severity across every execution."""
    f = with_severity(finding).where(is_failure())
    return (f.groupBy(F.date_trunc("week", "detected_at").alias("week"), F.col("sev").alias("severity"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("platform_account_id", "assessment_id", "execution_id").alias("executions")))


VIOLATION_TREND_SQL = """
SELECT date_trunc('week', detected_at) AS week, upper(trim(severity)) AS severity, count(*) AS failures,
       count(DISTINCT (platform_account_id, assessment_id, execution_id)) AS executions
FROM finding WHERE finding_status = 'VIOLATED' GROUP BY 1, 2
"""


def asset_rating(finding: DataFrame) -> DataFrame:
    """Per asset: failures by four categories x four severities, and the worst severity."""
    f = with_severity(latest_execution(finding))
    counts = []
    for cat, prefix in CATEGORY_PREFIX.items():
        for sev in SEVERITY_RANK:
            counts.append(count_if(is_failure() & (F.col("assessment_category") == cat)
                                   & (F.col("sev") == sev)).alias(f"{prefix}_{sev.lower()}"))
    worst = F.max(F.when(is_failure(), severity_rank(F.col("sev"))).otherwise(0))
    return (f.groupBy(*ASSET).agg(*counts, worst.alias("w"))
            .withColumn("rating", rank_name(F.col("w"))).drop("w"))


def _rating_sql_case(alias: str = "w") -> str:
    return (f"CASE {alias} WHEN 4 THEN 'CRITICAL' WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' "
            f"WHEN 1 THEN 'LOW' ELSE 'NONE' END")


_SEV_RANK_SQL = ("CASE WHEN finding_status = 'VIOLATED' THEN CASE upper(trim(severity)) "
                 "WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 "
                 "ELSE 0 END ELSE 0 END")

ASSET_RATING_SQL = LATEST_CTE + "SELECT platform_account_id, serial_number, " + ", ".join(
    f"count(*) FILTER (WHERE finding_status = 'VIOLATED' AND assessment_category = '{cat}' "
    f"AND upper(trim(severity)) = '{sev}') AS {prefix}_{sev.lower()}"
    for cat, prefix in CATEGORY_PREFIX.items() for sev in SEVERITY_RANK
) + f", {_rating_sql_case('max(' + _SEV_RANK_SQL + ')')} AS rating FROM f GROUP BY 1, 2"

RATINGS_CTE = LATEST_CTE + f"""
, rk AS (SELECT *, {_SEV_RANK_SQL} AS r FROM f),
ar AS (SELECT platform_account_id, serial_number, max(r) AS w,
              count(*) FILTER (WHERE finding_status = 'VIOLATED') AS failures FROM rk GROUP BY 1, 2),
rated AS (SELECT ar.*, {_rating_sql_case('ar.w')} AS rating,
   (SELECT count(*) FROM rk WHERE rk.platform_account_id = ar.platform_account_id
      AND rk.serial_number = ar.serial_number AND rk.r = ar.w AND ar.w > 0) AS rating_failures FROM ar)
"""


def rating_changes(finding: DataFrame) -> DataFrame:
    """Per asset, its rating in the latest executions against the executions before them.

    An assessment's executions are ordered by their newest finding.  ``change`` is new, gone,
    worse, better or same.
    """
    key = [*RUN_KEY, "execution_id"]
    runs = finding.groupBy(*key).agg(F.max("detected_at").alias("at"))
    newest = Window.partitionBy(*RUN_KEY).orderBy(F.desc("at"), F.desc("execution_id"))
    last = runs.withColumn("run", F.row_number().over(newest)).where("run <= 2").select(*key, "run")
    rank = F.when(is_failure(), severity_rank(F.col("sev"))).otherwise(0)
    rated = with_severity(finding).join(last, key).groupBy(*ASSET).agg(
        F.max(F.when(F.col("run") == 2, rank)).alias("before"), F.max(F.when(F.col("run") == 1, rank)).alias("now"))
    before, now = F.col("before"), F.col("now")
    return rated.select(
        *ASSET, F.when(before.isNotNull(), rank_name(before)).alias("rating_before"),
        F.when(now.isNotNull(), rank_name(now)).alias("rating_now"),
        F.when(before.isNull(), "new").when(now.isNull(), "gone").when(now > before, "worse")
        .when(now < before, "better").otherwise("same").alias("change"))


RATING_CHANGES_SQL = f"""
WITH e AS (SELECT platform_account_id, assessment_id, execution_id, row_number() OVER (
             PARTITION BY platform_account_id, assessment_id ORDER BY max(detected_at) DESC, execution_id DESC) AS run
           FROM finding GROUP BY 1, 2, 3),
r AS (SELECT platform_account_id, serial_number, max({_SEV_RANK_SQL}) FILTER (run = 2) AS b,
             max({_SEV_RANK_SQL}) FILTER (run = 1) AS n
      FROM finding JOIN e USING (platform_account_id, assessment_id, execution_id) WHERE run <= 2 GROUP BY 1, 2)
SELECT platform_account_id, serial_number, CASE WHEN b IS NOT NULL THEN {_rating_sql_case('b')} END AS rating_before,
       CASE WHEN n IS NOT NULL THEN {_rating_sql_case('n')} END AS rating_now,
       CASE WHEN b IS NULL THEN 'new' WHEN n IS NULL THEN 'gone' WHEN n > b THEN 'worse' WHEN n < b THEN 'better'
            ELSE 'same' END AS change
FROM r
"""


def rating_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_changes(*scan_tables(spark, base_dir, "finding"))


def top_risk_assets(finding: DataFrame, n: int = 10,
                    levels: tuple[str, ...] = ("CRITICAL", "HIGH")) -> DataFrame:
    """Per tenant, the ``n`` riskiest assets rated at one of ``levels``."""
    if not 1 <= n <= 50:
        raise ValueError("n must be between 1 and 50")
    r = asset_ratings(latest_execution(finding)).where(F.col("rating").isin(list(levels)))
    w = Window.partitionBy("platform_account_id").orderBy(
        F.desc("rank"), F.desc("rating_failures"), F.desc("failures"), F.asc("serial_number"))
    return (r.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
            .select(*ASSET, F.col("pos").alias("rank"), "rating", "rating_failures", "failures"))


TOP_RISK_ASSETS_SQL = RATINGS_CTE + """
, k AS (SELECT *, CAST(row_number() OVER (PARTITION BY platform_account_id
          ORDER BY w DESC, rating_failures DESC, failures DESC, serial_number) AS INTEGER) AS pos
        FROM rated WHERE rating IN ('CRITICAL', 'HIGH'))
SELECT platform_account_id, serial_number, pos AS rank, rating, rating_failures, failures FROM k WHERE pos <= 10
"""


def rating_attribution(finding: DataFrame) -> DataFrame:
    """Assets per rating and each category's share of the failures at that rating."""
    scoped = latest_execution(finding)
    ratings = asset_ratings(scoped).where(F.col("rank") > 0)
    assets_per = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("assets"))
    f = (with_severity(scoped).where(is_failure())
         .select(*ASSET, "assessment_category", severity_rank(F.col("sev")).alias("r")))
    at_rating = (f.join(ratings.select(*ASSET, "rank", "rating"), ASSET)
                 .where(F.col("r") == F.col("rank"))
                 .groupBy("rating", "assessment_category").agg(F.count(F.lit(1)).alias("failures")))
    w = Window.partitionBy("rating")
    return (at_rating.join(assets_per, "rating")
            .withColumn("share_pct", percent(F.col("failures"), F.sum("failures").over(w)))
            .select("rating", "assessment_category", "assets", "failures", "share_pct"))


RATING_ATTRIBUTION_SQL = RATINGS_CTE + """
, x AS (SELECT rated.rating, rk.assessment_category, count(*) AS failures
        FROM rk JOIN rated USING (platform_account_id, serial_number)
        WHERE rated.w > 0 AND rk.r = rated.w GROUP BY 1, 2),
n AS (SELECT rating, count(*) AS assets FROM rated WHERE w > 0 GROUP BY 1)
SELECT x.rating, x.assessment_category, n.assets, x.failures,
  ((2000 * x.failures + sum(x.failures) OVER (PARTITION BY x.rating))
     // (2 * sum(x.failures) OVER (PARTITION BY x.rating))) / 10.0 AS share_pct
FROM x JOIN n USING (rating)
"""


def most_failing_rule(scoped: DataFrame) -> DataFrame:
    """One row: the rule with the most failures, ties to the smallest id."""
    return (scoped.where(is_failure()).groupBy("source_id").agg(F.count(F.lit(1)).alias("n"))
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("source_id").alias("s"))).alias("m"))
            .select(F.col("m.s").alias("source_id")))


def rating_what_if(finding: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Assets whose rating changes once the ``resolved`` findings are fixed.

    ``resolved`` holds ``finding_id`` values; by default every failure of
    the most frequently failing rule.
    """
    scoped = latest_execution(finding)
    if resolved is None:
        resolved = (scoped.where(is_failure())
                    .join(most_failing_rule(scoped), "source_id", "left_semi").select("finding_id"))
    before = asset_ratings(scoped).select(*ASSET, F.col("rating").alias("rating_before"))
    after_rows = scoped.join(resolved, "finding_id", "left_anti")
    after = asset_ratings(after_rows).select(*ASSET, F.col("rating").alias("rating_after"))
    return (before.join(after, ASSET, "left")
            .select(*ASSET, "rating_before", F.coalesce("rating_after", F.lit("NONE")).alias("rating_after"))
            .where(F.col("rating_before") != F.col("rating_after")))


RATING_WHAT_IF_SQL = LATEST_CTE + f"""
, top AS (SELECT source_id FROM f WHERE finding_status = 'VIOLATED' GROUP BY 1
          ORDER BY count(*) DESC, source_id LIMIT 1),
b AS (SELECT platform_account_id, serial_number, max({_SEV_RANK_SQL}) AS w FROM f GROUP BY 1, 2),
a AS (SELECT platform_account_id, serial_number,
        max(CASE WHEN source_id IN (SELECT source_id FROM top) AND finding_status = 'VIOLATED' THEN 0
            ELSE {_SEV_RANK_SQL} END) AS w FROM f GROUP BY 1, 2)
SELECT b.platform_account_id, b.serial_number, {_rating_sql_case('b.w')} AS rating_before,
       {_rating_sql_case('a.w')} AS rating_after
FROM b JOIN a USING (platform_account_id, serial_number) WHERE b.w <> a.w
"""


def similar_assets(finding: DataFrame, tenant: str = HOT_TENANT, targets_k: int = 5,
                   k: int = 5) -> DataFrame:
    """For a tenant's most-failing assets, the assets with the most similar failing rule sets.

    Only (target, candidate) pairs that share a rule are produced: the small
    target side joins the (asset, rule) table on the rule id, so the work is
    linear in the table, never all pairs of assets.
    """
    f = latest_execution(finding).where(is_failure())
    rules = f.select(*ASSET, "source_id").where(F.col("source_id").isNotNull()).distinct()
    sizes = rules.groupBy(*ASSET).agg(F.count(F.lit(1)).alias("size"))
    top = (f.where(F.col("platform_account_id") == tenant).groupBy(*ASSET)
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("serial_number")).limit(targets_k))
    t_rules = (rules.join(top.select(*ASSET), ASSET, "left_semi")
               .select(F.col("platform_account_id").alias("tp"), F.col("serial_number").alias("target_serial"),
                       "source_id"))
    t_sizes = sizes.select(F.col("platform_account_id").alias("tp"),
                           F.col("serial_number").alias("target_serial"), F.col("size").alias("tsize"))
    shared = (t_rules.join(rules, "source_id")
              .where(~((F.col("tp") == F.col("platform_account_id"))
                       & (F.col("target_serial") == F.col("serial_number"))))
              .groupBy("tp", "target_serial", *ASSET).agg(F.count(F.lit(1)).alias("shared")))
    scored = (shared.join(t_sizes, ["tp", "target_serial"]).join(sizes, ASSET)
              .withColumn("jaccard", F.col("shared") / (F.col("tsize") + F.col("size") - F.col("shared"))))
    w = Window.partitionBy("tp", "target_serial").orderBy(
        F.desc("jaccard"), F.asc("platform_account_id"), F.asc("serial_number"))
    return (scored.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
            .select("target_serial", *ASSET, "shared", "jaccard"))


SIMILAR_ASSETS_SQL = LATEST_CTE + """
, r AS (SELECT DISTINCT platform_account_id, serial_number, source_id FROM f
        WHERE finding_status = 'VIOLATED' AND source_id IS NOT NULL),
s AS (SELECT platform_account_id, serial_number, count(*) AS size FROM r GROUP BY 1, 2),
t AS (SELECT platform_account_id, serial_number FROM f
      WHERE finding_status = 'VIOLATED' AND platform_account_id = 'PA-7F3A0C11'
      GROUP BY 1, 2 ORDER BY count(*) DESC, serial_number LIMIT 5),
p AS (SELECT tr.serial_number AS target_serial, tr.platform_account_id AS tp, c.platform_account_id,
             c.serial_number, count(*) AS shared
      FROM r tr JOIN t USING (platform_account_id, serial_number)
      JOIN r c ON c.source_id = tr.source_id
      WHERE NOT (c.platform_account_id = tr.platform_account_id AND c.serial_number = tr.serial_number)
      GROUP BY 1, 2, 3, 4),
j AS (SELECT p.*, p.shared / (ts.size + cs.size - p.shared) AS jaccard FROM p
      JOIN s ts ON ts.platform_account_id = p.tp AND ts.serial_number = p.target_serial
      JOIN s cs ON cs.platform_account_id = p.platform_account_id AND cs.serial_number = p.serial_number)
SELECT target_serial, platform_account_id, serial_number, shared, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY tp, target_serial
    ORDER BY jaccard DESC, platform_account_id, serial_number) AS rn FROM j) WHERE rn <= 5
"""


def rating_review_list(finding: DataFrame, assets: DataFrame, k: int = 10) -> DataFrame:
    """Assets for human review of their rating.

    Two reasons: ``near_next_rating`` lists, per tenant and rating below
    CRITICAL, the ``k`` assets with the most failures at their current
    rating (the ones most likely to tip over); ``critical_on_low_importance``
    lists every CRITICAL rating on an asset of Low or unknown importance.
    """
    r = asset_ratings(latest_execution(finding))
    imp = (assets.groupBy(*ASSET).agg(F.min(F.struct("id", "importance")).alias("a"))
           .select(*ASSET, F.col("a.importance").alias("importance")))
    rated = r.join(imp, ASSET, "left")
    w = Window.partitionBy("platform_account_id", "rating").orderBy(
        F.desc("rating_failures"), F.desc("failures"), F.asc("serial_number"))
    near = (rated.where((F.col("rank") > 0) & (F.col("rank") < 4))
            .withColumn("review_rank", F.row_number().over(w)).where(F.col("review_rank") <= k)
            .withColumn("reason", F.lit("near_next_rating")))
    low = (rated.where((F.col("rank") == 4)
                       & (F.col("importance").isNull() | (F.col("importance") == "Low")))
           .withColumn("review_rank", F.lit(None).cast("int"))
           .withColumn("reason", F.lit("critical_on_low_importance")))
    cols = [*ASSET, "reason", "rating", "rating_failures", "failures", "importance",
            F.col("review_rank").cast("int").alias("review_rank")]
    return near.select(*cols).unionByName(low.select(*cols))


RATING_REVIEW_LIST_SQL = RATINGS_CTE + """
, imp AS (SELECT platform_account_id, serial_number, arg_min(importance, id) AS importance
          FROM assets GROUP BY 1, 2),
x AS (SELECT rated.*, imp.importance FROM rated LEFT JOIN imp USING (platform_account_id, serial_number)),
near AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY platform_account_id, rating
           ORDER BY rating_failures DESC, failures DESC, serial_number) AS INTEGER) AS review_rank
         FROM x WHERE w BETWEEN 1 AND 3) WHERE review_rank <= 10)
SELECT platform_account_id, serial_number, 'near_next_rating' AS reason, rating, rating_failures, failures,
       importance, review_rank FROM near
UNION ALL
SELECT platform_account_id, serial_number, 'critical_on_low_importance', rating, rating_failures, failures,
       importance, CAST(NULL AS INTEGER) FROM x WHERE w = 4 AND (importance IS NULL OR importance = 'Low')
"""


def assessment_status_report(assessment: DataFrame, finding: DataFrame) -> DataFrame:
    """Per configured assessment: latest execution, when it ran, findings and failures."""
    latest = (finding.groupBy(*RUN_KEY)
              .agg(F.max(F.struct("detected_at", "execution_id")).alias("m"),
                   F.count_distinct("execution_id").alias("executions")))
    counts = (latest_execution(finding).groupBy(*RUN_KEY)
              .agg(F.count(F.lit(1)).alias("findings"), count_if(is_failure()).alias("failures")))
    return (assessment.select("assessment_id", "platform_account_id", "assessment_category")
            .join(latest, RUN_KEY, "left").join(counts, RUN_KEY, "left")
            .select("assessment_id", "platform_account_id", "assessment_category",
                    F.col("m.execution_id").alias("latest_execution"),
                    F.col("m.detected_at").alias("last_detected"),
                    F.coalesce("executions", F.lit(0)).alias("executions"),
                    F.coalesce("findings", F.lit(0)).alias("findings"),
                    F.coalesce("failures", F.lit(0)).alias("failures")))


ASSESSMENT_STATUS_REPORT_SQL = LATEST_CTE + """
, m AS (SELECT platform_account_id, assessment_id, max(detected_at) AS last_detected,
               count(DISTINCT execution_id) AS executions FROM finding GROUP BY 1, 2),
c AS (SELECT platform_account_id, assessment_id, any_value(execution_id) AS latest_execution,
             count(*) AS findings, count(*) FILTER (WHERE finding_status = 'VIOLATED') AS failures
      FROM f GROUP BY 1, 2)
SELECT a.assessment_id, a.platform_account_id, a.assessment_category, c.latest_execution, m.last_detected,
       coalesce(m.executions, 0) AS executions, coalesce(c.findings, 0) AS findings,
       coalesce(c.failures, 0) AS failures
FROM assessment a LEFT JOIN m USING (platform_account_id, assessment_id)
LEFT JOIN c USING (platform_account_id, assessment_id)
"""

SNAPSHOT_COLUMNS = ["finding_id", "platform_account_id", "assessment_id", "execution_id",
                    "serial_number", "source_id", "severity", "finding_status", "detected_at"]


def write_latest_snapshot(spark: SparkSession, finding: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest-execution findings partitioned by tenant; return them read back."""
    snap = latest_execution(finding)
    (spread_by(snap, "platform_account_id").write.mode("errorifexists")
     .partitionBy("platform_account_id").parquet(out_dir))
    return spark.read.schema(snap.schema).parquet(out_dir).select(*SNAPSHOT_COLUMNS)


FINDING_LATEST_SNAPSHOT_SQL = LATEST_CTE + "SELECT " + ", ".join(SNAPSHOT_COLUMNS) + " FROM f"


def finding_evidence_extract(finding: DataFrame) -> DataFrame:
    """Top-level fields of evidence logs that are JSON objects; plain text gives nulls."""
    v = parse_payload("evidence_log")
    return finding.select("finding_id", is_json_object(v).alias("is_json"),
                          field(v, "command", "string").alias("command"),
                          field(v, "matched", "boolean").alias("matched"),
                          field(v, "lines", "int").alias("lines"))


# ------------------------------------------------------------------ jobs

def _finding(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "finding")


def compliance_posture_job(spark, base_dir):
    return compliance_posture(_finding(spark, base_dir))


def violation_breakdown_job(spark, base_dir):
    return violation_breakdown(_finding(spark, base_dir))


def violations_by_asset_job(spark, base_dir):
    return violations_by_asset(_finding(spark, base_dir))


def rule_impact_job(spark, base_dir):
    return rule_impact(_finding(spark, base_dir))


def violation_trend_job(spark, base_dir):
    return violation_trend(_finding(spark, base_dir))


def asset_rating_job(spark, base_dir):
    return asset_rating(_finding(spark, base_dir))


def top_risk_assets_job(spark, base_dir):
    return top_risk_assets(_finding(spark, base_dir))


def rating_attribution_job(spark, base_dir):
    return rating_attribution(_finding(spark, base_dir))


def rating_what_if_job(spark, base_dir):
    return rating_what_if(_finding(spark, base_dir))


def similar_assets_job(spark, base_dir):
    return similar_assets(_finding(spark, base_dir))


def rating_review_list_job(spark, base_dir):
    return rating_review_list(*scan_tables(spark, base_dir, "finding", "assets"))


def assessment_status_report_job(spark, base_dir):
    return assessment_status_report(*scan_tables(spark, base_dir, "assessment", "finding"))


def finding_latest_snapshot_job(spark, base_dir):
    return write_latest_snapshot(spark, _finding(spark, base_dir),
                                 run_dir(spark, "finding_latest_snapshot"))


def finding_evidence_extract_job(spark, base_dir):
    return finding_evidence_extract(_finding(spark, base_dir))
