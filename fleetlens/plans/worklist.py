"""Devices to see to first, for tenants that have a serious field notice in effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import norm_lower
from fleetlens.operators.relational import filter_date_bucket, scope_tenant
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import run_sql, scan_external, scan_tables, table_path

WORKLIST = """
SELECT platform_account_id, product_family, count(*) AS devices, min(last_date_of_support) AS first_support_end
FROM due_devices WHERE importance = :importance AND equipment_type = 'CHASSIS'
GROUP BY platform_account_id, product_family
"""


def support_worklist(assets: DataFrame, field_notices: DataFrame, notice_bulletins: DataFrame, importance: str = "Critical") -> DataFrame:
    """Per tenant and family, chassis of one importance past support or losing it within six months.

    Only tenants with a field notice of critical or high impact in effect are listed.
    """
    serious = notice_bulletins.where(norm_lower("impact_rating").isin("critical", "high")).select("field_notice_id")
    tenants = field_notices.where(~F.coalesce("delete_flag", F.lit(False))).join(serious, "field_notice_id", "left_semi")
    due = filter_date_bucket(scope_tenant(assets, tenants), "last_date_of_support", ["past", "0_6_months"])
    return run_sql(assets.sparkSession, WORKLIST, {"due_devices": due}, {"importance": importance})


SUPPORT_WORKLIST_SQL = """
SELECT platform_account_id, product_family, count(*) AS devices, min(last_date_of_support) AS first_support_end
FROM assets WHERE importance = 'Critical' AND equipment_type = 'CHASSIS' AND last_date_of_support < TIMESTAMP '2026-10-01'
  AND platform_account_id IN (SELECT f.platform_account_id FROM field_notices f JOIN notice_bulletins n USING (field_notice_id)
                              WHERE f.delete_flag IS NOT TRUE AND lower(trim(n.impact_rating)) IN ('critical', 'high'))
GROUP BY 1, 2
"""


def support_worklist_job(spark: SparkSession, base_dir: str, source_format: str = "parquet") -> DataFrame:
    """The worklist of an inventory that any Spark data source can hold."""
    assets = scan_external(spark, source_format, {"path": table_path(base_dir, "assets")}, SCHEMAS["assets"])
    return support_worklist(assets, *scan_tables(spark, base_dir, "field_notices", "notice_bulletins"))
