"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from fleetlens.plans import exposure, lifecycle

from test_sql_agreement import pairs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_tenant_top_k_limits_before_the_shuffle(spark, data_root):
    plan = plan_text(lifecycle.refresh_priority_job(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = plan_text(exposure.advisories_for_assets_job(spark, f"{data_root}/sf0.01"))
    scans = [s for s in plan.split("FileScan parquet")[1:] if "psirts" in s]
    assert scans
    for scan in scans:
        pushed = scan[scan.find("PushedFilters"):scan.find("ReadSchema")]
        assert "EqualTo(platform_account_id,PA-7F3A0C11)" in pushed
        read_schema = scan[scan.find("ReadSchema"):].split("\n")[0]
        assert "vulnerability_reason" not in read_schema and "partition_key" not in read_schema


@pytest.mark.parametrize("job,sql", pairs())
def test_reports_stay_in_the_jvm(spark, data_root, job, sql):
    plan = plan_text(job(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
