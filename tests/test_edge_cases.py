"""Reports on rows that are made up to hold cases the stored tables lack."""

from datetime import datetime

import pytest

from fleetlens.plans import compliance, conversation, lifecycle, structured
from fleetlens.plans.spans import INTERNAL_ID_PATTERN, SCORE_PATTERN
from fleetlens.sources.schemas import SCHEMAS
from pyspark.sql import functions as F


def rows(spark, table, *values):
    """Rows of a table from dictionaries; columns that aren't named are null."""
    names = spark.createDataFrame([], SCHEMAS[table]).columns
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], SCHEMAS[table])


def test_product_without_a_past_milestone(spark):
    assets = rows(spark, "assets", {"product_id": "P", "last_date_of_support": datetime(2030, 1, 1)})
    row = lifecycle.product_milestones(assets).first()
    assert (row.current_milestone, row.next_milestone) == (None, "ldos")


def test_tags_that_differ_in_blanks_count_once(spark):
    assets = rows(spark, "assets", {"id": "a", "tags": ["env:prod", "env: prod"]}, {"id": "b"})
    assert {tuple(r) for r in lifecycle.tag_rollup(assets).collect()} == {("env", "prod", 1), (None, None, 1)}


def test_tenant_without_checks_has_a_row(spark):
    finding = rows(spark, "finding", {
        "platform_account_id": "T", "assessment_id": "A", "execution_id": "E", "serial_number": "S", "source_id": "R",
        "finding_status": "ERROR", "detected_at": datetime(2026, 1, 1)})
    row = compliance.compliance_posture(finding).first()
    assert (row.assets_evaluated, row.checks, row.pass_pct) == (0, 0, None)


@pytest.mark.parametrize("text,named,fleet,points", [
    ("Show assets in STONEBRIDGE DC2", False, False, False),
    ("Show FOC2219X0AB", True, False, False),
    ("Which not covered chassis have field notices and what are those field notices?", False, True, False),
    ("Can I install it behind the firewall?", False, False, True),
    ("Which of those are critical?", False, False, True),
    ("List all devices", False, True, False),
])
def test_scope_wording(spark, text, named, fleet, points):
    t = F.lit(text)
    got = spark.range(1).select(t.rlike(conversation.NAMED_ENTITY), t.rlike(conversation.FLEET_WORDING),
                                t.rlike(conversation.DEICTIC)).first()
    assert tuple(got) == (named, fleet, points)


@pytest.mark.parametrize("answer,exposes,score", [
    ("Filter by platform_account_id first", True, ""), ("ruleId 7 failed", True, ""), ("The score is 9.8", False, "9.8"),
    ("CVSS score: 7.5", False, "7.5"), ("score of 4", False, "4"), ("Your devices are fine", False, ""),
])
def test_answer_audit_patterns(spark, answer, exposes, score):
    t = F.lit(answer)
    assert tuple(spark.range(1).select(t.rlike(INTERNAL_ID_PATTERN), F.regexp_extract(t, SCORE_PATTERN, 1)).first()) == (exposes, score)


def test_structured_request_operators(spark, tmp_path):
    rows(spark, "psirts", {"psirt_id": 1, "serial_number": "a\\b", "vulnerability_status": "vul"},
         {"psirt_id": 2, "serial_number": "ab", "vulnerability_status": "VUL"}).write.parquet(f"{tmp_path}/psirts.parquet")
    rows(spark, "bulletins", {"psirt_id": 2}, {"psirt_id": 3}).write.parquet(f"{tmp_path}/bulletins.parquet")

    def ids(*where, joins=()):
        request = structured.Request("psirts", joins=list(joins), where=list(where), select=["psirt_id"])
        return sorted(r[0] for r in structured.run_request(spark, str(tmp_path), request).collect())
    assert ids(("vulnerability_status", "=", "VUL")) == [1, 2]
    assert ids(("serial_number", "like", "a\\%")) == [1]
    assert ids(("serial_number", "ilike", "A%")) == [1, 2]
    assert ids(("psirt_id", "not_in", [1])) == [2]
    assert [ids(joins=[("bulletins", how)]) for how in ("inner", "left", "right", "full")] == [[2], [1, 2], [2, 3], [1, 2, 3]]
