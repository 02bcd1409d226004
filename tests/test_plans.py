"""Physical plans stay JVM-side, avoid cartesian products and push work into the scans."""

from __future__ import annotations

import re

import pytest

from lumbung.plans import facts, jobs
from lumbung.schemas import FACTS
from lumbung.sources.tables import SourceTables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        "mart_registration_export",
        "mart_customer_export",
        "mart_sales_export",
        "mart_claims_export",
        "kpi_program_effectiveness",
        "customer_summary",
        "policy_in_force_monthly",
        "claim_eligibility",
        "dq_foreign_keys",
    ],
)
def test_no_python_or_cartesian_operators(spark, sf0001, job):
    text = plan_text(getattr(jobs, job)(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in text], text


def test_source_scan_reads_only_needed_columns(spark, sf0001):
    df = jobs.campaign_budget_check(spark, sf0001)
    assert "ReadSchema: struct<program_id:bigint,start_date:date,end_date:date,budget:decimal(15,2)>" in plan_text(df)


def test_policies_join_customers_once_and_null_policies_spread(spark, sf0001):
    ctx = jobs.run_context(spark, sf0001)
    jobs.ensure_loaded(ctx, FACTS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        registrations = plan_text(facts.registration_rows(ctx))
        services = plan_text(facts.customer_service_rows(ctx))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One join brings flag and key of each customer together, one joins policies to them.
    assert len(re.findall(r"SortMergeJoin \[customer_id", registrations)) == 2, registrations
    assert re.search(r"SortMergeJoin \[coalesce\(policy_id", services), services
