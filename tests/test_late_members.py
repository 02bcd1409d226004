"""Rejected fact rows: what is kept of them, and when they join their facts."""

from __future__ import annotations

import tempfile
from datetime import date

from lumbung.plans import jobs
from lumbung.sources.tables import SourceTables

D0, D1, D2 = date(2025, 7, 9), date(2025, 7, 10), date(2025, 7, 11)
DAY, END = date(2025, 3, 1), date(2026, 3, 1)


def test_recovery_over_the_sample(spark, sf0001):
    found = jobs.fact_late_member_recovery(spark, sf0001)
    src = SourceTables(spark, sf0001)
    dropped = {r.fact_table: r["count"] for r in found.groupBy("fact_table").count().collect()}
    audit = {r.fact_table: r.rows_in - r.rows_kept for r in jobs.fact_lookup_audit(spark, sf0001).collect()}
    policies = src.read("insurance_policy").dropDuplicates(["policy_id"])
    audit["fact_registration"] += policies.join(src.read("policyholder"), "customer_id", "left_anti").count()
    assert dropped == {f: n for f, n in audit.items() if n}
    assert found.where("missing_keys = ''").isEmpty()
