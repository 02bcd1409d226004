"""Suspicious claims come first and say why; repeats and missing values do no harm."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from lumbung.plans import jobs
from lumbung.plans.fraud import screen_claims
from lumbung.schemas import SOURCE_SCHEMAS

START = date(2020, 1, 1)


def test_suspicious_claims_come_first(spark):
    """Forty ordinary claims, and made-up ones that each show some signs of fraud."""
    def frame(table, rows):
        return spark.createDataFrame(rows, SOURCE_SCHEMAS[table])

    def claim(i, policy, days, amount, status="Submitted"):
        return (i, policy, START + timedelta(days), "t", "d", Decimal(amount), status, None, None, None)

    holders = [(i, "A", START, f"Street {i}", None, START) for i in range(45)]
    holders += [(i, "B", START, home, None, START) for i, home in ((50, "Same  Road 1"), (51, "same road 1"), (52, "Same Road 1 "))]
    policies = [(f"P{h[0]}", h[0], 7, START, START + timedelta(3650), "Active", Decimal(9), "m", "m", Decimal(1000)) for h in holders]
    claims = [claim(f"C{i:02}", f"P{i}", 800 + 40 * i, 100 + i % 7) for i in range(40)]
    claims += [claim("X1", "P50", 3, 990), claim("X1", "P50", 3, 990, "Paid"), claim("X2", "P41", 900, 105), claim("X3", "none", 900, 104)]
    archive = [claim("A1", "P41", 890, 105, "Paid"), claim("A2", "P50", 2, 990, "Paid")]
    found = screen_claims(
        frame("claim", claims),
        frame("claim", archive),
        frame("insurance_policy", policies),
        frame("policyholder", [*holders, holders[0]]),
        frame("insurance_product", [(7, "N", "life", "m", None)]),
    ).collect()
    assert len(found) == 43 and [r.claim_id for r in found[:1]] == ["X1"]
    assert {r.claim_id for r in found[:3]} == {"X1", "X2", "X3"}
    reasons = {r.claim_id: set(r.reasons) for r in found}
    assert reasons["X1"] == {"soon_after_start", "near_sum_assured", "unusual_amount", "frequent_claims", "repeated_claim", "shared_address"}
    assert reasons["X2"] == {"frequent_claims", "repeated_claim"} and reasons["X3"] == {"outside_cover"}


def test_every_claim_is_ranked_once(spark, odd):
    found = jobs.claim_fraud_screening(spark, odd)
    claims = spark.read.parquet(f"{odd}/claim.parquet").select("claim_id").distinct()
    assert found.count() == found.select("claim_id").distinct().count() == claims.count()
    assert found.where("fraud_score is null or fraud_score < 0").isEmpty()
