"""Data-quality, approximation and model checks against brute force or held-out data."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from lumbung.operators.quality import overlapping_pairs, scd2_interval_checks
from lumbung.plans import analytics, jobs, scoring
from lumbung.sources.tables import SourceTables


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for member in range(20):
        for v in range(rng.randint(1, 5)):
            a = rng.randint(0, 30)
            b = rng.choice([None, a, a + rng.randint(1, 10)])
            start = date(2025, 1, 1) + timedelta(days=a)
            end = None if b is None else date(2025, 1, 1) + timedelta(days=b)
            rows.append((member, member * 100 + v, start, end))
    df = spark.createDataFrame(rows, "m long, k long, valid_from date, valid_to date")

    def overlap(x, y):
        end_x, end_y = x[3] or date.max, y[3] or date.max
        return x[2] < end_y and y[2] < end_x

    live = [r for r in rows if r[3] is None or r[3] > r[2]]
    want = sum(1 for i, x in enumerate(live) for y in live[i + 1:] if x[0] == y[0] and overlap(x, y))
    assert overlapping_pairs(df, "m", "k").first()["v"] == want


def test_interval_checks_count_broken_histories(spark):
    rows = [
        (1, 1, date(2025, 1, 1), date(2025, 1, 5), False),
        (1, 2, date(2025, 1, 6), None, True),  # gap after the first version
        (2, 3, date(2025, 1, 1), None, True),
        (2, 3, date(2025, 1, 3), None, True),  # second current version, reused key, overlap
    ]
    df = spark.createDataFrame(rows, "m long, k long, valid_from date, valid_to date, is_current boolean")
    got = {r["check"]: r["violations"] for r in scd2_interval_checks("d", df, "m", "k").collect()}
    assert got == {"one_current": 1, "current_open": 0, "ordered": 0, "contiguous": 2, "no_overlap": 1, "unique_key": 1}


def test_warehouse_histories_are_clean(spark, sf0001):
    assert all(r["violations"] == 0 for r in jobs.dq_scd2_intervals(spark, sf0001).collect())


def test_quantiles_within_rank_error(spark, sf001):
    claims = SourceTables(spark, sf001).read("claim").dropDuplicates()
    amounts = {}
    for r in claims.select("claim_type", "claim_amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    for r in analytics.approx_claim_amount_quantiles(claims).collect():
        xs = amounts[r["claim_type"]]
        n = len(xs)
        assert r["claims"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            assert sum(x <= v for x in xs) >= (q - 0.01) * n
            assert sum(x < v for x in xs) <= (q + 0.01) * n


def test_distinct_customers_within_two_percent(spark, sf001):
    si = SourceTables(spark, sf001).read("service_interaction")
    month = F.trunc(F.to_date("interaction_date"), "month")
    exact = {r[0]: r[1] for r in si.groupBy(month).agg(F.count_distinct("customer_id")).collect()}
    for r in analytics.approx_monthly_distinct_customers(si).collect():
        assert abs(r["approx_customers"] - exact[r["month"]]) <= 0.02 * exact[r["month"]]


def _made_up_claims(spark, n=3000, seed=5):
    """Made-up claims whose rejection follows the product rules (with 10% noise)."""
    from decimal import Decimal

    from lumbung.schemas import SOURCE_SCHEMAS

    rng = random.Random(seed)
    products = [(1, "P1", "Asuransi Jiwa", "x", Decimal("1000000.00")), (2, "P2", "Asuransi Kendaraan", "x", Decimal("900000.00"))]
    policies, claims = [], []
    for i in range(n):
        pid = f"POL-{i:06d}"
        product = 1 + i % 2
        policies.append((pid, i, product, date(2020, 1, 1), date(2030, 1, 1), "Active", Decimal("1000.00"), "Monthly", "Card", Decimal("100000.00")))
        ctype = rng.choice(["Death Benefit", "Accident", "Theft", "Disability"])
        amount = Decimal(rng.randint(1000, 150000))
        ok_type = (product == 1 and ctype in ("Death Benefit", "Disability")) or (product == 2 and ctype in ("Accident", "Theft"))
        bad = not ok_type or amount > 100000
        if rng.random() < 0.1:
            bad = not bad
        status = "Rejected" if bad else rng.choice(["Approved", "Paid"])
        claims.append((f"CLM-{i:06d}", pid, date(2024, 6, 1), ctype, "made-up", amount, status, date(2024, 6, 10), None, None))
    return (
        spark.createDataFrame(claims, SOURCE_SCHEMAS["claim"]),
        spark.createDataFrame(policies, SOURCE_SCHEMAS["insurance_policy"]),
        spark.createDataFrame(products, SOURCE_SCHEMAS["insurance_product"]),
    )


def test_rejection_model_learns_rule_on_held_out_claims(spark):
    claims, policies, products = _made_up_claims(spark)
    feats = scoring.claim_features(claims, policies, products, date(2025, 7, 9))
    decided = feats.where(F.col("label").isNotNull())
    train, test = decided.randomSplit([0.7, 0.3], seed=11)
    model = scoring.train_rejection_model(train.checkpoint())
    scored = model.transform(test).select("label", F.col("probability")).collect()
    pos = [float(r["probability"][1]) for r in scored if r["label"] == 1.0]
    neg = [float(r["probability"][1]) for r in scored if r["label"] == 0.0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.8


def test_scoring_covers_every_open_claim(spark, sf0001):
    scored = jobs.claim_rejection_scoring(spark, sf0001)
    claims = SourceTables(spark, sf0001).read("claim")
    open_now = F.col("status").isin("Submitted", "Under Review")
    decided = claims.where(~open_now).select("claim_id")
    open_ids = claims.where(open_now).select("claim_id").distinct().join(decided, "claim_id", "left_anti")
    assert sorted(r.claim_id for r in scored.collect()) == sorted(r.claim_id for r in open_ids.collect())
    assert scored.where("rejection_probability is null or rejection_probability not between 0 and 1").isEmpty()
