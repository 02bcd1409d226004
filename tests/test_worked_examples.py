"""Loads, marts, KPIs and rules on a small made-up insurer, with results worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from lumbung.plans import facts, rules, scoring
from lumbung.plans.context import RunContext
from lumbung.plans.refresh import DIMENSION_WAVES, FACT_WAVES, load_tables
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.tables import SourceTables

JAN, END = date(2025, 1, 15), date(2030, 1, 14)
JUNE = date(2025, 6, 9)
ROWS = {
    "policyholder": [
        (1, "Ani", date(1990, 7, 10), "Jl. A", "R1", date(2020, 7, 9)),
        (2, "Budi", date(1980, 2, 29), "Jl. B", None, date(2025, 7, 1)),
    ],
    "insurance_product": [(10, "Jiwa Plus", "Life", "Cover", D(750000))],
    "employee": [(100, "Cici", date(1985, 1, 1), "Jl. C", "Agent", "Sales", date(2020, 7, 9))],
    "marketing_program": [(7, "Promo", date(2025, 7, 1), date(2025, 7, 31), D(1000), "text", "Digital", D(600))],
    "insurance_policy": [
        ("P1", 1, 10, JAN, END, "Active", D(1000), "Yearly", "Card", D(50000)),
        ("P2", 2, 10, date(2025, 1, 20), date(2025, 7, 8), "Active", D(3000), "Yearly", "Card", D(70000)),
        ("P3", 9, 10, JAN, END, "Active", D(5000), "Yearly", "Card", D(90000)),  # no such customer
    ],
    "claim": [
        ("C1", "P1", date(2025, 3, 1), "Medical", "text", D(400), "Paid", date(2025, 3, 11), D(300), None),
        ("C2", "P1", date(2025, 3, 5), "Medical", "text", D(600), "Rejected", date(2025, 3, 25), None, "late"),
        ("C3", "P8", date(2025, 3, 5), "Medical", "text", D(900), "Paid", None, D(900), None),  # no such policy
    ],
    "sales_activity": [
        ("A1", 100, 1, 10, 7, date(2025, 2, 3), "Call", "Phone", 20, "Done", None, True, None),
        ("A2", 100, 2, 10, None, date(2025, 2, 4), "Call", "Phone", 40, "Done", None, False, date(2025, 3, 1)),
    ],
    "investment": [
        ("I1", "P1", "Equity", "High", JUNE, D(1000), "Fund", D(100), D(10)),
        ("I2", "P2", "Equity", "High", JUNE, D(500), "Fund", D(100), D(5)),
    ],
    "investment_return": [
        ("R1", "I1", date(2025, 6, 20), 100.0, D(110), D(10), D(100), D(10)),
        ("R2", "I1", date(2025, 7, 5), 110.0, D(99), D(-10), D(-110), D(-1)),
    ],
    "service_interaction": [
        ("S1", 1, 100, None, datetime(2025, 7, 1, 22), "Keluhan", "Phone", "", "text", 10, "Closed",
         datetime(2025, 7, 3, 1), 4, None),
        ("S2", 2, 100, "P2", datetime(2025, 7, 2, 9), "Keluhan", "Phone", "Billing", "text", 30, "Open",
         None, None, True),
    ],
}


@pytest.fixture(scope="module")
def ctx(spark):
    tables = {t: spark.createDataFrame(rows, SOURCE_SCHEMAS[t]) for t, rows in ROWS.items()}
    sources = SourceTables(spark, "/none", tables)
    ctx = RunContext.create(spark, sources, tempfile.mkdtemp(prefix="worked-", dir="/tmp"), date(2025, 7, 9))
    load_tables(ctx, DIMENSION_WAVES + FACT_WAVES)
    return ctx


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_dimensions(ctx):
    read = ctx.warehouse.read
    assert rows(read("dim_customer"), "customer_id", "umur", "lama_menjadi_pelanggan", "is_current") == [
        (1, 34, 1826, True),
        (2, 45, 8, True),
    ]
    assert rows(read("dim_product"), "product_id", "kategori_premi") == [(10, "Medium")]
    assert rows(read("dim_employee"), "employee_id", "umur", "masa_kerja") == [(100, 40, 1826)]
    assert rows(read("dim_marketing_program"), "program_id", "program_status", "durasi_program") == [(7, "Active", 30)]
    assert rows(read("dim_policy"), "policy_id", "status_polis", "durasi_polis") == [
        ("P1", "Active", 1825),
        ("P2", "Expired", 169),
        ("P3", "Active", 1825),
    ]


def test_facts(ctx):
    read = ctx.warehouse.read
    assert rows(read("fact_registration"), "policy_id", "time_key", "premium_amount", "policy_term", "referral_flag") == [
        ("P1", 20250115, D("1000.00"), 5, True),
        ("P2", 20250120, D("3000.00"), 0, False),
    ]
    claim = ("claim_id", "time_key_submitted", "processing_days", "rejection_flag", "paid_flag")
    assert rows(read("fact_claim"), *claim) == [("C1", 20250301, 10, False, True), ("C2", 20250305, 20, True, False)]
    assert rows(ctx.warehouse.read_rejected("fact_claim"), "claim_id") == [("C3",)]
    sales = read("fact_sales_activity")
    assert rows(sales, "activity_id", "time_key", "follow_up_scheduled") == [("A1", 20250203, False), ("A2", 20250204, True)]
    assert rows(sales.where("program_key is null"), "activity_id") == [("A2",)]
    invested = ("investment_id", "days_since_investment", "investment_status", "return_percentage")
    assert rows(read("fact_investment"), *invested) == [("I1", 30, "Aktif", None), ("I2", 30, "Aktif", None)]
    service = ("service_id", "complaint_category", "follow_up_required", "resolution_time_hours")
    assert rows(read("fact_customer_service"), *service) == [("S1", None, False, 48), ("S2", "Billing", True, None)]
    assert rows(read("fact_customer_service").where("policy_key is null"), "service_id") == [("S1",)]


def test_optional_returns_and_exact_hours(ctx):
    with_returns = facts.investment_rows(ctx, returns=ctx.sources.read("investment_return"))
    assert rows(with_returns, "investment_id", "return_percentage") == [("I1", D("-1.00")), ("I2", None)]
    exact = facts.customer_service_rows(ctx, exact_hours=True)
    assert rows(exact, "service_id", "resolution_time_hours") == [("S1", 27), ("S2", None)]


def test_returns_after_the_business_date_are_unknown(ctx):
    returns = ctx.sources.read("investment_return")
    assert rows(facts.latest_returns(returns, date(2025, 7, 4)), "*") == [("I1", D("10.00"))]


def test_held_out_claims_are_ranked(ctx):
    # Made-up claims: before 2025 those above the sum assured were rejected.
    def claim(i, day, amount, status):
        return (f"C{i}", "P1", day, "Medical", "text", D(amount), status, None, None, None)

    earlier = [claim(i, date(2024, 2, 1), *((90000, "Rejected") if i % 2 else (100, "Paid"))) for i in range(20)]
    later = [
        claim(20, date(2025, 2, 1), 90000, "Rejected"),
        claim(21, date(2025, 2, 1), 100, "Rejected"),
        claim(22, date(2025, 2, 1), 100, "Paid"),
    ]
    claims = ctx.spark.createDataFrame(earlier + later, SOURCE_SCHEMAS["claim"])
    tables = [ctx.sources.read(t) for t in ("insurance_policy", "insurance_product")]
    found = scoring.evaluate_rejection_model(claims, *tables, ctx.as_of, date(2025, 1, 1))
    # One pair is in order, the other is a tie.
    assert rows(found, "claim_id", "rejected", "auc") == [("C20", True, 0.75), ("C21", True, 0.75), ("C22", False, 0.75)]


def test_unit_prices_compound(ctx):
    found = rules.investment_nav_reconcile(ctx.sources.read("investment"), ctx.sources.read("investment_return"))
    assert rows(found, "return_id", "period", "expected_current_nav", "expected_return_amount", "expected_ytd_return", "matches") == [
        ("R1", 1, D("110.00"), D("100.00"), D("10.00"), True),
        ("R2", 2, D("99.00"), D("-110.00"), D("-1.00"), True),
    ]


def test_campaign_budget(ctx):
    found = rules.campaign_budget_check(ctx.sources.read("marketing_program"))
    assert rows(found, "*") == [(7, 30, True, 600.0)]


def test_snapshot_from_before_the_newest_version_is_refused(ctx):
    from lumbung.plans.dimensions import load_dimension

    earlier = RunContext(ctx.spark, ctx.sources, ctx.warehouse, date(2025, 7, 8), datetime(2025, 7, 8))
    with pytest.raises(ValueError, match="too old"):
        load_dimension(earlier, "dim_customer")
