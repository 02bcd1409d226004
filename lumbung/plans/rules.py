"""Deterministic business rules of the insurer, checked against the operational tables.

Each check recomputes what a rule implies (tariff premium, claim eligibility, settlement state,
fund allocation, return schedule, unit price series, campaign budget) and flags the rows whose
stored values disagree.
"""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.business import is_status

# Policy terms sold, in years; a policy ends 365 days per year after it starts.
POLICY_TERMS = (1, 3, 5, 10, 15, 20)
# Base premium assumed for a policy whose product (or its base premium) is unknown.
DEFAULT_BASE_PREMIUM = "1000000.00"
# Claim types each product type covers.
ALLOWED_CLAIM_TYPES = {
    "Asuransi Jiwa": ("Death Benefit", "Terminal Illness", "Critical Illness", "Disability"),
    "Asuransi Kesehatan": ("Medical Reimbursement", "Surgery", "Hospital Cash", "Outpatient Treatment"),
    "Asuransi Pendidikan": ("Education Fund", "Scholarship", "Education Protection"),
    "Asuransi Properti": ("Fire Damage", "Natural Disaster", "Theft", "Property Damage"),
    "Asuransi Kendaraan": ("Accident", "Theft", "Third Party Liability", "Total Loss"),
}
# Policy statuses under which a claim can be paid.
CLAIMABLE_POLICY_STATUSES = ("Active", "Matured")
# Days after an approval by which the payment is made at the latest.
PAYMENT_DELAY_DAYS = 7
# Risk level of each fund type.
FUND_RISK_LEVELS = {
    "Money Market Fund": "Low",
    "Fixed Income Fund": "Low-Medium",
    "Balanced Fund": "Medium",
    "Equity Fund": "High",
    "Sharia Fund": "Medium",
}
# Returns are booked every 30 days after the investment, at most this many times.
RETURN_PERIOD_DAYS = 30
DEFAULT_MAX_PERIODS = 5


def _map_literal(mapping: dict) -> F.Column:
    def lit(v):
        return F.array(*[F.lit(x) for x in v]) if isinstance(v, tuple) else F.lit(v)

    return F.create_map(*chain.from_iterable((F.lit(k), lit(v)) for k, v in mapping.items()))


def policy_pricing_check(policies: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Term and tariff premium recomputed per distinct policy row, with pricing and status flags."""
    rows = policies.dropDuplicates().join(
        products.select("product_id", "premi_dasar"), "product_id", "left"
    )
    days = F.datediff("tanggal_berakhir", "tanggal_mulai")
    years = (days / 365).cast("int")
    term = F.when((days % 365 == 0) & years.isin(*POLICY_TERMS), years)
    base = F.coalesce(F.col("premi_dasar"), F.lit(DEFAULT_BASE_PREMIUM).cast("decimal(12,2)"))
    # base x (1 + term / 10) in exact decimals, then cut to whole units
    expected = F.floor(base * (F.lit(10) + F.col("term_years")) / F.lit(10)).cast("decimal(12,2)")
    should = F.col("tanggal_berakhir") < F.lit(as_of)
    return (
        rows.withColumn("term_years", term.cast("int"))
        .withColumn("base_premium", base.cast("decimal(12,2)"))
        .withColumn("expected_premium", expected)
        .select(
            "policy_id",
            "term_years",
            "base_premium",
            "expected_premium",
            "premium",
            (F.col("premium") == F.col("expected_premium")).alias("premium_ok"),
            should.alias("should_be_matured"),
            F.when(should.isNull(), F.lit(None).cast("boolean"))
            .when(should & ~is_status("status", "Matured"), F.lit(False))
            .otherwise(F.lit(True))
            .alias("status_ok"),
        )
    )


def claim_eligibility(claims: DataFrame, policies: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Per distinct claim row: does its policy exist, is it claimable, is the claim within cover,
    of a covered type and within the sum assured."""
    policy = policies.dropDuplicates(["policy_id"]).select(
        "policy_id",
        F.col("status").alias("__policy_status"),
        "tanggal_mulai",
        "tanggal_berakhir",
        "sum_assured",
        "product_id",
    )
    rows = (
        claims.dropDuplicates()
        .join(policy.withColumn("__found", F.lit(True)), "policy_id", "left")
        .join(products.select("product_id", "jenis_product"), "product_id", "left")
    )
    found = F.coalesce(F.col("__found"), F.lit(False))
    last_day = F.least(F.coalesce(F.col("tanggal_berakhir"), F.lit(as_of)), F.lit(as_of))
    allowed = F.element_at(_map_literal(ALLOWED_CLAIM_TYPES), F.col("jenis_product"))
    flags = {
        "status_ok": F.col("__policy_status").isin(*CLAIMABLE_POLICY_STATUSES),
        "date_ok": (F.col("tanggal_mulai") <= F.col("claim_date")) & (F.col("claim_date") <= last_day),
        "type_ok": F.coalesce(F.array_contains(allowed, F.col("claim_type")), F.lit(False)),
        "amount_ok": F.col("claim_amount") <= F.col("sum_assured"),
    }
    out = rows.select(
        "claim_id",
        "status",
        found.alias("policy_found"),
        *[F.when(found, expr).alias(name) for name, expr in flags.items()],
    )
    every = F.col("policy_found")
    for name in flags:
        every = every & F.col(name)
    return out.withColumn("eligible", F.coalesce(every, F.lit(False)))


def claim_settlement(claims: DataFrame, as_of: date) -> DataFrame:
    """Claim states as of a date: future decisions undone, approvals paid after the delay."""
    d = F.col("decision_date")
    future = d > F.lit(as_of)
    status = F.col("status")
    settled = (
        F.when(future & status.isin("Approved", "Rejected", "Paid"), F.lit("Under Review"))
        .when(future, status)
        .when(
            (status == "Approved") & (F.date_add(d, PAYMENT_DELAY_DAYS) <= F.lit(as_of)),
            F.lit("Paid"),
        )
        .otherwise(status)
    )
    return (
        claims.dropDuplicates()
        .select(
            "claim_id",
            "status",
            "decision_date",
            settled.alias("settled_status"),
            F.when(future, F.lit(None).cast("date")).otherwise(d).alias("settled_decision_date"),
            "claim_amount",
        )
        .withColumn(
            "settled_approved_amount",
            F.when(F.col("settled_status").isin("Approved", "Paid"), F.col("claim_amount")),
        )
        .drop("claim_amount")
    )


def investment_allocation_check(investments: DataFrame) -> DataFrame:
    """Units against amount / unit price (4 decimals, halves away from zero) and risk level
    against the fund type."""
    units = F.round(F.try_divide(F.col("amount"), F.col("initial_nav")), 4).cast("decimal(15,4)")
    risk = F.element_at(_map_literal(FUND_RISK_LEVELS), F.col("investment_type"))
    return investments.select(
        "investment_id",
        units.alias("expected_units"),
        (F.col("units_purchased") == units).alias("units_ok"),
        risk.alias("expected_risk_level"),
        F.when(risk.isNotNull(), F.col("risk_level") == risk).alias("risk_ok"),
    )


def return_schedule(investments: DataFrame, as_of: date, max_periods: int = DEFAULT_MAX_PERIODS) -> DataFrame:
    """The 30-day return periods due per investment up to the business date."""
    periods = investments.select(
        "investment_id",
        "investment_date",
        F.explode(F.sequence(F.lit(1), F.lit(max_periods))).alias("period"),
    )
    due = F.date_add(F.col("investment_date"), F.col("period") * RETURN_PERIOD_DAYS)
    return (
        periods.withColumn("return_date", due)
        .where(F.col("return_date") <= F.lit(as_of))
        .select("investment_id", F.col("period").cast("int"), "return_date")
    )


def nav_series(investments: DataFrame, returns: DataFrame) -> DataFrame:
    """Compounded unit price per stored return row: periods ordered by date (then id), each
    multiplying the price by ``1 + rate / 100`` without intermediate rounding."""
    rows = returns.dropDuplicates(["return_id"]).join(
        investments.select("investment_id", "initial_nav", "units_purchased"), "investment_id"
    )
    w = Window.partitionBy("investment_id").orderBy("return_date", "return_id")
    growth = F.product(F.lit(1.0) + F.col("return_percentage").cast("double") / 100).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nav0 = F.col("initial_nav").cast("double")
    return (
        rows.withColumn("period", F.row_number().over(w).cast("int"))
        .withColumn("nav", nav0 * growth)
        .withColumn("prev_nav", F.coalesce(F.lag("nav").over(w), nav0))
    )


def investment_nav_reconcile(investments: DataFrame, returns: DataFrame) -> DataFrame:
    """Expected unit price, return amount and since-inception return per stored return row."""
    s = nav_series(investments, returns)
    exp_nav = F.round(F.col("nav"), 2).cast("decimal(12,2)")
    exp_amount = F.round((F.col("nav") - F.col("prev_nav")) * F.col("units_purchased").cast("double"), 2)
    exp_ytd = F.round((F.col("nav") / F.col("initial_nav").cast("double") - 1) * 100, 2)
    out = s.select(
        "return_id",
        "investment_id",
        "period",
        exp_nav.alias("expected_current_nav"),
        exp_amount.cast("decimal(15,2)").alias("expected_return_amount"),
        exp_ytd.cast("decimal(7,2)").alias("expected_ytd_return"),
        "current_nav",
        "return_amount",
        "ytd_return",
    )
    tol = F.lit(0.01).cast("decimal(3,2)")

    def close(a: str, b: str):
        return F.coalesce(F.abs(F.col(a) - F.col(b)) <= tol, F.lit(False))

    return out.select(
        "return_id",
        "investment_id",
        "period",
        "expected_current_nav",
        "expected_return_amount",
        "expected_ytd_return",
        (
            close("current_nav", "expected_current_nav")
            & close("return_amount", "expected_return_amount")
            & close("ytd_return", "expected_ytd_return")
        ).alias("matches"),
    )


def campaign_budget_check(programs: DataFrame) -> DataFrame:
    """Programme length, budget per 30 days and whether the period is valid."""
    days = F.datediff("end_date", "start_date")
    return programs.select(
        "program_id",
        days.cast("int").alias("duration_days"),
        (F.col("end_date") >= F.col("start_date")).alias("valid_period"),
        F.when(days > 0, F.col("budget").cast("double") * 30 / days).alias("budget_per_30_days"),
    )
