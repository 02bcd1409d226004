"""Job entry points: each takes a Spark session and the folder of source extracts and returns the
job's result as a DataFrame, with the defaults of the nightly run (business date 2025-07-09, run
timestamp at its midnight).

Jobs that need the warehouse load it into a folder below the session's checkpoint directory that
belongs to this application and these arguments; a table already published by the same run is
not loaded again, so jobs of one session share one warehouse build.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung import config
from lumbung.operators.scd import version_as_of
from lumbung.plans import (
    analytics,
    catch_up,
    customer_events,
    data_quality,
    facts,
    fraud,
    insights,
    kpis,
    late_members,
    marts,
    replay,
    rules,
    scoring,
)
from lumbung.plans import calendar as cal
from lumbung.plans.context import RunContext
from lumbung.plans.refresh import DIMENSION_WAVES, FACT_WAVES, load_tables, refresh, table_counts
from lumbung.schemas import DIMENSIONS, FACTS, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS, columns
from lumbung.sources import files
from lumbung.sources.csv import csv_roundtrip, dated_export
from lumbung.sources.tables import SourceTables


def run_context(
    spark: SparkSession,
    source_dir: str,
    as_of: date | str | None = None,
    run_ts: datetime | str | None = None,
    purpose: str = "warehouse",
) -> RunContext:
    d = config.as_date(as_of)
    ts = config.as_timestamp(run_ts, d)
    # A warehouse belongs to the files it was loaded from; streams and replays go on as files arrive.
    state = files.folder_state(spark, source_dir) if purpose.startswith("warehouse") else ""
    root = config.scratch_path(spark, purpose, config.fingerprint(source_dir, d, ts, state))
    return RunContext.create(spark, source_dir, root, d, ts)


def ensure_loaded(ctx: RunContext, tables: tuple[str, ...]) -> None:
    """Load the named tables and what they depend on, unless this run already published them."""
    wanted = set(tables)
    if "dim_policy" in wanted:
        wanted |= {"dim_customer", "dim_product"}
    if wanted & set(FACTS):
        wanted |= {"dim_time", *DIMENSIONS}
    waves = tuple(
        tuple(t for t in wave if t in wanted) for wave in DIMENSION_WAVES + FACT_WAVES
    )
    load_tables(ctx, tuple(w for w in waves if w))


def _full(spark: SparkSession, source_dir: str) -> RunContext:
    ctx = run_context(spark, source_dir)
    ensure_loaded(ctx, tuple(WAREHOUSE_SCHEMAS))
    return ctx


# Calendar and dimensions


def calendar_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default calendar around the business date, extended by whole years so that every
    transaction date has a row."""
    as_of = config.DEFAULT_AS_OF
    span = cal.default_range(as_of)
    base = cal.build_calendar(spark, *span)
    needed = cal.transaction_date_span(SourceTables(spark, source_dir))
    extended, _ = cal.extend_calendar(spark, base, span, needed)
    return extended


def _dimension(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    ctx = run_context(spark, source_dir)
    ensure_loaded(ctx, (table,))
    return ctx.warehouse.read(table).select(*columns(table))


def dim_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension from the policyholder master for the business date."""
    return _dimension(spark, source_dir, "dim_customer")


def dim_product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with the premium band."""
    return _dimension(spark, source_dir, "dim_product")


def dim_employee_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension with age and length of service."""
    return _dimension(spark, source_dir, "dim_employee")


def dim_marketing_program_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing programme dimension with status and length."""
    return _dimension(spark, source_dir, "dim_marketing_program")


def dim_policy_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy dimension linked to the current customer and product versions."""
    return _dimension(spark, source_dir, "dim_policy")


# Facts


def _fact(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    ctx = run_context(spark, source_dir)
    ensure_loaded(ctx, (table,))
    return ctx.warehouse.read(table).select(*columns(table))


def fact_registration_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration fact: one row per policy with premium, sum assured, term and referral flag."""
    return _fact(spark, source_dir, "fact_registration")


def fact_claim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim fact with processing days and rejection and paid flags."""
    return _fact(spark, source_dir, "fact_claim")


def fact_sales_activity_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales activity snapshot fact."""
    return _fact(spark, source_dir, "fact_sales_activity")


def fact_investment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment fact with age in days and maturity status."""
    return _fact(spark, source_dir, "fact_investment")


def fact_customer_service_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer service fact with resolution hours."""
    return _fact(spark, source_dir, "fact_customer_service")


def fact_lookup_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact load and required key: rows in, rows missing the key, rows kept."""
    return facts.lookup_audit(_full(spark, source_dir))


def dq_row_count_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact load: source rows against loaded plus dropped rows."""
    return facts.row_count_reconcile(_full(spark, source_dir))


# The daily run and its exports


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full daily run (calendar, dimensions, facts, six dated exports); row count per table."""
    ctx = run_context(spark, source_dir)
    refresh(ctx, "full")
    return table_counts(ctx)


def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ctx = _full(spark, source_dir)
    # The file and the answer come from one computation; a dashboard is small.
    config.checkpoint_root(spark)
    mart = marts.build_mart(name, ctx.warehouse, ctx.as_of, stored=True).checkpoint()
    dated_export(mart, f"{ctx.warehouse.root}/exports", name, ctx.as_of)
    return mart


def mart_registration_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly registrations by product over the last twelve months, exported as dated CSV."""
    return _mart(spark, source_dir, "registration")


def mart_customer_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, policies, premium and tenure by ten-year age band, exported as dated CSV."""
    return _mart(spark, source_dir, "customer")


def mart_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales activity and conversion by department, job title and product."""
    return _mart(spark, source_dir, "sales")


def mart_claims_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly claims, amounts, processing days and rejection rate by claim type and product."""
    return _mart(spark, source_dir, "claims")


def mart_customer_service_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly service interactions by type, channel and complaint category."""
    return _mart(spark, source_dir, "customer_service")


def mart_investment_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly investments by fund type and maturity status."""
    return _mart(spark, source_dir, "investment")


def mart_investment_performance_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The investment dashboard with realised returns, from an investment fact that holds them.

    The fact is kept apart from the nightly one, whose returns stay empty.
    """
    nightly = run_context(spark, source_dir)
    ensure_loaded(nightly, ("dim_time", "dim_policy"))
    ctx = run_context(spark, source_dir, purpose="warehouse_with_returns")
    if ctx.warehouse.head("dim_time") is None:
        ctx.warehouse.publish("dim_time", nightly.warehouse.read("dim_time"), ctx.run_id)
    if ctx.warehouse.head("fact_investment") is None:
        returns = ctx.sources.read("investment_return")
        facts.load_fact(ctx, "fact_investment", facts.investment_rows(nightly, returns=returns))
    mart = marts.build_mart("investment", ctx.warehouse, ctx.as_of)
    dated_export(mart, f"{ctx.warehouse.root}/exports", "investment", ctx.as_of)
    return mart


# KPIs


def kpi_referral_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of registrations through a referral, by product type."""
    return kpis.kpi_referral_conversion(_full(spark, source_dir).warehouse)


def kpi_claims_per_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per current policy, by product type."""
    return kpis.kpi_claims_per_policy(_full(spark, source_dir).warehouse)


def kpi_claim_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of loaded claims by status."""
    return kpis.kpi_claim_status_mix(_full(spark, source_dir).warehouse)


def kpi_sales_productivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per employee: activities, sales, minutes per sale and revenue."""
    return kpis.kpi_sales_productivity(_full(spark, source_dir).warehouse)


def kpi_program_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per marketing programme: conversion, revenue against target, return on budget."""
    return kpis.kpi_program_effectiveness(_full(spark, source_dir).warehouse)


def kpi_investment_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invested amount, realised return and ROI by fund type."""
    ctx = _full(spark, source_dir)
    return kpis.kpi_investment_roi(ctx.warehouse, ctx.sources.read("investment_return"))


def kpi_fund_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the invested amount by the product type of the funding policy."""
    return kpis.kpi_fund_source_mix(_full(spark, source_dir).warehouse)


def kpi_complaint_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of complaints by category."""
    return kpis.kpi_complaint_mix(_full(spark, source_dir).warehouse)


def kpi_channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per service channel: volume, closed rate, resolution hours and satisfaction."""
    return kpis.kpi_channel_performance(_full(spark, source_dir).warehouse)


def kpi_service_agent_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer service employee: workload, escalations, exact resolution hours and satisfaction."""
    ctx = run_context(spark, source_dir)
    ensure_loaded(ctx, ("dim_time", *DIMENSIONS))
    rows = facts.customer_service_rows(ctx, exact_hours=True)
    loaded = rows.dropna(subset=list(facts.FACT_SPECS["fact_customer_service"].required))
    return kpis.kpi_service_agent_performance(ctx.warehouse, loaded)


# Customer history from the daily change extracts


def replay_context(spark: SparkSession, source_dir: str) -> RunContext:
    return run_context(spark, source_dir, purpose="customer_replay")


def business_date_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension of the business-date load (loaded if this run has not yet)."""
    return _dimension(spark, source_dir, "dim_customer")


def dim_customer_daily_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after the business-date load and every later daily change extract."""
    ctx = replay_context(spark, source_dir)
    replay.replay_updates(ctx, initial=business_date_customers(spark, source_dir))
    return ctx.warehouse.read("dim_customer").select(*columns("dim_customer"))


def customer_history_as_of(
    spark: SparkSession, source_dir: str, on_date: date | str = date(2025, 7, 12)
) -> DataFrame:
    """Each customer's attributes as valid on ``on_date``, from the replayed dimension."""
    dim = dim_customer_daily_replay(spark, source_dir)
    valid = version_as_of(dim, F.lit(config.as_date(on_date)))
    return valid.select(
        "customer_id", "nama", "tanggal_lahir", "alamat", "referral_code", "tanggal_daftar", "valid_from"
    )


def dim_policy_daily_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy dimension after the business-date load and every later extract, with the start dates of the
    customer and product versions that each policy version refers to."""
    ctx = run_context(spark, source_dir)
    ensure_loaded(ctx, ("dim_policy",))
    # The nightly tables stay as they are for the jobs that read them.
    ctx = replace(ctx, warehouse=ctx.warehouse.draft("daily_extracts"))
    catch_up.catch_up_dimensions(ctx)
    return catch_up.policy_history(ctx)


def warehouse_catch_up_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A warehouse of the business date brought up to the last change extract, with all facts reloaded and all
    dashboards exported; returns the registration and claims dashboards in one table."""
    ctx = run_context(spark, source_dir, purpose="warehouse_catch_up")
    refresh(ctx, "full", exports=())
    ctx, _ = catch_up.catch_up(ctx)
    parts = [
        marts.build_mart(mart, ctx.warehouse, ctx.as_of).select(
            F.lit(mart).alias("mart"),
            "year_actual",
            "month_name",
            "nama_product",
            "jenis_product",
            (F.col("kategori_premi") if mart == "registration" else F.lit(None).cast("string")).alias("kategori_premi"),
            (F.col("claim_type") if mart == "claims" else F.lit(None).cast("string")).alias("claim_type"),
            F.col(count).alias("row_count"),
            F.col(amount).cast("decimal(25,2)").alias("total_amount"),
        )
        for mart, count, amount in (
            ("registration", "total_registrations", "total_premium"),
            ("claims", "total_claims", "total_claim_amount"),
        )
    ]
    return parts[0].unionByName(parts[1])


def fact_late_member_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row that the business-date fact loads dropped, the keys it lacked, and the day on which the change
    extracts brought them."""
    ctx = _full(spark, source_dir)
    # The nightly tables stay as they are for the jobs that read them.
    ctx = replace(ctx, warehouse=ctx.warehouse.draft("late_members"))
    late_members.keep_all_rejects(ctx)
    catch_up.catch_up_dimensions(ctx)
    late_members.recover_rejects(ctx, catch_up.extract_days(ctx))
    return late_members.reject_report(ctx)


# Data quality


def dq_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULLs of every column of every raw source table."""
    return data_quality.null_profile(SourceTables(spark, source_dir))


def dq_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys, exact repeated rows and conflicting keys per raw table."""
    return data_quality.unique_keys(SourceTables(spark, source_dir))


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan references between raw source tables."""
    return data_quality.foreign_keys(SourceTables(spark, source_dir))


def dq_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking the operational row rules."""
    return data_quality.row_rules(SourceTables(spark, source_dir))


def dq_scd2_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version-history checks of every dimension (customer after the daily extracts)."""
    ctx = run_context(spark, source_dir)
    ensure_loaded(ctx, DIMENSIONS)
    dims = data_quality.warehouse_dimensions(ctx.warehouse, DIMENSIONS[1:])
    rctx = replay_context(spark, source_dir)
    replay.replay_updates(rctx, initial=business_date_customers(spark, source_dir))
    dims = {**data_quality.warehouse_dimensions(rctx.warehouse, ("dim_customer",)), **dims}
    return data_quality.scd2_intervals(dims)


# Business rules


def policy_pricing_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each policy's term and tariff premium recomputed, with pricing and status flags."""
    src = SourceTables(spark, source_dir)
    return rules.policy_pricing_check(
        src.read("insurance_policy"), src.read("insurance_product"), config.DEFAULT_AS_OF
    )


def claim_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligibility flags of every claim under its policy and product rules."""
    src = SourceTables(spark, source_dir)
    return rules.claim_eligibility(
        src.read("claim"), src.read("insurance_policy"), src.read("insurance_product"), config.DEFAULT_AS_OF
    )


def claim_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim states settled as of the business date."""
    return rules.claim_settlement(SourceTables(spark, source_dir).read("claim"), config.DEFAULT_AS_OF)


def investment_allocation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and risk level of each investment checked against amount, price and fund type."""
    return rules.investment_allocation_check(SourceTables(spark, source_dir).read("investment"))


def return_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 30-day return periods due per investment up to the business date."""
    return rules.return_schedule(SourceTables(spark, source_dir).read("investment"), config.DEFAULT_AS_OF)


def investment_nav_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compounded unit price series recomputed from the period rates, with mismatches flagged."""
    src = SourceTables(spark, source_dir)
    return rules.investment_nav_reconcile(src.read("investment"), src.read("investment_return"))


def campaign_budget_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Programme length, budget per 30 days and period validity."""
    return rules.campaign_budget_check(SourceTables(spark, source_dir).read("marketing_program"))


# Portfolio analytics


def policy_in_force_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end policies in force, premium in force and new policies by product type."""
    src = SourceTables(spark, source_dir)
    return analytics.policy_in_force_monthly(
        src.read("insurance_policy"), src.read("insurance_product"), config.DEFAULT_AS_OF
    )


def claim_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily claims submitted, decided and open up to the business date."""
    return analytics.claim_backlog_daily(SourceTables(spark, source_dir).read("claim"), config.DEFAULT_AS_OF)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per policyholder with policies, premium, claims and service contacts."""
    src = SourceTables(spark, source_dir)
    return analytics.customer_summary(
        src.read("policyholder"), src.read("insurance_policy"), src.read("claim"), src.read("service_interaction")
    )


def approx_claim_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amounts per claim type."""
    return analytics.approx_claim_amount_quantiles(SourceTables(spark, source_dir).read("claim"))


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers contacting customer service per month."""
    return analytics.approx_monthly_distinct_customers(
        SourceTables(spark, source_dir).read("service_interaction")
    )


def claim_development_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative approved claims against premium by product type, start year and years since."""
    src = SourceTables(spark, source_dir)
    tables = [src.read(t) for t in ("insurance_policy", "claim", "insurance_product")]
    return analytics.claim_development_triangle(*tables, config.DEFAULT_AS_OF)


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's policies, claims, sales contacts, investments and service contacts in order."""
    src = SourceTables(spark, source_dir)
    tables = ("insurance_policy", "claim", "sales_activity", "investment", "service_interaction")
    return customer_events.customer_timeline(*[src.read(t) for t in tables])


def policy_sales_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every policy with the completed sales contact that is credited with it."""
    src = SourceTables(spark, source_dir)
    return customer_events.policy_sales_attribution(src.read("insurance_policy"), src.read("sales_activity"))


def cross_sell_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three products that fit each customer's own best."""
    src = SourceTables(spark, source_dir)
    return insights.cross_sell_recommendation(src.read("insurance_policy"), src.read("insurance_product"))


def sales_funnel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many first contacts of each marketing programme go on to each stage of a sale, and how fast."""
    return insights.sales_funnel_conversion(SourceTables(spark, source_dir).read("sales_activity"))


def service_contact_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service contacts grouped into cases that end after a week of silence."""
    return insights.service_contact_cases(SourceTables(spark, source_dir).read("service_interaction"))


def investment_portfolio_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of the investments held at every month-end, by fund type."""
    src = SourceTables(spark, source_dir)
    return insights.investment_portfolio_monthly(src.read("investment"), src.read("investment_return"), config.DEFAULT_AS_OF)


def claim_rejection_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejection probability of open claims, learned from the archive of decided claims."""
    src = SourceTables(spark, source_dir)
    archive = spark.read.schema(SOURCE_SCHEMAS["claim"]).parquet(src.path("claim_archive"))
    return scoring.score_open_claims(
        src.read("claim"), archive, src.read("insurance_policy"), src.read("insurance_product"), config.DEFAULT_AS_OF
    )


def claim_rejection_scoring_eval(
    spark: SparkSession, source_dir: str, split_date: date | str = date(2023, 1, 1)
) -> DataFrame:
    """How well the rejection model ranks decided claims that it has not learned from."""
    src = SourceTables(spark, source_dir)
    archive = spark.read.schema(SOURCE_SCHEMAS["claim"]).parquet(src.path("claim_archive"))
    tables = (archive, src.read("insurance_policy"), src.read("insurance_product"))
    return scoring.evaluate_rejection_model(*tables, config.DEFAULT_AS_OF, config.as_date(split_date))


# Source formats


def source_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables written as headed CSV and read back with their schemas; rows lost or changed."""
    src = SourceTables(spark, source_dir)
    names = ("policyholder", "policyholder_update", "claim", "service_interaction", "sales_activity")
    out_dir = config.scratch_path(spark, "csv_roundtrip", config.fingerprint(source_dir))
    return csv_roundtrip(spark, {n: src.read(n) for n in names}, out_dir)


def claim_fraud_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current claims ranked by how strongly they suggest fraud, with the reasons."""
    src = SourceTables(spark, source_dir)
    archive = spark.read.schema(SOURCE_SCHEMAS["claim"]).parquet(src.path("claim_archive"))
    others = [src.read(t) for t in ("insurance_policy", "policyholder", "insurance_product")]
    return fraud.screen_claims(src.read("claim"), archive, *others)
