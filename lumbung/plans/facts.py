"""The five fact tables: derive measures, look up surrogate keys, reject unresolved rows, reload.

Every load builds its rows lazily, marks rows that lack a required key as unresolved, numbers all
rows with stable keys as it brings each month's together, and writes kept and rejected rows in one pass (the rejected ones beside the
table with the source values they came from, for auditing and for another try once a member arrives). The new version is published only after the write completes, and a load
without any kept row leaves the previous table in place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions.business import is_status, maturity_status
from lumbung.functions.dates import days_between, resolution_hours, year_diff
from lumbung.operators.keys import assign_surrogate_keys
from lumbung.operators.relational import all_present, date_key_lookup, fingerprint, key_lookup, key_lookup_as_of
from lumbung.operators.scd import batch_id
from lumbung.plans.context import RunContext
from lumbung.schemas import FACT_DATES, columns
from lumbung.sources.warehouse import RESOLVED, Version


@dataclass(frozen=True)
class FactSpec:
    table: str
    key: str
    required: tuple[str, ...]
    order: tuple[str, ...]
    batch_prefix: str
    once: bool = False  # rows that are equal in ``order`` are copies, of which one is kept
    repeats: bool = False  # only rows that are equal in every source value are copies


FACT_SPECS = {
    s.table: s
    for s in (
        FactSpec(
            "fact_registration",
            "registration_key",
            ("customer_key", "product_key", "policy_key", "time_key"),
            ("policy_id",),
            "REG_FACT",
            once=True,
        ),
        FactSpec(
            "fact_claim",
            "claim_key",
            ("policy_key", "customer_key", "time_key_submitted"),
            (
                "claim_id",
                "policy_key",
                "customer_key",
                "time_key_submitted",
                "time_key_decision",
                "claim_type",
                "claim_amount",
                "approved_amount",
                "status",
            ),
            "CLAIM_FACT",
            repeats=True,
        ),
        FactSpec(
            "fact_sales_activity",
            "activity_key",
            ("employee_key", "customer_key", "product_key", "time_key"),
            ("activity_id",),
            "SALES_FACT",
            once=True,
        ),
        FactSpec(
            "fact_investment",
            "investment_key",
            ("policy_key", "customer_key", "time_key_investment"),
            ("investment_id",),
            "INVEST_FACT",
        ),
        FactSpec(
            "fact_customer_service",
            "service_key",
            ("customer_key", "employee_key", "time_key_interaction"),
            ("service_id",),
            "CS_FACT",
            once=True,
        ),
    )
}


#: Input values of a fact row, as a struct; stored for rejected rows alone.
SOURCE = "source"


def source_values(rows: DataFrame) -> Column:
    return F.struct(*rows.columns).alias(SOURCE)


class Lookups:
    """Current dimension versions and the calendar."""

    def __init__(self, ctx: RunContext):
        self.ctx = ctx
        self.wh = ctx.warehouse

    def current(self, table: str) -> DataFrame:
        return self.wh.read_current(table)

    def key(self, df: DataFrame, table: str, business_key, key: str, **kw) -> DataFrame:
        return key_lookup(df, self.current(table), business_key, key, **kw)

    def date_key(self, df: DataFrame, date_col: str, out: str) -> DataFrame:
        return date_key_lookup(df, self.wh.read("dim_time"), date_col, out)


class LookupsAsOf(Lookups):
    """Dimension versions in force at the end of the day that column ``on_date`` of each row names."""

    def __init__(self, ctx: RunContext, on_date: str):
        super().__init__(ctx)
        self.on_date = on_date

    def key(self, df: DataFrame, table: str, business_key, key: str, *, extra=None, spread_nulls=None) -> DataFrame:
        return key_lookup_as_of(df, self.wh.read(table), business_key, self.on_date, key, extra)


def _audit(ctx: RunContext, prefix: str) -> list:
    ts = F.lit(ctx.run_ts).cast("timestamp_ntz")
    return [batch_id(prefix, ctx.run_ts).alias("batch_id"), ts.alias("created_at")]


def policyholders(ctx: RunContext) -> DataFrame:
    """One row per policyholder, with the referral flag."""
    flag = F.max(F.col("referral_code").isNotNull()).alias("referral_flag")
    return ctx.sources.read("policyholder").groupBy("customer_id").agg(flag)


def registration_input(ctx: RunContext, holders: DataFrame | None = None, copies: bool = False) -> DataFrame:
    """Policies (copies once, unless ``copies``) that have a policyholder row, with what ``holders`` tells of it."""
    policies = ctx.sources.read("insurance_policy").select(*POLICY_COLUMNS)
    policies = policies if copies else policies.dropDuplicates(["policy_id"])
    return policies.join(holders if holders is not None else policyholders(ctx), "customer_id", "inner")


def claim_input(ctx: RunContext, copies: bool = False) -> DataFrame:
    """Claim rows, exact repeats once (unless ``copies``); differing rows of one claim_id are all kept.

    A digest stands for the long description, so that free text is compared but never shuffled.
    """
    claims = ctx.sources.read("claim")
    claims = claims.withColumn("claim_description", F.unhex(F.sha2("claim_description", 256)))
    return claims if copies else claims.dropDuplicates()


# Source columns each fact needs. Rows sharing an id are copies, so dropping the free-text columns
# before collapsing them changes nothing, and keeps long text out of the scan and the shuffle.
SALES_COLUMNS = (
    "activity_id", "employee_id", "customer_id", "product_id", "program_id", "activity_date",
    "activity_type", "activity_channel", "duration_minutes", "status", "resulted_in_sale",
    "follow_up_date",
)
SERVICE_COLUMNS = (
    "service_id", "customer_id", "employee_id", "policy_id", "interaction_date", "interaction_type",
    "channel", "complaint_category", "duration_minutes", "status", "resolution_time",
    "satisfaction_rating", "follow_up_required",
)
POLICY_COLUMNS = ("policy_id", "customer_id", "product_id", "tanggal_mulai", "tanggal_berakhir", "premium", "sum_assured")


def sales_activity_input(ctx: RunContext, copies: bool = False) -> DataFrame:
    activities = ctx.sources.read("sales_activity").select(*SALES_COLUMNS)
    return activities if copies else activities.dropDuplicates(["activity_id"])


def investment_input(ctx: RunContext) -> DataFrame:
    return ctx.sources.read("investment")


def customer_service_input(ctx: RunContext, copies: bool = False) -> DataFrame:
    interactions = ctx.sources.read("service_interaction").select(*SERVICE_COLUMNS)
    return interactions if copies else interactions.dropDuplicates(["service_id"])


def registration_rows(
    ctx: RunContext, lookups: Lookups | None = None, policies: DataFrame | None = None, copies: bool = False
) -> DataFrame:
    """One row per policy that has a policyholder row, with its keys (possibly missing).

    Flag and key of a customer are brought together first, so policies join customers once and a
    customer with very many policies can be split over tasks. ``policies`` names the policies to take,
    with or without a policyholder row; their flag then comes from the customer dimension. ``copies`` keeps
    copies of a policy.
    """
    lk = lookups or Lookups(ctx)
    if policies is None:
        holders = lk.key(policyholders(ctx), "dim_customer", "customer_id", "customer_key")
        rows = registration_input(ctx, holders, copies)
        source = F.struct(*POLICY_COLUMNS).alias(SOURCE)
    else:
        rows = lk.key(policies, "dim_customer", "customer_id", "customer_key", extra={"referral_code": "__code"})
        rows = rows.withColumn("referral_flag", F.col("__code").isNotNull())
        source = source_values(policies)
    rows = lk.key(rows, "dim_policy", "policy_id", "policy_key")
    rows = lk.key(rows, "dim_product", "product_id", "product_key")
    rows = lk.date_key(rows, "tanggal_mulai", "time_key")
    return rows.select(
        "policy_id",
        "customer_key",
        "product_key",
        "time_key",
        "policy_key",
        F.col("premium").alias("premium_amount"),
        "sum_assured",
        year_diff("tanggal_mulai", "tanggal_berakhir").alias("policy_term"),
        "referral_flag",
        *_audit(ctx, "REG_FACT"),
        source,
    )


def claim_rows(ctx: RunContext, lookups: Lookups | None = None, claims: DataFrame | None = None) -> DataFrame:
    """Distinct claim rows (all, or those given) with policy, customer and date keys."""
    lk = lookups or Lookups(ctx)
    claims = claims if claims is not None else claim_input(ctx)
    rows = lk.key(claims, "dim_policy", "policy_id", "policy_key", extra={"customer_key": "customer_key"})
    rows = lk.date_key(rows, "claim_date", "time_key_submitted")
    rows = lk.date_key(rows, "decision_date", "time_key_decision")
    return rows.select(
        "claim_id",
        "policy_key",
        "customer_key",
        "time_key_submitted",
        "time_key_decision",
        "claim_type",
        "claim_amount",
        "approved_amount",
        "status",
        days_between("claim_date", "decision_date").alias("processing_days"),
        is_status("status", "Rejected").alias("rejection_flag"),
        is_status("status", "Paid").alias("paid_flag"),
        *_audit(ctx, "CLAIM_FACT"),
        source_values(claims),
    )


def sales_activity_rows(
    ctx: RunContext, lookups: Lookups | None = None, activities: DataFrame | None = None
) -> DataFrame:
    """One row per activity (all, or those given) with employee, customer, product, optional programme and
    date keys."""
    lk = lookups or Lookups(ctx)
    activities = activities if activities is not None else sales_activity_input(ctx)
    # The largest dimension goes first: only that lookup shuffles the rows, which are narrower before the others.
    rows = lk.key(activities, "dim_customer", "customer_id", "customer_key")
    rows = lk.key(rows, "dim_employee", "employee_id", "employee_key")
    rows = lk.key(rows, "dim_product", "product_id", "product_key")
    rows = lk.key(rows, "dim_marketing_program", "program_id", "program_key")
    rows = lk.date_key(rows, "activity_date", "time_key")
    return rows.select(
        "activity_id",
        "employee_key",
        "customer_key",
        "product_key",
        "program_key",
        "time_key",
        "activity_type",
        "activity_channel",
        "duration_minutes",
        "status",
        "resulted_in_sale",
        F.col("follow_up_date").isNotNull().alias("follow_up_scheduled"),
        batch_id("SALES_FACT", ctx.run_ts).alias("batch_id"),
        F.lit(ctx.as_of).alias("snapshot_date"),
        F.lit(ctx.run_ts).cast("timestamp_ntz").alias("created_at"),
        source_values(activities),
    )


def latest_returns(returns: DataFrame, as_of: date) -> DataFrame:
    """The return since inception that each investment reported last, up to ``as_of``."""
    last = F.max_by("ytd_return", F.struct("return_date", "return_id"))
    known = returns.where(F.col("return_date") <= F.lit(as_of))
    return known.groupBy("investment_id").agg(last.try_cast("decimal(5,2)").alias("return_percentage"))


def investment_rows(
    ctx: RunContext,
    lookups: Lookups | None = None,
    investments: DataFrame | None = None,
    returns: DataFrame | None = None,
) -> DataFrame:
    """One row per investment (all, or those given) with policy, customer and date keys, age and maturity status.

    The return stays NULL unless ``returns``, the table of periodic returns, is given.
    """
    lk = lookups or Lookups(ctx)
    investments = investments if investments is not None else investment_input(ctx)
    rows = lk.key(investments, "dim_policy", "policy_id", "policy_key", extra={"customer_key": "customer_key"})
    rows = lk.date_key(rows, "investment_date", "time_key_investment")
    if returns is None:
        rows = rows.withColumn("return_percentage", F.lit(None).cast("decimal(5,2)"))
    else:
        rows = rows.join(latest_returns(returns, ctx.as_of), "investment_id", "left")
    age = days_between("investment_date", ctx.as_of)
    ts = F.lit(ctx.run_ts).cast("timestamp_ntz")
    return rows.select(
        "investment_id",
        "policy_key",
        "customer_key",
        "time_key_investment",
        "investment_type",
        "risk_level",
        "fund_manager",
        "initial_nav",
        "units_purchased",
        "amount",
        "return_percentage",
        age.alias("days_since_investment"),
        maturity_status(age).alias("investment_status"),
        batch_id("INVEST_FACT", ctx.run_ts).alias("batch_id"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
        source_values(investments),
    )


def service_rows_from(
    ctx: RunContext, interactions: DataFrame, lookups: Lookups | None = None, exact_hours: bool = False
) -> DataFrame:
    """Service fact rows for the given interaction rows (already free of repeats).

    ``exact_hours`` measures resolution times between timestamps instead of dates.
    """
    lk = lookups or Lookups(ctx)
    rows = lk.key(interactions, "dim_customer", "customer_id", "customer_key")
    # Many interactions concern no policy.
    rows = lk.key(rows, "dim_policy", "policy_id", "policy_key", spread_nulls="service_id")
    rows = lk.key(rows, "dim_employee", "employee_id", "employee_key")
    rows = lk.date_key(rows, "interaction_date", "time_key_interaction")
    rows = lk.date_key(rows, "resolution_time", "time_key_resolution")
    return rows.select(
        "service_id",
        "customer_key",
        "employee_key",
        "policy_key",
        "time_key_interaction",
        "time_key_resolution",
        "interaction_type",
        "channel",
        F.nullif(F.col("complaint_category"), F.lit("")).alias("complaint_category"),
        "duration_minutes",
        "status",
        "satisfaction_rating",
        F.coalesce(F.col("follow_up_required"), F.lit(False)).alias("follow_up_required"),
        resolution_hours("interaction_date", "resolution_time", exact_hours).alias("resolution_time_hours"),
        *_audit(ctx, "CS_FACT"),
        source_values(interactions),
    )


def customer_service_rows(
    ctx: RunContext,
    lookups: Lookups | None = None,
    interactions: DataFrame | None = None,
    exact_hours: bool = False,
) -> DataFrame:
    interactions = interactions if interactions is not None else customer_service_input(ctx)
    return service_rows_from(ctx, interactions, lookups, exact_hours)


INPUTS = {
    "fact_registration": registration_input,
    "fact_claim": claim_input,
    "fact_sales_activity": sales_activity_input,
    "fact_investment": investment_input,
    "fact_customer_service": customer_service_input,
}

ROW_BUILDERS = {
    "fact_registration": registration_rows,
    "fact_claim": claim_rows,
    "fact_sales_activity": sales_activity_rows,
    "fact_investment": investment_rows,
    "fact_customer_service": customer_service_rows,
}


#: Rows of the facts whose copies are dropped as keys are given, so that no shuffle is spent on them before.
ROWS_WITH_COPIES = {
    "fact_registration": lambda ctx: registration_rows(ctx, copies=True),
    "fact_claim": lambda ctx: claim_rows(ctx, claims=claim_input(ctx, copies=True)),
    "fact_sales_activity": lambda ctx: sales_activity_rows(ctx, activities=sales_activity_input(ctx, copies=True)),
    "fact_customer_service": lambda ctx: customer_service_rows(ctx, interactions=customer_service_input(ctx, copies=True)),
}


def keyed_fact(rows: DataFrame, spec: FactSpec, start: int = 1, by_month: bool = False) -> DataFrame:
    """Fact rows with a resolved flag and stable surrogate keys, in table column order.

    With ``by_month`` the rows of each month come together.
    """
    flagged, order = rows.withColumn(RESOLVED, all_present(list(spec.required))), list(spec.order)
    if spec.repeats:
        values = [f"{SOURCE}.{c}" for c in rows.schema[SOURCE].dataType.names]
        flagged, order = flagged.withColumn("__values", fingerprint(values)), [*order, "__values"]
    flagged = flagged.withColumn(SOURCE, F.when(~F.col(RESOLVED), F.col(SOURCE)))
    once, day = spec.once or spec.repeats, FACT_DATES[spec.table] if by_month else None
    keyed = assign_surrogate_keys(flagged, spec.key, order, start=start, once=once, day=day)
    return keyed.select(*columns(spec.table), RESOLVED, SOURCE)


def load_fact(ctx: RunContext, table: str, rows: DataFrame | None = None) -> Version | None:
    """Build and publish one fact table; None when there was nothing to load (old table kept)."""
    spec = FACT_SPECS[table]
    built = rows if rows is not None else ROWS_WITH_COPIES.get(table, ROW_BUILDERS[table])(ctx)
    return ctx.warehouse.publish(
        table,
        keyed_fact(built, spec, by_month=True),
        ctx.run_id,
        key=spec.key,
        split_resolved=True,
        keep_previous_if_empty=True,
        by_month=True,
    )


def lookup_audit(ctx: RunContext, tables: tuple[str, ...] = tuple(FACT_SPECS)) -> DataFrame:
    """Per last fact load and required key: rows in, rows missing that key, rows kept."""
    spark, wh = ctx.spark, ctx.warehouse
    parts = []
    for table in tables:
        spec = FACT_SPECS[table]
        load = wh.last_load(table)
        kept = load.rows if load else 0
        rejected = wh.read_rejected(table)
        stats = rejected.agg(
            F.count(F.lit(1)).alias("__rejected"),
            *[F.count_if(F.col(k).isNull()).alias(k) for k in spec.required],
        )
        stack = ", ".join(f"'{k}', `{k}`" for k in spec.required)
        parts.append(
            stats.select(
                F.lit(table).alias("fact_table"),
                (F.col("__rejected") + F.lit(kept)).cast("long").alias("rows_in"),
                F.lit(kept).cast("long").alias("rows_kept"),
                F.expr(f"stack({len(spec.required)}, {stack}) as (key_column, missing)"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "fact_table",
        "key_column",
        "rows_in",
        F.col("missing").cast("long").alias("missing"),
        "rows_kept",
    )


def row_count_reconcile(ctx: RunContext, tables: tuple[str, ...] = tuple(FACT_SPECS)) -> DataFrame:
    """Per fact load: source rows (counted again from the sources, after repeat handling), rows
    written and rows rejected, and whether they balance."""
    spark, wh = ctx.spark, ctx.warehouse
    parts = []
    for table in tables:
        load = wh.last_load(table)
        loaded = load.rows if load else 0
        dropped = load.rejected if load and load.rejected is not None else 0
        parts.append(
            INPUTS[table](ctx).agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("source_rows"),
                F.lit(loaded).cast("long").alias("loaded_rows"),
                F.lit(dropped).cast("long").alias("dropped_rows"),
            )
        )
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.select(
        "*",
        (F.col("source_rows") > 0).alias("source_nonempty"),
        (F.col("source_rows") == F.col("loaded_rows") + F.col("dropped_rows")).alias("balanced"),
    )
