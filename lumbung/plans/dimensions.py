"""The five type 2 dimensions and the calendar, loaded into the warehouse for one business date."""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions.business import (
    POLICY_STATUS_LABELS,
    PROGRAM_STATUS_LABELS,
    period_status,
    premium_band,
)
from lumbung.functions.dates import age_years, days_between
from lumbung.operators.relational import conflicting_keys, key_lookup, without_keys
from lumbung.operators.scd import Scd2Spec, changed_versions
from lumbung.plans import calendar as cal
from lumbung.plans.context import RunContext
from lumbung.sources.warehouse import Version

CUSTOMER = Scd2Spec(
    table="dim_customer",
    business_key="customer_id",
    key="customer_key",
    tracked=("nama", "tanggal_lahir", "alamat", "referral_code", "tanggal_daftar"),
    batch_prefix="CUST_LOAD",
    derive=lambda at: {
        "umur": age_years("tanggal_lahir", at),
        "lama_menjadi_pelanggan": days_between("tanggal_daftar", at),
    },
    empty_is_null=("referral_code",),
)

PRODUCT = Scd2Spec(
    table="dim_product",
    business_key="product_id",
    key="product_key",
    tracked=("nama_product", "jenis_product", "manfaat", "premi_dasar"),
    batch_prefix="PROD_LOAD",
    derive=lambda at: {"kategori_premi": premium_band("premi_dasar")},
)

EMPLOYEE = Scd2Spec(
    table="dim_employee",
    business_key="employee_id",
    key="employee_key",
    tracked=("nama", "tanggal_lahir", "alamat", "jabatan", "department", "tanggal_masuk"),
    batch_prefix="EMP_LOAD",
    derive=lambda at: {
        "umur": age_years("tanggal_lahir", at),
        "masa_kerja": days_between("tanggal_masuk", at),
    },
)

PROGRAM = Scd2Spec(
    table="dim_marketing_program",
    business_key="program_id",
    key="program_key",
    tracked=(
        "nama_program",
        "start_date",
        "end_date",
        "target",
        "description",
        "jenis_program",
        "budget",
    ),
    batch_prefix="MKTG_LOAD",
    derive=lambda at: {
        "program_status": period_status("start_date", "end_date", at, PROGRAM_STATUS_LABELS),
        "durasi_program": days_between("start_date", "end_date"),
    },
)

POLICY = Scd2Spec(
    table="dim_policy",
    business_key="policy_id",
    key="policy_key",
    tracked=("customer_id", "product_id", "tanggal_mulai", "tanggal_berakhir"),
    batch_prefix="POLICY_LOAD",
    derive=lambda at: {
        "status_polis": period_status("tanggal_mulai", "tanggal_berakhir", at, POLICY_STATUS_LABELS),
        "durasi_polis": days_between("tanggal_mulai", "tanggal_berakhir"),
    },
)

SPECS = {s.table: s for s in (CUSTOMER, PRODUCT, EMPLOYEE, PROGRAM, POLICY)}
SOURCE_OF = {
    "dim_customer": "policyholder",
    "dim_product": "insurance_product",
    "dim_employee": "employee",
    "dim_marketing_program": "marketing_program",
    "dim_policy": "insurance_policy",
}


@dataclass(frozen=True)
class DimensionLoad:
    version: Version | None
    quarantined: int


def policy_changes(ctx: RunContext, policies: DataFrame) -> DataFrame:
    """Policy rows with the keys of the current customer and product versions (looked up once,
    when a version is inserted)."""
    wh = ctx.warehouse
    rows = key_lookup(policies, wh.read_current("dim_customer"), "customer_id", "customer_key")
    rows = key_lookup(rows, wh.read_current("dim_product"), "product_id", "product_key")
    return rows.withColumn("status", F.lit(None).cast("string"))


def load_dimension(ctx: RunContext, table: str) -> DimensionLoad:
    """Load one dimension from its source snapshot and publish the new version.

    Only current rows are read and written, with those that the load closes; older closed versions stay in
    their files. Snapshots are loaded in date order: one from before the newest version is refused.
    """
    spec = SPECS[table]
    wh = ctx.warehouse
    newest = wh.read_current(table).agg(F.max("valid_from")).first()[0] if wh.exists(table) else None
    if newest and ctx.as_of < newest:
        raise ValueError(f"{table} holds versions from {newest}; a snapshot of {ctx.as_of} is too old")
    snapshot = ctx.sources.read(SOURCE_OF[table])
    # The quarantine list goes first: a published dimension marks the load as done.
    quarantine = wh.publish(f"{table}__quarantine", conflicting_keys(snapshot, spec.business_key), ctx.run_id)
    # Copies of a row change nothing after the first, so they take no pass of their own.
    clean = without_keys(snapshot, wh.read(f"{table}__quarantine"), spec.business_key) if quarantine.rows else snapshot
    if table == "dim_policy":
        clean = policy_changes(ctx, clean)
    dim = changed_versions(
        wh.read_current(table),
        clean,
        spec,
        ctx.run_ts,
        valid_from=F.lit(ctx.as_of),
        next_key=wh.max_key(table) + 1,
    )
    version = wh.publish(table, dim, ctx.run_id, key=spec.key, keep_closed=True, until=ctx.as_of)
    return DimensionLoad(version, quarantine.rows)


def load_calendar(ctx: RunContext) -> Version | None:
    """Extend the published calendar (or the default one) to cover every transaction date."""
    wh, spark = ctx.warehouse, ctx.spark
    head = wh.head("dim_time")
    if head is None:
        span = cal.default_range(ctx.as_of)
        base = cal.build_calendar(spark, *span)
    else:
        base = wh.read("dim_time")
        span = cal.calendar_span_of(base)
    needed = cal.transaction_date_span(ctx.sources)
    extended, _ = cal.extend_calendar(spark, base, span, needed)
    return wh.publish("dim_time", extended, ctx.run_id, key="time_key")
