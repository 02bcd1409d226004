"""Streaming job entry points: each reads one source table as a stream from the extract folder,
runs to the end of what has landed, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumbung import config
from lumbung.plans import jobs
from lumbung.schemas import columns
from lumbung.sources.warehouse import Warehouse
from lumbung.streaming import aggregates, customer_changes, service_facts
from lumbung.streaming.sources import table_stream


def _state(spark: SparkSession, name: str, source_dir: str) -> str:
    return config.scratch_path(spark, "streams", name, config.fingerprint(source_dir))


def policyholder_update_stream_scd2(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Customer dimension after streaming every policyholder change extract into it."""
    ctx = jobs.run_context(spark, source_dir, purpose="customer_stream")
    changes = table_stream(spark, source_dir, "policyholder_update", max_files_per_trigger)
    customer_changes.stream_customer_changes(
        ctx,
        changes,
        _state(spark, "customer_changes", source_dir),
        initial=jobs.business_date_customers(spark, source_dir),
    )
    return ctx.warehouse.read("dim_customer").select(*columns("dim_customer"))


def service_stream_fact_load(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Service fact table built by streaming the interactions (late and repeated rows included)."""
    ctx = jobs.run_context(spark, source_dir)
    jobs.ensure_loaded(ctx, ("dim_time", "dim_customer", "dim_employee", "dim_policy"))
    base = _state(spark, "service_facts", source_dir)
    store = service_facts.fact_store(ctx, base + "/table")
    stream = table_stream(spark, source_dir, "service_interaction", max_files_per_trigger)
    service_facts.stream_service_facts(ctx, stream, store, base + "/checkpoint")
    return service_facts.loaded_facts(store)


def service_stream_hourly_volume(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly interactions and complaints per channel, from the interaction stream."""
    base = _state(spark, "hourly_volume", source_dir)
    wh = Warehouse(spark, base + "/tables")
    stream = table_stream(spark, source_dir, "service_interaction", max_files_per_trigger)
    aggregates.stream_hourly_volume(stream, wh, base)
    return wh.read("hourly_channel_volume")


def sales_stream_daily_conversion(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily activities, sales and conversion per employee, from the sales activity stream."""
    base = _state(spark, "daily_conversion", source_dir)
    wh = Warehouse(spark, base + "/tables")
    stream = table_stream(spark, source_dir, "sales_activity", max_files_per_trigger)
    agg = aggregates.daily_employee_conversion(stream)
    aggregates.stream_upserts(agg, wh, "daily_employee_conversion", ["activity_date", "employee_id"], base + "/checkpoint")
    return aggregates.with_conversion(wh.read("daily_employee_conversion"))
