"""Fact rows whose dimension member arrives late.

A fact load rejects rows that lack a required key. They are kept in a reject table beside the fact, with
their source values and the names of the missing keys. When change extracts have brought new members, the
rejects are looked up again, without reading the sources: each row that finds all its keys joins its fact, as
it would have on the first day that offered them. Rows that a fact has, and their keys, never change.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.operators.keys import assign_surrogate_keys
from lumbung.operators.relational import all_present
from lumbung.plans.context import RunContext
from lumbung.plans.facts import FACT_SPECS, POLICY_COLUMNS, ROW_BUILDERS, SOURCE, LookupsAsOf, registration_rows
from lumbung.plans.refresh import run_concurrently
from lumbung.schemas import FACTS, columns

#: The id that a fact's source rows have.
SOURCE_IDS = {
    "fact_registration": "policy_id",
    "fact_claim": "claim_id",
    "fact_sales_activity": "activity_id",
    "fact_investment": "investment_id",
    "fact_customer_service": "service_id",
}


def reject_table(fact: str) -> str:
    return f"{fact}_rejects"


def policies_without_holder(ctx: RunContext) -> DataFrame:
    """Policies of customers that the master does not have; the registration load never sees them."""
    policies = ctx.sources.read("insurance_policy").select(*POLICY_COLUMNS)
    # Few policies are left after the join, so copies are dropped then.
    without = policies.join(ctx.sources.read("policyholder").select("customer_id"), "customer_id", "left_anti")
    return without.dropDuplicates(["policy_id"])


def keep_rejects(ctx: RunContext, fact: str) -> None:
    """Start the reject table of a fact from what its last load dropped, unless that was done."""
    wh, spec, load = ctx.warehouse, FACT_SPECS[fact], ctx.warehouse.last_load(fact)
    held = wh.head(reject_table(fact))
    if load is None or held and held.run_id == load.run_id:
        return
    missing = F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in sorted(spec.required)])
    parts = [wh.rejected_as_written(fact)]
    if fact == "fact_registration":
        parts.append(registration_rows(ctx, policies=policies_without_holder(ctx)))
    parts = [p.select(SOURCE, F.array_join(missing, ",").alias("missing_keys")) for p in parts if p is not None]
    if not parts:
        return
    rejects = reduce(DataFrame.unionByName, parts)
    # Numbers hold from here on, as the table is read and never computed again.
    numbered = rejects.select(F.monotonically_increasing_id().alias("reject_id"), "*", F.lit(None).cast("date").alias("recovered_on"))
    wh.publish(reject_table(fact), numbered, load.run_id, until=ctx.as_of)


def keep_all_rejects(ctx: RunContext) -> None:
    run_concurrently([lambda f=f: keep_rejects(ctx, f) for f in FACTS])


def _recover(ctx: RunContext, fact: str, days: list[date]) -> None:
    wh, spec, table = ctx.warehouse, FACT_SPECS[fact], reject_table(fact)
    head = wh.head(table)
    days = [d for d in days if head and d.isoformat() > head.until]
    if not days:
        return
    rejects = wh.read(table)
    on_days = F.explode(F.array(*map(F.lit, days))).alias("looked_up_on")
    tried = rejects.where("recovered_on is null").select(f"{SOURCE}.*", "reject_id", on_days)
    rows = ROW_BUILDERS[fact](ctx, LookupsAsOf(ctx, "looked_up_on"), tried).where(all_present(list(spec.required)))
    row = F.struct(*[c for c in columns(fact) if c != spec.key])
    day = F.col(f"{SOURCE}.looked_up_on")
    found = rows.groupBy(f"{SOURCE}.reject_id").agg(F.min(day).alias("day"), F.min_by(row, day).alias("row")).persist()
    try:
        keyed = assign_surrogate_keys(found.select("row.*"), spec.key, list(spec.order), start=wh.max_key(fact) + 1)
        wh.add_rows(fact, keyed.select(*columns(fact)), ctx.run_id, key=spec.key)
        marked = rejects.join(found.select("reject_id", "day"), "reject_id", "left")
        marked = marked.withColumn("recovered_on", F.coalesce("recovered_on", "day")).select(*rejects.columns)
        wh.publish(table, marked, head.run_id, until=days[-1])
    finally:
        found.unpersist()


def recover_rejects(ctx: RunContext, days: list[date]) -> None:
    """Add the rejected rows that find their keys on one of ``days`` to their facts.

    The dimensions hold the versions of all these days. Facts and reject tables change together, in one
    step, and days that were looked at before are passed over, so running this again adds nothing.
    """
    if not days:
        return
    draft = ctx.warehouse.draft(f"recovery_{ctx.run_id}_{days[-1]:%Y%m%d}")
    inner = RunContext(ctx.spark, ctx.sources, draft, ctx.as_of, ctx.run_ts)
    run_concurrently([lambda f=f: _recover(inner, f, days) for f in FACTS])
    ctx.warehouse.publish_draft(draft)


def reject_report(ctx: RunContext) -> DataFrame:
    """One row per rejected source row: its fact, its id, the keys it lacked and when it was recovered."""
    parts = [
        ctx.warehouse.read(reject_table(fact)).select(
            F.lit(fact).alias("fact_table"), F.col(f"{SOURCE}.{source_id}").alias("source_id"), "missing_keys", "recovered_on"
        )
        for fact, source_id in SOURCE_IDS.items()
        if ctx.warehouse.exists(reject_table(fact))
    ]
    if not parts:
        return ctx.spark.createDataFrame([], "fact_table string, source_id string, missing_keys string, recovered_on date")
    return reduce(DataFrame.unionByName, parts)
