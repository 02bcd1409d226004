"""Policyholder change extracts applied to the customer dimension as they stream in.

Each micro-batch keeps the changes that no earlier batch had. If they follow all that their customers had
before, only current versions are read and written, and closed ones stay in their files. If a change arrives
after a later one, the histories of the customers concerned are rebuilt from their starting versions and all
their changes in order. So changes may arrive in any order and in batches of any size, and the result equals
the daily replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.operators.scd import changed_versions
from lumbung.plans.context import RunContext
from lumbung.plans.dimensions import CUSTOMER
from lumbung.plans.replay import later_changes, rebuild_customers, start_from, starting_customers
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.streaming.batch_store import BatchStore
from lumbung.streaming.sources import run_to_end


def arrived_late(changes: DataFrame, batch_id: int) -> DataFrame:
    """Changes of a batch that belong before one that an earlier batch had for the same customer."""
    at, in_batch = F.struct("extract_date", "seq"), F.col("batch") == batch_id
    new = changes.where(in_batch).groupBy("customer_id").agg(F.min(at).alias("first"))
    held = changes.where(~in_batch).groupBy("customer_id").agg(F.max(at).alias("last"))
    return new.join(held, "customer_id").where(F.col("first") < F.col("last"))


def apply_batch(ctx: RunContext, store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    wh = ctx.warehouse
    run_id = f"{ctx.run_id}_b{batch_id}"
    if wh.head(CUSTOMER.table).run_id == run_id:
        return
    batch = batch.persist()
    try:
        store.write(store.new_rows(later_changes(ctx, batch), batch_id, "seq", "extract_date"), batch_id)
    finally:
        batch.unpersist()
    changes = store.read()
    new = changes.where(changes["batch"] == batch_id).select("customer_id").distinct()
    if new.isEmpty():
        return
    next_key = wh.max_key(CUSTOMER.table) + 1
    if arrived_late(changes, batch_id).isEmpty():
        dim = changed_versions(
            wh.read_current(CUSTOMER.table),
            changes.where(changes["batch"] == batch_id).drop("batch"),
            CUSTOMER,
            ctx.run_ts,
            valid_from=F.col("extract_date"),
            order=["seq"],
            next_key=next_key,
        )
        wh.publish(CUSTOMER.table, dim, run_id, key=CUSTOMER.key, keep_closed=True)
        return
    held = wh.read(CUSTOMER.table)
    rebuilt = rebuild_customers(
        starting_customers(ctx).join(new, "customer_id", "left_semi"),
        held.join(new, "customer_id", "left_semi"),
        changes.drop("batch").join(new, "customer_id", "left_semi"),
        ctx.run_ts,
        next_key,
    )
    rest = held.join(new, "customer_id", "left_anti")
    wh.publish(CUSTOMER.table, rest.unionByName(rebuilt), run_id, key=CUSTOMER.key)


def stream_customer_changes(
    ctx: RunContext, changes: DataFrame, path: str, initial: DataFrame | None = None
) -> None:
    """Run the change stream to its end, starting from the dimension for ``ctx.as_of``."""
    start_from(ctx, initial)
    store = BatchStore(ctx.spark, f"{path}/changes", SOURCE_SCHEMAS["policyholder_update"])
    query = (
        changes.writeStream.foreachBatch(lambda df, batch_id: apply_batch(ctx, store, df, batch_id))
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
