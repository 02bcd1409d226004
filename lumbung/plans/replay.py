"""Apply the daily policyholder change extracts to the customer dimension, in order.

Every change takes effect on its extract date, changes of one day in arrival order (``seq``), and
re-delivered rows count once. All extracts are applied in one pass from the starting dimension, so rows
that arrive late for an earlier date are put in their place; versions that were there keep their keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung import config
from lumbung.operators.scd import apply_changes
from lumbung.plans.context import RunContext
from lumbung.plans.dimensions import CUSTOMER, load_dimension
from lumbung.sources.warehouse import Version

#: The dimension as it was before any change extract.
START = "dim_customer_start"


def apply_customer_changes(prior: DataFrame, updates: DataFrame, run_ts: datetime, next_key: int) -> DataFrame:
    """The customer dimension after applying change rows (each effective on its extract date)."""
    changes = updates.dropDuplicates(["seq"])
    valid_from = F.col("extract_date")
    return apply_changes(prior, changes, CUSTOMER, run_ts, valid_from=valid_from, order=["seq"], next_key=next_key)


def rebuild_customers(
    start: DataFrame, held: DataFrame, changes: DataFrame, run_ts: datetime, next_key: int
) -> DataFrame:
    """The history of customers from their starting versions and all their changes.

    Versions that ``held``, the published history, has already keep its keys; others get keys from
    ``next_key`` on, which is above all held keys.
    """
    full = apply_customer_changes(start, changes, run_ts, next_key)
    # Versions are the same if customer, start and content are; equal ones are interchangeable.
    content = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in CUSTOMER.tracked])
    same = Window.partitionBy("customer_id", "valid_from", "__content").orderBy(CUSTOMER.key)

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__content", content).withColumn("__n", F.row_number().over(same))

    match = ["customer_id", "valid_from", "__content", "__n"]
    known = numbered(held).select(*match, F.col(CUSTOMER.key).alias("__held"))
    out = numbered(full).join(known, match, "left")
    return out.withColumn(CUSTOMER.key, F.coalesce("__held", CUSTOMER.key)).select(*CUSTOMER.columns)


def later_changes(ctx: RunContext, updates: DataFrame) -> DataFrame:
    """Changes after the business date, which the starting dimension does not hold yet."""
    return updates.where(F.col("extract_date") > F.lit(ctx.as_of))


def starting_customers(ctx: RunContext) -> DataFrame:
    return ctx.warehouse.read(START)


def start_from(ctx: RunContext, initial: DataFrame | None) -> None:
    """Publish the starting customer dimension for ``ctx.as_of`` unless one is there: a copy of
    ``initial`` (the same run's load, published elsewhere) or a fresh load from the source."""
    wh = ctx.warehouse
    if wh.head(CUSTOMER.table) is None:
        if initial is None:
            load_dimension(ctx, CUSTOMER.table)
        else:
            wh.publish(CUSTOMER.table, initial, ctx.run_id, key=CUSTOMER.key)
    if wh.head(START) is None:
        wh.publish(START, wh.read(CUSTOMER.table), ctx.run_id, key=CUSTOMER.key)


def replay_updates(
    ctx: RunContext, updates: DataFrame | None = None, initial: DataFrame | None = None
) -> Version | None:
    """Bring the customer dimension for ``ctx.as_of`` up to date with every later extract.

    Nothing is published when the same changes were applied before.
    """
    wh = ctx.warehouse
    start_from(ctx, initial)
    changes = later_changes(ctx, updates if updates is not None else ctx.sources.read("policyholder_update"))
    seen = changes.select("extract_date", "seq").distinct()
    count, total = seen.agg(F.count("*"), F.sum(F.xxhash64("extract_date", "seq").cast("decimal(38,0)"))).first()
    run_id = f"{ctx.run_id}_{config.fingerprint(count, total)}"
    if count and wh.head(CUSTOMER.table).run_id != run_id:
        next_key = wh.max_key(CUSTOMER.table) + 1
        dim = rebuild_customers(starting_customers(ctx), wh.read(CUSTOMER.table), changes, ctx.run_ts, next_key)
        wh.publish(CUSTOMER.table, dim, run_id, key=CUSTOMER.key)
    return wh.head(CUSTOMER.table)
