"""Running aggregates over streamed extracts, kept as small published tables.

The aggregation state lives in the query checkpoint; each micro-batch emits the groups it changed
(update mode) and the sink replaces exactly those groups in the published result. Publishing is
skipped for a batch already published, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumbung.functions.business import safe_rate
from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.warehouse import Warehouse
from lumbung.streaming.batch_store import BatchStore
from lumbung.streaming.sources import run_to_end, use_disk_state_store

COMPLAINT = "Keluhan"
#: What the hourly volume needs of an interaction.
VOLUME_ROWS = StructType(
    [f for f in SOURCE_SCHEMAS["service_interaction"] if f.name in ("service_id", "channel", "interaction_date", "interaction_type")]
)


def hourly_channel_volume(interactions: DataFrame) -> DataFrame:
    """Interactions and complaints per channel and hour, cut from the local interaction time, so that
    results never depend on the session time zone."""
    hour = F.date_trunc("hour", F.col("interaction_date")).cast("timestamp_ntz")
    return interactions.groupBy("channel", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(F.col("interaction_type") == COMPLAINT).alias("complaints"),
    )


def volume_batch(store: BatchStore, wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Keep the batch's new interactions and count the hours they fall in again."""
    batch = batch.select(*VOLUME_ROWS.fieldNames()).persist()
    try:
        store.write(store.new_rows(batch, batch_id, "service_id", "interaction_date"), batch_id)
    finally:
        batch.unpersist()
    rows = store.read()
    low, high = rows.where(F.col("batch") == batch_id).agg(F.min("interaction_date"), F.max("interaction_date")).first()
    if low is not None:
        hour = F.date_trunc("hour", "interaction_date")
        near = rows.where(hour.between(F.date_trunc("hour", F.lit(low)), F.lit(high)))
        upsert_batch(wh, "hourly_channel_volume", ["channel", "window_start"], hourly_channel_volume(near), batch_id)


def stream_hourly_volume(interactions: DataFrame, wh: Warehouse, path: str) -> None:
    store = BatchStore(interactions.sparkSession, f"{path}/rows", VOLUME_ROWS)
    query = (
        interactions.writeStream.foreachBatch(lambda df, batch_id: volume_batch(store, wh, df, batch_id))
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def daily_employee_conversion(activities: DataFrame) -> DataFrame:
    """Distinct activities and sales per activity date and employee."""
    once = activities.dropDuplicates(["activity_id"])
    return once.groupBy("activity_date", "employee_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(F.coalesce(F.col("resulted_in_sale"), F.lit(False))).alias("sales"),
    )


def with_conversion(df: DataFrame) -> DataFrame:
    return df.withColumn("conversion_rate", safe_rate("sales", "activities"))


def upsert_batch(wh: Warehouse, table: str, keys: list[str], batch: DataFrame, batch_id: int) -> None:
    """Replace the groups in ``batch`` inside the published ``table``; idempotent per batch."""
    run_id = f"b{batch_id}"
    head = wh.head(table)
    if head is not None and head.run_id == run_id:
        return
    batch = batch.persist()
    if head is None:
        merged = batch
    else:
        old = wh.read(table)
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        merged = old.join(batch, cond, "left_anti").unionByName(batch)
    wh.publish(table, merged, run_id)
    batch.unpersist()


def stream_upserts(
    aggregated: DataFrame, wh: Warehouse, table: str, keys: list[str], checkpoint: str
) -> None:
    use_disk_state_store(aggregated.sparkSession)
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upsert_batch(wh, table, keys, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
