"""Customer service interactions streamed into the service fact table.

Each micro-batch keeps the interactions that no earlier batch had and adds their fact rows, so late and
repeated rows load exactly as they would in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from lumbung.plans.context import RunContext
from lumbung.plans.facts import FACT_SPECS, keyed_fact, service_rows_from
from lumbung.schemas import WAREHOUSE_SCHEMAS, columns
from lumbung.sources.warehouse import RESOLVED
from lumbung.streaming.batch_store import BatchStore
from lumbung.streaming.sources import run_to_end

# Each batch numbers its rows from its own block of keys, so batches never collide.
KEYS_PER_BATCH = 2**40

TABLE = "fact_customer_service"


def fact_store(ctx: RunContext, path: str) -> BatchStore:
    """Fact rows of all batches, those that miss a required key included."""
    return BatchStore(ctx.spark, path, StructType([*WAREHOUSE_SCHEMAS[TABLE].fields]).add(RESOLVED, BooleanType()))


def loaded_facts(store: BatchStore) -> DataFrame:
    return store.read().where(F.col(RESOLVED)).select(*columns(TABLE))


def load_batch(ctx: RunContext, store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    batch = batch.persist()
    try:
        rows = store.new_rows(service_rows_from(ctx, batch), batch_id, "service_id", "time_key_interaction")
        store.write(keyed_fact(rows, FACT_SPECS[TABLE], start=(batch_id + 1) * KEYS_PER_BATCH), batch_id)
    finally:
        batch.unpersist()


def stream_service_facts(ctx: RunContext, interactions: DataFrame, store: BatchStore, checkpoint: str) -> None:
    """Run the interaction stream to its end, adding fact rows per micro-batch."""
    query = (
        interactions.writeStream.foreachBatch(lambda df, batch_id: load_batch(ctx, store, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
