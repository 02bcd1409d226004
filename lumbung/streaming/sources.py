"""Streaming reads of source extracts as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumbung.schemas import SOURCE_SCHEMAS
from lumbung.sources.tables import file_pattern

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the parquet files of ``table`` landing in ``folder`` (``<table>.parquet`` or
    numbered pieces, each a file or a folder of files), oldest first, with the table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern(table)}")


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set,
    so deduplication state can outgrow executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
