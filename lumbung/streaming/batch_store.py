"""Rows that a stream has taken in, kept as one folder per micro-batch.

A batch replayed after a restart replaces its own folder, so rows are never kept twice. Later batches
are checked against the rows kept before them, however late or out of order they arrive; no row is
dropped for its age and no streaming state grows with the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from lumbung.sources import files

BATCH = "batch"


class BatchStore:
    """Folders ``<path>/batch=<id>`` of rows with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        names = self.schema.fieldNames()
        rows.select(*names).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self) -> DataFrame:
        schema = StructType([*self.schema.fields]).add(BATCH, LongType())
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col(BATCH) < batch_id).drop(BATCH)

    def new_rows(self, rows: DataFrame, batch_id: int, key: str, near: str) -> DataFrame:
        """``rows`` once per ``key``, without keys that earlier batches hold.

        Copies share ``near``, so only stored rows within the batch's range of it are compared.
        """
        once = rows.dropDuplicates([key])
        low, high = once.agg(F.min(near), F.max(near)).first()
        earlier = self.before(batch_id)
        same_range = F.col(near).isNull() if low is None else F.col(near).isNull() | F.col(near).between(low, high)
        return once.join(earlier.where(same_range).select(key), key, "left_anti")
