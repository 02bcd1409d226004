"""The arguments every load of one daily run shares."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from lumbung import config
from lumbung.sources.tables import SourceTables
from lumbung.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunContext:
    spark: SparkSession
    sources: SourceTables
    warehouse: Warehouse
    as_of: date
    run_ts: datetime

    @property
    def run_id(self) -> str:
        return config.run_id(self.as_of, self.run_ts)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        source_dir: str | SourceTables,
        warehouse_root: str,
        as_of: date | str | None = None,
        run_ts: datetime | str | None = None,
    ) -> "RunContext":
        d = config.as_date(as_of)
        sources = source_dir if isinstance(source_dir, SourceTables) else SourceTables(spark, source_dir)
        return cls(spark, sources, Warehouse(spark, warehouse_root), d, config.as_timestamp(run_ts, d))
