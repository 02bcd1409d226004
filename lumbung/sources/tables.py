"""Operational source tables, always read with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lumbung.schemas import SOURCE_SCHEMAS


def file_pattern(table: str) -> str:
    """Files of one table in a landing folder: ``<table>.parquet`` or numbered pieces
    ``<table>_<n>.parquet`` (so ``policyholder`` never picks up ``policyholder_update``)."""
    return f"{{{table}.parquet,{table}_[0-9]*.parquet}}"


class SourceTables:
    """Reads raw extracts from a folder holding ``<table>.parquet`` (or numbered pieces
    ``<table>_<n>.parquet``) for every source table.

    ``overrides`` replaces single tables with frames from elsewhere (a CSV fallback, a JDBC
    extract, a stream's micro-batch), so every job runs unchanged on any of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        overrides: dict[str, DataFrame | Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.overrides = dict(overrides or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{file_pattern(table)}"

    def read(self, table: str) -> DataFrame:
        if table in self.overrides:
            src = self.overrides[table]
            return src() if callable(src) else src
        return self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.path(table))

    def with_table(self, table: str, df: DataFrame) -> "SourceTables":
        return SourceTables(self.spark, self.root, {**self.overrides, table: df})

    def fingerprint(self) -> str:
        return self.root + "|" + ",".join(sorted(self.overrides))
