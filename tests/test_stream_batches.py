"""Streams split over several micro-batches end exactly where the single-batch run ends."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_rows
from lumbung.plans import jobs
from lumbung.plans.reference_sql import oracle_statements
from lumbung.streaming import jobs as stream_jobs

PIECES = 4


@pytest.fixture(scope="module")
def landed(sf0001) -> str:
    """A copy of the sample where the streamed tables land as several files, oldest first.

    Activities go round-robin, so copies of one row land in different files. Interactions and change
    extracts are cut into slices that land newest first, so most rows arrive late and out of order.
    """
    folder = Path(tempfile.mkdtemp(prefix="landed-", dir="/tmp"))
    streamed = {"service_interaction", "sales_activity", "policyholder_update"}
    for f in Path(sf0001).glob("*.parquet"):
        if f.stem not in streamed:
            shutil.copy(f, folder / f.name)
    for table in sorted(streamed):
        rows = pq.read_table(Path(sf0001) / f"{table}.parquet")
        if table != "sales_activity":
            bounds = [len(rows) * i // PIECES for i in range(PIECES + 1)]
            parts = [rows.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in reversed(range(PIECES))]
        else:
            idx = list(range(len(rows)))
            parts = [rows.take(idx[i::PIECES]) for i in range(PIECES)]
        for i, part in enumerate(parts):
            path = folder / f"{table}_{i}.parquet"
            pq.write_table(part, path)
            os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return str(folder)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_service_fact_over_batches_equals_batch_load(spark, sf0001, landed):
    open_cols = ["service_key", "batch_id", "created_at", "customer_key", "employee_key", "policy_key", "time_key_interaction", "time_key_resolution"]
    streamed = stream_jobs.service_stream_fact_load(spark, landed, max_files_per_trigger=1).drop(*open_cols)
    batch = jobs.fact_customer_service_load(spark, sf0001).drop(*open_cols)
    assert streamed.count() == batch.count() > 0 and _same(streamed, batch)


def test_customer_changes_over_batches_equal_daily_replay(spark, sf0001, landed):
    streamed = stream_jobs.policyholder_update_stream_scd2(spark, landed, max_files_per_trigger=1).drop("customer_key")
    replayed = jobs.dim_customer_daily_replay(spark, sf0001).drop("customer_key")
    assert _same(streamed, replayed)


@pytest.mark.parametrize(
    "name, job",
    [
        ("service_stream_hourly_volume", stream_jobs.service_stream_hourly_volume),
        ("sales_stream_daily_conversion", stream_jobs.sales_stream_daily_conversion),
    ],
)
def test_aggregates_over_batches_match_reference_sql(spark, sf0001, landed, name, job):
    df = job(spark, landed, max_files_per_trigger=1)
    ref_cols, ref_rows = duckdb_rows(sf0001, oracle_statements()[name])
    assert_same_rows(df.columns, df.collect(), ref_cols, ref_rows, name)


@pytest.fixture(scope="module")
def in_folders(sf0001) -> str:
    """A copy of the sample where each streamed table is a folder of files, as Spark writes it."""
    folder = Path(tempfile.mkdtemp(prefix="folders-", dir="/tmp"))
    for table in ("service_interaction", "sales_activity"):
        rows = pq.read_table(Path(sf0001) / f"{table}.parquet")
        (folder / f"{table}.parquet").mkdir()
        for i in range(2):
            half = rows.slice(i * (len(rows) // 2), None if i else len(rows) // 2)
            pq.write_table(half, folder / f"{table}.parquet" / f"part-{i}.parquet")
    return str(folder)


def test_sales_stream_reads_tables_stored_as_folders(spark, sf0001, in_folders):
    df = stream_jobs.sales_stream_daily_conversion(spark, in_folders)
    ref_cols, ref_rows = duckdb_rows(sf0001, oracle_statements()["sales_stream_daily_conversion"])
    assert_same_rows(df.columns, df.collect(), ref_cols, ref_rows, "sales_stream_daily_conversion")


def test_service_stream_reads_tables_stored_as_folders(spark, sf0001, in_folders):
    df = stream_jobs.service_stream_hourly_volume(spark, in_folders)
    ref_cols, ref_rows = duckdb_rows(sf0001, oracle_statements()["service_stream_hourly_volume"])
    assert_same_rows(df.columns, df.collect(), ref_cols, ref_rows, "service_stream_hourly_volume")
