"""Run parameters shared by every job: business date, run timestamp and the scratch folder."""

from __future__ import annotations

import hashlib
import tempfile
from datetime import date, datetime, time

from pyspark.sql import SparkSession

# The business date the operational extracts were taken on.
DEFAULT_AS_OF = date(2025, 7, 9)


# Part of every path that outlives a session; a new layout of stored tables takes a new name.
LAYOUT = "layout4"


def as_date(value: date | str | None, default: date = DEFAULT_AS_OF) -> date:
    if value is None:
        return default
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def default_run_ts(as_of: date) -> datetime:
    """The nightly run starts at midnight of the business date; using it keeps reruns reproducible."""
    return datetime.combine(as_of, time())


def as_timestamp(value: datetime | str | None, as_of: date) -> datetime:
    if value is None:
        return default_run_ts(as_of)
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)


def run_id(as_of: date, run_ts: datetime) -> str:
    """Identifier of one daily run; reruns with the same arguments share it."""
    return f"{as_of:%Y%m%d}_{run_ts:%Y%m%d%H%M%S}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local session without the
    setting gets a private folder, so tests and single-machine runs still work.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="lumbung-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root that later sessions find again."""
    return "/".join([checkpoint_root(spark), "lumbung", LAYOUT, *parts])


def fingerprint(*values: object) -> str:
    text = "\x1f".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]
