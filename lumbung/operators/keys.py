"""Stable surrogate keys without a global sort.

A global ``row_number`` runs in one task and ``monotonically_increasing_id`` changes with the
partitioning, so neither gives keys that survive a rerun at scale. Instead every row falls into one
of ``KEY_BUCKETS`` buckets by a hash of its ordering columns, is numbered within its bucket in that
order, and gets ``start + (number - 1) * KEY_BUCKETS + bucket``. Keys are unique, depend only on
the rows (so a rerun gives the same keys), need one shuffle with no skew when the ordering columns
identify a row, and never collide with keys below ``start``.

Rows that are to be stored by month get buckets that belong to a month each. The one shuffle that numbers
them then also brings the rows of a month together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed, so that keys never depend on a table's size, and enough for the largest cluster.
KEY_BUCKETS = 2**20
# Buckets of one month. Months that are 1,024 apart share theirs, which costs nothing but order.
MONTH_BUCKETS = 2**10


def key_bucket(*columns: str | Column) -> Column:
    """The bucket of a row by a hash of its columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(KEY_BUCKETS))


def month_bucket(day: str | Column, *columns: str | Column) -> Column:
    """The bucket of a row among those of its month; ``day`` is a number yyyymmdd or NULL."""
    day = F.col(day) if isinstance(day, str) else day
    month = F.coalesce(F.floor(day / 10000) * 12 + F.floor(day / 100) % 100, F.lit(0))
    return F.pmod(month, F.lit(KEY_BUCKETS // MONTH_BUCKETS)) * MONTH_BUCKETS + F.pmod(F.xxhash64(*columns), F.lit(MONTH_BUCKETS))


def bucket_key(start: int, number: Column, bucket: Column) -> Column:
    """The key of the ``number``-th row (from 1) of a bucket."""
    return (F.lit(start) + (number - 1) * F.lit(KEY_BUCKETS) + bucket).cast("long")


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order: list[str | Column],
    start: int,
    once: bool = False,
    day: str | None = None,
) -> DataFrame:
    """Add (or replace) column ``key`` with stable unique keys, all >= ``start``.

    ``order`` should identify a row; rows that tie on it are interchangeable copies. With ``once`` only one
    of them stays, which takes no shuffle of its own. With ``day``, a column of numbers yyyymmdd, the result
    comes with the rows of each month together, in as many tasks as their size asks for.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    in_bucket = Window.partitionBy("__bucket").orderBy(*cols)
    if day:
        # The bucket is computed again after the shuffle, which is cheaper than to send it along.
        rows = df.repartitionByRange(month_bucket(day, *cols)).withColumn("__bucket", month_bucket(day, *cols))
    else:
        rows = df.withColumn("__bucket", key_bucket(*cols))
    if once:
        row = F.struct(*cols)
        rows = rows.withColumn("__new", ~row.eqNullSafe(F.lag(row).over(in_bucket))).where("__new").drop("__new")
    numbered = rows.withColumn("__n", F.row_number().over(in_bucket))
    return numbered.withColumn(key, bucket_key(start, F.col("__n"), F.col("__bucket"))).drop("__bucket", "__n")
