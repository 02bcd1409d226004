"""The calendar dimension: generated on the cluster, extended to cover every transaction date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.dates import calendar_parts, to_day
from lumbung.operators.relational import insert_if_absent
from lumbung.schemas import columns
from lumbung.sources.tables import SourceTables

# The default calendar reaches about five years either side of the business date.
DEFAULT_SPAN_DAYS = 1825

# Transaction dates that must find a calendar row: (table, column).
TRANSACTION_DATES = (
    ("insurance_policy", "tanggal_mulai"),
    ("claim", "claim_date"),
    ("claim", "decision_date"),
    ("sales_activity", "activity_date"),
    ("investment", "investment_date"),
    ("service_interaction", "interaction_date"),
    ("service_interaction", "resolution_time"),
)


def default_range(as_of: date) -> tuple[date, date]:
    """1 January of the year five years before ``as_of`` to 31 December five years after."""
    lo = as_of - timedelta(days=DEFAULT_SPAN_DAYS)
    hi = as_of + timedelta(days=DEFAULT_SPAN_DAYS)
    return date(lo.year, 1, 1), date(hi.year, 12, 31)


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    days = (end - start).days + 1
    slices = max(1, min(64, days // 2000))
    return calendar_rows(
        spark.range(0, days, numPartitions=slices).select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("d")
        ),
        "d",
    )


def calendar_rows(dates: DataFrame, col: str) -> DataFrame:
    parts = calendar_parts(F.col(col))
    return dates.select(*[parts[c].alias(c) for c in columns("dim_time")])


def transaction_date_span(sources: SourceTables) -> tuple[date | None, date | None]:
    """Earliest and latest transaction date over all fact sources, in one pass."""
    spark_dates = None
    for table, column in TRANSACTION_DATES:
        d = sources.read(table).select(to_day(column).alias("d"))
        spark_dates = d if spark_dates is None else spark_dates.unionByName(d)
    row = spark_dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def extend_calendar(
    spark: SparkSession, calendar: DataFrame, calendar_span: tuple[date, date], needed: tuple[date | None, date | None]
) -> tuple[DataFrame, int]:
    """Whole years covering both the calendar and the needed dates; existing rows are kept as they
    are and only missing dates are added (insert if absent). Returns the calendar and its size."""
    lo_candidates = [d for d in (calendar_span[0], needed[0]) if d is not None]
    hi_candidates = [d for d in (calendar_span[1], needed[1]) if d is not None]
    start = date(min(lo_candidates).year, 1, 1)
    end = date(max(hi_candidates).year, 12, 31)
    full = build_calendar(spark, start, end)
    extended = insert_if_absent(calendar.select(*columns("dim_time")), full, ["date_actual"])
    return extended, (end - start).days + 1


def calendar_span_of(calendar: DataFrame) -> tuple[date | None, date | None]:
    row = calendar.agg(F.min("date_actual").alias("lo"), F.max("date_actual").alias("hi")).collect()[0]
    return row["lo"], row["hi"]
