"""Column functions on hand-made edge cases."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from lumbung.functions.business import maturity_status, period_status, premium_band, safe_rate
from lumbung.functions.dates import age_years, calendar_parts, resolution_hours, year_diff


def test_age_counts_29_february_birthday_on_1_march(spark):
    df = spark.createDataFrame([(date(2000, 2, 29), date(2025, 2, 28)), (date(2000, 2, 29), date(2025, 3, 1)), (None, date(2025, 3, 1))], "b date, d date")
    assert [r[0] for r in df.select(age_years("b", F.col("d"))).collect()] == [24, 25, None]


def test_year_diff_of_a_365_day_term_from_1_january_is_zero(spark):
    df = spark.createDataFrame([(date(2024, 1, 1), date(2024, 12, 31))], "s date, e date")
    assert df.select(year_diff("s", "e")).first()[0] == 0


def test_resolution_hours_ignore_time_of_day(spark):
    rows = [(datetime(2024, 1, 1, 23, 30), datetime(2024, 1, 2, 0, 30)), (datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 17)), (datetime(2024, 1, 1, 8), None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(resolution_hours("a", "b")).collect()] == [24, 0, None]


def test_premium_band_edges(spark):
    df = spark.createDataFrame([(499999,), (500000,), (1999999,), (2000000,), (None,)], "p long")
    assert [r[0] for r in df.select(premium_band("p")).collect()] == ["Low", "Medium", "Medium", "High", "Unknown"]


def test_period_status_includes_both_ends(spark):
    d = date(2025, 7, 9)
    rows = [(d, date(2025, 12, 1)), (date(2025, 1, 1), d), (date(2025, 8, 1), None), (date(2024, 1, 1), date(2024, 2, 1)), (date(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "s date, e date")
    assert [r[0] for r in df.select(period_status("s", "e", d)).collect()] == ["Active", "Active", "Planned", "Completed", "Unknown"]


def test_maturity_starts_at_365_days(spark):
    df = spark.createDataFrame([(364,), (365,)], "d int")
    assert [r[0] for r in df.select(maturity_status("d")).collect()] == ["Aktif", "Jatuh Tempo"]


def test_calendar_parts_use_monday_zero_and_iso_weeks(spark):
    df = spark.createDataFrame([(date(2024, 12, 30),), (date(2025, 7, 13),)], "d date")
    parts = calendar_parts("d")
    rows = df.select(*[parts[k].alias(k) for k in ("time_key", "day_of_week", "day_name", "week_of_year", "year_actual", "month_name", "is_weekend")]).collect()
    assert tuple(rows[0]) == (20241230, 0, "Monday", 1, 2024, "December", False)
    assert tuple(rows[1]) == (20250713, 6, "Sunday", 28, 2025, "July", True)


def test_safe_rate_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 4), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(safe_rate("a", "b")).collect()] == [25.0, None]
