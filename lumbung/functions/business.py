"""Business classifications and safe measures as column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Premium band edges on the product's base premium: below 500,000 is Low, below 2,000,000 Medium.
PREMIUM_BAND_LOW_BELOW = 500_000
PREMIUM_BAND_MEDIUM_BELOW = 2_000_000

# Investments held this many days or longer are matured ('Jatuh Tempo'), younger ones active.
MATURITY_DAYS = 365

PROGRAM_STATUS_LABELS = ("Planned", "Active", "Completed")
POLICY_STATUS_LABELS = ("Future", "Active", "Expired")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def premium_band(amount: Column | str) -> Column:
    a = _col(amount)
    return (
        F.when(a.isNull(), F.lit("Unknown"))
        .when(a < PREMIUM_BAND_LOW_BELOW, F.lit("Low"))
        .when(a < PREMIUM_BAND_MEDIUM_BELOW, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def period_status(
    start: Column | str,
    end: Column | str,
    as_of: Column | date,
    labels: tuple[str, str, str] = PROGRAM_STATUS_LABELS,
) -> Column:
    """First that holds of: not started yet, running (both ends inclusive), finished; else Unknown."""
    s, e = _col(start), _col(end)
    d = F.lit(as_of) if isinstance(as_of, date) else as_of
    before, during, after = labels
    return (
        F.when(s > d, F.lit(before))
        .when((s <= d) & (d <= e), F.lit(during))
        .when(e < d, F.lit(after))
        .otherwise(F.lit("Unknown"))
    )


def maturity_status(days: Column | str) -> Column:
    return F.when(_col(days) >= MATURITY_DAYS, F.lit("Jatuh Tempo")).otherwise(F.lit("Aktif"))


def is_status(status: Column | str, value: str) -> Column:
    """True when the status equals ``value`` exactly; false (never NULL) otherwise."""
    return F.coalesce(_col(status) == F.lit(value), F.lit(False))


def safe_rate(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0 or NULL."""
    return (F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100).cast("double")


def safe_ratio(part: Column | str, whole: Column | str) -> Column:
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")).cast("double")


def flag_count(flag: Column | str) -> Column:
    """Rows where the flag is true; NULL flags count as false."""
    return F.count_if(F.coalesce(_col(flag), F.lit(False))).cast("long")


def band(c: Column | str, width: int = 10) -> Column:
    """Lower edge of the ``width``-wide band holding the value, e.g. age 37 -> 30."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("int")
