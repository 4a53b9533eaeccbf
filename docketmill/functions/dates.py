"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("Daily", "Weekly", "Monthly", "Yearly")

_TRUNC_UNITS = {"Weekly": "week", "Monthly": "month", "Yearly": "year"}
_SECONDS_PER_DAY = 86400
_STEP_DAYS = {"Daily": 1, "Weekly": 7}
_STEP_MONTHS = {"Monthly": 1, "Yearly": 12}


def validate_period(period: str) -> None:
    if period not in PERIODS:
        raise ValueError(
            f"Unknown period {period!r}; choose one of {', '.join(PERIODS)}."
        )


def period_start(date_col: Column, period: str) -> Column:
    """Truncate a date to the start of its day, week (Monday), month or year."""
    validate_period(period)
    return date_col if period == "Daily" else F.trunc(date_col, _TRUNC_UNITS[period])


def period_sequence(start_date: Column, end_date: Column, period: str) -> Column:
    """Return the start of every period from the one containing ``start_date`` to the one containing ``end_date``.

    Null or reversed bounds return null, for which ``explode`` produces no rows.
    """
    first = period_start(start_date, period)
    last = period_start(end_date, period)
    if period in _STEP_DAYS:
        span, step, add_offset = F.datediff(last, first), _STEP_DAYS[period], F.date_add
    else:
        span = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
        step, add_offset = _STEP_MONTHS[period], F.add_months
    return F.when(
        first <= last,
        F.transform(
            F.sequence(F.lit(0), span, F.lit(step)), lambda n: add_offset(first, n)
        ),
    )


def abs_days_between(left: Column | str, right: Column | str) -> Column:
    """Return the absolute difference in days, so a closing date before the filing date still counts as positive."""
    return F.abs(F.datediff(left, right))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def iso_day(text: Column) -> Column:
    """Parse ``text`` strictly as a ``YYYY-MM-DD`` date, returning null if it is invalid.

    A plain cast would also accept padding, a bare year and a trailing time.
    """
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
