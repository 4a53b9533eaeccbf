"""Time series of filing counts. ``filings`` counts cases filed, not docket entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.frames import create_literal_df
from docketmill.functions.dates import (
    PERIODS,
    validate_period,
    period_start,
    period_sequence,
)
from docketmill.operators.rankings import TOP_N, get_filing_date_bounds
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.operators.tallies import to_tallies
from docketmill.runtime import materialize


def count_per_bucket(
    cases: DataFrame, case_slice: CaseSlice, period: str, *keys: str | Column
) -> DataFrame:
    """Count ``filings`` by ``bucket`` and ``keys`` for the cases in the slice that have a filing date."""
    bucket = period_start(F.col("filing_date"), period).alias("bucket")
    return (
        to_tallies(case_slice.dated(cases))
        .groupBy(bucket, *keys)
        .agg(F.sum("total").alias("filings"))
    )


def fill_gaps(
    counts: DataFrame,
    keys: DataFrame,
    start: date | None,
    end: date | None,
    period: str,
) -> DataFrame:
    """Return a row for every key and ``bucket`` from ``start`` to ``end``, filling missing counts with 0.

    The date spine is exploded per key to avoid a cross join.
    """
    buckets = period_sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"), period
    )
    date_spine = keys.select(F.explode(buckets).alias("bucket"), *keys.columns)
    return date_spine.join(counts, date_spine.columns, "left").fillna(0)


def fill_observed_gaps(
    counts: DataFrame, key: str, measure: str, period: str
) -> DataFrame:
    """Zero-fill each ``key`` in ``counts`` between the overall first and last buckets with a positive ``measure``."""
    start, end = (
        counts.filter(F.col(measure) > 0).agg(F.min("bucket"), F.max("bucket")).first()
    )
    return fill_gaps(counts, counts.select(key).distinct(), start, end, period)


def filings_over_time(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES, period: str = "Daily"
) -> DataFrame:
    """Return sorted ``(bucket, filings)`` rows, omitting empty buckets. An unknown period falls back to daily."""
    return count_per_bucket(
        cases, case_slice, period if period in PERIODS else "Daily"
    ).orderBy("bucket")


def filings_for_all_periods(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return ``(period, bucket, filings)`` by day, week, month and year, rolled up from one daily aggregation."""
    buckets = [
        F.struct(
            F.lit(period).alias("period"),
            period_start(F.col("bucket"), period).alias("bucket"),
        )
        for period in PERIODS
    ]
    return (
        count_per_bucket(cases, case_slice, "Daily")
        .select(F.inline(F.array(*buckets)), "filings")
        .groupBy("period", "bucket")
        .agg(F.sum("filings").alias("filings"))
        .orderBy("period", "bucket")
    )


def filings_by_code(
    cases: DataFrame,
    case_slice: CaseSlice,
    period: str = "Monthly",
    all_cases: DataFrame | None = None,
) -> DataFrame:
    """Return sorted, zero-filled ``(bucket, nos, filings)`` rows for each code in the slice.

    Buckets span all filings in the date range, regardless of court or code, so that series for different
    selections align. If ``cases`` is already filtered, pass the unfiltered cases or their summary as ``all_cases``.
    """
    validate_period(period)
    if not case_slice.codes:
        raise ValueError("A series by code needs at least one code.")
    start, end = get_filing_date_bounds(
        cases if all_cases is None else all_cases, case_slice.dates_only()
    )
    counts = count_per_bucket(
        cases, case_slice, period, F.col("nature_of_suit_numeric").alias("nos")
    )
    codes = create_literal_df(cases.sparkSession, zip(case_slice.codes), {"nos": "int"})
    return fill_gaps(counts, codes, start, end, period).orderBy("bucket", "nos")


def filings_by_court(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES, period: str = "Monthly"
) -> DataFrame:
    """Return sorted ``(bucket, court_slug, filings)`` rows, zero-filled over the requested date range.

    Without a court filter, every court with a case in the date range is included, regardless of the code filter.
    A missing date bound defaults to the earliest or latest filing date in the whole table.
    """
    validate_period(period)
    start, end = (
        (case_slice.start, case_slice.end)
        if case_slice.start and case_slice.end
        else get_filing_date_bounds(cases)
    )
    if case_slice.courts or case_slice.matches_nothing:
        courts = create_literal_df(
            cases.sparkSession, zip(case_slice.courts), {"court_slug": "string"}
        )
    else:
        courts = case_slice.dates_only().dated(cases).select("court_slug").distinct()
    counts = count_per_bucket(cases, case_slice, period, "court_slug")
    filled = fill_gaps(
        counts, courts, case_slice.start or start, case_slice.end or end, period
    )
    return filled.orderBy("bucket", "court_slug")


def filings_by_top_courts(
    cases: DataFrame,
    case_slice: CaseSlice = ALL_CASES,
    period: str = "Monthly",
    top: int = TOP_N,
) -> DataFrame:
    """Return the time series for the slice's ``top`` courts by filing count, with a 1-based ``court_rank``.

    A single aggregation by court and day is reused for the ranking, the series and any missing date bound.
    """
    validate_period(period)
    scan_slice = case_slice if case_slice.start and case_slice.end else ALL_CASES
    slice_filings = F.sum(F.when(case_slice.condition(), F.col("total"))).alias(
        "filings"
    )
    daily = materialize(
        to_tallies(scan_slice.dated(cases))
        .groupBy("court_slug", "filing_date")
        .agg(slice_filings)
    )
    court_stats = (
        daily.groupBy("court_slug")
        .agg(F.sum("filings"), F.min("filing_date"), F.max("filing_date"))
        .collect()
    )
    top_courts = [
        court
        for _, court in sorted(
            (-filings, court) for court, filings, *_ in court_stats if filings
        )[:top]
    ]
    start = case_slice.start or min((row[2] for row in court_stats), default=None)
    end = case_slice.end or max((row[3] for row in court_stats), default=None)

    bucket = period_start(F.col("filing_date"), period).alias("bucket")
    per_bucket = daily.filter(F.col("court_slug").isin(top_courts)).groupBy(
        bucket, "court_slug"
    )
    counts = per_bucket.agg(F.sum("filings").alias("filings"))
    courts = create_literal_df(
        cases.sparkSession, zip(top_courts), {"court_slug": "string"}
    )
    rank = F.array_position(
        F.lit(top_courts).cast("array<string>"), F.col("court_slug")
    ).cast("int")
    filled = fill_gaps(counts, courts, start, end, period).orderBy(
        "bucket", "court_slug"
    )
    return filled.select("bucket", "court_slug", rank.alias("court_rank"), "filings")
