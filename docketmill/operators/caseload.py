"""Caseload metrics per court: backlog, time to closure and filing spikes.

Every report pre-aggregates cases by court and day or month. Window functions then run over those counts, so
partition size is bounded by the date range regardless of a court's case volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.dates import abs_days_between
from docketmill.operators.series import fill_observed_gaps
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.runtime import materialize


def court_backlog(cases: DataFrame) -> DataFrame:
    """Return the filed, closed and month-end pending counts and the clearance rate per court and month.

    A case whose closing date precedes its filing date is treated as closed on the filing date.
    """
    end_date = F.when(
        F.col("closing_date").isNotNull(), F.greatest("filing_date", "closing_date")
    )
    counts = (
        ALL_CASES.dated(cases)
        .groupBy(
            "court_slug",
            F.trunc("filing_date", "month").alias("entered"),
            F.trunc(end_date, "month").alias("gone"),
        )
        .count()
        .selectExpr(
            "court_slug",
            "stack(2, entered, count, 0L, gone, 0L, count) AS (bucket, filed, closed)",
        )
        .groupBy("bucket", "court_slug")
        .agg(F.sum("filed").alias("filed"), F.sum("closed").alias("closed"))
    )
    monthly_counts = fill_observed_gaps(
        materialize(counts), "court_slug", "filed", "Monthly"
    )
    cumulative_window = Window.partitionBy("court_slug").orderBy("bucket")
    return monthly_counts.select(
        "court_slug",
        "bucket",
        "filed",
        "closed",
        F.sum(F.col("filed") - F.col("closed"))
        .over(cumulative_window)
        .alias("pending"),
        F.try_divide("closed", "filed").alias("clearance_rate"),
    )


def closure_curve(cases: DataFrame, cutoff: date) -> DataFrame:
    """Compute each court's Kaplan-Meier survival curve: the share of cases still open by days since filing.

    Averaging only closed cases understates durations in slow courts, so cases still open at ``cutoff`` are
    included as right-censored observations.
    """
    is_closed = F.coalesce(F.col("closing_date") <= cutoff, F.lit(False))
    duration_days = abs_days_between(
        F.when(is_closed, F.col("closing_date")).otherwise(F.lit(cutoff)), "filing_date"
    )
    court_window = Window.partitionBy("court_slug")
    return (
        CaseSlice(end=cutoff)
        .apply(cases)
        .groupBy("court_slug", duration_days.alias("days"))
        .agg(F.count("*").alias("ended"), F.count_if(is_closed).alias("closed"))
        .withColumn(
            "at_risk", F.sum("ended").over(court_window.orderBy(F.desc("days")))
        )
        .filter("closed > 0")
        .withColumn(
            "still_open",
            F.product(1 - F.col("closed") / F.col("at_risk")).over(
                court_window.orderBy("days")
            ),
        )
        .select("court_slug", "days", "at_risk", "closed", "still_open")
    )


def filing_spikes(
    cases: DataFrame, baseline_days: int = 28, factor: int = 5, min_filings: int = 10
) -> DataFrame:
    """Compare each court's daily filings with its trailing daily mean, and report the day's most frequent code.

    A day is a spike if it has at least ``min_filings`` filings and more than ``factor`` times that mean.
    """
    code = F.col("nature_of_suit_numeric")
    filings = F.col("filings")
    lookback = (
        Window.partitionBy("court_slug")
        .orderBy(F.unix_date("filing_date"))
        .rangeBetween(-baseline_days, -1)
    )
    trailing_total = F.coalesce(F.sum(filings).over(lookback), F.lit(0))
    top_code = F.min(
        F.when(code.isNotNull(), F.struct(-F.col("count"), code.alias("nos")))
    )["nos"]
    return (
        ALL_CASES.dated(cases)
        .groupBy("filing_date", "court_slug", code)
        .count()
        .groupBy("filing_date", "court_slug")
        .agg(F.sum("count").alias("filings"), top_code.alias("top_nos"))
        .withColumn("earlier", trailing_total)
        .select(
            "court_slug",
            "filing_date",
            filings,
            (F.col("earlier") / baseline_days).alias("baseline"),
            (
                (filings >= min_filings)
                & (filings * baseline_days > factor * F.col("earlier"))
            ).alias("is_spike"),
            "top_nos",
        )
    )
