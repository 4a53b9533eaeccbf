"""Pre-aggregate cases into tallies, the additive measures that all count reports are built from.

A tally has the three case filter columns plus ``total``, ``closed`` and ``sum_days``. Count reports accept
either cases or tallies, so several reports can share one scan of the case table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.functions.dates import abs_days_between
from docketmill.functions.numbers import total

FILTER_COLUMNS = ("court_slug", "nature_of_suit_numeric", "filing_date")
MEASURES = ("total", "closed", "sum_days")


def to_tallies(cases: DataFrame) -> DataFrame:
    """Convert each case to a tally row. Input that already has the measure columns is returned unchanged."""
    if set(MEASURES) <= set(cases.columns):
        return cases
    return cases.select(
        *FILTER_COLUMNS,
        F.lit(1).alias("total"),
        F.col("closing_date").isNotNull().cast("int").alias("closed"),
        abs_days_between("closing_date", "filing_date").alias("sum_days"),
    )


def daily_tallies(cases: DataFrame) -> DataFrame:
    """Aggregate tallies by court, code and filing date. Output size scales with the date range, not the case count."""
    return (
        to_tallies(cases)
        .groupBy(*FILTER_COLUMNS)
        .agg(*(total(measure).alias(measure) for measure in MEASURES))
    )


def build_coarse_tallies(cases: DataFrame, in_range: Column) -> DataFrame:
    """Build a few tallies per court and code from the three filter columns, for rankings, options and date bounds.

    Cases are grouped by whether they satisfy ``in_range``, and each group's count is assigned to its earliest filing
    date. The latest filing date is kept as a zero-count row.
    """
    date_bounds = F.array(F.min("filing_date"), F.max("filing_date")).alias("days")
    grouped = cases.groupBy(
        "court_slug", "nature_of_suit_numeric", in_range, F.col("filing_date").isNull()
    )
    boundary_rows = grouped.agg(F.count("*").alias("cases"), date_bounds).select(
        "*", F.posexplode("days").alias("end", "filing_date")
    )
    return boundary_rows.selectExpr(
        *FILTER_COLUMNS,
        "if(end = 0, cases, 0) AS total",
        "0 AS closed",
        "0 AS sum_days",
    )
