"""Case counts and rankings by court and nature of suit, and options for the dashboard selectors.

Ranks are assigned after aggregation, so each window partition holds only one row per court or code.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.operators.tallies import to_tallies

TOP_N = 5


def court_counts(cases: DataFrame, case_slice: CaseSlice = ALL_CASES) -> DataFrame:
    """Return ``(court_slug, filings)`` for the cases in the slice that have a filing date."""
    return (
        to_tallies(case_slice.dated(cases))
        .groupBy("court_slug")
        .agg(F.sum("total").alias("filings"))
    )


def _coded_tallies(cases: DataFrame, case_slice: CaseSlice) -> DataFrame:
    counts = to_tallies(case_slice.apply(cases)).withColumnRenamed(
        "nature_of_suit_numeric", "nos"
    )
    return counts.filter(F.col("nos").isNotNull())


def code_counts(cases: DataFrame, case_slice: CaseSlice = ALL_CASES) -> DataFrame:
    """Return ``(nos, cnt)`` for the cases in the slice that have a nature-of-suit code.

    Cases without a filing date are included if the slice has no date bounds.
    """
    return (
        _coded_tallies(cases, case_slice)
        .groupBy("nos")
        .agg(F.sum("total").alias("cnt"))
    )


def rank_courts(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES, top: int = TOP_N
) -> DataFrame:
    """Rank courts by descending filing count, breaking ties by slug. Adds ``position`` and ``is_top``."""
    position = F.row_number().over(Window.orderBy(F.desc("filings"), "court_slug"))
    ranked = court_counts(cases, case_slice).withColumn("position", position)
    return ranked.withColumn("is_top", F.col("position") <= top)


def rank_codes(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES, top: int = TOP_N
) -> DataFrame:
    """Rank codes by case count within each court and nationwide (rows with a null ``court_slug``)."""
    per_court = (
        _coded_tallies(cases, case_slice)
        .groupBy("court_slug", "nos")
        .agg(F.sum("total").alias("cnt"))
    )
    position = F.row_number().over(
        Window.partitionBy("court_slug").orderBy(F.desc("cnt"), "nos")
    )
    return (
        per_court.groupingSets([["court_slug", "nos"], ["nos"]], "court_slug", "nos")
        .agg(F.sum("cnt").alias("cnt"))
        .withColumn("position", position)
        .withColumn("is_top", F.col("position") <= top)
    )


def get_top_courts(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES, top: int = TOP_N
) -> list[str]:
    """Return the slugs of the ``top`` courts in the slice, ordered by descending filing count."""
    ranked = court_counts(cases, case_slice).orderBy(F.desc("filings"), "court_slug")
    return [row.court_slug for row in ranked.take(top)]


def get_top_codes(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES, top: int = TOP_N
) -> list[int]:
    """Return the ``top`` codes in the slice, ordered by descending case count."""
    return [
        row.nos
        for row in code_counts(cases, case_slice)
        .orderBy(F.desc("cnt"), "nos")
        .take(top)
    ]


def get_filing_date_bounds(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES
) -> tuple[date | None, date | None]:
    """Return the earliest and latest filing dates in the slice, or ``(None, None)`` if there are none."""
    return tuple(
        case_slice.apply(cases).agg(F.min("filing_date"), F.max("filing_date")).first()
    )


def build_selector_options(
    cases: DataFrame, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return ``(selector, position, choice)`` rows for the two date bounds, all courts and the available codes.

    Codes are limited to cases that have a filing date and match the date and court filters of ``case_slice``.
    """
    bounds = F.array(F.min("filing_date"), F.max("filing_date")).cast("array<string>")
    dates = cases.agg(bounds.alias("bounds")).select(
        F.posexplode("bounds").alias("index", "choice")
    )
    in_scope = (
        F.col("filing_date").isNotNull() & replace(case_slice, codes=()).condition()
    )
    court_codes = cases.select(
        "court_slug", F.when(in_scope, F.col("nature_of_suit_numeric")).alias("nos")
    ).distinct()
    options = court_codes.selectExpr(
        "stack(2, 'court', NULL, court_slug, 'nos', nos, CAST(nos AS string)) AS (selector, number, choice)"
    )
    position = F.row_number().over(
        Window.partitionBy("selector").orderBy("number", "choice")
    )
    return (
        options.filter(F.col("choice").isNotNull())
        .distinct()
        .select("selector", position.alias("position"), "choice")
        .union(dates.select(F.lit("date"), F.col("index") + 1, "choice"))
    )
