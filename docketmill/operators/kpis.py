"""Headline KPIs: total and closed cases, time to close, and missing nature-of-suit (NOS) codes."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.functions.numbers import (
    divide_half_even,
    open_rate,
    format_percent,
    format_thousands,
    total,
)
from docketmill.functions.text import UNKNOWN_SUBJECT
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.operators.tallies import MEASURES, to_tallies

_SUM_COLUMNS = (*MEASURES, "missing_nos")
_GRAIN_LETTERS = {"court_slug": "c", "nos": "n", "filing_month": "m"}


def _dated_tallies(cases: DataFrame, case_slice: CaseSlice) -> DataFrame:
    missing_count = F.when(F.col("nature_of_suit_numeric").isNull(), F.col("total"))
    return to_tallies(case_slice.dated(cases)).withColumn("missing_nos", missing_count)


def _sums(condition: Column | None = None) -> list[Column]:
    return [
        total(name if condition is None else F.when(condition, F.col(name))).alias(name)
        for name in _SUM_COLUMNS
    ]


def with_rates(aggregates: DataFrame) -> DataFrame:
    """Add ``open_rate`` (0 if there are no cases) and ``avg_days`` (null if there are no closed cases)."""
    return aggregates.withColumns(
        {
            "open_rate": open_rate(F.col("closed"), F.col("total")),
            "avg_days": F.try_divide("sum_days", "closed"),
        }
    )


def headline_kpis(cases: DataFrame, case_slice: CaseSlice = ALL_CASES) -> DataFrame:
    """Return one row of KPIs for a slice's dated cases. A case counts as closed regardless of when it closed."""
    return with_rates(_dated_tallies(cases, case_slice).agg(*_sums()))


def compare_slices(cases: DataFrame, slices: Mapping[str, CaseSlice]) -> DataFrame:
    """Compute one row of KPIs per ``slice_name`` in a single scan. Slices may overlap or be empty."""
    conditions = {name: case_slice.condition() for name, case_slice in slices.items()}
    kpi_structs = [
        F.struct(F.lit(name).alias("slice_name"), *_sums(condition))
        for name, condition in conditions.items()
    ]
    filtered = _dated_tallies(cases, ALL_CASES).filter(
        reduce(operator.or_, conditions.values())
    )
    return with_rates(
        filtered.agg(F.array(*kpi_structs).alias("rows")).select(F.inline("rows"))
    )


def with_display_text(kpis: DataFrame) -> DataFrame:
    """Add KPI text columns formatted for the dashboard."""
    n_cases = F.col("total")
    n_closed = F.col("closed")
    return kpis.withColumns(
        {
            "total_text": format_thousands(n_cases),
            "closed_text": format_thousands(n_closed),
            "open_rate_text": format_percent(
                n_cases - n_closed, F.greatest(n_cases, F.lit(1))
            ),
            "avg_days_text": divide_half_even(F.col("sum_days"), n_closed).cast(
                "string"
            ),
            "missing_nos_text": format_percent(F.col("missing_nos"), n_cases),
        }
    )


def code_completeness(cases: DataFrame, case_slice: CaseSlice = ALL_CASES) -> DataFrame:
    """Count cases missing a NOS code per court and filing year, and how many of them have text to derive one from."""
    is_missing = F.col("nature_of_suit_numeric").isNull()
    has_text = ~F.col("nature_of_suit").isin("", UNKNOWN_SUBJECT)
    return (
        case_slice.dated(cases)
        .groupBy("court_slug", F.year("filing_date").alias("filing_year"))
        .agg(
            F.count("*").alias("total"),
            F.count_if(is_missing).alias("missing"),
            (F.count_if(is_missing) / F.count("*")).alias("missing_share"),
            F.count_if(is_missing & has_text).alias("missing_with_text"),
        )
    )


def summary_cube(cases: DataFrame) -> DataFrame:
    """Build a KPI cube over court, NOS code and filing month. ``grain`` identifies the grouping set.

    Cases are pre-aggregated to the finest grain, so the cube expands aggregate rows instead of individual cases.
    """
    base_aggregates = (
        _dated_tallies(cases, ALL_CASES)
        .withColumns(
            {
                "nos": F.col("nature_of_suit_numeric"),
                "filing_month": F.trunc("filing_date", "month"),
            }
        )
        .groupBy(*_GRAIN_LETTERS)
        .agg(*_sums())
    )
    grain_code = F.concat_ws(
        "",
        *(
            F.when(F.grouping(name) == 0, letter)
            for name, letter in _GRAIN_LETTERS.items()
        ),
    )
    grain = F.when(grain_code == "", "all").otherwise(grain_code).alias("grain")
    return with_rates(
        base_aggregates.cube(*_GRAIN_LETTERS).agg(grain, *_sums())
    ).select(
        "grain",
        *_GRAIN_LETTERS,
        "total",
        "closed",
        "missing_nos",
        "sum_days",
        "avg_days",
    )


def compare_slices_in_cube(
    cube: DataFrame, slices: Mapping[str, CaseSlice]
) -> DataFrame:
    """Compute ``compare_slices`` from a ``summary_cube`` alone. Date bounds must align with month boundaries."""
    for name, case_slice in slices.items():
        if (case_slice.start and case_slice.start.day != 1) or (
            case_slice.end and (case_slice.end + timedelta(days=1)).day != 1
        ):
            raise ValueError(
                f"The cube holds whole months, but the slice {name!r} starts or ends inside one."
            )
    base_aggregates = cube.filter(F.col("grain") == "".join(_GRAIN_LETTERS.values()))
    tallies = base_aggregates.withColumnsRenamed(
        {"nos": "nature_of_suit_numeric", "filing_month": "filing_date"}
    )
    return compare_slices(tallies, slices)
