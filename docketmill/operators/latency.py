"""Time-to-close quartiles, box plots and density curves, by court or nature of suit.

Durations are whole days, so each group's histogram is bounded by the date range regardless of case count.
All statistics are exact and are computed from that histogram.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.dates import abs_days_between
from docketmill.operators.slicing import ALL_CASES, CaseSlice

GROUPINGS = ("court", "nos")
STATISTICS = {
    "mean": "mean_days",
    "median": "median_days",
    "q1": "q1",
    "q3": "q3",
    "min": "min_days",
    "max": "max_days",
}
MAX_DRAWABLE_GROUPS = 20

_GROUP_COLUMNS = ("group_by", "group_key")
_QUARTILES = {"q1": 0.25, "median_days": 0.5, "q3": 0.75}
_NEGLIGIBLE_DENSITY = 1e-12


def validate_grouping(grouping: str) -> None:
    if grouping not in GROUPINGS:
        raise ValueError(f"Unknown grouping {grouping!r}; choose 'court' or 'nos'.")


def validate_statistic(statistic: str) -> None:
    if statistic not in STATISTICS:
        raise ValueError(
            f"Unknown statistic {statistic!r}; choose one of {', '.join(STATISTICS)}."
        )


def days_to_close(cases: DataFrame, case_slice: CaseSlice = ALL_CASES) -> DataFrame:
    """Return the group keys and duration of each closed case. The duration is null if the filing date is missing."""
    return (
        case_slice.apply(cases)
        .filter(F.col("closing_date").isNotNull())
        .select(
            "case_id",
            F.col("court_slug").alias("court_group"),
            F.col("nature_of_suit_numeric").cast("string").alias("nos_group"),
            abs_days_between("closing_date", "filing_date").alias("days_to_close"),
        )
    )


def duration_histogram(
    cases: DataFrame,
    groupings: Sequence[str] = GROUPINGS,
    case_slice: CaseSlice = ALL_CASES,
) -> DataFrame:
    """Compute ``(group_by, group_key, days, n)`` for all ``groupings`` in one scan, excluding null group keys."""
    for grouping in groupings:
        validate_grouping(grouping)
    durations = days_to_close(case_slice.dated(cases)).select(
        F.col("days_to_close").alias("days"),
        *(F.col(f"{grouping}_group").alias(grouping) for grouping in groupings),
    )
    return (
        durations.unpivot("days", list(groupings), *_GROUP_COLUMNS)
        .filter(F.col("group_key").isNotNull())
        .groupBy(*_GROUP_COLUMNS, "days")
        .agg(F.count("*").alias("n"))
    )


def _quartiles() -> Column:
    return F.percentile("days", list(_QUARTILES.values()), F.col("n"))


def _split_quartiles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col("quartiles")[index] for index, name in enumerate(_QUARTILES)}
    )


def _with_mean_and_quartiles(histogram: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_GROUP_COLUMNS)
    mean = F.sum(F.col("days") * F.col("n")).over(window) / F.sum("n").over(window)
    return _split_quartiles(
        histogram.withColumns(
            {"mean_days": mean, "quartiles": _quartiles().over(window)}
        )
    )


def duration_statistics(histogram: DataFrame) -> DataFrame:
    """Compute the case count and the mean, min, max and quartiles of duration for each group.

    ``drawable`` is true if the grouping has at most ``MAX_DRAWABLE_GROUPS`` groups.
    """
    summary = histogram.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("n").alias("cases"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        _quartiles().alias("quartiles"),
    )
    drawable = F.count("*").over(Window.partitionBy("group_by")) <= MAX_DRAWABLE_GROUPS
    return _split_quartiles(summary).select(
        *_GROUP_COLUMNS,
        F.col("cases").alias("n"),
        "mean_days",
        "min_days",
        *_QUARTILES,
        "max_days",
        drawable.alias("drawable"),
    )


def rank_groups(
    statistics: DataFrame,
    statistic: str = "median",
    ascending: bool = False,
    name: str = "rank",
) -> DataFrame:
    """Rank the groups within each grouping by ``statistic``, starting at 1. Ties are broken by ascending group key."""
    validate_statistic(statistic)
    value = F.col(STATISTICS[statistic])
    window = Window.partitionBy("group_by").orderBy(
        value.asc() if ascending else value.desc(), "group_key"
    )
    return statistics.withColumn(name, F.row_number().over(window))


def box_plots(histogram: DataFrame) -> DataFrame:
    """Compute a Tukey box plot per group. Whiskers extend to the most extreme durations within 1.5 IQR of the box."""
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("days").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        _with_mean_and_quartiles(histogram)
        .groupBy(*_GROUP_COLUMNS, "mean_days", *_QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("days"))).alias("low_whisker"),
            F.max(F.when(is_inlier, F.col("days"))).alias("high_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("outliers"),
        )
    )


def density_curves(histogram: DataFrame, num_points: int = 50) -> DataFrame:
    """Compute a Gaussian kernel density estimate over each group's duration range, for violin plots.

    The bandwidth follows Silverman's rule of thumb, with a minimum of one day.
    """
    window = Window.partitionBy(*_GROUP_COLUMNS)
    days = F.col("days")
    n = F.col("n")
    n_cases = F.col("cases")
    bandwidth = F.col("bandwidth")
    with_stats = _with_mean_and_quartiles(histogram).withColumns(
        {
            "cases": F.sum(n).over(window),
            "least": F.min(days).over(window),
            "greatest": F.max(days).over(window),
            "squares": F.sum(n * F.pow(days - F.col("mean_days"), 2)).over(window),
        }
    )
    stddev = F.sqrt(F.col("squares") / F.greatest(n_cases - 1, F.lit(1)))
    silverman_bandwidth = (
        0.9 * F.least(stddev, (F.col("q3") - F.col("q1")) / 1.34) * F.pow(n_cases, -0.2)
    )
    x = F.col("least") + F.col("point_no") * (F.col("greatest") - F.col("least")).cast(
        "double"
    ) / (num_points - 1)
    z = (F.col("x") - days) / bandwidth
    density = F.sum(n * F.exp(-0.5 * z * z)) / (
        F.sum(n) * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        with_stats.withColumn("bandwidth", F.greatest(silverman_bandwidth, F.lit(1.0)))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", x)
        .groupBy(*_GROUP_COLUMNS, "point_no", "x", "bandwidth")
        .agg(
            F.when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density")
        )
    )


def quartiles_by_court_and_year(cases: DataFrame) -> DataFrame:
    """Compute time-to-close quartiles by court and filing year, including totals (null court or year).

    The histogram serves as a bounded, mergeable aggregate. Unlike a quantile sketch it is exact, and each
    quartile is an observed duration rather than an interpolated one.
    """
    keys = ("court_slug", "filing_year")
    histogram = (
        cases.dropna(subset=["filing_date", "closing_date"])
        .groupBy(
            "court_slug",
            F.year("filing_date").alias("filing_year"),
            abs_days_between("closing_date", "filing_date").alias("days"),
        )
        .count()
        .groupingSets(
            [[*keys, "days"], [keys[0], "days"], [keys[1], "days"], ["days"]],
            *keys,
            "days",
        )
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("days")) / F.sum("count").over(window)
    quartiles = [
        F.min(F.when(F.col("reached") >= p, F.col("days"))).alias(name)
        for name, p in _QUARTILES.items()
    ]
    return (
        histogram.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("n"), *quartiles)
    )
