"""Queries on how long cases take to close."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketmill.operators import caseload, latency
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.plans.shared_sql import DURATION_DAYS
from docketmill.sources.dataset import read_table

_GROUPED_DURATIONS_CTE = f"""
WITH durations AS (
    FROM (SELECT unnest(['court', 'nos']) AS group_by,
                 unnest([court_slug, nature_of_suit_numeric::VARCHAR]) AS group_key,
                 {DURATION_DAYS}::INTEGER AS days FROM cases)
    WHERE group_key IS NOT NULL AND days IS NOT NULL
),
summary AS (
    SELECT group_by, group_key, count(*) AS n, avg(days) AS mean_days, min(days) AS min_days,
           quantile_cont(days, 0.25) AS q1, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS q3,
           max(days) AS max_days, coalesce(stddev_samp(days), 0) AS deviation
    FROM durations GROUP BY ALL
)"""


def days_to_close(
    spark: SparkSession, data_dir: str, chosen: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return each closed case's time to close, with its court and nature-of-suit grouping keys."""
    return latency.days_to_close(read_table(spark, data_dir, "cases"), chosen)


DAYS_TO_CLOSE_SQL = f"""
SELECT case_id, court_slug AS court_group, nature_of_suit_numeric::VARCHAR AS nos_group,
       {DURATION_DAYS}::INTEGER AS days_to_close
FROM cases WHERE closing_date IS NOT NULL
"""


def latency_ranking(
    spark: SparkSession,
    data_dir: str,
    groupings: Sequence[str] = latency.GROUPINGS,
    statistics: Sequence[str] = ("mean", "median"),
    ascending: bool = False,
) -> DataFrame:
    """Summarise time to close per court and per nature of suit, and rank the groups by the given statistics."""
    group_stats = latency.duration_statistics(
        latency.duration_histogram(read_table(spark, data_dir, "cases"), groupings)
    )
    for statistic in statistics:
        group_stats = latency.rank_groups(
            group_stats, statistic, ascending, name=f"{statistic}_rank"
        )
    return group_stats.select(*group_stats.drop("drawable").columns, "drawable")


LATENCY_RANKING_SQL = f"""{_GROUPED_DURATIONS_CTE}
SELECT * EXCLUDE (deviation),
       row_number() OVER (PARTITION BY group_by ORDER BY mean_days DESC, group_key)::INTEGER AS mean_rank,
       row_number() OVER (PARTITION BY group_by ORDER BY median_days DESC, group_key)::INTEGER AS median_rank,
       count(*) OVER (PARTITION BY group_by) <= 20 AS drawable
FROM summary
"""


def latency_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-close box plot statistics per court and per nature of suit, with whiskers and outlier counts."""
    return latency.box_plots(
        latency.duration_histogram(read_table(spark, data_dir, "cases"))
    )


LATENCY_BOX_SQL = f"""{_GROUPED_DURATIONS_CTE}
SELECT group_by, group_key, mean_days, q1, median_days, q3, min(days) FILTER (inside) AS low_whisker,
       max(days) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, days BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM durations JOIN summary USING (group_by, group_key))
GROUP BY ALL
"""


def latency_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-point kernel density estimates of time to close per court and per nature of suit for violin plots."""
    return latency.density_curves(
        latency.duration_histogram(read_table(spark, data_dir, "cases"))
    )


LATENCY_DENSITY_SQL = f"""{_GROUPED_DURATIONS_CTE},
grid AS (
    SELECT group_by, group_key, point_no::INTEGER AS point_no, min_days + point_no * (max_days - min_days) / 49 AS x,
           greatest(1, 0.9 * least(deviation, (q3 - q1) / 1.34) * pow(n, -0.2)) AS bandwidth
    FROM (SELECT *, unnest(range(50)) AS point_no FROM summary)
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (SELECT grid.*, avg(exp(-pow((x - days) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
      FROM grid JOIN durations USING (group_by, group_key) GROUP BY ALL)
"""


def latency_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-close quartiles over a cube of court and filing year, using bounded memory."""
    return latency.quartiles_by_court_and_year(read_table(spark, data_dir, "cases"))


LATENCY_QUARTILES_SQL = f"""
SELECT court_slug, filing_year, count(*) AS n, quantile_disc(days, 0.25) AS q1, quantile_disc(days, 0.5) AS median_days,
       quantile_disc(days, 0.75) AS q3
FROM (SELECT court_slug, year(filing_date)::INTEGER AS filing_year, {DURATION_DAYS}::INTEGER AS days FROM cases)
WHERE days IS NOT NULL GROUP BY CUBE (court_slug, filing_year) HAVING count(*) > 0
"""


def closure_curve(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2019, 12, 31)
) -> DataFrame:
    """Compute each court's Kaplan-Meier survival curve, right-censoring cases still open at ``cutoff_date``."""
    return caseload.closure_curve(read_table(spark, data_dir, "cases"), cutoff_date)


CLOSURE_CURVE_SQL = f"""
WITH endings AS (
    SELECT court_slug, if(closes, {DURATION_DAYS}, DATE '2019-12-31' - filing_date)::INTEGER AS days, count(*) AS ended,
           count(*) FILTER (closes) AS closed
    FROM (SELECT *, closing_date <= DATE '2019-12-31' AS closes FROM cases WHERE filing_date <= DATE '2019-12-31')
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY court_slug ORDER BY days) AS still_open
FROM (SELECT court_slug, days,
             (SELECT sum(ended)::BIGINT FROM endings WHERE court_slug = step.court_slug AND days >= step.days)
                 AS at_risk,
             closed
      FROM endings AS step WHERE closed > 0)
"""
