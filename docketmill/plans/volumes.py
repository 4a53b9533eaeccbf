"""Queries on filing volumes over time and by court."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketmill.operators import caseload, rankings, series
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.plans.shared_sql import date_spine_sql
from docketmill.sources.dataset import read_table

SUBJECT_SERIES_SLICE = CaseSlice(
    date(2011, 6, 1), date(2018, 12, 27), ["velud", "quoud"], [233, 419, 469, 999, 233]
)
COURT_SERIES_SLICE = CaseSlice(
    date(2012, 1, 4), date(2020, 1, 31), codes=[104, 233, 419]
)
TOP_COURTS_SLICE = CaseSlice(
    date(2014, 1, 1), date(2018, 12, 31), codes=[104, 233, 419, 538, 662]
)

_DATE_BOUNDS_SQL = (
    "(SELECT min(filing_date) FROM cases)",
    "(SELECT max(filing_date) FROM cases)",
)


def filings_per_period(
    spark: SparkSession,
    data_dir: str,
    chosen: CaseSlice = ALL_CASES,
    period: str = "Monthly",
) -> DataFrame:
    """Count cases filed nationwide per period, omitting empty periods."""
    return series.filings_over_time(
        read_table(spark, data_dir, "cases"), chosen, period
    )


FILINGS_PER_PERIOD_SQL = """
SELECT date_trunc('month', filing_date)::DATE AS bucket, count(*) AS filings
FROM cases WHERE filing_date IS NOT NULL GROUP BY bucket ORDER BY bucket
"""


def filings_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases filed nationwide per day, week, month and year."""
    return series.filings_for_all_periods(read_table(spark, data_dir, "cases"))


FILINGS_OVER_TIME_SQL = """
SELECT period, date_trunc(unit, filing_date)::DATE AS bucket, count(*) AS filings
FROM (SELECT filing_date, unnest(['Daily', 'Weekly', 'Monthly', 'Yearly']) AS period,
             unnest(['day', 'week', 'month', 'year']) AS unit
      FROM cases WHERE filing_date IS NOT NULL)
GROUP BY ALL ORDER BY period, bucket
"""


def filings_by_nos(
    spark: SparkSession,
    data_dir: str,
    chosen: CaseSlice = SUBJECT_SERIES_SLICE,
    period: str = "Weekly",
) -> DataFrame:
    """Return a zero-filled time series of filings for each selected NOS code."""
    return series.filings_by_code(read_table(spark, data_dir, "cases"), chosen, period)


FILINGS_BY_NOS_SQL = f"""
WITH in_range AS (FROM cases WHERE filing_date BETWEEN DATE '2011-06-01' AND DATE '2018-12-27')
SELECT bucket, nos,
       (SELECT count(*) FROM in_range WHERE court_slug IN ('velud', 'quoud') AND nature_of_suit_numeric = nos
                                        AND date_trunc('week', filing_date) = bucket) AS filings
FROM (SELECT unnest([233, 419, 469, 999]) AS nos),
     {date_spine_sql("(SELECT min(filing_date) FROM in_range)", "(SELECT max(filing_date) FROM in_range)", "week")}
ORDER BY bucket, nos
"""


def filings_by_court(
    spark: SparkSession,
    data_dir: str,
    chosen: CaseSlice = COURT_SERIES_SLICE,
    period: str = "Weekly",
) -> DataFrame:
    """Return a zero-filled time series of filings for each selected court, or every court if none is selected."""
    return series.filings_by_court(read_table(spark, data_dir, "cases"), chosen, period)


FILINGS_BY_COURT_SQL = f"""
WITH in_range AS (FROM cases WHERE filing_date BETWEEN DATE '2012-01-04' AND DATE '2020-01-31')
SELECT bucket, court_slug,
       (SELECT count(*) FROM in_range WHERE court_slug = courts.court_slug AND nature_of_suit_numeric IN (104, 233, 419)
                                        AND date_trunc('week', filing_date) = bucket) AS filings
FROM (SELECT DISTINCT court_slug FROM in_range) AS courts, {date_spine_sql("DATE '2012-01-04'", "DATE '2020-01-31'", "week")}
ORDER BY bucket, court_slug
"""


def filings_by_top_courts(
    spark: SparkSession,
    data_dir: str,
    chosen: CaseSlice = ALL_CASES,
    period: str = "Daily",
) -> DataFrame:
    """Return a zero-filled time series of filings for each of the top five courts by filing count."""
    return series.filings_by_top_courts(
        read_table(spark, data_dir, "cases"), chosen, period
    )


FILINGS_BY_TOP_COURTS_SQL = f"""
WITH busiest AS (
    SELECT court_slug, row_number() OVER (ORDER BY count(*) DESC, court_slug)::INTEGER AS court_rank
    FROM cases WHERE filing_date IS NOT NULL GROUP BY court_slug QUALIFY court_rank <= 5
)
SELECT bucket, court_slug, court_rank,
       (SELECT count(*) FROM cases WHERE court_slug = busiest.court_slug AND filing_date = bucket) AS filings
FROM busiest, {date_spine_sql(*_DATE_BOUNDS_SQL, "day")} ORDER BY bucket, court_slug
"""


def court_counts(
    spark: SparkSession, data_dir: str, chosen: CaseSlice = ALL_CASES
) -> DataFrame:
    """Count cases with a filing date per court, including courts that cannot be shown on the map."""
    return rankings.court_counts(read_table(spark, data_dir, "cases"), chosen)


COURT_COUNTS_SQL = "SELECT court_slug, count(*) AS filings FROM cases WHERE filing_date IS NOT NULL GROUP BY court_slug"


def court_ranking(
    spark: SparkSession, data_dir: str, chosen: CaseSlice = TOP_COURTS_SLICE
) -> DataFrame:
    """Rank all courts in a slice by descending filing count and flag the top five."""
    return rankings.rank_courts(read_table(spark, data_dir, "cases"), chosen)


COURT_RANKING_SQL = """
SELECT court_slug, count(*) AS filings, row_number() OVER (ORDER BY count(*) DESC, court_slug)::INTEGER AS position,
       position <= 5 AS is_top
FROM cases WHERE year(filing_date) BETWEEN 2014 AND 2018 AND nature_of_suit_numeric IN (104, 233, 419, 538, 662)
GROUP BY court_slug
"""


def court_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pending caseload and clearance rate per court and month."""
    return caseload.court_backlog(read_table(spark, data_dir, "cases"))


COURT_BACKLOG_SQL = f"""
WITH stays AS (
    SELECT court_slug, date_trunc('month', filing_date) AS entered,
           if(closing_date IS NULL, NULL, date_trunc('month', greatest(filing_date, closing_date))) AS gone
    FROM cases WHERE filing_date IS NOT NULL
)
SELECT court_slug, bucket, count(*) FILTER (entered = bucket) AS filed, count(*) FILTER (gone = bucket) AS closed,
       count(*) FILTER (entered <= bucket AND (gone IS NULL OR gone > bucket)) AS pending,
       closed / nullif(filed, 0) AS clearance_rate
FROM stays, {date_spine_sql(*_DATE_BOUNDS_SQL, "month")} GROUP BY court_slug, bucket
"""


def filing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily filing counts per court, with a spike flag and the day's most frequent NOS code."""
    return caseload.filing_spikes(read_table(spark, data_dir, "cases"))


FILING_SPIKES_SQL = """
WITH days AS (
    SELECT court_slug, filing_date, sum(n)::BIGINT AS filings,
           first(nos ORDER BY n DESC, nos) FILTER (nos IS NOT NULL) AS top_nos
    FROM (SELECT court_slug, filing_date, nature_of_suit_numeric AS nos, count(*) AS n FROM cases GROUP BY ALL)
    WHERE filing_date IS NOT NULL GROUP BY court_slug, filing_date
)
SELECT court_slug, filing_date, filings, earlier / 28 AS baseline,
       filings >= 10 AND filings * 28 > 5 * earlier AS is_spike, top_nos
FROM (SELECT *, (SELECT coalesce(sum(filings), 0) FROM days WHERE court_slug = today.court_slug
                 AND filing_date BETWEEN today.filing_date - 28 AND today.filing_date - 1) AS earlier
      FROM days AS today)
"""
