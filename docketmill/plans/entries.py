"""Queries on docket entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketmill.operators import entries
from docketmill.sources.dataset import read_table, read_tables


def docket_activity(
    spark: SparkSession, data_dir: str, dormant_before: date = date(2019, 1, 1)
) -> DataFrame:
    """Return each case's entry count, longest gap between entries, missing sequence number count and dormancy flag."""
    return entries.docket_activity(
        *read_tables(spark, data_dir, "cases", "filings"), dormant_before
    )


DOCKET_ACTIVITY_SQL = """
SELECT case_id, count(DISTINCT filing_id) AS entries, min(entry_date) AS first_entry, max(entry_date) AS last_entry,
       max(nullif(gap, 0))::INTEGER AS longest_gap_days,
       greatest(max(seq_no), 0) - count(DISTINCT seq_no) FILTER (seq_no > 0) AS missing_numbers,
       coalesce(closing_date IS NULL AND last_entry < DATE '2019-01-01', false) AS dormant
FROM cases
LEFT JOIN (SELECT *, entry_date - lag(entry_date) OVER (PARTITION BY case_id ORDER BY entry_date) AS gap FROM filings)
    USING (case_id)
GROUP BY case_id, closing_date
"""


def entry_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and average duration of transitions between docket entry categories."""
    return entries.entry_transitions(read_table(spark, data_dir, "filings"))


ENTRY_TRANSITIONS_SQL = """
WITH steps AS (
    SELECT kind AS from_category, lead(kind) OVER docket AS to_category,
           lead(entry_date) OVER docket - entry_date AS days
    FROM (SELECT DISTINCT case_id, entry_date, seq_no, filing_id, coalesce(lower(category), 'unknown') AS kind
          FROM filings WHERE case_id IS NOT NULL AND entry_date IS NOT NULL)
    WINDOW docket AS (PARTITION BY case_id ORDER BY entry_date, seq_no NULLS LAST, filing_id, kind)
)
SELECT from_category, to_category, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share, avg(days) AS avg_days
FROM steps WHERE to_category IS NOT NULL GROUP BY from_category, to_category
"""


def motion_ruling_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days from each motion to the next order in the same case, by court and year."""
    return entries.motion_ruling_lag(*read_tables(spark, data_dir, "filings", "cases"))


MOTION_RULING_LAG_SQL = """
WITH moved AS (
    SELECT DISTINCT filing_id, case_id, entry_date, court_slug FROM filings JOIN cases USING (case_id)
    WHERE lower(category) = 'motion' AND entry_date IS NOT NULL
),
rulings AS (
    SELECT case_id, entry_date AS order_date FROM filings WHERE lower(category) = 'order' AND entry_date IS NOT NULL
)
SELECT court_slug, year(entry_date)::INTEGER AS motion_year, count(*) AS motions, count(order_date) AS ruled,
       avg(order_date - entry_date) AS avg_days, median(order_date - entry_date) AS median_days
FROM moved ASOF LEFT JOIN rulings ON moved.case_id = rulings.case_id AND entry_date <= order_date
GROUP BY ALL
"""
