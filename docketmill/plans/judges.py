"""Queries on case outcomes and per-judge metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketmill.models.adjustment import adjusted_win_rates
from docketmill.operators import judges
from docketmill.plans.shared_sql import DURATION_DAYS, DECIDED_CASES
from docketmill.sources.dataset import read_tables


def case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decided case with its court, judge, outcome, outcome date and plaintiff win flag."""
    cases, outcomes = read_tables(spark, data_dir, "cases", "outcomes")
    return judges.with_decision(
        cases.select("case_id", "court_slug", "judge_id", "filing_date"), outcomes
    )


CASE_OUTCOMES_SQL = f"""
SELECT case_id, court_slug, judge_id, filing_date, outcome, outcome_date, won FROM {DECIDED_CASES}
"""


def judge_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly win rates and the underlying counts per judge, without writing to the store."""
    return judges.judge_win_rates(*read_tables(spark, data_dir, "cases", "outcomes"))


JUDGE_WIN_RATES_SQL = f"""
SELECT judge_id, year(outcome_date)::INTEGER AS filing_year, count(*) AS total_cases, count(*) FILTER (won) AS wins,
       wins / total_cases AS win_rate
FROM {DECIDED_CASES} GROUP BY judge_id, filing_year
"""


def judge_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each judge's caseload, time to close and win rate, with court-level benchmarks."""
    return judges.judge_scorecard(*read_tables(spark, data_dir, "cases", "outcomes"))


JUDGE_SCORECARD_SQL = f"""
SELECT court_slug, judge_id, count(*) AS n_cases, count(*) - count(closing_date) AS n_open,
       median({DURATION_DAYS}) AS median_days, count(won) AS decided, avg(won::INTEGER) AS win_rate,
       (SELECT avg(won::INTEGER) FROM {DECIDED_CASES} WHERE court_slug = heard.court_slug) AS court_win_rate,
       row_number() OVER (PARTITION BY court_slug ORDER BY median_days NULLS LAST, judge_id)::INTEGER AS speed_rank
FROM (FROM cases LEFT JOIN (SELECT case_id, won FROM {DECIDED_CASES}) USING (case_id)) AS heard
WHERE judge_id IS NOT NULL GROUP BY court_slug, judge_id
"""


def outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution and average days to each outcome per nature-of-suit chapter."""
    return judges.outcome_distribution(
        *read_tables(spark, data_dir, "cases", "outcomes", "nos_codes")
    )


OUTCOME_MIX_SQL = f"""
SELECT chapter, trim(lower(outcome), ' ') AS outcome, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY chapter) AS chapter_share, count(*) FILTER (won) AS wins,
       avg(abs(outcome_date - filing_date)) AS avg_days
FROM {DECIDED_CASES} LEFT JOIN nos_codes ON nos = nature_of_suit_numeric GROUP BY 1, 2
"""


def judge_rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each judge's prior-year win rate as a predictor of wins, providing a baseline for the models."""
    return judges.backtest_judge_rates(
        *read_tables(spark, data_dir, "cases", "outcomes")
    )


JUDGE_RATE_BACKTEST_SQL = f"""
WITH scored AS (
    SELECT year(outcome_date)::INTEGER AS outcome_year, won, win_rate AS score
    FROM {DECIDED_CASES} AS decided
    JOIN ({JUDGE_WIN_RATES_SQL}) AS rates ON rates.judge_id = decided.judge_id AND filing_year = year(outcome_date) - 1
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(won::INTEGER) OVER (PARTITION BY outcome_year ORDER BY score DESC) AS hit_rate
    FROM scored WINDOW rising AS (PARTITION BY outcome_year ORDER BY score)
)
SELECT outcome_year, count(*) AS n_cases, count(*) FILTER (won) AS wins,
       (avg(mid_rank) FILTER (won) - (wins + 1) / 2) / nullif(n_cases - wins, 0) AS auc,
       avg(hit_rate) FILTER (won) AS pr_auc, avg(pow(score - won::INTEGER, 2)) AS brier
FROM ranked GROUP BY outcome_year
"""


def adjusted_judge_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each judge's win rate adjusted for nature-of-suit mix, with shrinkage for small caseloads."""
    return adjusted_win_rates(*read_tables(spark, data_dir, "cases", "outcomes"))
