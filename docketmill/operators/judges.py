"""Case outcome statistics and comparisons across judges and courts.

A case is decided once it has an outcome row whose ``outcome`` is not null. It is a win only if that row's
``win_bool`` is true; the denormalized label on the case may be stale and is never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.dates import abs_days_between
from docketmill.operators.keyed import size_aware_join
from docketmill.operators.scoring import compute_ranking_metrics
from docketmill.operators.subjects import with_subject
from docketmill.runtime import materialize


def with_decision(
    cases: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``outcome``, ``outcome_date`` and ``won``. With a left join they are null for undecided cases."""
    decisions = outcomes.filter(F.col("outcome").isNotNull()).select(
        "case_id",
        "outcome",
        "outcome_date",
        F.coalesce("win_bool", F.lit(False)).alias("won"),
    )
    return size_aware_join(cases, decisions, "case_id", how)


def judge_win_rates(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the win rate (wins / decided cases) per judge and year.

    ``filing_year`` is the year in which the outcome was entered. A null judge or year forms its own group.
    """
    return (
        with_decision(cases, outcomes)
        .groupBy("judge_id", F.year("outcome_date").alias("filing_year"))
        .agg(F.count("*").alias("total_cases"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", F.try_divide("wins", "total_cases"))
    )


def corrected_win_rates(
    rates: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Incrementally update ``rates`` from the changed cases' ``judge_win_rates``, ``before`` and ``after`` the change.

    The counts are integers, so the result exactly matches a full recompute. Groups with no remaining cases are dropped.
    """
    keys = ["judge_id", "filing_year"]
    count_cols = ["total_cases", "wins"]
    retractions = before.select(
        *keys, *((-F.col(name)).alias(name) for name in count_cols)
    )
    return (
        retractions.union(rates.select(*keys, *count_cols))
        .union(after.select(*keys, *count_cols))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("total_cases > 0")
        .withColumn("win_rate", F.try_divide("wins", "total_cases"))
    )


def judge_scorecard(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each judge's caseload, median time to close and win rate, along with the court-wide win rate."""
    histogram = (
        with_decision(cases, outcomes, "left")
        .groupBy(
            "court_slug",
            "judge_id",
            abs_days_between("closing_date", "filing_date").alias("days"),
        )
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(F.col("closing_date").isNull()).alias("n_open"),
            F.count("won").alias("decided"),
            F.count_if("won").alias("wins"),
        )
    )
    judge_stats = histogram.groupBy("court_slug", "judge_id").agg(
        F.percentile("days", 0.5, F.col("n_cases")).alias("median_days"),
        *(F.sum(name).alias(name) for name in ("n_cases", "n_open", "decided", "wins")),
    )
    court_window = Window.partitionBy("court_slug")
    return (
        judge_stats.withColumn(
            "court_win_rate",
            F.try_divide(
                F.sum("wins").over(court_window), F.sum("decided").over(court_window)
            ),
        )
        .filter(F.col("judge_id").isNotNull())
        .select(
            "court_slug",
            "judge_id",
            "n_cases",
            "n_open",
            "median_days",
            "decided",
            F.try_divide("wins", "decided").alias("win_rate"),
            "court_win_rate",
            F.row_number()
            .over(court_window.orderBy(F.asc_nulls_last("median_days"), "judge_id"))
            .alias("speed_rank"),
        )
    )


def outcome_distribution(
    cases: DataFrame, outcomes: DataFrame, nos_codes: DataFrame
) -> DataFrame:
    """Compute the outcome distribution and average duration per subject chapter. Unmatched codes get a null chapter."""
    days_to_outcome = abs_days_between("outcome_date", "filing_date")
    stats_by_code = (
        with_decision(cases, outcomes)
        .groupBy(F.col("nature_of_suit_numeric").alias("nos"), "outcome")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if("won").alias("wins"),
            F.count(days_to_outcome).alias("timed"),
            F.sum(days_to_outcome).alias("sum_days"),
        )
    )
    share = F.col("n_cases") / F.sum("n_cases").over(Window.partitionBy("chapter"))
    return (
        with_subject(stats_by_code, nos_codes, "chapter")
        .groupBy("chapter", F.trim(F.lower("outcome")).alias("outcome"))
        .agg(
            F.sum("n_cases").alias("n_cases"),
            F.sum("wins").alias("wins"),
            F.try_divide(F.sum("sum_days"), F.sum("timed")).alias("avg_days"),
        )
        .select(
            "chapter",
            "outcome",
            "n_cases",
            share.alias("chapter_share"),
            "wins",
            "avg_days",
        )
    )


def backtest_judge_rates(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Evaluate how well judges' prior-year win rates predict wins in each outcome year."""
    prior_year_window = (
        Window.partitionBy("judge_id").orderBy("filing_year").rangeBetween(-1, -1)
    )
    scores = (
        judge_win_rates(cases, outcomes)
        .dropna(subset=["judge_id", "filing_year"])
        .select(
            F.col("filing_year").alias("outcome_year"),
            F.max("win_rate").over(prior_year_window).alias("score"),
            F.col("total_cases").alias("n_cases"),
            "wins",
        )
    )
    return compute_ranking_metrics(
        materialize(scores.dropna(subset="score")), "outcome_year"
    )
