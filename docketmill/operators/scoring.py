"""Exact ranking and calibration metrics for predicted win probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.keyed import with_running_totals

_NUM_SCORE_BUCKETS = 4096


def compute_ranking_metrics(scores: DataFrame, key: str) -> DataFrame:
    """Compute the case count, win count, ROC AUC, average precision and Brier score per ``key``.

    ``scores`` has columns ``(key, score, n_cases, wins)`` with scores from 0 to 1. Cases are aggregated by score
    and accumulated in descending score order, which avoids pairwise comparisons. Ties count as 0.5 in ROC AUC.
    ROC AUC is null unless there are both wins and losses; average precision is null if there are no wins.
    """
    score = F.col("score")
    n_cases = F.col("n_cases")
    wins = F.col("wins")
    losses = n_cases - wins
    cumulative = with_running_totals(
        scores.groupBy(key, "score").agg(
            F.sum(n_cases).alias("n_cases"), F.sum(wins).alias("wins")
        ),
        keys=[key],
        block=-F.floor(score * _NUM_SCORE_BUCKETS),
        order=[score.desc()],
        totals={"cases_so_far": "n_cases", "wins_so_far": "wins"},
    )
    concordant_pairs = F.sum(losses * (F.col("wins_so_far") - wins / 2))
    precision = F.col("wins_so_far") / F.col("cases_so_far")
    return cumulative.groupBy(key).agg(
        F.sum(n_cases).alias("n_cases"),
        F.sum(wins).alias("wins"),
        F.try_divide(
            concordant_pairs, F.sum(wins).cast("double") * F.sum(losses)
        ).alias("auc"),
        F.try_divide(F.sum(wins * precision), F.sum(wins)).alias("pr_auc"),
        (F.sum(wins * (1 - score) ** 2 + losses * score**2) / F.sum(n_cases)).alias(
            "brier"
        ),
    )


def build_calibration_table(scores: DataFrame, key: str, num_bins: int) -> DataFrame:
    """Compute the case count, win count and mean score per ``key`` and non-empty, equal-width score ``bin``."""
    score, n_cases = F.col("score"), F.col("n_cases")
    return scores.groupBy(
        key,
        F.least(F.floor(score * num_bins), F.lit(num_bins - 1))
        .cast("int")
        .alias("bin"),
    ).agg(
        F.sum(n_cases).alias("bin_cases"),
        F.sum("wins").alias("bin_wins"),
        (F.sum(score * n_cases) / F.sum(n_cases)).alias("mean_p"),
    )
