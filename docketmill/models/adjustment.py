"""Judges' win rates, adjusted for subject mix and small caseloads.

The model is ``won = mean + judge effect + subject effect``, fitted by ridge regression. Given the subject
effects, each judge's effect has a closed form. Substituting it leaves a linear system with one unknown per
three-digit code, which conjugate gradients solve in about ten passes over one row per judge. Only vectors with
one value per code are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.frames import create_literal_df
from docketmill.operators.judges import with_decision
from docketmill.runtime import materialize

_TOLERANCE = 1e-11


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
):
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by its approximate ``diagonal``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    while np.abs(residual / diagonal).max(initial=0.0) > _TOLERANCE:
        rho = residual @ (residual / diagonal)
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal + direction * (residual @ (residual / diagonal)) / rho
        )
    return solution


def adjusted_win_rates(
    cases: DataFrame, outcomes: DataFrame, penalty: float = 20.0
) -> DataFrame:
    """Return ``(judge_id, decided, raw_rate, adjusted_rate)`` for each judge.

    The ridge ``penalty`` acts like that many additional cases with the average outcome.
    """
    judge_code_counts = materialize(
        with_decision(cases.filter(F.col("judge_id").isNotNull()), outcomes)
        .groupBy("judge_id", F.col("nature_of_suit_numeric").alias("nos"))
        .agg(F.count("*").alias("n"), F.count_if("won").alias("wins"))
    )
    codes = (
        judge_code_counts.groupBy("nos")
        .agg(F.sum("n").alias("n"), F.sum("wins").alias("wins"))
        .collect()
    )
    code_cases, code_wins = (
        np.array([code[name] for code in codes], dtype=float) for name in ("n", "wins")
    )
    mean = float(code_wins.sum() / max(code_cases.sum(), 1))
    code_index = create_literal_df(
        cases.sparkSession,
        enumerate(code.nos for code in codes),
        {"place": "int", "code": "int"},
    )
    judges = materialize(
        judge_code_counts.join(code_index, F.col("nos").eqNullSafe(F.col("code")))
        .groupBy("judge_id")
        .agg(
            F.sum("n").alias("decided"),
            F.sum("wins").alias("wins"),
            F.collect_list(F.struct("place", "n")).alias("mix"),
        )
    )
    excess_wins = F.col("wins") - mean * F.col("decided")

    def wins_explained_by(subject_effects: np.ndarray) -> Column:
        effects = F.from_json(F.lit(str(subject_effects.tolist())), "array<double>")
        return F.aggregate(
            "mix",
            F.lit(0.0),
            lambda acc, entry: acc + entry["n"] * effects[entry["place"]],
        )

    def judge_effect(wins: Column) -> Column:
        return wins / (F.col("decided") + penalty)

    def sum_per_code(effect: Column) -> np.ndarray:
        grouped = (
            judges.select(effect.alias("effect"), "mix")
            .select("effect", F.inline("mix"))
            .groupBy("place")
        )
        return np.array(
            [
                value
                for _, value in sorted(
                    grouped.agg(F.sum(F.col("effect") * F.col("n"))).collect()
                )
            ]
        )

    diagonal = code_cases + penalty
    subject_effects = _conjugate_gradients(
        lambda effects: diagonal * effects
        - sum_per_code(judge_effect(wins_explained_by(effects))),
        code_wins - mean * code_cases - sum_per_code(judge_effect(excess_wins)),
        diagonal,
    )
    adjusted = mean + judge_effect(excess_wins - wins_explained_by(subject_effects))
    return judges.select(
        "judge_id",
        "decided",
        (F.col("wins") / F.col("decided")).alias("raw_rate"),
        adjusted.alias("adjusted_rate"),
    )
