"""Predict case duration from features known at filing time."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.functions.dates import abs_days_between
from docketmill.models.encoding import TargetEncoding, aggregate_examples
from docketmill.models.features import matchup, subject

log = logging.getLogger(__name__)

PRIOR_DAYS = 365.0

_CATEGORIES = ("court_slug", "judge_id", "subject", "matchup")


def _extract_features(cases: DataFrame) -> DataFrame:
    derived = {
        "subject": subject(),
        "matchup": matchup(),
        "actual_days": abs_days_between("closing_date", "filing_date"),
    }
    return cases.withColumns(derived).select("case_id", *_CATEGORIES, "actual_days")


def predict_durations(history: DataFrame, cases: DataFrame) -> DataFrame:
    """Train on the closed cases in ``history`` and return ``(case_id, actual_days, predicted_days)`` for ``cases``.

    Court, judge and subject effects are multiplicative, so the regression is fitted on log duration. Predictions
    are then shifted by the median residual, which is robust to a few very long cases.
    """
    closed = (
        _extract_features(history)
        .dropna(subset="actual_days")
        .withColumn("label", F.log1p("actual_days"))
    )
    examples = aggregate_examples(closed, _CATEGORIES)
    if examples.isEmpty():
        log.warning(
            "There are no closed cases to learn from; every case is given %s days.",
            PRIOR_DAYS,
        )
        return _extract_features(cases).select(
            "case_id", "actual_days", F.lit(PRIOR_DAYS).alias("predicted_days")
        )
    encoding = TargetEncoding.fit(examples, _CATEGORIES)
    features = array_to_vector(F.array(*encoding.columns))
    examples = encoding.encode_examples(examples).withColumn("features", features)
    model = LinearRegression(regParam=1e-3, solver="normal", weightCol="weight").fit(
        examples
    )
    # Rounding limits the number of distinct residuals, which bounds the memory needed to compute the median.
    residual = F.round(F.col("label") - F.col("prediction"), 2)
    median_residual = (
        model.transform(examples)
        .agg(F.percentile(residual, 0.5, F.col("weight")))
        .first()[0]
    )
    predictions = model.transform(
        encoding.encode(_extract_features(cases)).withColumn("features", features)
    )
    days = F.greatest(F.expm1(F.col("prediction") + median_residual), F.lit(0.0))
    return predictions.select("case_id", "actual_days", days.alias("predicted_days"))


def backtest_durations(cases: DataFrame, split_date: date) -> DataFrame:
    """Train on cases closed before ``split_date`` and predict those closed since. Skips cases with no filing date."""
    dated_cases = cases.dropna(subset="filing_date")
    is_train = F.col("closing_date") < split_date
    return predict_durations(
        dated_cases.filter(is_train), dated_cases.filter(~is_train)
    )
