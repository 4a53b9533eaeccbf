"""Win prediction pipeline stages: feature engineering, training, evaluation and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.frames import create_literal_df
from docketmill.models.features import win_features
from docketmill.models.wins import MODEL_KINDS, WinModel, fit_win_models
from docketmill.operators.scoring import (
    build_calibration_table,
    compute_ranking_metrics,
)
from docketmill.runtime import run_concurrently
from docketmill.sources.results import publish

CALIBRATION_BINS = 10


def build_features(
    cases: DataFrame,
    outcomes: DataFrame,
    parties: DataFrame,
    nos_codes: DataFrame,
    test_from: date,
    out_dir: str,
) -> DataFrame:
    """Publish the design matrix and return the published table."""
    return publish(
        win_features(cases, outcomes, parties, nos_codes, test_from), out_dir
    )


def train(
    features: DataFrame,
    model_dir: str,
    test_from: date | None,
    kinds: Sequence[str] = MODEL_KINDS,
) -> None:
    """Fit and save one model per kind, using the labelled cases filed before ``test_from``, or all if it is None."""
    training_cases = (
        features.filter(F.col("filing_date") < test_from) if test_from else features
    )
    models = fit_win_models(training_cases, kinds)
    run_concurrently(
        features.sparkSession,
        *(partial(models[kind].save, f"{model_dir}/{kind}") for kind in kinds),
    )


def predict_test_cases(
    features: DataFrame, model_dir: str, test_from: date, kind: str
) -> DataFrame:
    """Return ``(case_id, label, p_win)`` from a saved model for labelled cases filed on or after ``test_from``."""
    test_cases = features.filter(
        F.col("label").isNotNull() & (F.col("filing_date") >= test_from)
    )
    model = WinModel.load(features.sparkSession, f"{model_dir}/{kind}", kind)
    return model.score(test_cases).select("case_id", "label", "p_win")


def evaluate(
    features: DataFrame,
    model_dir: str,
    test_from: date,
    out_dir: str,
    kinds: Sequence[str] = MODEL_KINDS,
) -> DataFrame:
    """Publish the saved models' test predictions, metrics and calibration table; return the latter two joined."""
    spark = features.sparkSession

    def publish_predictions(kind: str) -> DataFrame:
        predictions = publish(
            predict_test_cases(features, model_dir, test_from, kind),
            f"{out_dir}/predictions/{kind}",
        )
        return predictions.select(
            F.lit(kind).alias("model"),
            F.col("p_win").alias("score"),
            F.lit(1).alias("n_cases"),
            F.col("label").cast("int").alias("wins"),
        )

    scores = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(publish_predictions, kind) for kind in kinds)
        ),
    )
    models = create_literal_df(spark, zip(kinds), {"model": "string"})
    metrics = models.join(
        compute_ranking_metrics(scores, "model"), "model", "left"
    ).select(
        "model",
        F.coalesce("n_cases", F.lit(0)).alias("test_cases"),
        F.coalesce("wins", F.lit(0)).alias("test_wins"),
        "auc",
        F.when(F.col("auc").isNotNull(), F.col("pr_auc")).alias("pr_auc"),
    )
    calibration = (
        models.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(CALIBRATION_BINS - 1)))
        )
        .join(
            build_calibration_table(scores, "model", CALIBRATION_BINS),
            ["model", "bin"],
            "left",
        )
        .fillna(0, ["bin_cases", "bin_wins"])
    )
    metrics, calibration = run_concurrently(
        spark,
        partial(publish, metrics, f"{out_dir}/metrics"),
        partial(publish, calibration, f"{out_dir}/calibration"),
    )
    return calibration.join(metrics, "model")


def score_pending(
    features: DataFrame, model_dir: str, out_dir: str, kind: str = "logistic"
) -> DataFrame:
    """Publish a saved model's ``p_win`` for every open case without an outcome, and return the published table."""
    model = WinModel.load(features.sparkSession, f"{model_dir}/{kind}", kind)
    return publish(
        model.score(features.filter("pending")).select(
            "case_id", "court_slug", "nos", "p_win"
        ),
        out_dir,
    )
