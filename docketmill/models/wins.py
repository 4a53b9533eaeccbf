"""Models that predict whether the plaintiff wins, using features available at filing time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.models.encoding import TargetEncoding, aggregate_examples
from docketmill.models.features import (
    PARTY_COUNTS,
    PARTY_FLAGS,
    subject,
    with_label,
    with_party_features,
)
from docketmill.runtime import run_concurrently, staged
from docketmill.sources.results import resolve_current_dir, replacing

log = logging.getLogger(__name__)

MODEL_KINDS = ("logistic", "boosted")
PRIOR_WIN_PROBABILITY = 0.5

_CATEGORIES = ("court_slug", "judge_id", "subject")
_CLASSIFIERS = {"logistic": LogisticRegressionModel, "boosted": GBTClassificationModel}


def _create_estimator(kind: str) -> LogisticRegression | GBTClassifier:
    if kind == "logistic":
        return LogisticRegression(
            family="binomial", regParam=1e-3, tol=1e-5, weightCol="weight"
        )
    if kind == "boosted":
        return GBTClassifier(
            maxIter=12,
            maxDepth=3,
            stepSize=0.3,
            minWeightFractionPerNode=0.002,
            seed=1,
            weightCol="weight",
        )
    raise ValueError(f"Unknown model {kind!r}; choose one of {', '.join(MODEL_KINDS)}.")


def build_model_inputs(
    cases: DataFrame, outcomes: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return one row per case with the model features, the ``label`` and a ``pending`` flag."""
    return with_party_features(with_label(cases, outcomes), parties).select(
        "case_id",
        "court_slug",
        "judge_id",
        subject().alias("subject"),
        *PARTY_COUNTS,
        *PARTY_FLAGS,
        F.col("nature_of_suit_numeric").alias("nos"),
        "filing_date",
        "label",
        (F.col("closing_date").isNull() & ~F.col("has_outcome")).alias("pending"),
    )


def _with_feature_vector(encoded: DataFrame, encoding: TargetEncoding) -> DataFrame:
    features = [
        *encoding.columns,
        *map(F.log1p, PARTY_COUNTS),
        *(F.col(flag).cast("double") for flag in PARTY_FLAGS),
    ]
    return encoded.withColumn("features", array_to_vector(F.array(*features)))


@dataclass(frozen=True)
class WinModel:
    """A fitted classifier and its target encoding. Predicts the prior for every case if ``classifier`` is None."""

    encoding: TargetEncoding
    classifier: LogisticRegressionModel | GBTClassificationModel | None

    def score(self, inputs: DataFrame) -> DataFrame:
        """Add ``p_win`` to rows from ``build_model_inputs``, including those with null or unseen values."""
        if self.classifier is None:
            return inputs.withColumn("p_win", F.lit(PRIOR_WIN_PROBABILITY))
        predictions = self.classifier.transform(
            _with_feature_vector(self.encoding.encode(inputs), self.encoding)
        )
        return predictions.select(
            *inputs.columns, vector_to_array("probability")[1].alias("p_win")
        )

    def save(self, path: str) -> None:
        """Replace the model at ``path``. The previous version stays loadable until the new one is fully written."""
        spark = self.encoding.effects.sparkSession
        with replacing(spark, path) as model_dir:
            run_concurrently(
                spark,
                lambda: self.encoding.effects.write.parquet(f"{model_dir}/encoding"),
                lambda: self.classifier
                and self.classifier.save(f"{model_dir}/classifier"),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str, kind: str) -> WinModel:
        """Load the latest fully written model from ``path``."""
        model_dir = resolve_current_dir(spark, path)
        encoding = TargetEncoding(
            _CATEGORIES, spark.read.parquet(f"{model_dir}/encoding")
        )
        is_fitted = filesystem.count_glob_matches(spark, f"{model_dir}/classifier")
        return cls(
            encoding,
            _CLASSIFIERS[kind].load(f"{model_dir}/classifier") if is_fitted else None,
        )


def fit_win_models(
    inputs: DataFrame, kinds: Sequence[str] = MODEL_KINDS
) -> dict[str, WinModel]:
    """Fit each kind of model on the labelled rows of ``inputs``, using a shared target encoding."""
    estimators = [_create_estimator(kind) for kind in kinds]
    labelled = inputs.filter(F.col("label").isNotNull()).withColumn(
        "label", F.col("label").cast("double")
    )
    examples = aggregate_examples(labelled, [*_CATEGORIES, *PARTY_COUNTS, *PARTY_FLAGS])
    encoding = TargetEncoding.fit(examples, _CATEGORIES)
    if examples.isEmpty():
        log.warning(
            "There are no labelled cases to learn from; every case gets a win chance of %s.",
            PRIOR_WIN_PROBABILITY,
        )
        return dict.fromkeys(kinds, WinModel(encoding, None))
    vectors = _with_feature_vector(encoding.encode_examples(examples), encoding).select(
        "features", "label", "weight"
    )
    with staged(vectors) as train_df:
        classifiers = run_concurrently(
            inputs.sparkSession, *(partial(est.fit, train_df) for est in estimators)
        )
    return {
        kind: WinModel(encoding, classifier)
        for kind, classifier in zip(kinds, classifiers)
    }
