"""Predict a case's nature-of-suit code from its cause of action, court and party types.

This is naive Bayes implemented on count tables. The cause gives the base odds of each code, and every other feature
multiplies them by the code's lift over its overall frequency. Causes are free text with unbounded cardinality,
so the counts stay distributed, and each distinct feature combination is scored only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.models.features import matchup
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize

_WEAK_FEATURES = ("court_slug", "matchup")
_FEATURES = ("cause", *_WEAK_FEATURES)

# Smoothing pseudocount: a feature value must co-occur with a code about this often to affect the odds much.
_PRIOR_CASES = 20.0

# Causes are stored as hashes. Those absent from the training data all map to this sentinel, so they are scored once.
_UNSEEN_CAUSE = 0


def _most_likely_codes(feature_combinations: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the most likely code and its probability for each distinct feature combination."""
    priors = counts.groupBy("nos").agg(F.sum("n").alias("n"))
    priors = priors.select(
        "nos", (F.col("n") / counts.agg(F.sum("n")).scalar()).alias("share")
    )
    # The class prior breaks ties between codes, and is the fallback for unseen causes.
    cause_counts = (
        counts.groupBy("cause", "nos").agg(F.sum("n").alias("n")).join(priors, "nos")
    )
    odds = cause_counts.select(
        "cause", "nos", "share", (F.col("n") + F.col("share")).alias("odds")
    ).union(priors.select(F.lit(_UNSEEN_CAUSE), "nos", "share", "share"))
    scores = feature_combinations.join(odds, "cause")
    for feature in _WEAK_FEATURES:
        joint = counts.groupBy(feature, "nos").agg(F.sum("n").alias("seen"))
        marginal = counts.groupBy(feature).agg(F.sum("n").alias("cases"))
        lift = (F.col("seen") + _PRIOR_CASES) / (
            F.col("cases") * F.col("share") + _PRIOR_CASES
        )
        scores = (
            scores.join(joint, [feature, "nos"], "left")
            .join(marginal, feature, "left")
            .fillna(0, ["seen", "cases"])
        )
        scores = scores.withColumn("odds", F.col("odds") * lift).drop("seen", "cases")
    return scores.groupBy(*_FEATURES).agg(
        F.min(F.struct(-F.col("odds"), "nos"))["nos"].alias("predicted_nos"),
        (F.max("odds") / F.sum("odds")).alias("confidence"),
    )


def impute_codes(cases: DataFrame, train_cutoff: date) -> DataFrame:
    """Train on the coded cases filed before ``train_cutoff``, and predict the code of all others.

    Returns ``(case_id, known_nos, predicted_nos, confidence)``. Later cases with a known code serve as a holdout
    set for measuring accuracy. The nature-of-suit text is never used as a feature.
    """
    code = F.col("nature_of_suit_numeric")
    features = materialize(
        cases.select(
            "case_id",
            code.alias("nos"),
            F.xxhash64("cause").alias("cause"),
            "court_slug",
            matchup().alias("matchup"),
            F.coalesce(
                code.isNotNull() & (F.col("filing_date") < train_cutoff), F.lit(False)
            ).alias("trains"),
        )
    )
    counts = materialize(
        features.filter("trains")
        .groupBy(*_FEATURES, "nos")
        .agg(F.count("*").alias("n"))
    )
    known_causes = counts.select("cause", F.col("cause").alias("known")).distinct()
    to_score = join_lookup(features.filter("NOT trains"), known_causes, "cause", "left")
    to_score = materialize(
        to_score.withColumn("cause", F.coalesce("known", F.lit(_UNSEEN_CAUSE)))
    )
    predictions = materialize(
        _most_likely_codes(to_score.select(*_FEATURES).distinct(), counts)
    )
    return join_lookup(to_score, predictions, _FEATURES, "left").select(
        "case_id", F.col("nos").alias("known_nos"), "predicted_nos", "confidence"
    )
