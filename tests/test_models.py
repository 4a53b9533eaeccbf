"""Tests that the models beat simple baselines on held-out cases and are free of target leakage."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from docketmill.jobs import modelling
from docketmill.models import forecast, imputation, peers, wins
from docketmill.operators.scoring import compute_ranking_metrics
from docketmill.plans import predictions
from docketmill.plans.predictions import TEST_START_DATE
from docketmill.plans.shared_sql import DURATION_DAYS
from docketmill.runtime import materialize
from docketmill.sources.dataset import read_table, read_tables
from docketmill.sources.results import read_published
from tests.datasets import write_dataset
from tests.duck import assert_same_rows, run_sql
from tests.helpers import assert_rows, cases, day, listed, table


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def select(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def load_case_facts(spark, data_dir: str):
    return materialize(
        wins.build_model_inputs(
            *read_tables(spark, data_dir, "cases", "outcomes", "parties")
        )
    )


def roc_auc(label: pd.Series, score: pd.Series) -> float:
    return (score.rank()[label].mean() - (label.sum() + 1) / 2) / (~label).sum()


def log_loss(label: pd.Series, score) -> float:
    return -np.log(np.where(label, score, 1 - score)).mean()


@pytest.fixture(scope="module")
def evaluated(spark, sample, tmp_path_factory):
    """Train and evaluate both win models, and return the output directory and the evaluation report."""
    output_dir = tmp_path_factory.mktemp("wins")
    facts_df = load_case_facts(spark, sample)
    modelling.train(facts_df, f"{output_dir}/models", TEST_START_DATE)
    return (
        output_dir,
        modelling.evaluate(
            facts_df, f"{output_dir}/models", TEST_START_DATE, str(output_dir)
        ).toPandas(),
    )


@pytest.mark.parametrize("kind", wins.MODEL_KINDS)
def test_win_models_beat_nos_win_rate_baseline_and_are_calibrated(
    spark, sample, evaluated, kind
):
    labelled_df = select(
        sample,
        """SELECT case_id, coalesce(nature_of_suit_numeric, -1) AS nos, outcomes.win_bool AS won,
                  filing_date < DATE '2018-01-01' AS trains
           FROM cases JOIN outcomes USING (case_id) WHERE won IS NOT NULL AND filing_date IS NOT NULL""",
    )
    output_dir, report_df = evaluated
    train_df = labelled_df[labelled_df.trains]
    bins_df = report_df[report_df.model == kind]
    test_df = (
        read_published(spark, f"{output_dir}/predictions/{kind}")
        .toPandas()
        .merge(labelled_df, on="case_id")
    )
    baseline_scores = test_df.nos.map(train_df.groupby("nos").won.mean()).fillna(
        train_df.won.mean()
    )

    assert sorted(test_df.case_id) == sorted(
        labelled_df[~labelled_df.trains].case_id
    ) and test_df.label.equals(test_df.won)
    assert log_loss(test_df.won, test_df.p_win) < log_loss(
        test_df.won, train_df.won.mean()
    )
    assert roc_auc(test_df.won, test_df.p_win) > max(
        0.65, roc_auc(test_df.won, baseline_scores)
    )
    assert sorted(bins_df.bin) == list(range(10))
    assert (bins_df.bin_cases.sum(), bins_df.bin_wins.sum()) == (
        len(test_df),
        test_df.won.sum(),
    )
    assert list(bins_df.auc) == pytest.approx(
        [roc_auc(test_df.won, test_df.p_win)] * 10
    )
    assert (bins_df.pr_auc > test_df.won.mean()).all()
    assert (
        bins_df.bin_wins - bins_df.bin_cases * bins_df.mean_p
    ).abs().sum() <= 0.06 * len(test_df)


def write_synthetic_dataset(output_dir, wins_with) -> str:
    """Write synthetic 2017 and 2018 cases whose label is determined by the judge ID, which is null for some."""
    judge_by_case = dict(enumerate([1, 2, None] * 200))
    return write_dataset(
        output_dir,
        cases=[
            {
                "case_id": case_id,
                "court_slug": "dcd",
                "judge_id": judge_id,
                "filing_date": date(2017 + case_id % 2, 1, 1),
            }
            for case_id, judge_id in judge_by_case.items()
        ],
        outcomes=[
            {"case_id": case_id, "win_bool": judge_id in wins_with}
            for case_id, judge_id in judge_by_case.items()
        ],
    )


@pytest.mark.parametrize(
    "query", [predictions.train_win_logistic, predictions.train_win_boosted]
)
def test_win_models_learn_synthetic_rule(spark, tmp_path, query):
    scored_df = query(
        spark, write_synthetic_dataset(tmp_path, wins_with={1, None})
    ).toPandas()
    assert len(scored_df) == 300 and (scored_df.p_win > 0.5).equals(scored_df.label)


def test_ranking_metrics_are_null_for_single_class_labels(spark, tmp_path):
    report_df = predictions.evaluate_win_models(
        spark, write_synthetic_dataset(tmp_path, wins_with={1, 2, None})
    )
    assert_rows(
        report_df, "test_cases test_wins auc pr_auc", *[(300, 300, None, None)] * 20
    )


def test_models_fall_back_to_priors_without_training_data(spark, tmp_path, caplog):
    holdout_case = {"court_slug": "dcd", "filing_date": date(2019, 1, 1)}
    rows = [
        holdout_case | {"case_id": 1, "closing_date": date(2019, 2, 1)},
        holdout_case | {"case_id": 2},
    ]
    data_dir = write_dataset(
        tmp_path / "late", cases=rows, outcomes=[{"case_id": 1, "win_bool": True}]
    )
    assert_rows(
        predictions.train_win_boosted(spark, data_dir), "case_id p_win", (1, 0.5)
    )
    assert_rows(predictions.predict_days_to_close(spark, data_dir), "*", (1, 31, 365.0))
    assert predictions.evaluate_win_models(spark, data_dir).count() == 20
    assert_rows(
        predictions.score_open_cases(
            spark, write_dataset(tmp_path / "open", cases=rows)
        ),
        "p_win",
        0.5,
    )
    assert "no labelled cases" in caplog.text and "no closed cases" in caplog.text


def test_mean_pending_case_score_is_close_to_nos_win_rate(spark, sample):
    expected_df = select(
        sample,
        """SELECT nature_of_suit_numeric AS nos, count(outcomes.win_bool) AS labelled,
                  avg(outcomes.win_bool::INT) AS won,
                  count(*) FILTER (closing_date IS NULL AND outcomes.case_id IS NULL) AS pending
           FROM cases LEFT JOIN outcomes ON cases.case_id = outcomes.case_id GROUP BY nos""",
    )
    scored_df = predictions.score_open_cases(spark, sample).toPandas()
    frequent_nos_df = (
        expected_df.dropna()
        .query("labelled >= 1000 and pending >= 200")
        .set_index("nos")
    )
    assert (
        len(scored_df) == scored_df.case_id.nunique() == expected_df.pending.sum()
        and len(frequent_nos_df) > 0
    )
    assert (
        (
            scored_df.groupby("nos").p_win.mean()[frequent_nos_df.index]
            - frequent_nos_df.won
        ).abs()
        < 0.1
    ).all()


def test_ranking_metrics_match_brute_force_computation():
    rng = random.Random(1)
    scored_rows = [
        (rng.choice([0.0, 0.5, 1.0, rng.random()]), rng.random() < 0.4)
        for _ in range(200)
    ]
    pos_scores = [score for score, win in scored_rows if win]
    neg_scores = [score for score, win in scored_rows if not win]
    scored_df = table(
        [(score, int(win)) for score, win in scored_rows], score="double", wins="int"
    )
    metrics = compute_ranking_metrics(
        scored_df.selectExpr("*", "'m' AS model", "1 AS n_cases"), "model"
    ).first()
    assert metrics.auc == pytest.approx(
        np.mean([(a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores])
    )
    precisions = [
        np.mean([win for score, win in scored_rows if score >= threshold])
        for threshold in pos_scores
    ]
    assert metrics.pr_auc == pytest.approx(np.mean(precisions))


def test_imputation_accuracy_is_comparable_to_per_cause_mode_baseline(spark, sample):
    baseline = select(
        sample,
        """WITH coded AS (SELECT *, nature_of_suit_numeric AS nos FROM cases WHERE nos IS NOT NULL),
           training AS (FROM coded WHERE filing_date < DATE '2018-01-01')
           SELECT avg((nos = coalesce(guess, (SELECT mode(nos) FROM training)))::INT) AS accuracy,
                  (SELECT count(*) FROM cases) - (SELECT count(*) FROM training) AS predicted
           FROM coded ANTI JOIN training USING (case_id)
           LEFT JOIN (SELECT cause, mode(nos) AS guess FROM training GROUP BY cause) USING (cause)""",
    ).iloc[0]
    imputed_df = predictions.impute_nos_codes(spark, sample).toPandas()
    labelled_df = imputed_df.dropna(subset="known_nos")
    assert (
        len(imputed_df) == baseline.predicted
        and imputed_df.confidence.between(0, 1).all()
    )
    assert (
        labelled_df.known_nos == labelled_df.predicted_nos
    ).mean() >= baseline.accuracy - 0.01


def test_imputation_ignores_holdout_codes_and_handles_unseen_causes():
    cases_df = cases(
        "case_id filing_date cause nature_of_suit_numeric",
        (1, "2017-01-01", "a", 110),
        (2, "2017-01-01", "b", 440),
        (3, "2017-01-01", "b", 440),
        (4, "2018-01-01", "a", 999),
        (5, None, "unseen", 999),
        (6, "2017-01-01", None, None),
    )
    assert_rows(
        imputation.impute_codes(cases_df, TEST_START_DATE),
        "case_id predicted_nos",
        (4, 110),
        (5, 440),
        (6, 440),
    )
    assert_rows(
        imputation.impute_codes(cases_df, day("2000-01-01")),
        "predicted_nos confidence",
        *[(None, None)] * 6,
    )


def test_predicted_durations_beat_median_baseline(spark, sample):
    median_days = select(
        sample,
        f"SELECT median({DURATION_DAYS}) FROM cases WHERE closing_date < DATE '2018-01-01'",
    ).iat[0, 0]
    test_df = predictions.predict_days_to_close(spark, sample).toPandas()

    def mean_absolute_log_error(predicted) -> float:
        return (np.log1p(predicted) - np.log1p(test_df.actual_days)).abs().mean()

    assert mean_absolute_log_error(
        test_df.predicted_days
    ) <= 0.95 * mean_absolute_log_error(median_days)


def test_forecasts_beat_seasonal_naive_baseline_without_lookahead(spark, sample):
    baseline_df = select(
        sample,
        """SELECT court_slug, (date_trunc('month', filing_date) + INTERVAL 1 YEAR)::DATE AS bucket, count(*) AS repeated
           FROM cases WHERE year(filing_date) = 2018 GROUP BY ALL""",
    )
    forecast_df = predictions.forecast_court_filings(spark, sample)
    merged_df = forecast_df.toPandas().merge(baseline_df, how="left").fillna(0)
    assert len(merged_df) == 12 * merged_df.court_slug.nunique()
    assert (merged_df.forecast - merged_df.actual).abs().sum() < (
        merged_df.repeated - merged_df.actual
    ).abs().sum()
    history_df = read_table(spark, sample, "cases").where("year(filing_date) < 2019")
    history_only_forecast_df = forecast.forecast_filings(history_df, day("2019-01-01"))
    assert_same_rows(
        history_only_forecast_df.drop("actual").toArrow(),
        forecast_df.drop("actual").toArrow(),
    )


def test_forecasts_stay_finite_for_outlier_dates():
    cases_df = cases(
        "court_slug filing_date",
        ("a", "1801-01-01"),
        ("b", "2018-12-31"),
        ("c", "2019-01-01"),
        ("d", None),
    )
    forecast_df = forecast.forecast_filings(cases_df, day("2019-01-01")).toPandas()
    assert (
        set(forecast_df.court_slug) == {"a", "b"}
        and forecast_df.forecast.between(0, 5).all()
    )


def test_each_court_is_assigned_to_nearest_centroid(spark, sample):
    case_chapters_df = select(
        sample,
        "SELECT court_slug, chapter FROM cases JOIN nos_codes ON nos = nature_of_suit_numeric",
    )
    chapter_shares = pd.crosstab(
        case_chapters_df.court_slug, case_chapters_df.chapter, normalize="index"
    )
    clusters_df = (
        predictions.peer_court_clusters(spark, sample)
        .toPandas()
        .set_index("court_slug")
        .loc[chapter_shares.index]
    )
    centroids = chapter_shares.groupby(clusters_df.cluster).mean()
    distances = np.linalg.norm(
        chapter_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [
        0,
        1,
        2,
        3,
        4,
    ] and clusters_df.n_cases.sum() == len(case_chapters_df)
    assert list(clusters_df.cluster) == list(distances.argmin(axis=1))
    assert list(clusters_df.distance) == pytest.approx(distances.min(axis=1))


def test_courts_with_identical_chapter_distributions_share_a_cluster():
    cases_df = cases(
        "court_slug nature_of_suit_numeric",
        ("a", 1),
        ("b", 1),
        ("b", 1),
        ("c", 2),
        ("d", 3),
    )
    codes_df = table([(1, "x"), (2, "y")], nos="bigint", chapter="string")
    assert_rows(
        peers.peer_clusters(cases_df, codes_df),
        "*",
        ("a", 1, 1, 0.0),
        ("b", 2, 1, 0.0),
        ("c", 1, 0, 0.0),
    )


def test_forecasts_use_full_history_and_are_robust_to_filing_spikes():
    steady_rows = [
        ("a", f"{year}-{month:02}-15")
        for year in range(2014, 2019)
        for month in range(1, 13)
    ] * 20
    cases_df = cases(
        "court_slug filing_date",
        *steady_rows,
        *[("a", "2018-11-05")] * 900,
        *[("old", "1985-06-01")] * 50,
    )
    forecasts_by_court = (
        forecast.forecast_filings(cases_df, day("2019-01-01"))
        .toPandas()
        .set_index("court_slug")
        .forecast
    )
    assert (
        forecasts_by_court["a"].between(18, 22).all()
        and (forecasts_by_court["old"] > 0).all()
    )
