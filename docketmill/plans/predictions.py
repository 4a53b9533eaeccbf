"""Queries that train models on historical cases and score held-out or pending cases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketmill.jobs import modelling
from docketmill.models import durations, forecast, imputation, peers, wins
from docketmill.runtime import materialize, create_scratch_dir
from docketmill.sources.dataset import read_table, read_tables

TEST_START_DATE = date(2018, 1, 1)


def build_win_features(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Write the feature table for win prediction, using point-in-time judge statistics from before each filing."""
    tables = read_tables(spark, data_dir, "cases", "outcomes", "parties", "nos_codes")
    return modelling.build_features(
        *tables, test_from, create_scratch_dir(spark, "features")
    )


BUILD_WIN_FEATURES_SQL = """
WITH labelled AS (
    SELECT case_id, court_slug, judge_id, nature_of_suit_numeric, filing_date, outcome_date, outcomes.win_bool AS label
    FROM cases LEFT JOIN outcomes USING (case_id)
),
sides AS (
    SELECT case_id, count(DISTINCT party_id) FILTER (lower(role) = 'plaintiff') AS plaintiffs,
           count(DISTINCT party_id) FILTER (lower(role) = 'defendant') AS defendants,
           count(*) FILTER (lower(role) = 'plaintiff' AND lower(party_type) = 'company') > 0 AS company_plaintiff,
           count(*) FILTER (lower(role) = 'defendant' AND lower(party_type) = 'government') > 0 AS government_defendant
    FROM cases LEFT JOIN parties USING (case_id) GROUP BY case_id
),
records AS (
    SELECT own.case_id, count(other.label) AS judge_prior_cases, avg(other.label::INTEGER) AS judge_prior_win_rate
    FROM labelled AS own LEFT JOIN labelled AS other
        ON other.judge_id = own.judge_id AND other.case_id <> own.case_id AND other.outcome_date < own.filing_date
    GROUP BY own.case_id
)
SELECT case_id, court_slug, judge_id, nature_of_suit_numeric AS nos, chapter, year(filing_date)::INTEGER AS filing_year,
       plaintiffs, defendants, company_plaintiff, government_defendant, judge_prior_cases, judge_prior_win_rate, label,
       CASE WHEN filing_date < DATE '2018-01-01' THEN 'train' ELSE 'test' END AS split
FROM labelled JOIN sides USING (case_id) JOIN records USING (case_id)
LEFT JOIN nos_codes ON nos_codes.nos = nature_of_suit_numeric
WHERE filing_date IS NOT NULL
"""


def _load_case_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        wins.build_model_inputs(
            *read_tables(spark, data_dir, "cases", "outcomes", "parties")
        )
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, test_from: date, model_type: str
) -> DataFrame:
    model_inputs = _load_case_facts(spark, data_dir)
    model_dir = create_scratch_dir(spark, "models")
    modelling.train(model_inputs, model_dir, test_from, [model_type])
    return modelling.predict_test_cases(model_inputs, model_dir, test_from, model_type)


def train_win_logistic(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Fit and save a logistic regression for plaintiff wins, then score the test set with the saved model."""
    return _train_and_predict(spark, data_dir, test_from, "logistic")


def train_win_boosted(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Fit and save gradient-boosted trees for plaintiff wins, then score the test set with the saved model."""
    return _train_and_predict(spark, data_dir, test_from, "boosted")


def evaluate_win_models(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Fit both win models, and evaluate their ranking quality and calibration on the test set."""
    model_inputs = _load_case_facts(spark, data_dir)
    model_dir = create_scratch_dir(spark, "models")
    modelling.train(model_inputs, model_dir, test_from)
    return modelling.evaluate(
        model_inputs, model_dir, test_from, create_scratch_dir(spark, "evaluation")
    )


def score_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a win model on all labelled cases, and score every pending case with the saved model."""
    model_inputs = _load_case_facts(spark, data_dir)
    model_dir = create_scratch_dir(spark, "models")
    modelling.train(model_inputs, model_dir, test_from=None, kinds=["logistic"])
    return modelling.score_pending(
        model_inputs, model_dir, create_scratch_dir(spark, "scores")
    )


def impute_nos_codes(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Impute missing nature-of-suit codes, and predict codes for the test set to measure accuracy."""
    return imputation.impute_codes(read_table(spark, data_dir, "cases"), test_from)


def predict_days_to_close(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict time to close for the test set, using only features available at filing time."""
    return durations.backtest_durations(read_table(spark, data_dir, "cases"), test_from)


def forecast_court_filings(
    spark: SparkSession, data_dir: str, start_month: date = date(2019, 1, 1)
) -> DataFrame:
    """Forecast each court's monthly filings over a 12-month horizon, and return forecasts alongside actuals."""
    return forecast.forecast_filings(read_table(spark, data_dir, "cases"), start_month)


def peer_court_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster courts into five peer groups by nature-of-suit mix, so durations and win rates can be compared fairly."""
    return peers.peer_clusters(*read_tables(spark, data_dir, "cases", "nos_codes"))
