from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from docketmill import Store, build_session
from tests.helpers import cases, outcomes, settings


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast() -> Iterator[None]:
    """Disable automatic broadcast joins so that joins shuffle as they would on large tables."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def raw(tmp_path) -> Path:
    (raw_dir := tmp_path / "raw files").mkdir()
    return raw_dir


@pytest.fixture
def tidy(tmp_path) -> Path:
    (tidy_dir := tmp_path / "tidy files").mkdir()
    return tidy_dir


@pytest.fixture(scope="session")
def ten_cases(spark) -> DataFrame:
    """Cases with dates on and around the boundaries of Q1 2015."""
    return cases(
        "case_id court_slug filing_date closing_date nature_of_suit_numeric judge_id",
        (1, "dcd", "2015-01-01", "2015-01-11", 440, 10),
        (2, "dcd", "2015-01-04", "2015-02-03", 440, 10),
        (3, "dcd", "2015-01-05", None, None, 10),
        (4, "dcd", "2015-03-31", "2015-03-26", 110, None),
        (5, "nysd", "2015-01-15", "2015-01-15", 830, 20),
        (6, "nysd", "2015-03-01", "2016-03-01", 440, 20),
        (7, "cacd", "2015-03-02", None, 835, None),
        (8, "okd", "2015-03-03", None, None, None),
        (9, "cacd", None, "2015-02-01", 442, None),
        (10, "nysd", "2015-04-01", None, 110, 20),
    )


@pytest.fixture(scope="session")
def six_outcomes(spark) -> DataFrame:
    return outcomes(
        "case_id outcome outcome_date win_bool",
        (1, "winner", "2015-01-11", True),
        (2, "dismissed", "2015-02-03", False),
        (4, "settled", "2015-03-26", None),
        (5, None, "2015-01-15", True),
        (6, "winner", "2016-03-01", True),
        (9, "winner", None, True),
    )
