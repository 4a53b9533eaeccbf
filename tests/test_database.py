"""These tests use an embedded, in-process database."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from docketmill import CaseSlice
from docketmill.sources.database import URL_CONF, CaseDatabase
from tests.helpers import assert_rows, cases, day, listed, get_physical_plan, settings


@pytest.fixture
def database(spark) -> CaseDatabase:
    return CaseDatabase.embedded(spark)


def test_only_missing_cases_are_appended(database, ten_cases):
    assert [
        database.publish(df)
        for df in (ten_cases.filter("case_id <= 4"), ten_cases, ten_cases)
    ] == [4, 6, 0]
    assert_rows(database.read(), "*", *listed(ten_cases))


def test_filters_are_pushed_down_to_database(database, ten_cases):
    database.publish(ten_cases)
    filtered_df = database.read(
        CaseSlice(day("2015-01-02"), day("2015-03-31"), ["dcd", "it's"], [110, 440])
    )
    assert_rows(filtered_df, "case_id", 2, 4)
    assert "*In(court_slug" in get_physical_plan(filtered_df)


def test_table_enforces_primary_key(database, ten_cases):
    database.publish(ten_cases)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        ten_cases.limit(1).write.jdbc(database.url, database.table, "append")


def test_skewed_ids_are_read_into_balanced_partitions(database):
    database.publish(
        cases(
            "case_id", *zip([-(2**62), *range(1000), *range(10**6, 10**6 + 600), 2**62])
        )
    )
    partition_sizes = listed(
        database.read().groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 1602
        and max(partition_sizes) <= 2 * 1602 / database.connections
    )


def test_jdbc_url_is_read_from_spark_conf(spark, database):
    with settings({URL_CONF: database.url}):
        assert CaseDatabase.from_settings(spark) == database
