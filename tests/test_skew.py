"""Test that skew-handling operators match plain joins and windows while distributing hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docketmill.operators import keyed
from docketmill.operators.entries import entry_transitions
from docketmill.operators.history import version_history
from docketmill.operators.skew import hot_key_condition, join_lookup
from docketmill.plans.audits import DOCKET_VERSION_HISTORY_SQL
from docketmill.plans.entries import ENTRY_TRANSITIONS_SQL
from docketmill.sources.dataset import read_table
from tests.helpers import assert_rows, listed, get_physical_plan, settings


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 900 END AS key"
    return spark.range(6000, numPartitions=32).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1200, 7).selectExpr("id AS key", "id * 2 AS value")


@pytest.fixture
def many_blocks():
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_detects_bounded_set_of_hot_keys(rows, no_broadcast):
    hot_keys = set(listed(rows.filter(hot_key_condition(rows, ["key"])), "key"))
    assert {7, None} <= hot_keys and len(hot_keys) <= 32


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, lookup, no_broadcast, how):
    assert_rows(
        join_lookup(rows, lookup, "key", how),
        "*",
        *listed(rows.join(lookup, "key", how)),
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "identical copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(
    rows, lookup, no_broadcast, columns
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes_df = (
            join_lookup(rows.select(columns), lookup, "key", "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(listed(partition_sizes_df, "count")) < 6000 / 4


def test_lookup_is_broadcast_only_within_threshold(spark, rows, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(rows, lookup, "key", "left")
    )
    large_lookup_df = spark.range(10**8).toDF("key")
    assert "Broadcast" not in get_physical_plan(
        join_lookup(rows, large_lookup_df, "key", "left")
    )


def test_rejects_mismatched_join_key_types(rows, lookup):
    with pytest.raises(TypeError):
        join_lookup(rows, lookup.withColumn("key", F.col("key").cast("int")), "key")


def test_blockwise_running_totals_match_single_window(rows):
    rows = rows.dropna()
    actual_df = keyed.with_running_totals(
        rows, ["key"], F.floor(F.col("id") / 100), ["id"], {"so_far": "id"}
    )
    expected_df = rows.withColumn(
        "so_far", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(actual_df, "key id so_far", *listed(expected_df))


def test_range_blocks_split_key_with_skewed_sort_values(spark, many_blocks):
    df = spark.range(4000).selectExpr(
        "7 AS key", "IF(id < 10, -id * 1000000000000, id) AS place"
    )
    assert (
        max(
            listed(
                keyed.assign_range_blocks(df, "key", ["place"])
                .groupBy("block")
                .count(),
                "count",
            )
        )
        < 1000
    )


def test_blockwise_lag_matches_single_window(rows, many_blocks):
    rows = rows.dropna()
    actual_df = keyed.with_previous(
        keyed.assign_range_blocks(rows, "key", ["id"]), "key", ["id"], ["id"]
    )
    expected_df = rows.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(actual_df, "id previous.id", *listed(expected_df))


def test_key_exceeding_rows_per_task_is_hot_regardless_of_share(spark):
    df = spark.range(100_000).selectExpr("IF(id < 500, -1, id) AS key")
    assert set(
        listed(df.filter(hot_key_condition(df, ["key"], rows_per_task=400)), "key")
    ) == {-1}
