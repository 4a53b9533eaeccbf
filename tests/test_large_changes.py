"""Tests for memory use, shuffles and write amplification of bulk changes to cases.

All cases and dockets in this module are synthetic.
"""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from docketmill.jobs import compaction, ingest, upkeep
from docketmill.operators.judges import judge_win_rates
from docketmill.sources import keyed_tables
from tests.helpers import (
    assert_rows,
    filings,
    listed,
    get_physical_plan,
    count_rows_written,
    settings,
    write_tidy_file,
    stopped_before_commit,
)

NUM_STORED_CASES = 20_000


@pytest.fixture(autouse=True)
def small_broadcasts():
    """Set a broadcast threshold above the test IDs' compressed file size but below their in-memory size."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "128k"}):
        yield


@pytest.fixture
def ids(spark):
    return spark.range(NUM_STORED_CASES, numPartitions=2).toDF("case_id")


@pytest.fixture
def decided(store, ids):
    """Return a store where every case has a winning outcome but no win label or judge yet."""
    store.cases.replace(
        ids.selectExpr("*", "DATE '2015-01-01' AS filing_date", "'kept' AS cause")
    )
    store.outcomes.replace(
        ids.selectExpr("*", "'winner' AS outcome", "true AS win_bool")
    )
    return store


def test_large_backfill_does_not_broadcast_ids(decided, ids):
    line_expr = "to_json(named_struct('id', case_id, 'assigned_to', named_struct('id', 7))) AS line"
    lines_df = ids.filter("case_id % 5 = 0").selectExpr("case_id AS line_id", line_expr)
    backfilled_df = upkeep.backfill_details(lines_df, decided, ["line_id"])
    for df in (
        backfilled_df,
        judge_win_rates(decided.cases.read(), decided.outcomes.read()),
    ):
        assert "Broadcast" not in get_physical_plan(df)
    assert_rows(
        backfilled_df.groupBy("judge_id", "filled").count(),
        "*",
        (7, 1, 4000),
        (None, 0, 16_000),
    )


def test_large_upsert_does_not_broadcast_ids_and_triggers_full_recompute(
    decided, ids, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MOST_LISTED_KEYS", 100)
    upkeep.refresh_win_rates(decided)
    column_exprs = (
        "case_id AS row_id",
        "'/docket/' AS url",
        "'dcd' AS court_slug",
        "'dockets_a.parquet' AS file_name",
    )
    merged_df = upkeep.upsert_cases(
        ids.filter("case_id % 5 = 0").selectExpr("*", *column_exprs), decided
    )
    assert "Broadcast" not in get_physical_plan(merged_df)
    with mock.patch.object(
        upkeep,
        "corrected_win_rates",
        side_effect=AssertionError("Many ids were taken for few."),
    ):
        upkeep.refresh_stale_win_rates(decided)
    assert_rows(
        merged_df.groupBy("action").count(),
        "*",
        ("updated", 4000),
        ("unchanged", 16_000),
    )
    assert_rows(
        decided.judge_win_counts.read(),
        "total_cases wins",
        (NUM_STORED_CASES, NUM_STORED_CASES),
    )


def test_amend_rewrites_table_in_one_shuffle_only_above_change_threshold(
    decided, ids, no_broadcast
):
    def assign_judge(predicate: str) -> list[str]:
        updates_df = ids.filter(predicate).selectExpr("*", "7 AS judge_id")
        decided.cases.amend(remove=updates_df, add=updates_df)
        return [version.mode for version in decided.cases.live()]

    with mock.patch.object(
        type(ids), "repartitionByRange", side_effect=AssertionError("A second shuffle.")
    ):
        assert assign_judge("case_id < 1000") == ["full", "amend"]
        assert_rows(
            decided.cases.read().groupBy("judge_id").count(),
            "*",
            (7, 1000),
            (None, 19_000),
        )
        assert assign_judge("case_id >= 10000") == ["full"]
    assert_rows(
        decided.cases.read().groupBy("judge_id").count(), "*", (7, 11_000), (None, 9000)
    )
    assert decided.cases.keys_changed_since(1).distinct().count() == 11_000


def test_bulk_label_sync_writes_each_case_once_and_recovers_from_failure(decided, ids):
    decided.outcomes.amend(remove=ids.filter("case_id < 100"))
    with stopped_before_commit("store/cases"):
        upkeep.sync_win_labels(decided)
    rows_written_before = count_rows_written(decided.cases.path, "version=*")
    assert (
        upkeep.sync_win_labels(decided).filter("changed").count()
        == NUM_STORED_CASES - 100
    )
    assert upkeep.sync_win_labels(decided).filter("changed").count() == 0
    assert (
        count_rows_written(decided.cases.path, "version=*") - rows_written_before
        == NUM_STORED_CASES
    )
    label_counts_df = (
        decided.cases.read().groupBy("win_bool", "cause", "filed_year").count()
    )
    assert_rows(
        label_counts_df,
        "*",
        (True, "kept", 2015, NUM_STORED_CASES - 100),
        (None, "kept", 2015, 100),
    )


def test_deferred_compaction_rewrites_table_once(
    store, ids, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(keyed_tables, "LEAST_SPREAD_ROWS", 100)
    case_id_expr = "CASE WHEN case_id % 3 = 0 THEN 0 WHEN case_id % 100 > 0 THEN case_id END AS case_id"
    (filings_df := ids.selectExpr("case_id AS filing_id", case_id_expr)).write.parquet(
        str(tmp_path / "filings.parquet")
    )
    store.adopt(str(tmp_path), "filings")
    with compaction.postponed(store):
        store.filings.amend(
            remove=ids.filter("case_id < 5000"),
            add=filings("filing_id case_id", (-1, 0), (-2, 5000)),
        )
        store.filings.amend(remove=ids.filter("case_id BETWEEN 5000 AND 8999"))
    assert [version.mode for version in store.filings.versions()] == [
        "link",
        "amend",
        "amend",
    ]
    assert store.filings.compacts_itself
    compaction.compact(store)
    remaining_rows = listed(filings_df.filter("case_id IS NULL OR case_id >= 9000"))
    assert_rows(store.filings.read(), "filing_id case_id", (-1, 0), *remaining_rows)
    assert_rows(
        store.filings.matching(keyed_tables.KeySet(ids.filter("case_id IN (0, 9001)"))),
        "filing_id",
        -1,
        9001,
    )


def test_ingest_with_stale_labels_writes_each_case_once(decided, tidy):
    write_tidy_file(tidy / "dockets_a.parquet", case_id=[1, NUM_STORED_CASES])
    rows_written_before = count_rows_written(decided.cases.path, "version=*")
    assert ingest.ingest(str(tidy), decided) == 1
    assert (
        count_rows_written(decided.cases.path, "version=*") - rows_written_before
        == NUM_STORED_CASES + 1
    )
    assert "Join" not in get_physical_plan(decided.cases.read())
    assert_rows(
        decided.cases.read().groupBy("win_bool").count(),
        "*",
        (True, NUM_STORED_CASES),
        (None, 1),
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the rows-per-task target so a rewrite needs more shuffle partitions than the session provides."""
    monkeypatch.setattr(keyed_tables, "REWRITTEN_ROWS_PER_TASK", 1000)
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    ):
        yield


def max_rows_per_file(table) -> int:
    version_dir = Path(table.path, Path(table.live()[0].path).name)
    return max(
        pq.read_metadata(file).num_rows for file in version_dir.rglob("part-*.parquet")
    )


def test_ingest_rewrites_stale_labels_with_bounded_task_size(
    spark, decided, ids, tidy, small_tasks
):
    decided.cases.amend(remove=ids.filter("case_id < 3000"))
    write_tidy_file(tidy / "dockets_a.parquet", case_id=[5000, NUM_STORED_CASES])
    assert ingest.ingest(str(tidy), decided) == 1
    assert max_rows_per_file(decided.cases) < 1200
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert_rows(
        decided.cases.read().groupBy("win_bool").count(),
        "*",
        (True, NUM_STORED_CASES - 3000),
        (None, 1),
    )


def test_bulk_delete_is_compacted_with_bounded_task_size(decided, ids, small_tasks):
    decided.cases.amend(remove=ids.filter("case_id < 6000"))
    assert [version.mode for version in decided.cases.live()] == ["full"]
    assert max_rows_per_file(decided.cases) < 1200
    assert_rows(decided.cases.read(), "case_id", *range(6000, NUM_STORED_CASES))
