from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from docketmill import CaseSlice, filesystem, runtime
from docketmill.jobs import exports
from docketmill.sources.lookups import write_slug_list
from docketmill.sources.results import resolve_current_dir, publish, read_published
from tests.helpers import (
    assert_rows,
    cases,
    day,
    get_physical_plan,
    stopped_before_commit,
    table,
)


def make_filed_cases_df(*rows):
    return cases("case_id filing_date", *rows)


def test_tables_are_created_once_and_start_empty(store):
    store.create_tables()
    store.cases.append(make_filed_cases_df((1, "2015-01-01")))
    store.create_tables()
    assert [core_table.read().count() for core_table in store.core_tables()] == [
        1,
        0,
        0,
        0,
    ]


def test_interrupted_write_leaves_table_intact(store):
    store.cases.replace(make_filed_cases_df((1, "2015-01-01")))
    with stopped_before_commit("cases"):
        store.cases.replace(make_filed_cases_df((2, "2015-01-01")))
    assert_rows(store.cases.read(), "case_id", 1)
    store.cases.append(make_filed_cases_df((3, None)))
    assert_rows(store.cases.read(), "case_id", 1, 3)


def test_reader_keeps_snapshot_when_table_is_replaced(store):
    store.cases.replace(make_filed_cases_df((1, "2015-01-01"), (2, "2016-01-01")))
    snapshot_df = store.cases.read()
    store.cases.replace(snapshot_df.filter("case_id = 2"))
    assert_rows(snapshot_df, "case_id", 1, 2)
    assert_rows(store.cases.read(), "case_id", 2)


@pytest.mark.parametrize("adopted", [False, True])
def test_amend_removes_only_earlier_rows_with_matching_keys(store, tmp_path, adopted):
    initial_df = make_filed_cases_df(
        (1, "2014-01-01"), (2, "2015-01-01"), (3, "2016-01-01"), (4, None)
    )
    if adopted:
        initial_df.write.parquet(str(tmp_path / "cases.parquet"))
        store.adopt(str(tmp_path), "cases")
    else:
        store.cases.replace(initial_df)
    store.cases.append(make_filed_cases_df((5, "2015-06-01"), (6, "2016-06-01")))
    store.cases.amend(
        remove=make_filed_cases_df((1, None), (2, None), (5, None)),
        add=make_filed_cases_df((7, "2015-02-02"), (2, None)),
    )
    assert_rows(store.cases.read(), "case_id", 2, 3, 4, 6, 7)
    store.cases.amend(
        remove=make_filed_cases_df((4, None), (2, None), (None, None)),
        add=make_filed_cases_df((9, None)),
    )
    store.cases.append(make_filed_cases_df((1, "2014-01-01")))
    assert_rows(store.cases.read(), "case_id", 1, 3, 6, 7, 9)
    store.cases.compact()
    assert_rows(store.cases.read(), "case_id", 1, 3, 6, 7, 9)


def test_compaction_preserves_rows_and_superseded_versions(store):
    version_dirs = [
        store.cases.append(make_filed_cases_df((case_id, "2015-01-01"))).path
        for case_id in (1, 2)
    ]
    store.cases.compact()
    assert_rows(store.cases.read(), "case_id", 1, 2)
    assert [
        path.removeprefix("file:") for path in store.cases.superseded()
    ] == version_dirs
    assert all(Path(path).is_dir() for path in version_dirs)


def test_slice_uses_partition_pruning_and_predicate_pushdown(store, ten_cases):
    store.cases.replace(ten_cases)
    store.cases.amend(remove=make_filed_cases_df((1, None)))
    case_slice = CaseSlice(day("2015-01-01"), day("2015-03-31"), ["dcd", "okd"], [440])
    plan = get_physical_plan(case_slice.apply(store.cases.read()).select("case_id"))
    partition_filters, _, plan_tail = plan.partition("PartitionFilters:")[2].partition(
        "PushedFilters:"
    )
    assert ">= 2015" in partition_filters and "<= 2015" in partition_filters
    assert (
        "In(court_slug, [dcd,okd])" in plan_tail
        and "EqualTo(nature_of_suit_numeric,440)" in plan_tail
    )
    assert "case_name" not in plan


def test_republishing_replaces_result(spark, tmp_path):
    path = str(tmp_path / "result")
    with stopped_before_commit("result"):
        publish(spark.range(9), path)
    with pytest.raises(FileNotFoundError):
        resolve_current_dir(spark, path)
    publish(spark.range(3), path)
    publish(spark.range(1), path)
    assert_rows(read_published(spark, path), "id", 0)


def test_quarantine_counts_duplicates_and_is_idempotent(store):
    rows = [("a", None, "bad"), ("a", None, "bad"), ("a", 1, None)]
    validated_df = table(rows, file_name="string", id="int", reason="string")
    for _ in range(2):
        store.quarantine("cases").add(validated_df)
    assert_rows(
        store.quarantine("cases").read().drop("digest"),
        "*",
        ("a", "bad", '{"id":null}', 2),
    )


def test_staged_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with runtime.staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_dir(mock_spark, "step")


def test_direct_read_after_repeated_export_has_no_duplicates(
    spark, ten_cases, tmp_path
):
    for _ in range(2):
        exports.export_slice(ten_cases, f"{tmp_path}/slice")
        write_slug_list(ten_cases, f"{tmp_path}/slugs")
    assert spark.read.parquet(f"{tmp_path}/slice/current").count() == 10
    assert spark.read.text(f"{tmp_path}/slugs", recursiveFileLookup=True).count() == 10


def test_failure_between_renames_preserves_previous_result(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    failing_rename = mock.Mock(
        wraps=filesystem.rename,
        side_effect=[mock.DEFAULT, OSError("stopped by the test")],
    )
    with mock.patch.object(filesystem, "rename", failing_rename), pytest.raises(
        OSError
    ):
        publish(spark.range(9), str(tmp_path))
    assert_rows(read_published(spark, str(tmp_path)), "id", 0)
    assert_rows(publish(spark.range(5, 6), str(tmp_path)), "id", 5)


def test_publish_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))


def test_output_file_count_is_independent_of_input_partitioning(store):
    store.cases.append(
        make_filed_cases_df(
            *((n, f"{2012 + n % 4}-01-01") for n in range(400))
        ).repartition(16)
    )
    assert len(store.cases.read().inputFiles()) == 4


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = runtime.materialize(spark.range(3))
    published_df = publish(spark.range(3), str(tmp_path))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (scratch_df, published_df)
    ]
    runtime.release_materialized(scratch_df)
    runtime.release_materialized(published_df)
    assert [file.exists() for file in files] == [False, True]
