"""Test that incremental loads process only changed data and produce the same result as a full load."""

from __future__ import annotations

from unittest import mock

import pytest

from docketmill import Store
from docketmill.jobs import ingest, load, upkeep
from docketmill.sources.tidy import read_file_log, read_tidy
from tests.helpers import (
    assert_rows,
    cases,
    make_docket,
    listed,
    outcomes,
    count_rows_written,
    write_tidy_file,
    stopped_before_commit,
    unreadable,
    write_lines,
)


@pytest.fixture
def run(raw, tidy, store):
    return lambda: load.load_raw(str(raw), str(tidy), store)


def test_incremental_load_reads_only_new_files_and_matches_full_load(
    spark, run, raw, tidy, store, tmp_path
):
    write_lines(raw / "dockets_m.jsonl", make_docket(1), make_docket(2), "not json")
    write_tidy_file(tidy / "dockets_n.parquet", case_id=[2, 3, None])
    run()
    ingest.ingest(str(tidy), reference_store := Store(spark, str(tmp_path / "twin")))

    with unreadable(
        *raw.iterdir(), *tidy.glob("*.parquet"), *tidy.glob("version=*/part-*")
    ):
        write_lines(
            raw / "dockets_a.jsonl",
            make_docket(2, "later"),
            make_docket(4),
            make_docket(None),
        )
        run()
    assert_rows(
        store.load_log.read().filter("load_no = 2"),
        "file_name inserted",
        ("dockets_a.jsonl", 1),
    )
    assert_rows(
        store.cases.read(),
        "*",
        *listed(load.load_raw(str(raw), str(tidy), reference_store, full=True)),
    )
    assert_rows(
        ingest.get_last_load_status(store),
        "*",
        *listed(ingest.get_last_load_status(reference_store)),
    )


def test_load_without_changes_reads_no_input_files_and_writes_no_rows(
    run, raw, tidy, store, tmp_path, six_outcomes
):
    store.outcomes.replace(six_outcomes.filter("case_id = 4"))
    write_lines(raw / "dockets_a.jsonl", make_docket(4), "not json")
    run()
    rows_written_before = count_rows_written(str(tmp_path), "*")
    with unreadable(*raw.iterdir(), *tidy.glob("version=*/part-*")):
        run()
    assert count_rows_written(str(tmp_path), "*") == rows_written_before
    assert_rows(
        ingest.get_last_load_status(store),
        "*",
        ("dockets_a.jsonl", "loaded", 2, 1, 1, 0, 0),
    )


@pytest.mark.parametrize("stop_at", ["tidy files", "load_log"])
def test_retried_load_drops_stale_tidy_rows_of_rewritten_emptied_and_deleted_files(
    spark, run, raw, tidy, store, stop_at
):
    for case_id, name in enumerate(["kept", "rewritten", "emptied", "deleted"]):
        write_lines(raw / f"dockets_{name}.jsonl", make_docket(case_id), landed=1000)
    run()
    write_lines(raw / "dockets_rewritten.jsonl", make_docket(7), landed=2000)
    write_lines(raw / "dockets_emptied.jsonl")
    (raw / "dockets_deleted.jsonl").unlink()
    with stopped_before_commit(stop_at):
        run()
    assert_rows(run(), "case_id load_no", (0, 1), (1, 1), (2, 1), (3, 1), (7, 2))
    assert_rows(read_tidy(spark, str(tidy)), "case_id", 0, 7)
    changes_df = (
        read_file_log(spark, str(tidy)).filter("run_no > 1").orderBy("file_name")
    )
    assert listed(changes_df, "change tidy_rows") == [
        ("deleted", 0),
        ("rewritten", 0),
        ("rewritten", 1),
    ]
    load_log_df = store.load_log.read().filter("load_no = 2").orderBy("file_name")
    assert listed(load_log_df, "status inserted") == [
        ("deleted", 0),
        ("skipped", 0),
        ("loaded", 1),
    ]
    assert ingest.get_last_load_status(store).count() == 3


def test_labels_and_win_rates_refresh_only_on_relevant_changes(run, raw, store):
    store.cases.replace(cases("case_id judge_id", (1, 10)))
    store.outcomes.replace(outcomes("case_id outcome win_bool", (3, "winner", True)))
    run()
    write_lines(raw / "dockets_a.jsonl", make_docket(2))
    with mock.patch.object(
        upkeep,
        "judge_win_rates",
        side_effect=AssertionError("Nothing decided has changed."),
    ):
        run()
    write_lines(raw / "dockets_b.jsonl", make_docket(3))
    assert_rows(run().filter("win_bool"), "case_id")
    assert_rows(store.judge_win_rates.read(), "judge_id", None)
    ingest.load_delivery(
        outcomes("case_id outcome win_bool", (1, "winner", True)), store, "outcomes"
    )
    assert_rows(run().filter("win_bool"), "case_id", 1, 3)
    assert_rows(store.judge_win_rates.read(), "judge_id", None, 10)
