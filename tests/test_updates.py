"""Test that incremental upserts and backfills read only changed files and match the output of a full run."""

from __future__ import annotations

import os
import random

import pytest

from docketmill import Store
from docketmill.jobs import duplicates, updates, upkeep
from docketmill.schemas import CASES
from docketmill.sources.tidy import read_tidy
from docketmill.streaming import batches
from tests.helpers import (
    assert_rows,
    cases,
    make_docket,
    listed,
    outcomes,
    write_tidy_file,
    stopped_before_commit,
    unreadable,
    write_lines,
)

_CASE_COLUMNS = " ".join(CASES)


@pytest.fixture
def twin(spark, tmp_path) -> Store:
    """Return a second store for the full run used as a baseline."""
    return Store(spark, str(tmp_path / "twin"))


def land_tidy_file(tidy_dir, name: str, mtime: int, **columns) -> None:
    write_tidy_file(file := tidy_dir / f"dockets_{name}.parquet", **columns)
    os.utime(file, (mtime, mtime))


@pytest.mark.parametrize("stop_at", ["store/cases", "upsert_ledger", "upserted_files"])
def test_interrupted_out_of_order_upserts_match_full_run(
    spark, tidy, store, twin, stop_at
):
    land_tidy_file(
        tidy, "a", 2000, case_id=[1, 2, 2], docket_number=["a", "early", "a"]
    )
    assert updates.upsert_tidy(str(tidy), store) == 2
    land_tidy_file(tidy, "older", 1000, case_id=[1, 3, None], docket_number="older")
    land_tidy_file(
        tidy,
        "newer",
        3000,
        case_id=[2, 1],
        docket_number="newer",
        closing_date=["2015-02-03", "2015-02-30"],
    )
    with unreadable(tidy / "dockets_a.parquet"):
        with stopped_before_commit(stop_at):
            updates.upsert_tidy(str(tidy), store)
        updates.upsert_tidy(str(tidy), store)
    with unreadable(*tidy.iterdir()):
        assert updates.upsert_tidy(str(tidy), store) == 0
    assert_rows(
        store.cases.read(),
        "case_id docket_number",
        (1, "a"),
        (2, "newer"),
        (3, "older"),
    )
    assert_rows(
        store.cases.read(),
        _CASE_COLUMNS,
        *listed(upkeep.upsert_cases(read_tidy(spark, str(tidy)), twin), _CASE_COLUMNS),
    )
    assert_rows(
        store.quarantine("cases").read(), "*", *listed(twin.quarantine("cases").read())
    )


def test_only_full_run_restores_deleted_cases_and_merged_cases_stay_merged(tidy, store):
    land_tidy_file(
        tidy, "a", 2000, case_id=[1, 2, 3], docket_number=["same", "same", "other"]
    )
    updates.upsert_tidy(str(tidy), store)
    duplicates.merge_duplicates(store)
    store.cases.amend(remove=cases("case_id", (3,)))
    land_tidy_file(tidy, "older", 1000, case_id=[3])
    land_tidy_file(tidy, "newer", 3000, case_id=[2])
    assert updates.upsert_tidy(str(tidy), store) == 0
    assert updates.upsert_tidy(str(tidy), store, full=True) == 1
    assert_rows(store.cases.read(), "case_id docket_number", (1, "same"), (3, "other"))


def test_late_arriving_case_is_backfilled_without_rereading_files(raw, store):
    store.cases.replace(cases("case_id cause", (1, "stored")))
    store.outcomes.replace(
        outcomes(
            "case_id outcome outcome_date win_bool", (2, "winner", "2015-01-11", True)
        )
    )
    write_lines(
        raw / "dockets_a.jsonl",
        make_docket(1, cause="no", case_name="one"),
        make_docket(2, assigned_to={"id": 7}),
    )
    write_lines(raw / "dockets_b.jsonl", make_docket(2, cause="withdrawn"), landed=1000)
    with stopped_before_commit("backfilled_files"):
        updates.backfill_raw_incremental(str(raw), store)
    write_lines(raw / "dockets_b.jsonl", make_docket(2, case_name="two"), landed=2000)
    assert updates.backfill_raw_incremental(str(raw), store) == 1
    store.cases.append(cases("case_id", (2,)))
    with unreadable(*raw.iterdir()):
        assert [
            updates.backfill_raw_incremental(str(raw), store) for _ in range(2)
        ] == [1, 0]
    assert_rows(
        store.cases.read(),
        "case_id cause case_name judge_id",
        (1, "stored", "one", None),
        (2, None, "two", 7),
    )
    assert_rows(store.judge_win_rates.read(), "judge_id win_rate", (7, 1.0))


def test_incremental_backfill_matches_full_backfill_as_files_change(
    raw, store, twin, monkeypatch
):
    monkeypatch.setattr(batches, "MOST_LEDGER_VERSIONS", 3)
    rng = random.Random(4)
    mtimes = rng.sample(range(1000, 9000), 12)

    def make_random_docket(marker: int) -> dict:
        details = {
            "cause": f"cause {marker}",
            "case_name": f"name {marker}",
            "assigned_to": {"id": marker},
        }
        return make_docket(
            rng.randrange(24),
            **dict(rng.sample(list(details.items()), rng.randrange(3))),
        )

    for step in range(4):
        for name in rng.sample("abcde", 3):
            lines = [make_random_docket(rng.randrange(10**6)) for _ in range(15)]
            write_lines(raw / f"dockets_{name}.jsonl", *lines, landed=mtimes.pop())
        rng.choice(sorted(raw.iterdir())).unlink()
        for target_store in (store, twin):
            target_store.cases.append(
                cases("case_id", *((case_id,) for case_id in range(step, 24, 4)))
            )
        filled_count = updates.backfill_raw_incremental(str(raw), store)
        expected_df = upkeep.backfill_from_raw(str(raw), twin)
        assert filled_count == expected_df.filter("filled > 0").count() > 0
        assert_rows(
            store.cases.read(), _CASE_COLUMNS, *listed(twin.cases.read(), _CASE_COLUMNS)
        )
