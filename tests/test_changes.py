"""Test the store's change feed and check that incremental updates scan few unchanged rows."""

from __future__ import annotations

import random
from unittest import mock

import pytest

from docketmill import CaseSlice, cli
from docketmill.jobs import compaction, duplicates, upkeep
from docketmill.jobs.changes import get_case_changes
from docketmill.operators.judges import judge_win_rates
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.results import read_published
from tests.helpers import (
    assert_rows,
    cases,
    listed,
    outcomes,
    rows_scanned,
    stopped_before_commit,
    table,
)

NUM_STORED_CASES = 40_000

_WIN_COUNT_COLUMNS = "judge_id filing_year total_cases wins win_rate"
_OUTCOME_COLUMNS = "case_id outcome outcome_date win_bool"


def forbid_full_recompute():
    return mock.patch.object(
        upkeep,
        "refresh_win_rates",
        side_effect=AssertionError("The store was recounted."),
    )


def assert_win_rates_match_recompute(store) -> None:
    recomputed_df = judge_win_rates(store.cases.read(), store.outcomes.read())
    assert_rows(
        store.judge_win_counts.read(),
        _WIN_COUNT_COLUMNS,
        *listed(recomputed_df, _WIN_COUNT_COLUMNS),
    )


def rewrite(target_table, updates_df) -> None:
    target_table.amend(remove=updates_df, add=updates_df)


@pytest.fixture
def counted(store, ten_cases, six_outcomes):
    store.cases.replace(ten_cases)
    store.outcomes.replace(six_outcomes)
    upkeep.refresh_win_rates(store)
    return store


def test_compaction_preserves_net_changes(store):
    columns = "case_id docket_number judge_id cause"
    store.cases.replace(
        cases(
            columns, *((n, "same" if n > 3 else str(n), 10, None) for n in range(1, 6))
        )
    )
    store.cases.append(cases("case_id", (6,), (7,)))
    rewrite(store.cases, cases(columns, (1, "1", None, "new"), (2, "2", 20, None)))
    store.cases.amend(
        remove=cases("case_id", (2,), (3,), (7,)),
        add=cases(columns, (2, "2", 10, None)),
    )
    duplicates.merge_duplicates(store)
    for _ in range(2):
        assert listed(
            get_case_changes(store, 1).orderBy("case_id"),
            "case_id change judge_id differing kept_case_id",
        ) == [
            (1, "updated", None, ["cause", "judge_id"], None),
            (3, "deleted", 10, [], None),
            (5, "merged", 10, [], 4),
            (6, "inserted", None, [], None),
        ]
        store.cases.compact()
    assert_rows(
        get_case_changes(store, 1, 2),
        "case_id change",
        (6, "inserted"),
        (7, "inserted"),
    )
    assert_rows(get_case_changes(store, 0), "case_id", 1, 2, 4, 6)


def test_unavailable_version_raises_instead_of_returning_partial_changes(store):
    store.cases.replace(cases("case_id", (1,)))
    store.cases.append(cases("case_id", (2,)))
    compaction.compact(store)
    store.cases.append(cases("case_id", (3,)))
    assert_rows(get_case_changes(store, 2), "case_id change", (3, "inserted"))
    assert store.cases.keys_changed_since(1) is None
    for version in (1, 9):
        with pytest.raises(LookupError, match=f"Version {version}"):
            get_case_changes(store, version)
    with pytest.raises(ValueError, match="comes after"):
        get_case_changes(store, 4, 3)


def test_changes_command_prints_version_to_resume_from(spark, store, tmp_path, capsys):
    store.cases.replace(cases("case_id", (1,)))
    store.cases.append(cases("case_id", (2,)))
    cli.main(
        [
            "changes",
            "--store",
            store.path,
            "--since",
            "1",
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert capsys.readouterr().out.split() == ["2"]
    assert_rows(
        read_published(spark, str(tmp_path / "out")), "case_id change", (2, "inserted")
    )


def test_incremental_win_rates_match_full_recompute_after_random_changes(counted):
    rng = random.Random(5)
    for step in range(3):
        reassigned_ids, outcome_case_ids = rng.sample(range(1, 13), 5), rng.sample(
            range(1, 13), 5
        )
        cases_df = cases(
            "case_id judge_id",
            *((n, rng.choice([10, 30, None])) for n in reassigned_ids),
        )
        results = [
            (
                rng.choice(["2015-05-01", "2017-05-01", None]),
                rng.choice([True, False, None]),
            )
            for _ in outcome_case_ids
        ]
        outcomes_df = outcomes(
            _OUTCOME_COLUMNS,
            *(
                (n, "winner" if n % 5 else None, *result)
                for n, result in zip(outcome_case_ids, results)
            ),
        )
        counted.cases.amend(
            remove=cases_df, add=cases_df.filter(f"case_id <> {reassigned_ids[0]}")
        )
        if step == 1:
            counted.cases.compact()
            counted.outcomes.compact()
        counted.outcomes.amend(
            remove=outcomes_df,
            add=outcomes_df.filter(f"case_id <> {outcome_case_ids[0]}"),
        )
        with forbid_full_recompute():
            upkeep.refresh_stale_win_rates(counted)
        assert_win_rates_match_recompute(counted)


def test_retrying_interrupted_refresh_is_idempotent_and_drops_empty_groups(counted):
    rewrite(counted.cases, cases("case_id judge_id", (6, 10)))
    with stopped_before_commit("judge_win_rates"):
        upkeep.refresh_stale_win_rates(counted)
    with forbid_full_recompute():
        upkeep.refresh_stale_win_rates(counted)
        upkeep.refresh_stale_win_rates(counted)
    assert_rows(
        counted.judge_win_counts.read().filter("filing_year = 2016"),
        _WIN_COUNT_COLUMNS,
        (10, 2016, 1, 1, 1.0),
    )


@pytest.mark.parametrize("lost", ["earlier rows", "counts"])
def test_win_rates_are_recomputed_when_incremental_state_is_missing(counted, lost):
    rewrite(counted.cases, cases("case_id judge_id", (6, 10)))
    if lost == "counts":
        counted.judge_win_rates.replace(
            counted.judge_win_rates.read(), counted.judge_win_rates.last_tag()
        )
    else:
        compaction.compact(counted)
    upkeep.refresh_stale_win_rates(counted)
    assert_win_rates_match_recompute(counted)


def test_compaction_does_not_trigger_recompute_or_full_label_sync(counted):
    upkeep.sync_changed_labels(counted)
    upkeep.refresh_stale_win_rates(counted)
    compaction.compact(counted)
    with forbid_full_recompute(), mock.patch.object(
        upkeep, "merge_win_labels", wraps=upkeep.merge_win_labels
    ) as merge_spy:
        upkeep.sync_changed_labels(counted)
        upkeep.refresh_stale_win_rates(counted)
    assert all(df.isEmpty() for df in merge_spy.call_args.args)
    assert_win_rates_match_recompute(counted)


def test_incremental_refresh_and_small_delete_avoid_full_scan(spark, store):
    ids_df = spark.range(NUM_STORED_CASES).withColumnRenamed("id", "case_id")
    store.cases.replace(
        ids_df.selectExpr(
            "*",
            "case_id % 7 AS judge_id",
            "if(case_id = 9, 'rare', 'dcd') AS court_slug",
        )
    )
    store.outcomes.replace(
        ids_df.filter("case_id <> 9").selectExpr(
            "*", "'winner' AS outcome", "case_id < 99 AS win_bool"
        )
    )
    store.filings.replace(ids_df.selectExpr("*", "case_id AS filing_id"))
    compaction.compact(store)
    upkeep.refresh_win_rates(store)

    rewrite(store.cases, cases("case_id judge_id", (5, 99)))
    with mock.patch.object(
        upkeep, "corrected_win_rates", wraps=upkeep.corrected_win_rates
    ) as correction_spy:
        upkeep.refresh_stale_win_rates(store)
    assert sum(map(rows_scanned, correction_spy.call_args.args)) < NUM_STORED_CASES / 20
    assert_win_rates_match_recompute(store)

    with mock.patch.object(
        upkeep, "plan_deletion", wraps=upkeep.plan_deletion
    ) as deletion_spy:
        assert_rows(
            upkeep.delete_cases(store, CaseSlice(courts=["rare"])),
            "*",
            (9, "deleted", 1, 0),
        )
    assert (
        sum(map(rows_scanned, deletion_spy.call_args.args[1:])) < NUM_STORED_CASES / 20
    )


def test_small_quarantine_insert_avoids_full_scan(spark, store):
    quarantine = store.quarantine("cases")
    quarantine.add(spark.range(NUM_STORED_CASES).selectExpr("id", "'bad' AS reason"))
    quarantine.compact()
    scanned_row_counts = []
    original_matching = quarantine.matching

    def matching_spy(keys: KeySet):
        scanned_row_counts.append(rows_scanned(existing_df := original_matching(keys)))
        return existing_df

    with mock.patch.object(quarantine, "matching", matching_spy):
        quarantine.add(
            table([(7, "bad"), (7, "worse"), (-1, "bad")], id="bigint", reason="string")
        )
    assert (
        0 < sum(scanned_row_counts) < NUM_STORED_CASES / 20
        and quarantine.read().count() == NUM_STORED_CASES + 2
    )

    versions_before = quarantine.versions()
    quarantine.add(table([(8, None)], id="bigint", reason="string"))
    assert quarantine.versions() == versions_before
