from __future__ import annotations

import pytest

from docketmill import CaseSlice
from docketmill.jobs import duplicates, ingest, load, upkeep
from docketmill.jobs.transform import transform
from docketmill.schemas import ORIGIN, TIDY_DOCKET
from docketmill.sources.tidy import read_tidy
from docketmill.streaming.ingest import ingest_landed_files
from tests.helpers import (
    assert_rows,
    cases,
    day,
    make_docket,
    filings,
    frame,
    listed,
    outcomes,
    parties,
    count_rows_written,
    stopped_before_commit,
    write_lines,
)


def test_sync_propagates_null_labels_and_writes_only_changed_cases(store):
    existing_rows = [
        (1, "2014-01-01", True, "a"),
        (2, "2014-01-01", True, "b"),
        (3, None, False, "c"),
    ]
    store.cases.replace(cases("case_id filing_date win_bool cause", *existing_rows))
    store.outcomes.replace(
        outcomes("case_id win_bool", (1, None), (3, False), (9, True))
    )
    assert_rows(
        upkeep.sync_win_labels(store).filter("changed"), "*", (1, True, None, True)
    )
    assert_rows(
        store.cases.read(),
        "case_id win_bool cause",
        (1, None, "a"),
        (2, True, "b"),
        (3, False, "c"),
    )
    assert upkeep.sync_win_labels(store).filter("changed").count() == 0
    assert count_rows_written(store.cases.path, "*-amend") == 2


def test_win_rate_refresh_is_atomic(store, ten_cases, six_outcomes):
    store.cases.replace(ten_cases)
    store.outcomes.replace(six_outcomes)
    initial_rates = [
        (10, 2015, 0.5),
        (None, 2015, 0.0),
        (20, 2016, 1.0),
        (None, None, 1.0),
    ]
    assert_rows(upkeep.refresh_win_rates(store), "*", *initial_rates)
    store.outcomes.replace(six_outcomes.filter("case_id = 1"))
    with stopped_before_commit("judge_win_rates"):
        upkeep.refresh_win_rates(store)
    assert_rows(store.judge_win_rates.read(), "*", *initial_rates)
    assert_rows(upkeep.refresh_win_rates(store), "*", (10, 2015, 1.0))


def test_upsert_overwrites_dates_and_preserves_other_columns(store):
    existing_rows = [(1, "2014-01-01", "2014-02-01", 7), (2, None, None, 8)]
    store.cases.replace(
        cases("case_id filing_date closing_date judge_id", *existing_rows)
    )
    staged_df = frame(
        ORIGIN | TIDY_DOCKET,
        "row_id case_id filing_date",
        (1, 1, "2014-01-01"),
        (2, 1, "2015-01-01"),
        (3, 1, "bad"),
        (4, 2, None),
        (5, 3, None),
    ).fillna({"url": "/docket/", "court_slug": "dcd", "file_name": "dockets_a.parquet"})
    with stopped_before_commit("store/cases"):
        upkeep.upsert_cases(staged_df, store)
    assert_rows(
        upkeep.upsert_cases(staged_df, store),
        "case_id filing_date closing_date judge_id action",
        (1, "2015-01-01", None, 7, "updated"),
        (2, None, None, 8, "unchanged"),
        (3, None, None, None, "inserted"),
    )
    assert_rows(upkeep.upsert_cases(staged_df, store), "action", *["unchanged"] * 3)
    assert_rows(
        store.cases.read(),
        "case_id source_file",
        (1, None),
        (2, None),
        (3, "dockets_a.parquet"),
    )
    assert_rows(store.quarantine("cases").read(), "reason", "bad_filing_date")


@pytest.mark.parametrize("step", ["parties", "cases"])
def test_interrupted_delete_leaves_no_orphans_and_completes_on_rerun(store, step):
    existing_rows = [(1, "2012-01-01"), (2, "2013-01-01"), (3, "2014-01-01"), (4, None)]
    store.cases.replace(cases("case_id filing_date", *existing_rows))
    store.outcomes.replace(outcomes("case_id", (2,)))
    store.filings.replace(
        filings("filing_id case_id", (1, 1), (2, 1), (3, 2), (4, None), (5, 99))
    )
    store.parties.replace(parties("party_id case_id", (1, 1), (2, 3)))
    delete_slice = CaseSlice(end=day("2013-12-31"))
    with stopped_before_commit(step):
        upkeep.delete_cases(store, delete_slice)
    assert_rows(store.cases.read(), "case_id", 1, 2, 3, 4)
    assert_rows(
        upkeep.delete_cases(store, delete_slice),
        "case_id status",
        (1, "deleted"),
        (2, "blocked"),
    )
    assert_rows(upkeep.delete_cases(store, delete_slice), "*", (2, "blocked", 0, 0))
    assert_rows(store.cases.read(), "case_id", 2, 3, 4)
    assert_rows(store.filings.read(), "filing_id", 3, 4, 5)
    assert_rows(store.parties.read(), "party_id", 2)


def test_deleting_one_case_writes_one_row_per_table(store):
    store.cases.replace(
        cases(
            "case_id court_slug", *((n, "okd" if n == 7 else "dcd") for n in range(50))
        )
    )
    store.filings.replace(
        filings("filing_id case_id", *((n, n % 50) for n in range(200)))
    )
    store.parties.replace(
        parties("party_id case_id", *((n, n % 50) for n in range(100)))
    )
    upkeep.delete_cases(store, CaseSlice(courts=["okd"]))
    tables = store.cases, store.filings, store.parties
    assert [table.read().count() for table in tables] == [49, 196, 98]
    assert [count_rows_written(table.path, "version=000002-*") for table in tables] == [
        1,
        1,
        1,
    ]


def test_upsert_prefers_latest_landed_file_regardless_of_name(spark, store, raw, tidy):
    write_lines(
        raw / "dockets_dcd_2020-01-06_2020-01-13.jsonl",
        make_docket(2),
        make_docket(1),
        landed=1000,
    )
    write_lines(
        raw / "dockets_dcd_2020-01-01_2021-01-01.jsonl",
        make_docket(1, date_terminated="2020-06-01"),
        landed=2000,
    )
    merged_df = upkeep.upsert_cases(transform(spark, str(raw), str(tidy)), store)
    assert_rows(merged_df, "case_id closing_date", (1, "2020-06-01"), (2, None))


def test_backfill_fills_nulls_with_latest_valid_value_and_is_idempotent(store, raw):
    store.cases.replace(cases("case_id cause", (1, "stored"), (2, None)))
    store.outcomes.replace(outcomes("case_id outcome win_bool", (1, "winner", True)))
    earlier_docket = {
        "id": 1,
        "cause": "new",
        "case_name": "old",
        "assigned_to": {"id": 4},
    }
    write_lines(raw / "dockets_z.jsonl", earlier_docket, landed=1)
    write_lines(
        raw / "dockets_a.jsonl",
        {"id": 1, "case_name": "", "assigned_to": {"id": "5"}},
        {"id": 2, "cause": 7},
    )
    for filled_count in (2, 0):
        expected = (1, "stored", "", 4, filled_count), (2, None, None, None, 0)
        assert_rows(upkeep.backfill_from_raw(str(raw), store), "*", *expected)
    assert_rows(store.judge_win_rates.read(), "*", (4, None, 1.0))


@pytest.mark.parametrize("step", ["parties", "store/cases"])
def test_interrupted_merge_loses_no_data_and_later_merges_are_transitive(store, step):
    store.cases.replace(
        cases(
            "case_id docket_number",
            (1, "CV-1"),
            (2, " cv-1"),
            (3, "cv-1"),
            (4, ""),
            (5, ""),
        )
    )
    store.outcomes.replace(
        outcomes(
            "case_id outcome outcome_date",
            (1, "undated", None),
            (3, "latest", "2015-01-01"),
        )
    )
    store.filings.replace(
        filings("filing_id case_id", (1, 1), (2, 2), (2, 2), (3, None), (4, 99))
    )
    store.parties.replace(parties("party_id case_id", (1, 3), (2, 4)))
    with stopped_before_commit(step):
        duplicates.merge_duplicates(store)
    assert store.cases.read().count() == store.filings.read().count() == 5
    unmerged_rows = [(4, [], 0, 1, None, None), (5, [], 0, 0, None, None)]
    for _ in range(2):
        duplicates.merge_duplicates(store)
    assert sorted(listed(duplicates.build_merge_report(store))) == [
        (1, [2, 3], 3, 1, 3, "latest"),
        *unmerged_rows,
    ]
    assert_rows(store.filings.read(), "case_id", 1, 1, 1, None, 99)
    assert (
        store.quarantine("cases").read().count(),
        store.quarantine("outcomes").read().count(),
    ) == (2, 1)

    store.cases.append(cases("case_id docket_number", (0, "cv-1")))
    duplicates.merge_duplicates(store)
    assert sorted(listed(duplicates.build_merge_report(store))) == [
        (0, [1, 2, 3], 3, 1, 3, "latest"),
        *unmerged_rows,
    ]


def test_merged_id_is_not_reinserted_and_child_rows_map_to_surviving_case(
    spark, store, raw, tidy
):
    store.cases.replace(
        cases(
            "case_id docket_number", (1, "cv-1"), (2, "cv-1"), (3, "cv-3"), (4, "cv-3")
        )
    )
    store.outcomes.replace(outcomes("case_id outcome", (3, "own")))
    duplicates.merge_duplicates(store)
    write_lines(raw / "dockets_a.jsonl", make_docket(2), make_docket(5))
    assert_rows(load.load_raw(str(raw), str(tidy), store), "case_id", 1, 3, 5)
    assert_rows(ingest_landed_files(str(raw), store), "case_id", 1, 3, 5)
    assert_rows(
        upkeep.upsert_cases(read_tidy(spark, str(tidy)), store), "case_id", 1, 3, 5
    )
    assert_rows(
        ingest.load_delivery(filings("filing_id case_id", (7, 2)), store, "filings"),
        "case_id",
        1,
    )
    outcomes_df = ingest.load_delivery(
        outcomes("case_id outcome", (2, "inherited"), (4, "surplus")), store, "outcomes"
    )
    assert_rows(outcomes_df, "case_id outcome", (1, "inherited"), (3, "own"))
    assert_rows(store.quarantine("outcomes").read(), "reason", "surplus_outcome")
