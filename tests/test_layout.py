"""Tests for the storage layout: reads do not shuffle stored rows, and selective queries skip most data."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketmill import CaseSlice, filesystem
from docketmill.jobs import compaction, lookup, upkeep
from docketmill.sources import keyed_tables
from docketmill.sources.keyed_tables import KeySet
from docketmill.streaming.batches import RunningTotals
from tests.helpers import (
    assert_rows,
    cases,
    day,
    filings,
    listed,
    get_physical_plan,
    rows_scanned,
    settings,
    stopped_before_commit,
    table,
)

CASES, ENTRIES = 40_000, 60_000


def ids(*case_ids: int) -> KeySet:
    return KeySet(table(zip(case_ids), case_id="bigint"))


def list_part_files(directory: str) -> list[Path]:
    return sorted(Path(directory).rglob("part-*.parquet"))


@pytest.fixture
def many_cases(spark):
    """Return cases whose IDs are uncorrelated with date, court and code, so no ID range can be pruned."""
    return spark.range(CASES).selectExpr(
        "2 * id AS case_id",
        "'c' || pmod(hash(id, 1), 50) AS court_slug",
        "date_add(DATE '2015-01-01', pmod(hash(id, 2), 730)) AS filing_date",
        "100 + pmod(hash(id, 3), 80) AS nature_of_suit_numeric",
    )


@pytest.fixture
def many_entries(spark, monkeypatch):
    """Return skewed filings: a third belong to case 0, and a few have a null case ID."""
    monkeypatch.setattr(keyed_tables, "LEAST_SPREAD_ROWS", 100)
    case_id_expr = f"CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 0 THEN 2 * (id % {CASES}) END AS case_id"
    return spark.range(ENTRIES).selectExpr("id AS filing_id", case_id_expr)


@pytest.mark.parametrize("adopted", [False, True])
def test_reads_do_not_shuffle_after_bulk_delete(
    store, tmp_path, many_cases, many_entries, no_broadcast, adopted
):
    store.cases.replace(many_cases)
    if adopted:
        many_entries.write.parquet(str(tmp_path / "filings.parquet"))
        store.adopt(str(tmp_path), "filings")
    else:
        store.filings.append(many_entries)
    store.filings.append(
        appended_df := filings(
            "filing_id case_id", *((-n, 2 * n) for n in range(1, 50))
        )
    )
    for year in (2015, 2016):
        upkeep.delete_cases(
            store, CaseSlice(day(f"{year}-01-01"), day(f"{year}-09-30"))
        )
        assert "Exchange" not in get_physical_plan(
            store.filings.read()
        ) + get_physical_plan(store.cases.read())
    assert store.filings.live()[-1].mode == "amend"
    remaining_ids = {
        None,
        *listed(many_cases.filter("month(filing_date) > 9"), "case_id"),
    }
    expected = [
        row
        for df in (many_entries, appended_df)
        for row in listed(df, "filing_id case_id")
        if row[1] in remaining_ids
    ]
    assert sorted(listed(store.filings.read(), "filing_id case_id")) == sorted(expected)


def test_skewed_key_is_spread_across_buckets_and_supports_lookup_and_delete(
    spark, store, many_entries, no_broadcast
):
    store.filings.replace(many_entries)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_part_files(store.filings.path)
        )
        < ENTRIES / 3
    )
    matched_df = store.filings.matching(KeySet(spark.range(0, 30_000).toDF("case_id")))
    assert not re.search(
        r"Exchange hashpartitioning\((bucket_key|case_id)",
        get_physical_plan(matched_df),
    )
    assert matched_df.count() == many_entries.filter("case_id < 30000").count()
    assert store.filings.matching(ids(0, 2)).count() == ENTRIES // 3 + 2
    store.filings.amend(
        remove=cases("case_id", (0,)), add=filings("filing_id case_id", (-1, 0))
    )
    assert_rows(store.filings.matching(ids(0, 2)), "filing_id", -1, 1, CASES + 1)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_individual_rows_can_be_deleted_and_reinserted(store, threshold):
    store.filings.append(filings("filing_id case_id", (1, 7), (2, 7), (3, None)))
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        store.filings.remove_rows(filings("filing_id", (1,), (3,)))
        store.filings.append(filings("filing_id case_id", (1, 8)))
        assert_rows(store.filings.read(), "filing_id case_id", (2, 7), (1, 8))


def test_key_lookup_skips_most_rows_after_appends(store, many_cases, many_entries):
    store.cases.replace(many_cases)
    store.filings.replace(many_entries)
    compaction.compact(store)
    store.cases.append(many_cases.withColumn("case_id", many_cases.case_id + 1))
    store.filings.append(filings("filing_id case_id", (-1, 2), (-2, 10**6)))
    assert rows_scanned(store.cases.matching(ids(*range(2, 5000, 200)))) < CASES / 5
    assert rows_scanned(store.filings.matching(ids(2, 4, 70_000))) < ENTRIES / 20
    records_df = lookup.case_records(store, [2, 2, 10**6])
    expected_entries = [("entry", filing_id) for filing_id in (-1, 1, CASES + 1)]
    assert_rows(
        records_df, "kind record_id", ("case", 2), *expected_entries, ("missing", None)
    )


def test_small_batch_skips_most_stored_and_ledger_keys(store, many_cases):
    totals = RunningTotals(store, "totals", {"court_slug": "string"}, ["total"])
    for partition in range(8):
        for target_table in (store.cases, totals.ledger):
            target_table.append(
                many_cases.filter(f"pmod(hash(case_id), 8) = {partition}")
            )
    batch_keys = ids(500, *range(1, 2 * CASES, 202))
    for existing_ids_df in (
        store.known_ids(batch_keys),
        totals.ledger.near(batch_keys),
    ):
        assert (
            listed(existing_ids_df, "case_id") == [500]
            and rows_scanned(existing_ids_df) < CASES / 6
        )


def test_code_court_and_date_filters_skip_most_row_groups_after_compaction(
    store, many_cases
):
    store.cases.replace(many_cases)
    slices = [
        CaseSlice(codes=[140]),
        CaseSlice(courts=["c7"]),
        CaseSlice(day("2015-03-02"), day("2015-03-08")),
    ]
    assert rows_scanned(slices[0].apply(store.cases.read())) == CASES
    compaction.compact(store)
    for case_slice in slices:
        assert rows_scanned(case_slice.apply(store.cases.read())) < 0.4 * CASES
        assert (
            case_slice.apply(store.cases.read()).count()
            == case_slice.apply(many_cases).count()
        )


def test_compaction_recovers_from_failure_and_deletes_only_current_run_files(
    store, ten_cases, monkeypatch
):
    previous_run_version = store.cases.replace(ten_cases)
    monkeypatch.setattr(filesystem, "_made_in_this_run", set())
    entries = [(1, 1), (1, 1), (2, None), (3, 99)]
    store.filings.replace(filings("filing_id case_id", *entries, (4, 8)))
    upkeep.delete_cases(store, CaseSlice(courts=["okd"]))
    with stopped_before_commit("filings"):
        compaction.compact(store)
    assert store.cases.read().count() == 9 and store.filings.read().count() == 4

    report = {row.table_name: row for row in compaction.compact(store).collect()}
    assert_rows(store.filings.read(), "filing_id case_id", *entries)
    assert "Join" not in get_physical_plan(store.filings.read()) + get_physical_plan(
        store.cases.read()
    )
    assert store.superseded() == [
        f"file:{previous_run_version.path}"
    ] and list_part_files(previous_run_version.path)
    assert report["cases"].bytes_to_free > 0 == report["filings"].bytes_to_free
    assert (
        report["filings"].bytes_freed
        > report["filings"].bytes_before
        > report["filings"].bytes_after
        > 0
    )
