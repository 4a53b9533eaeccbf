from __future__ import annotations

from datetime import date
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketmill.jobs import ingest, load
from docketmill.sources.tidy import read_tidy
from tests.helpers import (
    assert_rows,
    cases,
    make_docket,
    filings,
    get_physical_plan,
    write_tidy_file,
    stopped_before_commit,
    write_lines,
)


def test_read_tidy_handles_inferred_types_and_either_nos_column(spark, tidy):
    write_tidy_file(
        tidy / "dockets_a.parquet",
        case_id=[1],
        nature_of_suit_numeric=pd.array([440], "Int16"),
        closing_date=[None],
    )
    write_tidy_file(
        tidy / "dockets_b.parquet",
        case_id=[2, None],
        nos_code=[110, None],
        closing_date=["2015-01-01", None],
    )
    write_tidy_file(tidy / "dockets_no_id.parquet", docket_number=["1:cv-1"])
    write_tidy_file(tidy / "other.parquet", case_id=[9])
    pd.DataFrame().to_parquet(tidy / "dockets_no_columns.parquet")
    (tidy / "dockets_no_bytes.parquet").touch()
    for name in ("dockets_folder.parquet", "dockets_unfinished.parquet"):
        spark.range(3, 4).toDF("case_id").write.parquet(str(tidy / name))
    (tidy / "dockets_unfinished.parquet/_SUCCESS").unlink()
    assert_rows(
        read_tidy(spark, str(tidy)),
        "file_name row_id case_id nature_of_suit_numeric closing_date",
        ("dockets_a.parquet", 0, 1, 440, None),
        ("dockets_b.parquet", 0, 2, 110, "2015-01-01"),
        ("dockets_b.parquet", 1, None, None, None),
        ("dockets_folder.parquet", 0, 3, None, None),
    )


def test_ingest_keeps_first_valid_record_and_is_idempotent(store, tidy):
    write_tidy_file(
        tidy / "dockets_a.parquet",
        case_id=[1, 2, 2, 2, None],
        closing_date=[None, "bad", "2015-02-02", None, None],
    )
    write_tidy_file(
        tidy / "dockets_b.parquet",
        case_id=[1, 3],
        closing_date=["2015-01-01", None],
        url=["/docket/", None],
    )
    assert [ingest.ingest(str(tidy), store) for _ in range(2)] == [2, 0]
    assert_rows(
        store.cases.read(), "case_id closing_date", (1, None), (2, "2015-02-02")
    )
    assert_rows(
        store.quarantine("cases").read(),
        "reason",
        "bad_closing_date",
        "null_case_id",
        "null_url",
    )


@pytest.mark.parametrize("step", ["store/cases", "quarantine/cases", "judge_win_rates"])
def test_restart_after_failure_does_not_lose_or_duplicate_cases(
    store, tidy, six_outcomes, step
):
    store.cases.replace(cases("case_id judge_id win_bool", (1, 10, False)))
    store.outcomes.replace(six_outcomes)
    write_tidy_file(tidy / "dockets_a.parquet", case_id=[1, 30, None])
    with stopped_before_commit(step):
        ingest.ingest(str(tidy), store)
    ingest.ingest(str(tidy), store)
    assert_rows(store.cases.read(), "case_id win_bool", (1, True), (30, None))
    assert_rows(store.judge_win_rates.read(), "*", (10, 2015, 1.0))
    assert_rows(store.quarantine("cases").read(), "reason copies", ("null_case_id", 1))


def test_load_stages_run_independently_and_unknown_stage_raises(store, raw, tidy):
    write_lines(raw / "dockets_a.jsonl", make_docket(1))
    assert load.load_raw(str(raw), str(tidy), store, ["transform"]).count() == 0
    assert_rows(
        load.load_raw("nowhere", str(tidy), store, ["ingest"]),
        "case_id source_file",
        (1, "dockets_a.jsonl"),
    )
    with pytest.raises(ValueError, match="fetch"):
        load.load_raw(str(raw), str(tidy), store, ["fetch"])


@pytest.mark.parametrize(
    ("faulty", "reason"),
    [("not json", "malformed_line"), (make_docket(None), "null_case_id")],
)
def test_strict_load_commits_no_cases_on_invalid_record(
    store, raw, tidy, faulty, reason
):
    write_lines(raw / "dockets_a.jsonl", make_docket(1), faulty)
    with pytest.raises(ValueError, match=f"dockets_a.jsonl .*{reason}"):
        load.load_raw(str(raw), str(tidy), store, strict=True)
    assert not store.cases.versions()


def test_load_delivery_enforces_primary_and_foreign_keys_after_restart(
    store, ten_cases
):
    store.cases.replace(ten_cases)
    delivery_df = filings(
        "filing_id case_id description",
        (1, 1, None),
        (1, 1, None),
        (2, 1, "a"),
        (2, 1, "A"),
        (3, 99, "a"),
        (3, 99, "a"),
        (4, None, "a"),
        (None, 1, "a"),
    )
    with stopped_before_commit("quarantine/filings"):
        ingest.load_delivery(delivery_df, store, "filings")
    assert_rows(
        ingest.load_delivery(delivery_df, store, "filings"),
        "filing_id case_id",
        (1, 1),
        (4, None),
    )
    assert_rows(
        store.quarantine("filings").read(),
        "reason copies",
        ("conflicting_rows", 1),
        ("conflicting_rows", 1),
        ("unknown_case", 2),
        ("null_filing_id", 1),
    )


def test_load_delivery_does_not_overwrite_existing_rows(store, ten_cases):
    store.cases.replace(ten_cases)
    ingest.load_delivery(
        filings("filing_id case_id description", (1, 1, "a"), (2, 1, None)),
        store,
        "filings",
    )
    second_delivery_df = filings(
        "filing_id case_id description", (1, 1, "b"), (2, 1, None), (3, 1, "c")
    )
    assert_rows(
        ingest.load_delivery(second_delivery_df, store, "filings"),
        "filing_id description",
        (1, "a"),
        (2, None),
        (3, "c"),
    )
    assert_rows(store.quarantine("filings").read(), "reason", "differs_from_stored")


def test_retry_orphans_loads_filing_once_parent_case_exists(store):
    ingest.load_delivery(
        filings("filing_id case_id entry_date", (1, 1, "2015-01-02"), (2, 2, None)),
        store,
        "filings",
    )
    store.cases.append(cases("case_id", (1,)))
    assert_rows(
        ingest.retry_orphans(store, "filings"),
        "filing_id case_id entry_date",
        (1, 1, "2015-01-02"),
    )


def test_load_courts_splits_on_commas_ignoring_quotes(store, tmp_path):
    court_file = tmp_path / "courts.csv"
    court_file.write_text(
        'slug,district,state\r\nDCD,"Columbia,DC,x\r\ndcd,Again,DC\r\n,No slug,XX\r\n\r\nokd\r\n'
    )
    for _ in range(2):
        assert_rows(
            ingest.load_courts(str(court_file), store),
            "*",
            ("dcd", '"Columbia', "DC"),
            ("okd", None, None),
        )
    assert_rows(
        store.quarantine("courts").read(),
        "reason",
        "repeated_slug",
        "empty_slug",
        "empty_slug",
    )


def test_load_log_records_every_file_and_retains_history(store, raw, tidy):
    write_lines(
        raw / "dockets_a.jsonl",
        make_docket(1),
        make_docket(1),
        make_docket(2, date_filed="bad"),
        "not json",
        "",
    )
    write_lines(raw / "dockets_blank.jsonl", " ")
    write_lines(raw / "dockets_empty.jsonl")
    write_lines(raw / "dockets_no_id.jsonl", {})
    write_tidy_file(tidy / "dockets_b.parquet", case_id=[1, 3])
    write_tidy_file(tidy / "dockets_no_id.parquet", docket_number=["1:cv-1"])
    load.load_raw(str(raw), str(tidy), store)
    skipped_status = ("skipped", 0, 0, 0, 0, 0)
    assert_rows(
        ingest.get_last_load_status(store),
        "*",
        ("dockets_a.jsonl", "loaded", 4, 1, 2, 1, 1),
        ("dockets_b.parquet", "loaded", 2, 0, 2, 0, 1),
        ("dockets_no_id.jsonl", "skipped", 1, 0, 1, 0, 0),
        ("dockets_no_id.parquet", *skipped_status),
        ("dockets_blank.jsonl", *skipped_status),
        ("dockets_empty.jsonl", *skipped_status),
    )
    assert ingest.ingest(str(tidy), store) == 0 and store.load_log.read().count() == 6
    assert_rows(ingest.get_last_load_status(store), "inserted", *[0] * 6)
    assert (
        ingest.ingest(str(tidy), store, full=True) == 0
        and store.load_log.read().count() == 12
    )


def test_read_tidy_preserves_row_order_across_row_groups(spark, tidy):
    pd.DataFrame({"case_id": range(100)}).to_parquet(
        tidy / "dockets_a.parquet", row_group_size=7
    )
    assert_rows(
        read_tidy(spark, str(tidy)), "row_id case_id", *zip(range(100), range(100))
    )


def test_read_tidy_uses_one_native_scan_per_schema(spark, tidy):
    for i in range(6):
        write_tidy_file(
            tidy / f"dockets_{i}.parquet", case_id=[i if i % 2 else float(i)]
        )
    staged_df = read_tidy(spark, str(tidy))
    plan = get_physical_plan(staged_df)
    assert (
        plan.count("FileScan parquet") == 2
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert_rows(staged_df, "case_id", *range(6))


def test_ingest_quarantines_case_ids_that_are_not_exact_integers(store, tidy):
    columns_by_file = {
        "doubles": {
            "case_id": [1.0, 1.5, float("nan"), float("inf"), 2.0**60],
            "nos_code": [440.5] * 5,
        },
        "texts": {
            "case_id": ["2", "2.5", "two"],
            "filing_date": [date(2015, 1, 2)] * 3,
        },
        "decimals": {"case_id": [Decimal("3.0"), Decimal("3.1")]},
        "unsigned": {
            "case_id": pa.array([4, 2**63], pa.uint64()),
            "docket_number": pd.Categorical(["a", "a"]),
        },
        "only_odd": {"case_id": [True]},
        "nanoseconds": {
            "case_id": [5],
            "filing_date": pa.array([1], pa.timestamp("ns")),
        },
    }
    for name, columns in columns_by_file.items():
        required_columns = dict.fromkeys(
            ("url", "court_slug"), ["x"] * len(columns["case_id"])
        )
        pq.write_table(
            pa.table(columns | required_columns), tidy / f"dockets_{name}.parquet"
        )
    ingest.ingest(str(tidy), store)
    expected = [
        (1, None, None),
        (2, "2015-01-02", None),
        (3, None, None),
        (4, None, None),
    ]
    assert_rows(
        store.cases.read(), "case_id filing_date nature_of_suit_numeric", *expected
    )
    quarantine = store.quarantine("cases")
    assert_rows(
        quarantine.read(), "reason", *["inexact_case_id"] * 9, "bad_filing_date"
    )
    rejected_ids_df = quarantine.records(
        "inexact_case_id", {"inexact_case_id": "string"}
    )
    assert {"1.5", "NaN", "two"} < {row[0] for row in rejected_ids_df.collect()}
