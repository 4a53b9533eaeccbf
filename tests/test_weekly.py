from __future__ import annotations

import json

import pytest

from docketmill.jobs import load, weekly
from tests.helpers import (
    assert_rows,
    cases,
    day,
    make_docket,
    stopped_before_commit,
    table,
    write_lines,
)

FIRST_RUN = ("2020-01-13", 2, 4, 1, 1, 2)
SECOND_RUN = ("2020-01-20", 1, 2, 0, 1, 3)


@pytest.fixture(autouse=True)
def two_weeks_and_a_back_fill(raw, store):
    store.cases.replace(cases("case_id", (1,)))
    write_lines(
        raw / "dockets_y_2020-01-06_2020-01-13.jsonl",
        make_docket(1),
        make_docket(2),
        "",
        make_docket(None),
    )
    write_lines(raw / "dockets_z_2020-01-06_2020-01-13.jsonl", make_docket(2))
    write_lines(
        raw / "dockets_a_2020-01-13_2020-01-20.jsonl",
        make_docket(2, court="later"),
        make_docket(3),
    )
    write_lines(raw / "dockets_a_2019-01-07_2020-01-13.jsonl", make_docket(4))


def test_catchup_matches_sequential_weekly_runs(raw, store):
    assert_rows(weekly.load_week(str(raw), store, day("2020-01-13")), "*", FIRST_RUN)
    assert_rows(weekly.load_pending_weeks(str(raw), store), "*", FIRST_RUN, SECOND_RUN)
    assert_rows(
        weekly.load_week(str(raw), store, day("2020-01-13")), "*", FIRST_RUN, SECOND_RUN
    )
    assert_rows(
        store.cases.read(), "case_id court_slug", (1, "dcd"), (2, "dcd"), (3, "dcd")
    )


def test_run_log_is_correct_after_retrying_failed_log_commit(raw, store):
    with stopped_before_commit("weekly_runs"):
        weekly.load_pending_weeks(str(raw), store)
    assert_rows(weekly.load_pending_weeks(str(raw), store), "*", FIRST_RUN, SECOND_RUN)
    assert_rows(
        store.cases.read(), "case_id court_slug", (1, "dcd"), (2, "dcd"), (3, "dcd")
    )
    assert_rows(store.quarantine("cases").read(), "reason", "null_case_id")


def test_catchup_loads_late_arriving_file(raw, store):
    weekly.load_pending_weeks(str(raw), store, until=day("2020-01-19"))
    write_lines(raw / "dockets_late_2020-01-06_2020-01-13.jsonl", make_docket(5))
    assert_rows(
        weekly.load_pending_weeks(str(raw), store, until=day("2020-01-19")),
        "*",
        ("2020-01-13", 3, 5, 1, 2, 3),
    )


def test_load_week_logs_empty_week_and_rejects_non_mondays(raw, store):
    assert_rows(
        weekly.load_week(str(raw), store, day("2020-02-03")),
        "*",
        ("2020-02-03", 0, 0, 0, 0, 1),
    )
    with pytest.raises(ValueError, match="Monday"):
        weekly.load_week(str(raw), store, day("2020-01-14"))


def test_inserted_count_excludes_cases_loaded_by_another_job(raw, tidy, store):
    load.load_raw(str(raw), str(tidy), store)
    assert_rows(
        weekly.load_pending_weeks(str(raw), store),
        "inserted stored_after",
        (0, 4),
        (0, 4),
    )
