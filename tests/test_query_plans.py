"""Physical plan tests for reports: column pruning, predicate pushdown, shuffle counts and no Cartesian products."""

from __future__ import annotations

import re

import pytest

from docketmill.jobs import dashboard
from docketmill.operators.series import filings_by_top_courts
from docketmill.plans import (
    audits,
    dashboards,
    durations,
    entries,
    judges,
    subjects,
    volumes,
)
from docketmill.sources.dataset import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: get_physical_plan(query(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        volumes.filings_by_court,
        volumes.filings_by_nos,
        volumes.court_backlog,
        subjects.subject_growth,
        subjects.nos_titles,
        durations.latency_density,
        entries.motion_ruling_lag,
        judges.judge_scorecard,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_prune_long_text_columns_and_avoid_cross_joins_and_python_udfs(
    plan_of, query
):
    assert not re.findall(
        "case_name|description|CartesianProduct|NestedLoop|Python|Pandas",
        plan_of(query),
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (dashboards.slice_kpis, 1),
        (durations.latency_box, 2),
        (durations.days_to_close, 0),
        (audits.flatten_dockets, 0),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_query_uses_single_scan_and_expected_shuffle_count(plan_of, query, shuffles):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_slice_filters_are_pushed_down(plan_of):
    pushed_filters = plan_of(volumes.court_ranking).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(filing_date,2014-01-01)" in pushed_filters
        and "In(nature_of_suit_numeric" in pushed_filters
    )


def test_filings_by_top_courts_scans_cases_once(spark, ten_cases):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    filings_by_top_courts(ten_cases.mapInArrow(count_rows, ten_cases.schema)).collect()
    assert rows_read.value == 10


def test_dashboard_daily_counts_push_down_court_and_code_filters(spark, data_root):
    cases_df = read_table(spark, str(data_root / "sf0.001"), "cases")
    broad_slice, _ = dashboard.resolve_filters(cases_df, dashboards.SELECTION_VIEW)
    pushed_filters = get_physical_plan(
        dashboard.compute_daily_counts(cases_df, broad_slice)
    ).partition("PushedFilters")[2]
    assert (
        "In(court_slug" in pushed_filters
        and "In(nature_of_suit_numeric" in pushed_filters
    )
