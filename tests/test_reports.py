"""Test report operators against hand-calculated results for a ten-case dataset."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketmill import CaseSlice
from docketmill.operators import geography, kpis, latency, rankings, series, subjects
from docketmill.operators.tallies import daily_tallies
from docketmill.sources.lookups import read_district_lookup, read_subject_codes
from tests.helpers import assert_rows, cases, day, listed

QUARTER_SLICE = CaseSlice(day("2015-01-01"), day("2015-03-31"))


@pytest.mark.parametrize(
    ("chosen", "case_ids"),
    [
        (CaseSlice(courts=[], codes=None), range(1, 11)),
        (QUARTER_SLICE, range(1, 9)),
        (CaseSlice(start=day("2015-03-31")), [4, 10]),
        (CaseSlice(end=day("2015-01-01")), [1]),
        (CaseSlice(courts=["cacd", "cacd", "DCD"]), [7, 9]),
        (CaseSlice(courts=["dcd"], codes=["440", 110]), [1, 2, 4]),
    ],
)
def test_slice_filters_cases(ten_cases, chosen, case_ids):
    assert_rows(chosen.apply(ten_cases), "case_id", *case_ids)


@pytest.mark.parametrize(
    "source", [lambda df: df, daily_tallies], ids=["cases", "tallies"]
)
def test_headline_kpis(ten_cases, source):
    kpis_df = kpis.with_display_text(
        kpis.headline_kpis(source(ten_cases), QUARTER_SLICE)
    )
    assert_rows(
        kpis_df, "total closed avg_days open_rate missing_nos", (8, 5, 82.2, 0.375, 2)
    )
    assert_rows(
        kpis_df,
        "open_rate_text avg_days_text missing_nos_text",
        ("37.5%", "82", "25.0%"),
    )


def test_headline_kpis_for_empty_slice(ten_cases):
    kpis_df = kpis.with_display_text(
        kpis.headline_kpis(ten_cases, CaseSlice(courts=["nowhere"]))
    )
    assert_rows(
        kpis_df,
        "total avg_days open_rate open_rate_text missing_nos_text",
        (0, None, 0.0, "0.0%", None),
    )


def test_sparse_series_skips_empty_buckets(ten_cases):
    assert listed(series.filings_over_time(ten_cases, QUARTER_SLICE, "Monthly")) == [
        ("2015-01-01", 4),
        ("2015-03-01", 4),
    ]
    assert listed(series.filings_over_time(ten_cases, QUARTER_SLICE, "Weekly"))[:2] == [
        ("2014-12-29", 2),
        ("2015-01-05", 1),
    ]
    assert series.filings_over_time(ten_cases, QUARTER_SLICE, "Hourly").count() == 8


def test_rankings_break_ties_by_ascending_key(ten_cases):
    assert rankings.get_top_courts(ten_cases, QUARTER_SLICE, top=3) == [
        "dcd",
        "nysd",
        "cacd",
    ]
    assert rankings.get_top_codes(ten_cases, QUARTER_SLICE, top=2) == [440, 110]


def test_code_counts_include_undated_cases_only_without_date_bounds(ten_cases):
    assert_rows(
        rankings.code_counts(ten_cases, QUARTER_SLICE),
        "*",
        (110, 1),
        (440, 3),
        (830, 1),
        (835, 1),
    )
    assert_rows(
        rankings.code_counts(ten_cases),
        "*",
        (110, 2),
        (440, 3),
        (442, 1),
        (830, 1),
        (835, 1),
    )


def test_top_courts_series_is_zero_filled_and_ordered(ten_cases):
    series_df = series.filings_by_top_courts(ten_cases, QUARTER_SLICE, "Monthly", top=2)
    assert listed(series_df, "court_rank filings") == [
        (1, 3),
        (2, 1),
        (1, 0),
        (2, 0),
        (1, 1),
        (2, 1),
    ]


def test_series_spans_date_range_even_for_requested_court_without_cases(ten_cases):
    case_slice = CaseSlice(day("2014-06-01"), day("2016-06-01"), ["okd", "nowhere"])
    assert listed(
        series.filings_by_court(ten_cases, case_slice, "Yearly"), "filings"
    ) == [0, 0, 0, 1, 0, 0]


def test_code_series_derives_date_range_from_all_codes(ten_cases):
    case_slice = replace(QUARTER_SLICE, start=day("2014-01-01"), codes=[830])
    assert listed(
        series.filings_by_code(ten_cases, case_slice, "Monthly"), "filings"
    ) == [1, 0, 0]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("abc"), st.dates(date(2014, 12, 1), date(2015, 5, 1))
        ),
        max_size=40,
    )
)
def test_dense_series_matches_zero_filled_sparse_counts(case_rows):
    cases_df = cases(
        "case_id court_slug filing_date",
        *((case_id, *case) for case_id, case in enumerate(case_rows)),
    )
    in_range = [
        (court, filed_on)
        for court, filed_on in case_rows
        if QUARTER_SLICE.start <= filed_on <= QUARTER_SLICE.end
    ]
    counts = Counter(
        (filed_on - timedelta(filed_on.weekday()), court)
        for court, filed_on in in_range
    )
    mondays = [day("2014-12-29") + timedelta(weeks=offset) for offset in range(14)]
    expected = [
        (str(monday), court, counts[monday, court])
        for monday in mondays
        for court in sorted(dict(in_range))
    ]
    assert (
        listed(series.filings_by_court(cases_df, QUARTER_SLICE, "Weekly")) == expected
    )


def test_duration_statistics_interpolate_quantiles(ten_cases):
    assert_rows(
        latency.duration_statistics(
            latency.duration_histogram(ten_cases, ["court"], QUARTER_SLICE)
        ),
        "group_key mean_days min_days q1 median_days q3 max_days",
        ("dcd", 15, 5, 7.5, 10, 20, 30),
        ("nysd", 183, 0, 91.5, 183, 274.5, 366),
    )


@pytest.mark.parametrize(
    ("statistic", "ascending", "first"),
    [
        ("mean", False, "nysd"),
        ("median", True, "dcd"),
        ("q1", False, "nysd"),
        ("min", False, "dcd"),
    ],
)
def test_groups_rank_by_any_statistic_in_either_direction(
    ten_cases, statistic, ascending, first
):
    stats_df = latency.duration_statistics(
        latency.duration_histogram(ten_cases, ["court"])
    )
    assert_rows(
        latency.rank_groups(stats_df, statistic, ascending).filter("rank = 1"),
        "group_key",
        first,
    )


def test_bundled_lookups_cover_federal_courts_and_subjects(spark, ten_cases):
    districts_df = read_district_lookup(spark)
    codes_df = read_subject_codes(spark)
    assert len(set(listed(districts_df, "court_slug"))) == districts_df.count() == 94
    assert (
        len(set(listed(codes_df, "nos"))),
        len(set(listed(codes_df, "chapter"))),
    ) == (102, 14)
    assert_rows(
        geography.district_counts(ten_cases, districts_df, QUARTER_SLICE),
        "district filings",
        ("District of District of Columbia", 4),
        ("Southern District of New York", 2),
        ("Central District of California", 1),
    )
    assert_rows(
        subjects.build_subject_hierarchy(ten_cases, codes_df),
        "label cnt",
        ("Contract", 2),
        ("110 · Insurance", 2),
        ("Property Rights", 1),
        ("830 · Patent", 1),
        ("Civil Rights", 4),
        ("440 · Other Civil Rights", 3),
        ("442 · Employment", 1),
    )


def test_subject_leaves_exclude_codes_below_minimum_share(spark):
    cases_df = cases(
        "nature_of_suit_numeric", *[(110,)] * 19997, (120,), (120,), (130,)
    )
    assert_rows(
        subjects.build_subject_leaves(cases_df, read_subject_codes(spark)),
        "nos",
        110,
        120,
    )


@pytest.mark.parametrize(
    "refused",
    [
        lambda df: series.filings_by_code(df, QUARTER_SLICE),
        lambda df: series.filings_by_code(df, CaseSlice(codes=[440]), "Hourly"),
        lambda df: series.filings_by_court(df, QUARTER_SLICE, "Hourly"),
        lambda df: latency.duration_histogram(df, ["judge"]),
        lambda df: latency.rank_groups(df, "mode"),
        lambda df: kpis.compare_slices_in_cube(
            kpis.summary_cube(df), {"x": CaseSlice(end=day("2015-03-30"))}
        ),
    ],
    ids=[
        "no codes",
        "code period",
        "court period",
        "grouping",
        "statistic",
        "part of a month",
    ],
)
def test_invalid_arguments_raise_value_error(ten_cases, refused):
    with pytest.raises(ValueError):
        refused(ten_cases)
