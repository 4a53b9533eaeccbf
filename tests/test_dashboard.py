from __future__ import annotations

from dataclasses import replace

import pytest

from docketmill.jobs.dashboard import (
    ALL,
    TOP_FIVE,
    Lookups,
    Selectors,
    extract_main_metrics,
    resolve_filters,
    write_dashboard,
)
from docketmill.sources.geojson import parse_features
from docketmill.sources.lookups import read_district_lookup, read_subject_codes
from docketmill.sources.results import read_published
from tests.datasets import make_geojson_feature
from tests.helpers import assert_rows, cases, day, listed, table

JANUARY_SELECTORS = Selectors(day("2015-01-01"), day("2015-01-31"), period="Monthly")


@pytest.fixture(scope="module")
def lookups(spark) -> Lookups:
    feature = make_geojson_feature(
        "District of District of Columbia",
        "Polygon",
        [[[0, 0], [1, 0], [1, 1], [0, 0]]],
    )
    boundaries_df = parse_features(
        table([(1, feature)], feature_id="bigint", feature="string")
    )
    return Lookups(
        read_district_lookup(spark), boundaries_df, read_subject_codes(spark)
    )


@pytest.mark.parametrize(
    ("courts", "codes", "chosen_courts", "chosen_codes"),
    [
        (["okd", TOP_FIVE, ALL], [110, TOP_FIVE, ALL], (), ()),
        (["okd", TOP_FIVE], [440], ("dcd", "nysd"), (440,)),
        (["nysd"], [835, TOP_FIVE], ("nysd",), (110, 440, 830)),
        ([TOP_FIVE], [TOP_FIVE], ("dcd", "nysd", "cacd"), (440, 110, 830, 835)),
    ],
)
def test_filter_precedence_is_all_then_top_five_then_explicit_values(
    ten_cases, courts, codes, chosen_courts, chosen_codes
):
    _, resolved = resolve_filters(ten_cases, Selectors(courts=courts, codes=codes))
    assert (resolved.start, resolved.end) == (day("2015-01-01"), day("2015-04-01"))
    assert (resolved.courts, resolved.codes) == (chosen_courts, chosen_codes)


@pytest.mark.parametrize(
    ("uniform", "codes"), [(False, [110, 440, 442, 830]), (True, [440, 830])]
)
def test_treemap_ignores_dates_unless_filters_are_uniform(
    ten_cases, lookups, tmp_path, uniform, codes
):
    panels = write_dashboard(
        ten_cases,
        lookups,
        replace(JANUARY_SELECTORS, uniform_filters=uniform),
        str(tmp_path),
    )
    assert_rows(panels["treemap"].filter("kind = 'leaf'"), "nos", *codes)


def test_writes_one_table_per_panel_and_overwrites_stale_panels(
    spark, ten_cases, lookups, tmp_path
):
    def read_panel(name: str):
        return read_published(spark, str(tmp_path / name))

    narrow_filters = replace(
        JANUARY_SELECTORS,
        courts=["dcd", "nysd"],
        codes=[440, 830],
        sort_by="max",
        ascending=True,
    )
    write_dashboard(ten_cases, lookups, narrow_filters, str(tmp_path))
    assert_rows(read_panel("kpi"), "total_text closed_text", ("3", "3"))
    assert_rows(read_panel("map"), "court_slug filings shade", ("dcd", 2, 0.0))
    assert_rows(read_panel("nos_series"), "nos filings", (440, 2), (830, 1))
    assert_rows(
        read_panel("latency"),
        "group_key rank low_whisker high_whisker",
        ("nysd", 1, 0, 0),
        ("dcd", 2, 10, 30),
    )
    controls_df = (
        read_panel("controls")
        .filter("control <> 'court_options'")
        .orderBy("control", "position")
    )
    assert listed(controls_df, "value") == [
        "2",
        "2",
        "All",
        "Top 5 (by count)",
        "440",
        "830",
    ]
    assert [len(outline) for outline in listed(read_panel("latency"), "outline")] == [
        50,
        50,
    ]

    write_dashboard(ten_cases, lookups, JANUARY_SELECTORS, str(tmp_path))
    assert_rows(read_panel("series"), "*", ("2015-01-01", 4))
    assert read_panel("nos_series").count() == read_panel("court_series").count() == 0


def test_empty_top_five_selection_matches_no_cases(ten_cases, lookups, tmp_path):
    uncoded_case_filters = Selectors(
        day("2015-01-05"), day("2015-01-05"), [TOP_FIVE], [TOP_FIVE]
    )
    panels = write_dashboard(ten_cases, lookups, uncoded_case_filters, str(tmp_path))
    assert_rows(extract_main_metrics(panels, ["total"]), "*", ("kpi", "total", None, 0))


@pytest.mark.parametrize(("courts", "violins"), [(20, 20), (21, 0)])
def test_violin_plots_are_omitted_above_twenty_groups(
    lookups, tmp_path, courts, violins
):
    cases_df = cases(
        "court_slug filing_date closing_date",
        *((f"c{n}", "2015-01-01", "2015-01-02") for n in range(courts)),
    )
    assert (
        write_dashboard(cases_df, lookups, JANUARY_SELECTORS, str(tmp_path))[
            "latency"
        ].count()
        == violins
    )
