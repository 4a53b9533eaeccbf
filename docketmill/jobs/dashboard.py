"""Build the data for every dashboard panel from one set of filters.

Not every filter applies to every panel:

==============  =====  =============  ============  ========
Panel           Dates  Listed courts  Top-5 courts  Codes
==============  =====  =============  ============  ========
kpi             yes    yes            no            yes
map             yes    yes            yes           yes
(court_)series  yes    yes            yes           yes
nos_series      yes    yes            no            required
treemap         no     yes            yes           yes
latency         yes    yes            yes           yes
==============  =====  =============  ============  ========

``Selectors.uniform_filters`` turns each "no" into a "yes".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.frames import conform_to_schema, create_literal_df
from docketmill.functions.dates import validate_period
from docketmill.operators import geography, kpis, latency, rankings, series, subjects
from docketmill.operators.slicing import CaseSlice
from docketmill.operators.tallies import daily_tallies, build_coarse_tallies
from docketmill.runtime import materialize, run_concurrently, staged
from docketmill.sources.results import is_published, publish, read_published

ALL = "All"
TOP_FIVE = "Top 5"

_SHORTCUTS = (ALL, f"{TOP_FIVE} (by count)")
_CONTROLS_SCHEMA = {"control": "string", "position": "int", "value": "string"}
_SERIES_PANELS = ("series", "court_series", "nos_series")
_METRICS_SCHEMA = {
    "panel": "string",
    "item": "string",
    "bucket": "date",
    "value": "double",
}


@dataclass(frozen=True)
class Selectors:
    """User-selected filters. ``courts`` and ``codes`` may include ``ALL`` and ``TOP_FIVE``.

    ``ALL`` takes precedence over ``TOP_FIVE``, which takes precedence over explicit values. Omitted dates default to
    the first and last filing dates.
    """

    start: date | None = None
    end: date | None = None
    courts: Sequence[str] = ()
    codes: Sequence[int | str] = ()
    period: str = "Daily"
    latency_by: str = "court"
    sort_by: str = "mean"
    ascending: bool = False
    uniform_filters: bool = False

    def __post_init__(self) -> None:
        validate_period(self.period)
        latency.validate_grouping(self.latency_by)
        latency.validate_statistic(self.sort_by)


@dataclass(frozen=True)
class Lookups:
    """Small lookup tables that map courts to district boundaries and NOS codes to chapters."""

    court_districts: DataFrame
    boundaries: DataFrame
    nos_codes: DataFrame


def _is_top_five_selected(values: Sequence) -> bool:
    return TOP_FIVE in values and ALL not in values


def _get_explicit_values(values: Sequence) -> Sequence:
    return () if ALL in values or TOP_FIVE in values else values


def resolve_filters(
    cases: DataFrame, filters: Selectors
) -> tuple[CaseSlice, CaseSlice]:
    """Resolve the filters into two case slices: before and after applying the top-courts filter.

    Top codes are resolved first, within the date range and listed courts. Top courts are then ranked within those codes.
    """
    start, end = filters.start, filters.end
    min_date, max_date = (
        (start, end) if start and end else rankings.get_filing_date_bounds(cases)
    )
    base_slice = CaseSlice(
        start or min_date,
        end or max_date,
        _get_explicit_values(filters.courts),
        _get_explicit_values(filters.codes),
    )
    if _is_top_five_selected(filters.codes):
        base_slice = base_slice.narrowed_to(
            codes=rankings.get_top_codes(cases, base_slice)
        )
    if _is_top_five_selected(filters.courts):
        return base_slice, base_slice.narrowed_to(
            courts=rankings.get_top_courts(cases, base_slice)
        )
    return base_slice, base_slice


def _build_latency_panel(
    cases: DataFrame, case_slice: CaseSlice, filters: Selectors
) -> DataFrame:
    """Return one row per violin with its rank, box plot and density curve, or no rows if there are too many to plot."""
    group_cols = ["group_by", "group_key"]
    histogram = materialize(
        latency.duration_histogram(cases, [filters.latency_by], case_slice)
    )
    if histogram.select(*group_cols).distinct().count() > latency.MAX_DRAWABLE_GROUPS:
        histogram = histogram.limit(0)
    ranked = latency.rank_groups(
        latency.duration_statistics(histogram), filters.sort_by, filters.ascending
    )
    whiskers = latency.box_plots(histogram).select(
        *group_cols, "low_whisker", "high_whisker", "outliers"
    )
    outline = F.sort_array(F.collect_list(F.struct("x", "density"))).alias("outline")
    outlines = latency.density_curves(histogram).groupBy(*group_cols).agg(outline)
    return ranked.drop("drawable").join(whiskers, group_cols).join(outlines, group_cols)


def _clear_panel(spark: SparkSession, path: str) -> None:
    """Truncate a previously published panel that the current view does not show."""
    if is_published(spark, path):
        publish(read_published(spark, path).limit(0), path)


def _build_overview(cases: DataFrame, filters: Selectors) -> DataFrame:
    return materialize(
        build_coarse_tallies(cases, CaseSlice(filters.start, filters.end).condition())
    )


def compute_daily_counts(
    cases: DataFrame, base_slice: CaseSlice, uniform_filters: bool = False
) -> DataFrame:
    """Compute the daily counts used by the panels. Court and code filters are pushed down, as are dates if possible."""
    return daily_tallies(
        (
            base_slice if uniform_filters else replace(base_slice, start=None, end=None)
        ).apply(cases)
    )


def _build_controls(
    overview: DataFrame, lookups: Lookups, filters: Selectors, case_slice: CaseSlice
) -> DataFrame:
    control_values = {"court_options": _SHORTCUTS, "nos_options": _SHORTCUTS}
    if _is_top_five_selected(filters.codes):
        control_values["top_codes"] = case_slice.codes
    if _is_top_five_selected(filters.courts):
        control_values["top_courts"] = case_slice.courts
    rows = [
        (name, position, str(value))
        for name, values in control_values.items()
        for position, value in enumerate(values, 1)
    ]
    selector_options = rankings.build_selector_options(
        overview,
        CaseSlice(
            case_slice.start, case_slice.end, _get_explicit_values(filters.courts)
        ),
    )
    options = selector_options.filter("selector <> 'date'").select(
        F.concat("selector", F.lit("_options")),
        F.col("position") + len(_SHORTCUTS),
        "choice",
    )
    district_counts = geography.district_counts(
        overview, lookups.court_districts, case_slice
    )
    bounds = district_counts.join(
        lookups.boundaries, "district", "left_semi"
    ).selectExpr("min(filings) low", "max(filings) high")
    colour_range = bounds.dropna().selectExpr(
        "'colour_range'", "stack(2, 1, string(low), 2, string(high))"
    )
    return (
        create_literal_df(overview.sparkSession, rows, _CONTROLS_SCHEMA)
        .union(options)
        .union(colour_range)
    )


def write_controls(
    cases: DataFrame, lookups: Lookups, filters: Selectors, out_dir: str
) -> DataFrame:
    """Publish only the dashboard controls, as ``(control, position, value)``, and return the published table.

    The controls are the option lists ``court_options`` and ``nos_options``, any resolved "Top 5" selections as
    ``top_codes`` and ``top_courts``, and the map's minimum and maximum counts as ``colour_range``.
    """
    overview = _build_overview(cases, filters)
    return publish(
        _build_controls(
            overview, lookups, filters, resolve_filters(overview, filters)[1]
        ),
        f"{out_dir}/controls",
    )


def write_dashboard(
    cases: DataFrame, lookups: Lookups, filters: Selectors, out_dir: str
) -> dict[str, DataFrame]:
    """Publish each panel and the ``controls`` as separate tables under ``out_dir``; return the tables by name.

    The filters are resolved with a three-column scan. Only the selected courts and codes are then read to compute the
    durations and the daily aggregates from which all counts are derived.
    """
    overview = _build_overview(cases, filters)
    base_slice, case_slice = resolve_filters(overview, filters)
    with staged(
        compute_daily_counts(cases, base_slice, filters.uniform_filters)
    ) as daily_counts:
        treemap_slice = replace(case_slice, start=None, end=None)
        if filters.uniform_filters:
            base_slice = treemap_slice = case_slice
        builders = {
            "kpi": lambda: kpis.with_display_text(
                kpis.headline_kpis(daily_counts, base_slice)
            ),
            "map": lambda: geography.district_map(
                daily_counts, lookups.court_districts, lookups.boundaries, case_slice
            ),
            "treemap": lambda: subjects.build_subject_hierarchy(
                daily_counts, lookups.nos_codes, treemap_slice
            ),
            "latency": lambda: _build_latency_panel(cases, case_slice, filters),
            "controls": lambda: _build_controls(overview, lookups, filters, case_slice),
        }
        if filters.courts and ALL not in filters.courts:
            builders["court_series"] = lambda: series.filings_by_court(
                daily_counts, case_slice, filters.period
            )
        else:
            builders["series"] = lambda: series.filings_over_time(
                daily_counts, case_slice, filters.period
            )
        if base_slice.codes:
            builders["nos_series"] = lambda: series.filings_by_code(
                daily_counts, base_slice, filters.period, overview
            )

        for name in set(_SERIES_PANELS) - set(builders):
            _clear_panel(cases.sparkSession, f"{out_dir}/{name}")

        def publish_panel(name: str) -> DataFrame:
            return publish(builders[name](), f"{out_dir}/{name}")

        return dict(
            zip(
                builders,
                run_concurrently(
                    cases.sparkSession,
                    *(partial(publish_panel, name) for name in builders),
                ),
            )
        )


def extract_main_metrics(
    panels: dict[str, DataFrame], kpi_items: Sequence[str]
) -> DataFrame:
    """Combine each panel's main metric into a long-format table of ``(panel, item, bucket, value)``."""
    kpi = panels["kpi"].unpivot(
        [], [F.col(item).cast("double") for item in kpi_items], "item", "value"
    )
    metric_exprs = {
        "kpi": ("item", "value"),
        "map": ("court_slug", "filings"),
        "series": ("'all'", "filings"),
        "court_series": ("court_slug", "filings"),
        "nos_series": ("nos", "filings"),
        "treemap": ("nos", "cnt"),
        "latency": ("group_key", "mean_days"),
    }
    metric_dfs = []
    for name in sorted(panels.keys() & metric_exprs.keys()):
        df, (item, value) = kpi if name == "kpi" else panels[name], map(
            F.expr, metric_exprs[name]
        )
        metric_dfs.append(
            conform_to_schema(
                df.withColumns({"panel": F.lit(name), "item": item, "value": value}),
                _METRICS_SCHEMA,
            )
        )
    # Drop chapter rows, which have a null item, and deduplicate courts, which appear once per district shape.
    return reduce(DataFrame.union, metric_dfs).dropna(subset="item").distinct()
