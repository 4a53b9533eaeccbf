"""Dashboard queries: filter options, KPIs and panel data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.jobs import dashboard, exports
from docketmill.jobs.dashboard import TOP_FIVE, Lookups, Selectors
from docketmill.operators import kpis, rankings
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.plans.shared_sql import BOUNDARIES, DURATION_DAYS, date_spine_sql
from docketmill.runtime import run_concurrently, create_scratch_dir
from docketmill.sources.dataset import read_table, read_tables
from docketmill.sources.geojson import parse_features

DEFAULT_VIEW = Selectors()
TOP_FIVE_VIEW = Selectors(
    date(2015, 1, 1), date(2015, 12, 31), [TOP_FIVE], [TOP_FIVE], period="Monthly"
)
SELECTION_VIEW = Selectors(
    date(2013, 7, 1),
    date(2020, 6, 30),
    ["velud", "quoud", "zanud"],
    [104, 233, 469],
    period="Yearly",
    latency_by="nos",
)
VIEWS = {
    "default": DEFAULT_VIEW,
    "top_five": TOP_FIVE_VIEW,
    "selection": SELECTION_VIEW,
}
EXPORTED_SLICE = CaseSlice(
    date(2013, 3, 15),
    date(2018, 6, 30),
    ["velud", "quoud", "zanud", "velud", "nowhere"],
    [104, 233, 419, 469],
)
COMPARED_SLICES = {
    "all": ALL_CASES,
    "year": CaseSlice(date(2015, 1, 1), date(2015, 12, 31)),
    "courts": CaseSlice(courts=["velud", "quoud"]),
    "codes": CaseSlice(codes=[233, 419]),
    "none": CaseSlice(courts=["nowhere"]),
}

_HEADLINE_KPIS = ("total", "closed", "open_rate", "avg_days")


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookups]:
    cases, districts, features, codes = read_tables(
        spark, data_dir, "cases", "court_districts", "district_features", "nos_codes"
    )
    return cases, Lookups(districts, parse_features(features), codes)


def _build_report(
    spark: SparkSession, data_dir: str, filters: Selectors, kpi_names: Sequence[str]
) -> DataFrame:
    panels = dashboard.write_dashboard(
        *_load_inputs(spark, data_dir), filters, create_scratch_dir(spark, "dashboard")
    )
    return dashboard.extract_main_metrics(panels, kpi_names)


def _panels_sql(kpi_names: Sequence[str], latency_group_col: str) -> str:
    """Build SQL for the non-time-series panels. Requires the ``broad``, ``chosen`` and ``any_date`` CTEs."""
    return f"""
SELECT 'kpi' AS panel, item, NULL::DATE AS bucket, value
FROM (SELECT count(*)::DOUBLE AS total, count(closing_date)::DOUBLE AS closed, avg({DURATION_DAYS}) AS avg_days,
             coalesce(1 - closed / nullif(total, 0), 0) AS open_rate,
             total - count(nature_of_suit_numeric) AS missing_nos FROM broad)
UNPIVOT INCLUDE NULLS (value FOR item IN ({", ".join(kpi_names)}))
UNION ALL
SELECT 'map', court_slug, NULL, count(*) FROM chosen
WHERE court_slug IN (SELECT court_slug FROM court_districts JOIN {BOUNDARIES} USING (district)) GROUP BY court_slug
UNION ALL
SELECT 'treemap', nos::VARCHAR, NULL, count(*) FROM any_date JOIN nos_codes ON nos = nature_of_suit_numeric
GROUP BY nos QUALIFY count(*) * 10000 >= sum(count(*)) OVER ()
UNION ALL
SELECT 'latency', {latency_group_col}::VARCHAR, NULL, avg({DURATION_DAYS}) FROM chosen WHERE closing_date IS NOT NULL
GROUP BY {latency_group_col} QUALIFY count(*) OVER () <= 20
"""


def _dense_series_sql(start: str, end: str, unit: str) -> str:
    """Build zero-filled time series SQL: ``courts`` from start to end, ``codes`` over the date span of ``in_range``."""
    observed_spine = date_spine_sql(
        "(SELECT min(filing_date) FROM in_range)",
        "(SELECT max(filing_date) FROM in_range)",
        unit,
    )
    return f"""
SELECT 'court_series', slug, bucket,
       (SELECT count(*) FROM chosen WHERE court_slug = slug AND date_trunc('{unit}', filing_date) = bucket)
FROM courts, {date_spine_sql(start, end, unit)}
UNION ALL
SELECT 'nos_series', code::VARCHAR, bucket,
       (SELECT count(*) FROM broad WHERE nature_of_suit_numeric = code AND date_trunc('{unit}', filing_date) = bucket)
FROM codes, {observed_spine}
"""


def dashboard_report(
    spark: SparkSession, data_dir: str, filters: Selectors = DEFAULT_VIEW
) -> DataFrame:
    """Write all panels and return their main metrics. Defaults to all dates, courts and codes."""
    return _build_report(spark, data_dir, filters, [*_HEADLINE_KPIS, "missing_nos"])


DASHBOARD_REPORT_SQL = f"""
WITH any_date AS (FROM cases), broad AS (FROM cases WHERE filing_date IS NOT NULL), chosen AS (FROM broad)
{_panels_sql([*_HEADLINE_KPIS, "missing_nos"], "court_slug")}
UNION ALL
SELECT 'series', 'all', filing_date, count(*) FROM chosen GROUP BY filing_date
"""

_TOP_FIVE_CASES_CTE = """
WITH in_range AS (FROM cases WHERE year(filing_date) = 2015),
codes AS (
    SELECT nature_of_suit_numeric AS code FROM in_range WHERE code IS NOT NULL
    GROUP BY code ORDER BY count(*) DESC, code LIMIT 5
),
broad AS (FROM in_range WHERE nature_of_suit_numeric IN (FROM codes)),
courts AS (SELECT court_slug AS slug FROM broad GROUP BY slug ORDER BY count(*) DESC, slug LIMIT 5),
chosen AS (FROM broad WHERE court_slug IN (FROM courts)),
any_date AS (FROM cases WHERE court_slug IN (FROM courts) AND nature_of_suit_numeric IN (FROM codes))
"""


def dashboard_report_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all panels for one year's top five codes by case count and the top five courts for those codes."""
    return _build_report(spark, data_dir, TOP_FIVE_VIEW, _HEADLINE_KPIS)


DASHBOARD_REPORT_TOP_FIVE_SQL = f"""{_TOP_FIVE_CASES_CTE}
{_panels_sql(_HEADLINE_KPIS, "court_slug")}
UNION ALL {_dense_series_sql("DATE '2015-01-01'", "DATE '2015-12-31'", "month")}
"""


def dashboard_report_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all panels for selected courts, codes and dates at yearly grain, with time to close by nature of suit."""
    return _build_report(spark, data_dir, SELECTION_VIEW, _HEADLINE_KPIS)


DASHBOARD_REPORT_SELECTION_SQL = f"""
WITH courts AS (SELECT unnest(['velud', 'quoud', 'zanud']) AS slug), codes AS (SELECT unnest([104, 233, 469]) AS code),
in_range AS (FROM cases WHERE filing_date BETWEEN DATE '2013-07-01' AND DATE '2020-06-30'),
any_date AS (FROM cases WHERE court_slug IN (FROM courts) AND nature_of_suit_numeric IN (FROM codes)),
broad AS (FROM in_range SEMI JOIN any_date USING (case_id)), chosen AS (FROM broad)
{_panels_sql(_HEADLINE_KPIS, "nature_of_suit_numeric")}
UNION ALL {_dense_series_sql("DATE '2013-07-01'", "DATE '2020-06-30'", "year")}
"""


def top_five_cases(
    spark: SparkSession, data_dir: str, filters: Selectors = TOP_FIVE_VIEW
) -> DataFrame:
    """Return the cases selected when the court and code filters are both set to "Top 5"."""
    cases = read_table(spark, data_dir, "cases")
    _, case_slice = dashboard.resolve_filters(cases, filters)
    return case_slice.apply(cases)


TOP_FIVE_CASES_SQL = f"{_TOP_FIVE_CASES_CTE} SELECT * FROM chosen"


def dashboard_view_controls(
    spark: SparkSession, data_dir: str, views: Mapping[str, Selectors] = VIEWS
) -> DataFrame:
    """Write and return each view's controls: selector options, "Top 5" lists and map colour range."""
    inputs = _load_inputs(spark, data_dir)
    out_dir = create_scratch_dir(spark, "views")

    def write_view_controls(view_name: str) -> DataFrame:
        controls = dashboard.write_controls(
            *inputs, views[view_name], f"{out_dir}/{view_name}"
        )
        return controls.select(F.lit(view_name).alias("view_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_view_controls, name) for name in views)
        ),
    )


DASHBOARD_VIEW_CONTROLS_SQL = f"""{_TOP_FIVE_CASES_CTE},
picked AS (
    FROM cases WHERE filing_date BETWEEN DATE '2013-07-01' AND DATE '2020-06-30'
                 AND court_slug IN ('velud', 'quoud', 'zanud')
),
on_offer AS (
    SELECT 'default' AS view_name, *, true AS on_map FROM cases WHERE filing_date IS NOT NULL
    UNION ALL SELECT 'top_five', *, case_id IN (SELECT case_id FROM chosen) FROM in_range
    UNION ALL SELECT 'selection', *, nature_of_suit_numeric IN (104, 233, 469) FROM picked
),
lists AS (
    SELECT view_name, unnest(['court_options', 'nos_options']) AS control,
           list_concat(['All', 'Top 5 (by count)'], unnest([
               (SELECT list_sort(list_distinct(list(court_slug))) FROM cases),
               (SELECT list_sort(list_distinct(list(nature_of_suit_numeric)))::VARCHAR[] FROM on_offer
                WHERE view_name = views.view_name)])) AS entries
    FROM (SELECT unnest(['default', 'top_five', 'selection']) AS view_name) AS views
    UNION ALL
    SELECT 'top_five', 'top_codes', list(nos::VARCHAR ORDER BY n DESC, nos)
    FROM (SELECT nature_of_suit_numeric AS nos, count(*) AS n FROM broad GROUP BY ALL)
    UNION ALL
    SELECT 'top_five', 'top_courts', list(court_slug ORDER BY n DESC, court_slug)
    FROM (SELECT court_slug, count(*) AS n FROM chosen GROUP BY ALL)
    UNION ALL
    SELECT view_name, 'colour_range', [min(n), max(n)]::VARCHAR[]
    FROM (SELECT view_name, court_slug, count(*) AS n FROM on_offer WHERE on_map GROUP BY ALL)
    WHERE court_slug IN (SELECT court_slug FROM court_districts JOIN {BOUNDARIES} USING (district)) GROUP BY view_name
)
SELECT view_name, control, generate_subscripts(entries, 1)::INTEGER AS position, unnest(entries) AS value FROM lists
"""


def selector_options(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return the dashboard's selector options: date bounds, courts and the codes within a slice."""
    return rankings.build_selector_options(
        read_table(spark, data_dir, "cases"), case_slice
    )


SELECTOR_OPTIONS_SQL = """
SELECT 'date' AS selector, 1 AS position, min(filing_date)::VARCHAR AS choice FROM cases
UNION ALL SELECT 'date', 2, max(filing_date)::VARCHAR FROM cases
UNION ALL SELECT 'court', row_number() OVER (ORDER BY court_slug)::INTEGER, court_slug FROM cases GROUP BY court_slug
UNION ALL SELECT 'nos', row_number() OVER (ORDER BY nos)::INTEGER, nos::VARCHAR
FROM (SELECT DISTINCT nature_of_suit_numeric AS nos FROM cases WHERE filing_date IS NOT NULL AND nos IS NOT NULL)
"""


def export_case_slice(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = EXPORTED_SLICE
) -> DataFrame:
    """Export the cases that match the date, court and code filters, then read back the output."""
    return exports.export_slice(
        read_table(spark, data_dir, "cases"),
        create_scratch_dir(spark, "slice"),
        case_slice,
    )


EXPORT_CASE_SLICE_SQL = """
SELECT * FROM cases
WHERE filing_date BETWEEN DATE '2013-03-15' AND DATE '2018-06-30'
  AND court_slug IN ('velud', 'quoud', 'zanud', 'nowhere') AND nature_of_suit_numeric IN (104, 233, 419, 469)
"""


def slice_kpis(
    spark: SparkSession,
    data_dir: str,
    slices: Mapping[str, CaseSlice] = COMPARED_SLICES,
) -> DataFrame:
    """Return one row of KPIs per slice, with formatted display text."""
    metrics = kpis.with_display_text(
        kpis.compare_slices(read_table(spark, data_dir, "cases"), slices)
    )
    return metrics.select(
        "slice_name",
        *_HEADLINE_KPIS,
        "missing_nos",
        "total_text",
        "open_rate_text",
        "avg_days_text",
    )


SLICE_KPIS_SQL = f"""
WITH members AS (
    SELECT *, unnest(['all', if(year(filing_date) = 2015, 'year', NULL),
                      if(court_slug IN ('velud', 'quoud'), 'courts', NULL),
                      if(nature_of_suit_numeric IN (233, 419), 'codes', NULL),
                      if(court_slug = 'nowhere', 'none', NULL)]) AS slice_name
    FROM cases WHERE filing_date IS NOT NULL
)
SELECT slice_name, count(case_id) AS total, count(closing_date) AS closed,
       coalesce(1 - closed / nullif(total, 0), 0) AS open_rate, avg({DURATION_DAYS}) AS avg_days,
       total - count(nature_of_suit_numeric) AS missing_nos, format('{{:,}}', total) AS total_text,
       printf('%.1f%%', round_even(1000 * (total - closed) / greatest(total, 1), 0) / 10) AS open_rate_text,
       round_even(avg_days, 0)::BIGINT::VARCHAR AS avg_days_text
FROM (SELECT unnest(['all', 'year', 'courts', 'codes', 'none']) AS slice_name) LEFT JOIN members USING (slice_name)
GROUP BY slice_name
"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a KPI cube over court, code and filing month, then read back the output."""
    return exports.export_summary_cube(
        read_table(spark, data_dir, "cases"), create_scratch_dir(spark, "cube")
    )


KPI_CUBE_SQL = f"""
SELECT ['cnm', 'cn', 'cm', 'c', 'nm', 'n', 'm', 'all'][grouping(court_slug, nos, filing_month) + 1] AS grain,
       court_slug, nos, filing_month, count(*) AS total, count(closing_date) AS closed,
       count(*) - count(nature_of_suit_numeric) AS missing_nos, coalesce(sum({DURATION_DAYS}), 0)::BIGINT AS sum_days,
       avg({DURATION_DAYS}) AS avg_days
FROM (SELECT *, nature_of_suit_numeric AS nos, date_trunc('month', filing_date)::DATE AS filing_month
      FROM cases WHERE filing_date IS NOT NULL)
GROUP BY CUBE (court_slug, nos, filing_month) HAVING count(*) > 0
"""


def cube_slice_kpis(
    spark: SparkSession,
    data_dir: str,
    slices: Mapping[str, CaseSlice] = COMPARED_SLICES,
) -> DataFrame:
    """Compute KPIs per slice from the pre-aggregated cube instead of the cases table."""
    metrics = kpis.compare_slices_in_cube(kpi_cube(spark, data_dir), slices)
    return metrics.select("slice_name", *_HEADLINE_KPIS, "missing_nos")


CUBE_SLICE_KPIS_SQL = f"SELECT slice_name, total, closed, open_rate, avg_days, missing_nos FROM ({SLICE_KPIS_SQL})"
