"""Queries on case subjects, grouped by Nature of Suit (NOS) code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketmill.operators import kpis, rankings, subjects
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.sources.dataset import read_table, read_tables


def nos_counts(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Count cases per NOS code."""
    return rankings.code_counts(read_table(spark, data_dir, "cases"), case_slice)


NOS_COUNTS_SQL = "SELECT nature_of_suit_numeric AS nos, count(*) AS cnt FROM cases WHERE nos IS NOT NULL GROUP BY nos"


def nos_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank NOS codes by descending case count, per court and nationwide, and flag the top five."""
    return rankings.rank_codes(read_table(spark, data_dir, "cases"))


NOS_RANKING_SQL = """
SELECT court_slug, nos, count(*) AS cnt,
       row_number() OVER (PARTITION BY court_slug ORDER BY count(*) DESC, nos)::INTEGER AS position,
       position <= 5 AS is_top
FROM (SELECT unnest([court_slug, NULL]) AS court_slug, nature_of_suit_numeric AS nos FROM cases)
WHERE nos IS NOT NULL GROUP BY court_slug, nos
"""


def nos_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing NOS codes per court and filing year."""
    return kpis.code_completeness(read_table(spark, data_dir, "cases"))


NOS_COMPLETENESS_SQL = """
SELECT court_slug, year(filing_date)::INTEGER AS filing_year, count(*) AS total,
       total - count(nature_of_suit_numeric) AS missing, missing / total AS missing_share,
       count(*) FILTER (nature_of_suit_numeric IS NULL AND nature_of_suit NOT IN ('', 'Unknown')) AS missing_with_text
FROM cases WHERE filing_date IS NOT NULL GROUP BY court_slug, filing_year
"""


def nos_leaves(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return the known NOS codes with enough cases to plot, each with its chapter, title and label."""
    return subjects.build_subject_leaves(
        *read_tables(spark, data_dir, "cases", "nos_codes"), case_slice
    )


NOS_LEAVES_SQL = f"""
SELECT chapter, nos::INTEGER AS nos, title, nos || ' · ' || title AS label, cnt
FROM ({NOS_COUNTS_SQL}) JOIN nos_codes USING (nos) QUALIFY cnt * 10000 >= sum(cnt) OVER ()
"""


def nos_treemap(
    spark: SparkSession, data_dir: str, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Build the subject hierarchy: labelled NOS codes grouped by chapter, with a subtotal per chapter."""
    return subjects.build_subject_hierarchy(
        *read_tables(spark, data_dir, "cases", "nos_codes"), case_slice
    )


NOS_TREEMAP_SQL = f"""
WITH leaves AS ({NOS_LEAVES_SQL})
SELECT 'leaf' AS kind, chapter, nos, label, cnt FROM leaves
UNION ALL SELECT 'chapter', chapter, NULL, chapter, sum(cnt)::BIGINT FROM leaves GROUP BY chapter
"""


def nos_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored spelling of a subject to its official title, falling back to the normalised text."""
    return subjects.resolve_subject_titles(
        *read_tables(spark, data_dir, "cases", "nos_codes")
    )


NOS_TITLES_SQL = r"""
WITH spellings AS (
    SELECT nature_of_suit, nature_of_suit_numeric, count(*) AS cnt,
           regexp_replace(nature_of_suit, '^[0-9]{3}[[:space:]]*[-·]?[[:space:]]*', '') AS uncoded,
           regexp_replace(uncoded, '[[:space:]]*[-–][[:space:]]*', ' ', 'g') AS undashed,
           regexp_extract_all(regexp_replace(undashed, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '\pL+|\PL+') AS runs
    FROM cases WHERE nature_of_suit IS NOT NULL GROUP BY nature_of_suit, nature_of_suit_numeric
)
SELECT nature_of_suit, nature_of_suit_numeric AS nos, title IS NOT NULL AS official,
       coalesce(title, array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''), '') AS title, cnt
FROM spellings LEFT JOIN nos_codes ON nos_codes.nos = nature_of_suit_numeric
"""


def nos_prefix_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per approximate chapter, derived from the subject's first two digits without a lookup table."""
    return subjects.count_by_prefix_chapter(read_table(spark, data_dir, "cases"))


NOS_PREFIX_CHAPTERS_SQL = """
SELECT chapter_code, chapter_code || 'x ' || string_split(nature_of_suit, ' ')[2] AS chapter_title, count(*) AS cnt
FROM (SELECT *, nullif(regexp_extract(nature_of_suit, '^[0-9]{2}'), '') AS chapter_code FROM cases) GROUP BY 1, 2
"""


def subject_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in filings per NOS code."""
    return subjects.compute_subject_growth(
        *read_tables(spark, data_dir, "cases", "nos_codes")
    )


SUBJECT_GROWTH_SQL = """
WITH counts AS (
    SELECT nature_of_suit_numeric AS nos, year(filing_date) AS filing_year, count(*) AS n
    FROM cases WHERE nos IS NOT NULL AND filing_date IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT nos, unnest((SELECT generate_series(min(filing_year), max(filing_year)) FROM counts)) AS filing_year
    FROM (SELECT DISTINCT nos FROM counts)
)
SELECT nos::INTEGER AS nos, filing_year::INTEGER AS filing_year, chapter, filings,
       filings / nullif(sum(filings) OVER (PARTITION BY filing_year), 0) AS year_share,
       filings / nullif(lag(filings) OVER (PARTITION BY nos ORDER BY filing_year), 0) - 1 AS growth
FROM (SELECT *, coalesce(n, 0) AS filings FROM grid LEFT JOIN counts USING (nos, filing_year))
LEFT JOIN nos_codes USING (nos)
"""
