"""Queries on litigants: individuals, companies and government bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketmill.jobs.exports import export_litigant_sketches
from docketmill.operators import identities, litigants
from docketmill.plans.shared_sql import DECIDED_CASES, PARTY_KEY
from docketmill.runtime import create_scratch_dir
from docketmill.sources.dataset import read_table, read_tables


def repeat_litigants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat plaintiffs and defendants with their case counts, court counts and outcome statistics."""
    return litigants.repeat_litigants(
        *read_tables(spark, data_dir, "parties", "cases", "outcomes")
    )


REPEAT_LITIGANTS_SQL = f"""
SELECT litigant, role, count(*) AS n_cases, count(DISTINCT court_slug) AS n_courts, min(filing_date) AS first_filed,
       max(filing_date) AS last_filed, count(won) AS decided, avg(won::INTEGER) AS plaintiff_win_rate
FROM (SELECT DISTINCT {PARTY_KEY} AS litigant, lower(role) AS role, case_id FROM parties)
JOIN cases USING (case_id) LEFT JOIN (SELECT case_id, won FROM {DECIDED_CASES}) USING (case_id)
WHERE litigant IS NOT NULL AND role IN ('plaintiff', 'defendant')
GROUP BY litigant, role HAVING count(*) >= 2
"""


def related_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each case to its connected component in the graph of cases linked by shared plaintiffs."""
    return litigants.related_case_groups(
        *read_tables(spark, data_dir, "parties", "cases")
    )


RELATED_CASE_GROUPS_SQL = f"""
WITH RECURSIVE suits AS (
    SELECT case_id, min(case_id) OVER (PARTITION BY {PARTY_KEY}) AS first_case
    FROM parties SEMI JOIN cases USING (case_id) WHERE lower(role) = 'plaintiff' AND {PARTY_KEY} IS NOT NULL
),
links (case_id, neighbour) AS (SELECT case_id, first_case FROM suits UNION SELECT first_case, case_id FROM suits),
members (case_id, group_id) USING KEY (case_id) AS (
    SELECT case_id, case_id FROM cases
    UNION ALL
    SELECT neighbour, min(fresh.group_id)
    FROM members AS fresh JOIN links USING (case_id) JOIN recurring.members AS known ON known.case_id = neighbour
    WHERE fresh.group_id < known.group_id GROUP BY neighbour
)
SELECT case_id, group_id, count(*) OVER related AS group_size, count(DISTINCT court_slug) OVER related AS n_courts
FROM members JOIN cases USING (case_id) WINDOW related AS (PARTITION BY group_id)
"""


def approx_distinct_litigants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable sketches of party names per court and year, and use them to estimate distinct counts."""
    parties, cases = read_tables(spark, data_dir, "parties", "cases")
    return litigants.estimate_litigants(
        export_litigant_sketches(parties, cases, create_scratch_dir(spark, "sketches"))
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company name pairs within Levenshtein distance 2. Such variants can fragment a litigant's case history."""
    return litigants.similar_company_names(read_table(spark, data_dir, "parties"))


SIMILAR_COMPANY_NAMES_SQL = f"""
WITH names AS (
    SELECT DISTINCT {PARTY_KEY} AS spelling FROM parties WHERE lower(party_type) = 'company' AND length(spelling) >= 12
),
-- DuckDB counts edits in bytes, so each letter of the names first becomes a byte of its own.
alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters,
           array_to_string([chr(n::INTEGER + 1) FOR n IN range(length(letters))], '') AS bytes
    FROM (SELECT unnest(split(spelling, '')) AS letter FROM names)
),
coded AS (SELECT spelling, translate(spelling, letters, bytes) AS code FROM names, alphabet)
SELECT a.spelling AS name_a, b.spelling AS name_b, levenshtein(a.code, b.code)::INTEGER AS distance
FROM coded AS a JOIN coded AS b ON a.spelling < b.spelling AND abs(length(a.code) - length(b.code)) <= 2
WHERE distance <= 2
"""


def resolve_litigants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution to map each party row to a canonical litigant."""
    return identities.resolve_litigants(
        *read_tables(spark, data_dir, "parties", "cases")
    )


def litigant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each resolved litigant's case history as plaintiff and defendant across all name variants."""
    cases, outcomes = read_tables(spark, data_dir, "cases", "outcomes")
    return identities.litigant_profiles(
        resolve_litigants(spark, data_dir), cases, outcomes
    )
