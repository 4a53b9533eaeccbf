"""Read-only audit queries over raw files, incoming batches and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketmill.jobs.exports import export_all_fields
from docketmill.operators import (
    discovery,
    history,
    integrity,
    merging,
    normalize,
    quality,
)
from docketmill.plans.shared_sql import (
    BOUNDARIES,
    IS_VALID,
    RAW_DOCKETS,
    parse_iso_date_sql,
    extract_json_integer_sql,
    valid,
)
from docketmill.runtime import create_scratch_dir
from docketmill.sources.dataset import read_table, read_tables
from docketmill.sources.geojson import extract_district_names
from docketmill.sources.tidy import conform_tidy


def flatten_dockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all known raw docket fields into one wide table, including fields that the load discards."""
    return normalize.flatten_dockets(
        read_table(spark, data_dir, "docket_lines").select("line_id", "line")
    )


FLATTEN_DOCKETS_SQL = f"""
SELECT line_id, case_id AS id, url AS absolute_url, doc ->> '$.court' AS court, docket_number,
       doc ->> '$.case_name' AS case_name, filing_date AS date_filed, closing_date AS date_terminated,
       doc ->> '$.date_modified' AS date_modified, doc ->> '$.nature_of_suit' AS nature_of_suit,
       doc ->> '$.cause' AS cause, {extract_json_integer_sql("doc", "$.assigned_to.id")} AS assigned_to_id,
       doc ->> '$.assigned_to.name' AS assigned_to_name, doc ->> '$.intake.origin' AS intake_origin,
       doc ->> '$.intake.fee.status' AS intake_fee_status,
       CASE WHEN json_type(doc, '$.intake.fee.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.intake.fee.amount' AS DOUBLE) END AS intake_fee_amount,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN doc ->> '$.tags[*]' END AS tags,
       CASE WHEN json_type(doc, '$.jury_demand') = 'BOOLEAN' THEN (doc ->> '$.jury_demand') = 'true' END AS jury_demand
FROM {RAW_DOCKETS} WHERE doc IS NOT NULL
"""


def flatten_discovered_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every raw docket field, known or not, as a typed column and return the non-null values unpivoted."""
    lines = read_table(spark, data_dir, "docket_lines").select("line_id", "line")
    return discovery.unpivot_fields(
        export_all_fields(lines, create_scratch_dir(spark, "fields"))
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw files' fields and JSON types, with first and last seen times, to detect schema drift."""
    return history.field_profile(read_table(spark, data_dir, "docket_lines"))


RAW_FIELD_PROFILE_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT line_id, file_name, landed_at, NULL::VARCHAR AS field, doc AS node FROM {RAW_DOCKETS} WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, file_name, landed_at, concat_ws('.', field, child.key), child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) = 'OBJECT'
)
SELECT field AS path,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                 WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT line_id) AS records, count(DISTINCT file_name) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM (SELECT *, coalesce(json_type(node), 'NULL') AS kind FROM nodes) WHERE kind <> 'OBJECT'
GROUP BY ALL
"""


def docket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each docket's closing date and subject, with validity intervals."""
    return history.version_history(read_table(spark, data_dir, "docket_lines"))


DOCKET_VERSION_HISTORY_SQL = f"""
WITH changes AS (
    SELECT case_id, landed_at, line_id, [closing_date, doc ->> '$.nature_of_suit'] AS state
    FROM {RAW_DOCKETS} WHERE case_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY case_id ORDER BY landed_at, line_id)
)
SELECT case_id, (row_number() OVER in_order)::INTEGER AS version_no, state[1] AS date_terminated,
       state[2] AS nature_of_suit, landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY case_id ORDER BY landed_at, line_id)
"""


def docket_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from filing to first arrival per court, to show what a seven-day lookback would miss."""
    return history.arrival_lag(read_table(spark, data_dir, "docket_lines"))


DOCKET_ARRIVAL_LAG_SQL = f"""
SELECT court_slug, count(*) AS dockets, avg((days <= 7)::INTEGER) AS timely_share, median(days) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, max(days) AS max_days
FROM (SELECT court_slug, (make_timestamp(epoch_us(landed_at))::DATE - filing_date)::INTEGER AS days
      FROM {valid(RAW_DOCKETS)} WHERE filing_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY landed_at, line_id) = 1)
GROUP BY court_slug
"""


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staged file's rows by load status: skipped, rejected, already stored, inserted or repeated."""
    staged, cases = read_tables(spark, data_dir, "tidy_dockets", "cases")
    return merging.load_report(conform_tidy(staged), cases)


INGEST_FILE_REPORT_SQL = f"""
WITH fates AS (
    SELECT file_name,
           CASE WHEN count(case_id) OVER (PARTITION BY file_name) = 0 THEN 'skipped'
                WHEN NOT is_valid THEN 'rejected'
                WHEN case_id IN (SELECT case_id FROM cases) THEN 'already_stored'
                WHEN row_number() OVER (PARTITION BY case_id, is_valid ORDER BY file_name, row_id) = 1 THEN 'inserted'
                ELSE 'repeated' END AS fate
    FROM (SELECT *, {IS_VALID} AS is_valid FROM tidy_dockets)
)
SELECT file_name, count(*) AS rows_read, count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'repeated') AS repeated
FROM fates GROUP BY file_name
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows that violate the store's not-null, primary-key or foreign-key constraints."""
    tables = read_tables(
        spark, data_dir, "tidy_dockets", "filings", "parties", "outcomes", "cases"
    )
    return integrity.constraint_violations(*tables)


CONSTRAINT_VIOLATIONS_SQL = """
WITH keyed (table_name, key_value, parent) AS (
    SELECT 'tidy_dockets', case_id, NULL FROM tidy_dockets WHERE case_id IS NOT NULL
    UNION ALL SELECT 'filings', filing_id, case_id FROM filings
    UNION ALL SELECT 'parties', party_id, case_id FROM parties
    UNION ALL SELECT 'outcomes', case_id, case_id FROM outcomes
),
offences (table_name, rule, key_value) AS (
    SELECT 'tidy_dockets', 'null_case_id', row_id FROM tidy_dockets WHERE case_id IS NULL
    UNION ALL SELECT 'tidy_dockets', 'null_url', row_id FROM tidy_dockets WHERE url IS NULL
    UNION ALL SELECT 'tidy_dockets', 'null_court_slug', row_id FROM tidy_dockets WHERE court_slug IS NULL
    UNION ALL SELECT table_name, 'repeated_key', key_value FROM keyed
              QUALIFY count(*) OVER (PARTITION BY table_name, key_value) > 1
    UNION ALL SELECT table_name, 'unknown_case', key_value FROM keyed
              WHERE parent IS NOT NULL AND parent NOT IN (SELECT case_id FROM cases)
)
SELECT table_name, rule, key_value, count(*) AS n_rows FROM offences GROUP BY ALL
"""


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courts, districts and codes with no lookup entry, whose cases the map or treemap silently drops."""
    cases, districts, features, codes = read_tables(
        spark, data_dir, "cases", "court_districts", "district_features", "nos_codes"
    )
    return quality.find_missing_lookups(
        cases, districts, extract_district_names(features), codes
    )


LOOKUP_GAPS_SQL = f"""
WITH districts AS (SELECT DISTINCT * FROM court_districts WHERE district IS NOT NULL),
gaps (kind, item) AS (
    SELECT 'court_without_district', court_slug FROM cases ANTI JOIN districts USING (court_slug)
    UNION ALL
    SELECT 'district_without_shape', district
    FROM cases JOIN districts USING (court_slug) ANTI JOIN {BOUNDARIES} USING (district)
    UNION ALL
    SELECT 'code_without_chapter', nature_of_suit_numeric::VARCHAR
    FROM cases ANTI JOIN nos_codes ON nos = nature_of_suit_numeric WHERE nature_of_suit_numeric IS NOT NULL
)
SELECT kind, item, count(*) AS n_cases FROM gaps GROUP BY ALL
"""


def duplicate_dockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lawsuits that are stored under multiple case IDs and therefore inflate counts."""
    return quality.duplicate_dockets(read_table(spark, data_dir, "cases"))


DUPLICATE_DOCKETS_SQL = """
SELECT *, min(case_id) OVER lawsuit AS kept_case_id, count(*) OVER lawsuit AS group_size
FROM (SELECT case_id, court_slug, trim(lower(docket_number), ' ') AS number_key FROM cases) WHERE number_key <> ''
WINDOW lawsuit AS (PARTITION BY court_slug, number_key) QUALIFY group_size > 1
"""


def stale_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases stored as open whose outcome or latest staged docket shows that they have closed."""
    return quality.stale_open_cases(
        *read_tables(spark, data_dir, "cases", "outcomes", "tidy_dockets"), ["row_id"]
    )


STALE_OPEN_CASES_SQL = f"""
WITH pulled AS (
    SELECT case_id, {parse_iso_date_sql("closing_date")} AS pulled_closing FROM tidy_dockets
    QUALIFY row_id = max(row_id) OVER (PARTITION BY case_id)
)
SELECT case_id, court_slug, pulled_closing, outcome_date,
       CASE WHEN outcome_date IS NULL THEN 'pull' WHEN pulled_closing IS NULL THEN 'outcome'
            ELSE 'both' END AS evidence,
       abs(coalesce(pulled_closing, outcome_date) - filing_date)::INTEGER AS days_to_close
FROM cases LEFT JOIN pulled USING (case_id) LEFT JOIN outcomes USING (case_id)
WHERE closing_date IS NULL AND coalesce(pulled_closing, outcome_date) IS NOT NULL
"""
