"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

from __future__ import annotations

DURATION_DAYS = "abs(closing_date - filing_date)"
PARTY_KEY = (
    r"nullif(trim(regexp_replace(lower(name), '[ \t\n\v\f\r]+', ' ', 'g'), ' '), '')"
)
DOCKET_COLUMNS = "case_id, url, court_slug, docket_number, filing_date, closing_date, nature_of_suit, nature_of_suit_numeric"


def parse_iso_date_sql(expr: str) -> str:
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({expr}, '0000')"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def parse_json_object_sql(expr: str) -> str:
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN try_cast({expr} AS JSON) END"


def extract_json_integer_sql(document: str, path: str) -> str:
    is_integer = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast({document} ->> '{path}' AS BIGINT) END"
    )


def parse_lines_sql(relation: str) -> str:
    """Build a subquery that parses each non-blank line into a JSON object ``doc`` and the normalised docket columns."""
    return rf"""(
    SELECT *, {extract_json_integer_sql("doc", "$.id")} AS case_id,
           doc ->> '$.absolute_url' AS url,
           nullif(regexp_extract(doc ->> '$.court', '/courts/([^/]+)/?$', 1), '') AS court_slug,
           doc ->> '$.docket_number' AS docket_number,
           doc ->> '$.date_filed' AS filing_date,
           doc ->> '$.date_terminated' AS closing_date,
           coalesce(doc ->> '$.nature_of_suit', 'Unknown') AS nature_of_suit,
           try_cast(regexp_extract(doc ->> '$.nature_of_suit', '^[0-9]{{3}}') AS INTEGER) AS nature_of_suit_numeric
    FROM (SELECT *, {parse_json_object_sql("line")} AS doc FROM {relation} WHERE regexp_matches(line, '[^ \t\n\v\f\r]')))"""


IS_VALID = f"""(case_id IS NOT NULL AND url IS NOT NULL AND court_slug IS NOT NULL
    AND (filing_date IS NULL OR {parse_iso_date_sql("filing_date")} IS NOT NULL)
    AND (closing_date IS NULL OR {parse_iso_date_sql("closing_date")} IS NOT NULL))"""


def valid(relation: str) -> str:
    """Build a subquery that selects dockets passing the store's validation and casts their date columns."""
    return f"""(
    SELECT * REPLACE (try_cast(filing_date AS DATE) AS filing_date, try_cast(closing_date AS DATE) AS closing_date)
    FROM (SELECT * FROM {relation} WHERE {IS_VALID}))"""


def date_spine_sql(start: str, end: str, unit: str) -> str:
    """Build a date spine with one ``bucket`` per day, week, month or year between two date expressions."""
    bounds = f"date_trunc('{unit}', {start}), date_trunc('{unit}', {end})"
    return (
        f"(SELECT unnest(generate_series({bounds}, INTERVAL 1 {unit}))::DATE AS bucket)"
    )


RAW_DOCKETS = parse_lines_sql("docket_lines")

STAGED_DOCKETS = """(
    SELECT * EXCLUDE (nos_code) REPLACE (coalesce(nature_of_suit_numeric, nos_code)::INTEGER AS nature_of_suit_numeric)
    FROM tidy_dockets)"""

DECIDED_CASES = """(
    SELECT cases.* EXCLUDE (win_bool, disposition), outcome, outcome_date, coalesce(outcomes.win_bool, false) AS won
    FROM cases JOIN outcomes USING (case_id) WHERE outcome IS NOT NULL)"""

BOUNDARIES = f"""(
    SELECT feature_id, doc ->> '$.properties.NAME' AS district,
           CASE doc ->> '$.geometry.type'
               WHEN 'MultiPolygon' THEN try_cast(json_extract(doc, '$.geometry.coordinates') AS DOUBLE[][][][])
               WHEN 'Polygon' THEN [try_cast(json_extract(doc, '$.geometry.coordinates') AS DOUBLE[][][])]
           END AS geometry
    FROM (SELECT feature_id, {parse_json_object_sql("feature")} AS doc FROM district_features) WHERE doc IS NOT NULL)"""
