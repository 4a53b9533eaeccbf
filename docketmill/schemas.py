"""Schema definitions for the store's tables and their inputs."""

from __future__ import annotations

Schema = dict[str, str]
"""Column names mapped to Spark SQL types, in column order."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Case columns extracted from a docket.
DOCKET: Schema = {
    "case_id": "bigint",
    "url": "string",
    "court_slug": "string",
    "docket_number": "string",
    "filing_date": "date",
    "closing_date": "date",
    "nature_of_suit": "string",
    "nature_of_suit_numeric": "int",
}

# The tidy layer stores dates as strings so that invalid dates are quarantined with their original value.
TIDY_DOCKET: Schema = DOCKET | {"filing_date": "string", "closing_date": "string"}

# A row's position in its file and in the whole input. Sorting by these columns restores the input order.
ROW_POSITION: Schema = {"part_no": "int", "block_start": "bigint", "row_id": "bigint"}
ORIGIN: Schema = {"file_name": "string", "pull_id": "bigint", **ROW_POSITION}

# The time a row's source file was fully written.
LANDING: Schema = {"landed_at": "timestamp"}

# Sort keys for ranking docket versions: by file name, by landing time in files, and by landing time in a table.
LOAD_ORDER = tuple(ORIGIN)
LANDING_ORDER = ("landed_at", *ROW_POSITION, "file_name", "pull_id")
ARRIVAL_ORDER = ("landed_at", "line_id")

# A record's position in a stream. Fields that the streaming source does not provide are null.
ARRIVAL: Schema = LANDING | {
    "file_name": "string",
    "pull_id": "bigint",
    "part_no": "int",
    "place": "bigint",
}

CASES: Schema = DOCKET | {
    "cause": "string",
    "case_name": "string",
    "judge_id": "bigint",
    "win_bool": "boolean",
    "disposition": "string",
}

FILINGS: Schema = {
    "filing_id": "bigint",
    "case_id": "bigint",
    "seq_no": "int",
    "entry_date": "date",
    "category": "string",
    "description": "string",
}

PARTIES: Schema = {
    "party_id": "bigint",
    "case_id": "bigint",
    "name": "string",
    "party_type": "string",
    "role": "string",
}

OUTCOMES: Schema = {
    "case_id": "bigint",
    "outcome": "string",
    "disposition": "string",
    "outcome_date": "date",
    "win_bool": "boolean",
}

COURTS: Schema = {"court_slug": "string", "district": "string", "state_usps": "string"}

COURT_DISTRICTS: Schema = {"court_slug": "string", "district": "string"}

JUDGE_WIN_RATES: Schema = {
    "judge_id": "bigint",
    "filing_year": "int",
    "win_rate": "double",
}

NOS_CODES: Schema = {"nos": "bigint", "title": "string", "chapter": "string"}

# One run of the fetch command. The end date is exclusive.
PULL: Schema = {
    "pull_id": "bigint",
    "court": "string",
    "start_date": "date",
    "end_date": "date",
}

# One row per HTTP attempt of a pull.
DOCKET_PAGES: Schema = {
    "response_id": "bigint",
    **PULL,
    "url": "string",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

# A live pull also records the retry delay computed after each attempt it treats as failed, such as an HTTP 429.
RECORDED_PAGES: Schema = DOCKET_PAGES | {"wait_seconds": "double"}

# Schemas of the tables in a dataset directory.
DATASET: dict[str, Schema] = {
    "cases": CASES,
    "filings": FILINGS,
    "parties": PARTIES,
    "outcomes": OUTCOMES,
    "docket_pages": DOCKET_PAGES,
    "docket_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "line": "string",
    },
    "tidy_dockets": {
        "row_id": "bigint",
        "file_name": "string",
        **TIDY_DOCKET,
        "nos_code": "int",
    },
    "court_pages": {"url": "string", "body": "string"},
    "courts_csv": {"line_no": "bigint", "line": "string"},
    "court_districts": COURT_DISTRICTS,
    "nos_codes": NOS_CODES,
    "district_features": {"feature_id": "bigint", "feature": "string"},
}
