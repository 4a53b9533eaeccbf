"""Parse raw JSON lines into tidy dockets, then validate them and cast them to typed cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.frames import flatten
from docketmill.functions.dates import iso_day
from docketmill.functions.strict_json import (
    json_boolean,
    json_integer,
    json_number,
    variant_to_string,
    json_texts,
    with_json_object,
)
from docketmill.functions.text import court_slug, subject_code, subject_or_unknown
from docketmill.schemas import LANDING, ORIGIN, ROW_POSITION, TIDY_DOCKET

MALFORMED = "malformed_line"
INEXACT_ID = "inexact_case_id"

_LOADED_FIELDS_SCHEMA = """
    id: variant, absolute_url: string, court: string, docket_number: string,
    date_filed: string, date_terminated: string, nature_of_suit: string
"""
_ALL_FIELDS_SCHEMA = """
    id: variant, absolute_url: string, court: string, docket_number: string, case_name: string,
    date_filed: string, date_terminated: string, date_modified: string, nature_of_suit: string, cause: string,
    assigned_to: struct<id: variant, name: string>,
    intake: struct<origin: string, fee: struct<status: string, amount: variant>>,
    tags: variant, jury_demand: variant
"""


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def parse_dockets(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest with ``parse_lines``."""
    return parse_lines(lines.filter(~is_blank(F.col("line"))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the eight tidy docket columns parsed from it, preserving other columns.

    ``malformed_line`` holds the raw line if it is not a single JSON object, and is null otherwise.
    """
    records = with_json_object(lines, "docket", F.col("line"), _LOADED_FIELDS_SCHEMA)
    docket = F.col("docket")
    return records.withColumns(
        {
            "case_id": json_integer(docket["id"]),
            "url": docket["absolute_url"],
            "court_slug": court_slug(docket["court"]),
            "docket_number": docket["docket_number"],
            "filing_date": docket["date_filed"],
            "closing_date": docket["date_terminated"],
            "nature_of_suit": F.when(
                docket.isNotNull(), subject_or_unknown(docket["nature_of_suit"])
            ),
            "nature_of_suit_numeric": subject_code(docket["nature_of_suit"]),
            MALFORMED: F.when(docket.isNull(), F.col("line")),
        }
    ).drop("docket", "line")


def tidy_dockets(parsed: DataFrame) -> DataFrame:
    """Drop malformed rows and deduplicate dockets within each file, keeping the first occurrence."""
    return (
        parsed.filter(F.col(MALFORMED).isNull())
        .groupBy(*TIDY_DOCKET, "file_name", "pull_id")
        .agg(F.min(F.struct(*ROW_POSITION, *LANDING)).alias("first"))
        .select("*", "first.*")
        .select(*ORIGIN, *LANDING, *TIDY_DOCKET)
    )


def _is_invalid_date(col_name: str) -> Column:
    return F.col(col_name).isNotNull() & iso_day(F.col(col_name)).isNull()


def _is_populated(df: DataFrame, col_name: str) -> Column:
    return F.col(col_name).isNotNull() if col_name in df.columns else F.lit(False)


def has_raw_id(dockets: DataFrame) -> Column:
    """Return a condition that is true if the source docket had an ID, even a non-integer one."""
    return F.col("case_id").isNotNull() | _is_populated(dockets, INEXACT_ID)


def with_rejection_reason(dockets: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each docket fails, or null if it is valid."""
    reason = (
        F.when(_is_populated(dockets, MALFORMED), MALFORMED)
        .when(_is_populated(dockets, INEXACT_ID), INEXACT_ID)
        .when(F.col("case_id").isNull(), "null_case_id")
        .when(F.col("url").isNull(), "null_url")
        .when(F.col("court_slug").isNull(), "null_court_slug")
        .when(_is_invalid_date("filing_date"), "bad_filing_date")
        .when(_is_invalid_date("closing_date"), "bad_closing_date")
    )
    return dockets.withColumn("reason", reason)


def valid_dockets(dockets: DataFrame) -> DataFrame:
    """Return the dockets that pass validation, with their date strings cast to dates."""
    validated = (
        dockets if "reason" in dockets.columns else with_rejection_reason(dockets)
    )
    dates = {
        name: F.col(name).try_cast("date") for name in ("filing_date", "closing_date")
    }
    return (
        validated.filter(F.col("reason").isNull())
        .withColumns(dates)
        .drop("reason", MALFORMED, INEXACT_ID)
    )


def extract_case_details(lines: DataFrame) -> DataFrame:
    """Add ``case_id``, ``cause``, ``case_name`` and ``judge_id`` columns parsed from each ``line``.

    Values with the wrong JSON type become null.
    """
    schema = "id: variant, cause: variant, case_name: variant, assigned_to: struct<id: variant>"
    return with_json_object(lines, "docket", F.col("line"), schema).withColumns(
        {
            "case_id": json_integer(F.col("docket.id")),
            "cause": variant_to_string(F.col("docket.cause")),
            "case_name": variant_to_string(F.col("docket.case_name")),
            "judge_id": json_integer(F.col("docket.assigned_to.id")),
        }
    )


def flatten_dockets(lines: DataFrame) -> DataFrame:
    """Flatten all known fields of each well-formed ``line`` into columns, joining nested field names with ``_``."""
    parsed = with_json_object(
        lines, "docket", F.col("line"), _ALL_FIELDS_SCHEMA
    ).filter(F.col("docket").isNotNull())
    flattened = flatten(parsed.select(*lines.drop("line").columns, "docket.*"))
    parsers = {
        "id": json_integer,
        "assigned_to_id": json_integer,
        "intake_fee_amount": json_number,
        "tags": json_texts,
        "jury_demand": json_boolean,
    }
    return flattened.withColumns(
        {name: parse(F.col(name)) for name, parse in parsers.items()}
    )
