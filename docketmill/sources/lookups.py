"""Readers and writers for the small court and subject lookup files."""

from __future__ import annotations

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from docketmill.frames import conform_to_schema, create_literal_df
from docketmill.schemas import COURT_DISTRICTS, NOS_CODES, Schema, to_ddl
from docketmill.sources.lines import block_position_columns, add_row_ids
from docketmill.sources.results import resolve_current_dir, publish_files

# Keys must match exactly, so preserve whitespace and distinguish a quoted "" from null.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_NULL_SENTINEL = "\0"


def _read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    reader = spark.read.schema(to_ddl(schema)).options(
        nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )
    return reader.csv(resolve_current_dir(spark, path))


def _read_bundled(spark: SparkSession, file_name: str, schema: Schema) -> DataFrame:
    with resources.files(__package__).joinpath("data", file_name).open(
        encoding="utf-8", newline=""
    ) as file:
        header, *rows = csv.reader(file)
    return conform_to_schema(
        create_literal_df(spark, rows, dict.fromkeys(header, "string")), schema
    )


def write_slug_list(courts: DataFrame, path: str) -> str:
    """Write the sorted ``court_slug`` values, one per line, and return the output directory."""
    return publish_files(
        courts.select("court_slug").orderBy("court_slug"), path, "text"
    )


def read_slug_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory with one ``court_slug`` per line."""
    return spark.read.schema("court_slug string").text(resolve_current_dir(spark, path))


def write_district_lookup(court_districts: DataFrame, path: str) -> str:
    """Write the court-to-district lookup as CSV with a header, and return the output directory."""
    return publish_files(
        conform_to_schema(court_districts, COURT_DISTRICTS), path, "csv", **_CSV_OPTIONS
    )


def read_district_lookup(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a CSV with a ``court_slug,district`` header. Defaults to the 94 United States district courts."""
    if path is None:
        return _read_bundled(spark, "court_districts.csv", COURT_DISTRICTS)
    return _read_csv(spark, path, COURT_DISTRICTS)


def read_subject_codes(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a CSV with a ``nos,title,chapter`` header. Defaults to the federal Nature of Suit list."""
    if path is None:
        return _read_bundled(spark, "nos_codes.csv", NOS_CODES)
    return _read_csv(spark, path, NOS_CODES)


def read_court_file(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of the manually maintained court file, along with its position.

    The file has no quoting, so it is read as text: a CSV reader would treat an unmatched quote as the start of
    a quoted field and ignore the delimiters after it.
    """
    return add_row_ids(
        spark.read.schema("line string")
        .text(path)
        .select(*block_position_columns(), "line")
    )
