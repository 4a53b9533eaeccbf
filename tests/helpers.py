"""Helpers for building test data and inspecting results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from docketmill import filesystem
from docketmill import schemas
from tests.datasets import make_arrow_table

day = date.fromisoformat


def records(schema: schemas.Schema, columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``. Dates may be given as ISO strings."""

    def coerce_value(name: str, value):
        return (
            day(value) if schema[name] == "date" and isinstance(value, str) else value
        )

    return [
        {
            name: coerce_value(name, value)
            for name, value in zip(columns.split(), row, strict=True)
        }
        for row in rows
    ]


def frame(schema: schemas.Schema, columns: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the full ``schema``, using nulls for columns not listed in ``columns``."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(records(schema, columns, *rows), schema)
    )


def table(rows, **schema: str) -> DataFrame:
    return frame(schema, " ".join(schema), *rows)


def cases(columns: str, *rows: tuple) -> DataFrame:
    return frame(schemas.CASES, columns, *rows).fillna(
        {"url": "/docket/", "court_slug": "dcd"}
    )


outcomes = partial(frame, schemas.OUTCOMES)
filings = partial(frame, schemas.FILINGS)
parties = partial(frame, schemas.PARTIES)


def listed(rows: DataFrame, columns: str = "*") -> list:
    """Collect rows in order as tuples, with dates as strings. A single column is returned as a list of scalars."""
    collected_rows = [
        tuple(str(value) if type(value) is date else value for value in row)
        for row in rows.select(*columns.split()).collect()
    ]
    return [row[0] if len(row) == 1 else row for row in collected_rows]


def assert_rows(rows: DataFrame, columns: str, *expected) -> None:
    """Assert that the selected columns match ``expected``, ignoring row order."""
    actual = listed(rows, columns)
    assert Counter(actual) == Counter(expected), f"Found {actual}"


def get_physical_plan(rows: DataFrame) -> str:
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        return rows._jdf.queryExecution().executedPlan().toString()


def rows_scanned(rows: DataFrame) -> int:
    """Count the rows read by Parquet scans to compute ``rows``, excluding pruned files and row groups."""
    with settings({"spark.sql.adaptive.enabled": "false"}):
        (replanned_df := rows.select("*")).collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def unreadable(*files: Path) -> Iterator[None]:
    """Temporarily corrupt files, preserving their size and modification time so that file listings are unchanged."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def overwrite_files(corrupt: bool) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(b"?" * len(content) if corrupt else content)
            os.utime(file, ns=(mtime_ns, mtime_ns))

    overwrite_files(corrupt=True)
    try:
        yield
    finally:
        overwrite_files(corrupt=False)


def count_rows_written(base_dir: str, pattern: str) -> int:
    """Count the rows in all Parquet part files under the subdirectories matching ``pattern``."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(base_dir).glob(f"{pattern}/**/part-*.parquet")
    )


def make_docket(case_id, court: str = "dcd", **fields) -> dict:
    """Build a synthetic docket in the API response format."""
    return {
        "id": case_id,
        "absolute_url": f"/docket/{case_id}/",
        "court": f"https://x.test/courts/{court}/",
    } | fields


def write_lines(path: Path, *lines: dict | str, landed: int | None = None) -> None:
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
    )
    if landed is not None:
        os.utime(path, (landed, landed))


def write_tidy_file(path: Path, **columns) -> None:
    """Write a tidy Parquet file with pandas, using its inferred column types."""
    pd.DataFrame({"url": "/docket/", "court_slug": "dcd"} | columns).to_parquet(
        path, index=False
    )


@contextmanager
def settings(values: dict[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    previous_values = {name: conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


@contextmanager
def stopped_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between writing and committing the files for ``table_name``, and expect the block to raise."""
    original_write_note = filesystem.write_note

    def fail_on_commit(spark, path: str, text: str = "") -> None:
        if f"/{table_name}/version=" in path or f"/{table_name}/_draft-" in path:
            raise OSError("stopped by the test")
        original_write_note(spark, path, text)

    with mock.patch.object(filesystem, "write_note", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
