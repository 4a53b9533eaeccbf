"""Helpers for comparing Spark and DuckDB results on the same dataset."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

# JSON string columns, compared without regard to formatting or key order.
_JSON_COLUMNS = {"docket"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema).simpleString()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = table.to_pydict()
    for name in _JSON_COLUMNS & columns.keys():
        columns[name] = [
            json.dumps(json.loads(text), sort_keys=True) for text in columns[name]
        ]
    return sorted(zip(*columns.values()), key=_sort_key)


def _floats_close(one, other) -> bool:
    if one == other:
        return True
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_floats_close, one, other))
    return (
        isinstance(one, float)
        and isinstance(other, float)
        and math.isclose(one, other, abs_tol=1e-10)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _schema_string(actual) == _schema_string(expected), (
        _schema_string(actual),
        _schema_string(expected),
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _floats_close(
            actual_row, expected_row
        ), f"Spark gave {actual_row}, DuckDB {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
