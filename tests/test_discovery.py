"""The malformed JSON lines in these tests are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from docketmill.jobs.exports import export_all_fields
from docketmill.operators import discovery
from docketmill.plans.audits import flatten_discovered_fields
from tests.helpers import listed, table

EDGE_CASE_LINES = [
    '{"a.b": 1, "a": {"b": 2}, "whole": 1, "real": 1, "list": [1, "x", null, {"k": [true]}], "none": null}',
    '{"a": {"b": 3}, "a.b": 4, "whole": -9223372036854775808, "real": 1.0, "list": []}',
    '{"a": {"b": 5, "gone": 1}, "a.b": 6, "a": {"b": 7}, "huge": 9223372036854775808, "exponent": 1e2}',
    '{"list": [2.50, "\\u00e9", null, ["y"], false], "mixed": [1, "a"], "real": 3, "line_id": "own", "LINE_ID": true}',
    '{"mixed": "", "": {"": 1}, "quote\\"d": 1, "why?": 2, "back`tick\\\\": 3, "empty": {}}',
    '{"mixed": {"inner": 1.5}, "": "top", "back`tick\\\\": 4, "sp ace[0]": "x", "none": null}',
    '{"mixed": false}',
    '{"mixed": 12.5}',
    '{"real": 01}',
    "{'real': 1}",
    '{"real": NaN}',
    '{"real": 1},{}',
]


def flatten_json(value: dict, prefix: str = "") -> dict:
    flattened = {}
    for key, child in value.items():
        flattened |= (
            flatten_json(child, f"{prefix}{key}.")
            if isinstance(child, dict)
            else {prefix + key: child}
        )
    return flattened


def last_places(pairs: list[tuple]) -> dict:
    return dict(
        pair for i, pair in enumerate(pairs) if pair[0] not in dict(pairs[i + 1 :])
    )


def reference_cells(rows: list[dict]) -> dict[tuple, tuple]:
    values, types_by_path = {}, defaultdict(list)
    for row in rows:
        try:
            record = json.loads(
                row["line"], object_pairs_hook=last_places, parse_constant=int
            )
        except ValueError:
            continue
        for path, value in (
            flatten_json(record).items() if isinstance(record, dict) else ()
        ):
            if value is not None:
                values[row["line_id"], path] = value
                types_by_path[path].append(
                    float
                    if type(value) is int and not -(2**63) <= value < 2**63
                    else type(value)
                )
    type_rules = [
        ({int}, "bigint"),
        ({int, float}, "double"),
        ({bool}, "boolean"),
        ({list}, "array"),
    ]
    schema = {
        field: next(
            (name for allowed, name in type_rules if set(observed) <= allowed), "string"
        )
        for field, observed in types_by_path.items()
    }
    return {
        cell_key: (schema[cell_key[1]], value) for cell_key, value in values.items()
    }


def matches_json_value(text: str | None, value) -> bool:
    return (
        text == value
        if value is None or isinstance(value, str)
        else json.loads(text) == value
    )


def test_exports_rare_and_deeply_nested_fields_as_columns(tmp_path):
    nested_json = '{"d":' * 1500 + "7" + "}" * 1500
    lines_df = table(
        zip(['{"id": 1}'] * 50 + ['{"id": 2, "panel": {"size": 3}}', nested_json]),
        line="string",
    )
    flattened_df = export_all_fields(lines_df, str(tmp_path))
    assert flattened_df.dtypes == [
        (".".join("d" * 1500), "bigint"),
        ("id", "bigint"),
        ("panel.size", "bigint"),
    ]
    assert set(map(tuple, flattened_df.collect())) == {
        (None, 1, None),
        (None, 2, 3),
        (7, None, None),
    }


def test_too_many_dynamic_keys_raise_instead_of_truncating_schema(monkeypatch):
    monkeypatch.setattr(discovery, "MAX_COLUMNS", 3)
    with pytest.raises(ValueError, match="more than 3 paths"):
        discovery.discover_fields(
            table(((f'{{"{number}": 1}}',) for number in range(4)), line="string")
        )
