"""Builders for small test datasets. All names, addresses and malformed strings are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from docketmill.schemas import DATASET, Schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_COURT_SLUGS = ["velud"] * 6 + [
    "quoud",
    "quoud",
    "zanud",
    "Velud",
    "velud ",
    "",
    "Ärd",
    "a,b",
    "\uffed",
    "😀d",
]
_CODES = [233] * 4 + [104, 419, 469, 538, 47, 0, -5, 1000, None, None]
_SUBJECTS = [
    "233 Tonic Claim",
    "2331 x",
    "047",
    " 104 padded",
    "157 - drone-lane tariff (pilot)",
    "999·ÉTAT – d'été\t",
    "23",
    "23  double",
    "Unknown",
    "unknown",
    "",
    " ",
    "-",
    "٢٣٣ digits",
    None,
]
_DATE_STRINGS = (
    ["2015-03-02"] * 6
    + ["2016-02-29", "2019-12-31", "1582-10-10", None, None, None] * 2
    + [
        "2015-02-29",
        "2015-3-2",
        "2015",
        " 2015-03-02",
        "2015-03-02T00:00:00",
        "2015-03-02\n",
        "",
    ]
)
_PARTY_NAMES = ["Zorn Holdings Inc."] * 6 + [
    "ZORN  HOLDINGS INC.",
    " Zorn\tHoldings Inc.\n",
    "Zörn Holdings Inc.",
    "Zorn Holding Inc",
    "Zorn\u00a0Holdings Inc.",
    "Zorn Holdings In😀.",
    "",
    " \t",
    None,
]
_WEEKS = ["2020-01-06_2020-01-13"] * 3 + [
    "2019-12-30_2020-01-06",
    "2020-01-13_2020-01-20",
    "2020-01-07_2020-01-14",
    "2015-01-01_2020-01-13",
    "2020-02-24_2020-02-31",
]


def make_arrow_table(rows: list[dict], schema: Schema) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write each dataset table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in DATASET.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return str(data_dir)


def make_geojson_feature(
    name: str | None, geometry_type: str, coordinates: list
) -> str:
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {
            "type": "Feature",
            "properties": {"NAME": name, "AREA": 1},
            "geometry": geometry,
        }
    )
