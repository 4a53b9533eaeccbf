"""Test audits and analyses against hand-calculated results for a small dataset. All names are fictional."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest

from docketmill.plans import audits
from docketmill.schemas import DATASET
from tests.datasets import write_dataset
from tests.helpers import assert_rows, listed, records

SINGLE_DOCKET_JSON = json.dumps({"results": [{"id": 1}]})
NOON_TIMESTAMPS = [datetime(2020, 1, day, 12, tzinfo=UTC) for day in range(1, 5)]
NESTING_DEPTH = 5000


def test_arrival_lag_uses_first_landed_record_with_filing_date(spark, tmp_path):
    def make_docket_json(case_id: int, filing_date: str | None) -> str:
        return json.dumps(
            {
                "id": case_id,
                "absolute_url": "/",
                "court": "/courts/a/",
                "date_filed": filing_date,
            }
        )

    lines = records(
        DATASET["docket_lines"],
        "line_id file_name landed_at line",
        (1, "x", NOON_TIMESTAMPS[3], make_docket_json(1, "2019-12-25")),
        (2, "y", NOON_TIMESTAMPS[0], make_docket_json(1, "2019-12-25")),
        (3, "y", NOON_TIMESTAMPS[0], make_docket_json(2, None)),
        (4, "z", NOON_TIMESTAMPS[1], make_docket_json(2, "2019-12-16")),
    )
    lag_df = audits.docket_arrival_lag(
        spark, write_dataset(tmp_path, docket_lines=lines)
    )
    assert_rows(
        lag_df,
        "court_slug dockets timely_share median_days p90_days max_days",
        ("a", 2, 0.5, 12, 16, 17),
    )
