"""Test that streaming job output is unaffected by micro-batch boundaries, interruptions and replays."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from docketmill.jobs import upkeep
from docketmill.jobs.transform import transform
from docketmill.schemas import CASES, DOCKET
from docketmill.sources import dataset
from docketmill.sources.dataset import stream_table
from docketmill.streaming import batches, figures, ingest
from tests.helpers import (
    assert_rows,
    make_docket,
    outcomes,
    stopped_before_commit,
    table,
    unreadable,
    write_lines,
)

SECONDS_PER_MONTH = 30 * 24 * 3600


def ingest_cases(lines_df, store):
    return ingest.ingest_landed_lines(lines_df, store).select(*DOCKET, "source_file")


def upsert_cases(lines_df, store):
    return ingest.ingest_landed_lines(lines_df, store, upsert=True).select(*CASES)


def shuffle_key(row) -> float:
    return random.Random(str(row)).random()


def test_redelivered_outcome_is_not_double_counted(
    spark, store, tmp_path, ten_cases, six_outcomes
):
    store.cases.replace(ten_cases)
    store.outcomes.replace(six_outcomes)
    for delivery_df in (six_outcomes.filter("case_id < 2"), six_outcomes):
        delivery_df.write.mode("append").parquet(str(tmp_path / "outcomes.parquet"))
        win_rates_df = figures.track_win_rates(
            stream_table(spark, str(tmp_path), "outcomes"), store
        )
    assert_rows(
        win_rates_df,
        "judge_id filing_year win_rate",
        *map(tuple, upkeep.refresh_win_rates(store).collect()),
    )


def test_backlog_is_split_into_batches_and_ledger_is_compacted(
    spark, store, tmp_path, ten_cases, six_outcomes
):
    store.cases.replace(ten_cases)
    six_outcomes.repartitionByRange(3, "case_id").write.parquet(
        str(tmp_path / "outcomes.parquet")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataset, "BATCH_BYTES_PER_CORE", 1)
        patch.setattr(batches, "MOST_LEDGER_VERSIONS", 2)
        figures.track_win_rates(stream_table(spark, str(tmp_path), "outcomes"), store)
    modes = [
        path.name.split("-")[1]
        for path in sorted(Path(store.path).glob("*_ledger/version=*"))
    ]
    assert modes == ["append", "append", "append", "full"]


def test_late_arriving_older_file_overwrites_only_streamed_values(
    spark, raw, tidy, store
):
    write_lines(
        raw / "dockets_a.jsonl",
        make_docket(1, "later", cause="kept"),
        make_docket(2, "later"),
        landed=3 * SECONDS_PER_MONTH,
    )
    ingest.ingest_landed_files(str(raw), store)
    upkeep.backfill_from_raw(str(raw), store)
    upkeep.upsert_cases(
        transform(spark, str(raw), str(tidy))
        .filter("case_id = 2")
        .replace("later", "updated"),
        store,
    )
    write_lines(
        raw / "dockets_z.jsonl",
        make_docket(1, "earlier"),
        make_docket(2, "earlier"),
        landed=SECONDS_PER_MONTH,
    )
    assert_rows(
        ingest.ingest_landed_files(str(raw), store),
        "case_id court_slug cause source_file",
        (1, "earlier", "kept", "dockets_z.jsonl"),
        (2, "updated", None, "dockets_a.jsonl"),
    )


@pytest.mark.parametrize(("upsert", "court"), [(False, "first"), (True, "again")])
def test_reprocesses_only_appended_or_rewritten_files(raw, store, upsert, court):
    def run_ingest():
        return ingest.ingest_landed_files(str(raw), store, upsert=upsert)

    def forbid_rereads():
        return mock.patch.object(
            ingest, "read_loose", side_effect=AssertionError("A file was read twice.")
        )

    # The truncated line is synthetic and simulates a file that is still being written.
    write_lines(
        raw / "dockets_growing.jsonl",
        make_docket(1),
        '{"id": 2, "absol',
        landed=SECONDS_PER_MONTH,
    )
    write_lines(raw / "dockets_begun.jsonl", landed=SECONDS_PER_MONTH)
    write_lines(
        raw / "dockets_redone 100%.jsonl",
        make_docket(4, "first"),
        landed=SECONDS_PER_MONTH,
    )
    write_lines(raw / "dockets_done.jsonl", make_docket(6), landed=SECONDS_PER_MONTH)
    with forbid_rereads():
        assert_rows(run_ingest(), "case_id", 1, 4, 6)

    write_lines(
        raw / "dockets_growing.jsonl",
        make_docket(1),
        make_docket(2),
        landed=SECONDS_PER_MONTH,
    )
    write_lines(
        raw / "dockets_begun.jsonl", make_docket(3), landed=2 * SECONDS_PER_MONTH
    )
    write_lines(
        raw / "dockets_redone 100%.jsonl",
        make_docket(5),
        make_docket(4, "again"),
        landed=2 * SECONDS_PER_MONTH,
    )
    expected = (4, court), *((case_id, "dcd") for case_id in (1, 2, 3, 5, 6))
    with unreadable(raw / "dockets_done.jsonl"):
        with stopped_before_commit("store/cases"):
            run_ingest()
        assert_rows(run_ingest(), "case_id court_slug", *expected)
    with forbid_rereads():
        assert_rows(run_ingest(), "case_id court_slug", *expected)
    assert_rows(store.quarantine("cases").read(), "file_name", "dockets_growing.jsonl")


def test_ingest_sets_win_label_and_updates_win_rates(raw, store):
    store.outcomes.replace(
        outcomes(
            "case_id outcome outcome_date win_bool", (1, "winner", "2015-01-11", True)
        )
    )
    write_lines(raw / "dockets_a.jsonl", make_docket(1), make_docket(2))
    assert_rows(
        ingest.ingest_landed_files(str(raw), store),
        "case_id win_bool",
        (1, True),
        (2, None),
    )
    assert_rows(
        store.judge_win_rates.read(), "judge_id filing_year win_rate", (None, 2015, 1.0)
    )
