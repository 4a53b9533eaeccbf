from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketmill.jobs import duplicates
from docketmill.jobs.ingest import DELIVERY_KEYS
from docketmill.plans.streams import STREAM_STORE_FEEDS_SQL
from docketmill.streaming.feeds import FEED_NAMES, Feed, build_feed_report, ingest_feeds
from tests.helpers import assert_rows, cases, filings, listed, stopped_before_commit


def assert_key_constraints(store) -> None:
    case_ids = listed(store.cases.read(), "case_id")
    assert len(case_ids) == len(set(case_ids))
    for table_name, key_column in DELIVERY_KEYS.items():
        rows = getattr(store, table_name).read().collect()
        assert len({row[key_column] for row in rows}) == len(rows) and {
            row.case_id for row in rows
        } <= {None, *case_ids}


def test_conflicting_version_permanently_evicts_stored_or_pending_row(store):
    store.cases.replace(cases("case_id docket_number", (1, "cv-1")))
    feed = Feed(store, "filings")
    columns = "filing_id case_id description"
    first_batch_df = filings(
        columns, (1, 1, "a"), (2, 1, "a"), (3, 5, "a"), (4, 5, "a"), (None, 1, "a")
    )
    feed.take(first_batch_df)
    feed.take(filings(columns, (1, 1, "b"), (2, 1, "a"), (3, 5, None)))
    feed.take(first_batch_df)
    assert_rows(
        feed.report(),
        "key_value status",
        (1, "conflict"),
        (2, "stored"),
        (3, "conflict"),
        (4, "waiting"),
    )

    store.cases.append(cases("case_id docket_number", (5, "cv-1")))
    duplicates.merge_duplicates(store)
    with stopped_before_commit("filings_waiting"):
        feed.admit()
    feed.admit()
    assert_rows(store.filings.read(), columns, (2, 1, "a"), (4, 1, "a"))
    assert feed.waiting.read().isEmpty()
    assert_rows(
        store.quarantine("filings").read(),
        "reason",
        *["conflicting_rows"] * 4,
        "null_filing_id",
    )


def test_rejects_unknown_feed(store):
    with pytest.raises(ValueError, match="judges"):
        ingest_feeds(store, {"judges": None})
