"""Incremental upserts and backfills whose cost scales with new data since the last run, not with the full history.

Both keep a narrow state table, keyed by ``case_id``, of data from earlier files, so no file is read twice. Each
checkpoints its progress last, so an interrupted run can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.jobs.upkeep import refresh_stale_win_rates
from docketmill.operators.keyed import anti_join_stored
from docketmill.operators.merging import (
    DETAIL_COLUMNS,
    changed_cases,
    backfill_case_details,
    latest_versions,
)
from docketmill.operators.normalize import extract_case_details, with_rejection_reason
from docketmill.runtime import run_concurrently, staged
from docketmill.schemas import CASES, LANDING, LANDING_ORDER, ORIGIN
from docketmill.sources import manifests
from docketmill.sources.keyed_tables import KeyedTable, KeySet
from docketmill.sources.raw import list_raw, read_raw
from docketmill.sources.store import Store
from docketmill.sources.tidy import list_tidy_files, read_tidy
from docketmill.sources.versioned import TableLayout, VersionedFolder
from docketmill.streaming.batches import compact_if_needed

_TIDY_LEDGER = "upsert_ledger"
_RAW_FILES_LAYOUT = TableLayout({"file_name": "string", "signature": "bigint"})
_BACKFILL_CANDIDATES_LAYOUT = TableLayout(
    {name: CASES[name] for name in ("case_id", *DETAIL_COLUMNS)} | LANDING | ORIGIN,
    sort_by=["case_id"],
    amended_by="file_name",
)


def _write_changed_cases(store: Store, cases: DataFrame) -> int:
    with staged(cases) as cases:
        if count := cases.count():
            store.cases.amend(remove=cases, add=cases)
    return count


def upsert_latest_dockets(
    store: Store,
    dockets: DataFrame,
    rejected: DataFrame,
    order: Sequence[str],
    ledger_name: str,
) -> int:
    """Upsert the latest valid docket per case according to ``order``; return the number of changed cases.

    The ledger records the sort key of each case's last applied docket, so late-arriving older dockets are ignored
    and repeated calls are idempotent. ``rejected`` is written to the quarantine, and ids that were merged into
    another case are skipped.
    """
    layout = TableLayout(
        dict(dockets.select("case_id", *order).dtypes), sort_by=["case_id"]
    )
    ledger = store.keyed_table(ledger_name, layout, "case_id")
    keys = KeySet(dockets)
    sort_key = F.struct(*order)
    last_applied = (
        ledger.matching(keys).groupBy("case_id").agg(F.max(sort_key).alias("applied"))
    )
    latest_dockets = anti_join_stored(
        latest_versions(dockets, order), store.merged_ids.near(keys), "case_id"
    )
    is_newer = F.col("applied").isNull() | (sort_key > F.col("applied"))
    with staged(
        latest_dockets.join(last_applied, "case_id", "left")
        .filter(is_newer)
        .drop("applied")
    ) as updates:
        changed_count, _ = run_concurrently(
            store.spark,
            lambda: _write_changed_cases(
                store, changed_cases(store.cases.near(keys), updates)
            ),
            lambda: store.quarantine("cases").add(rejected),
        )
        ledger.append(updates)
    compact_if_needed(ledger)
    return changed_count


def upsert_tidy(tidy_dir: str, store: Store, full: bool = False) -> int:
    """Upsert the most recently landed tidy docket for each case; return the number of changed cases.

    Only files added or rewritten since the last call are read. Deleting a file does not revert its changes, and a
    deleted case stays deleted until a newer docket for it arrives. A ``full`` run resets the state of all earlier runs.
    """
    manifest = store.table("upserted_files", store.loaded_files.layout)
    if full:
        manifest.mark()
        VersionedFolder(store.spark, f"{store.path}/{_TIDY_LEDGER}").mark()
    store.create_tables()
    with staged(
        manifests.diff_manifest(list_tidy_files(store.spark, tidy_dir), manifest.read())
    ) as files:
        if not (selection := manifests.FileSelection(files.dropna(subset="change"))):
            return 0
        dockets = read_tidy(store.spark, tidy_dir, selection)
        changed_count = upsert_latest_dockets(
            store, dockets, with_rejection_reason(dockets), LANDING_ORDER, _TIDY_LEDGER
        )
        manifest.replace(files.dropna(subset="signature"))
    return changed_count


def _get_candidates_table(store: Store) -> KeyedTable:
    return store.keyed_table("offered_details", _BACKFILL_CANDIDATES_LAYOUT, "case_id")


def stage_backfill_candidates(lines: DataFrame, store: Store) -> None:
    """Stage the causes, names and judges found in raw ``lines``, including those of cases not yet stored."""
    _get_candidates_table(store).append(
        extract_case_details(lines)
        .dropna(subset="case_id")
        .dropna("all", subset=DETAIL_COLUMNS)
    )


def backfill_from_candidates(store: Store) -> int:
    """Backfill missing case details from staged candidates and refresh win rates; return the number of cases filled.

    Each missing field takes the most recently landed candidate, and existing values are never overwritten. Only cases
    that were written or received new candidates since the last call are processed.
    """
    candidates_table = _get_candidates_table(store)
    checkpoints = VersionedFolder(store.spark, f"{store.path}/backfills")
    last_cases_version, last_candidates_version = map(
        int, (checkpoints.last_tag() or "0-0").split("-")
    )
    if (
        not last_candidates_version
        or (changed_ids := store.cases.keys_changed_since(last_cases_version)) is None
    ):
        cases = store.cases.read()
        candidates = candidates_table.read()
    else:
        new_candidates = candidates_table.read(
            [
                version
                for version in candidates_table.live()
                if version.number > last_candidates_version
            ]
        )
        keys = KeySet(changed_ids.union(new_candidates.select("case_id")))
        cases = store.cases.near(keys)
        candidates = candidates_table.matching(keys)
    filled_count = _write_changed_cases(
        store, backfill_case_details(cases, candidates, LANDING_ORDER)
    )
    refresh_stale_win_rates(store)
    compact_if_needed(candidates_table)
    checkpoints.mark(f"{store.cases.last_number()}-{candidates_table.last_number()}")
    return filled_count


def backfill_raw_incremental(raw_dir: str, store: Store) -> int:
    """Run ``backfill_from_candidates`` on the raw folder's current contents. Only new and rewritten files are read."""
    manifest = store.table("backfilled_files", _RAW_FILES_LAYOUT)
    with staged(
        manifests.diff_manifest(list_raw(store.spark, raw_dir), manifest.read())
    ) as files:
        if selection := manifests.FileSelection(
            changed_files := files.dropna(subset="change")
        ):
            # Include new files, since an interrupted run may already have staged their candidates.
            _get_candidates_table(store).amend(remove=changed_files)
            stage_backfill_candidates(
                read_raw(store.spark, raw_dir, wanted=lambda _: selection.include()),
                store,
            )
            manifest.replace(files.dropna(subset="signature"))
    return backfill_from_candidates(store)
