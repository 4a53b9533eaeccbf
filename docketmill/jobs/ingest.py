"""Ingest: load tidy dockets and incoming entries, parties and outcomes into the store.

Each step is a single atomic, idempotent write that checks the existing data. A job interrupted at any point can
be rerun without losing or duplicating rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.frames import conform_to_schema, empty, sum_by_key
from docketmill.functions.numbers import total
from docketmill.jobs.duplicates import remap_merged_ids
from docketmill.jobs.upkeep import refresh_stale_win_rates, sync_changed_labels
from docketmill.operators.courts import validate_court_file
from docketmill.operators.integrity import UNKNOWN_CASE, validate_delivery
from docketmill.operators.keyed import last_per_key
from docketmill.operators.merging import new_cases, rejected_dockets
from docketmill.operators.normalize import has_raw_id, with_rejection_reason
from docketmill.runtime import run_concurrently, staged
from docketmill.schemas import DATASET, LOAD_ORDER
from docketmill.sources import manifests
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.lookups import read_court_file
from docketmill.sources.quarantine import raise_if_rejected
from docketmill.sources.store import Store
from docketmill.sources.tidy import list_tidy_files, read_tidy, get_transformed_files

log = logging.getLogger(__name__)

DELIVERY_KEYS = {"filings": "filing_id", "parties": "party_id", "outcomes": "case_id"}


def ingest(
    tidy_dir: str, store: Store, strict: bool = False, full: bool = False
) -> int:
    """Sync the win labels, insert new cases from ``tidy_dir`` and refresh the win rates; return the number inserted.

    Loads are incremental: only files that differ from the previous load's manifest are read. A ``full`` load reads
    every file, which also restores deleted cases. Loads are insert-only: the first valid version of a case is never
    updated by later files, and merged ids count as already stored. Invalid rows are quarantined, or fail a ``strict``
    run before anything is written. The status of each changed file is recorded in the load log.
    """
    spark = store.spark
    load_no = str(int(store.load_log.last_tag() or 0) + 1)
    listing = list_tidy_files(spark, tidy_dir)
    is_full_load = full or not store.loaded_files.versions()
    files = manifests.diff_manifest(listing, store.loaded_files.read())
    changed_files = files if is_full_load else files.dropna(subset="change")
    selection = None if is_full_load else manifests.FileSelection(changed_files)
    dockets = read_tidy(spark, tidy_dir, selection)
    rejected = rejected_dockets(dockets)
    if strict:
        raise_if_rejected(rejected)
    store.create_tables()
    sync_changed_labels(store)
    if not (is_full_load or selection):
        store.load_log.append(empty(spark, store.load_log.layout.schema), tag=load_no)
        refresh_stale_win_rates(store)
        return 0

    append_cases(
        store, dockets.withColumn("load_no", F.lit(load_no)), rejected, tag=load_no
    )
    # If a load fails before writing its log, the retry reuses its number and also counts the cases already inserted.
    written = store.cases.read(
        [version for version in store.cases.live() if version.tag == load_no]
    )
    inserted_cases = written.filter(f"load_no = {load_no}")
    file_stats = _compute_file_stats(
        changed_files.filter("is_file"),
        get_transformed_files(spark, tidy_dir, selection),
        dockets,
        inserted_cases,
    )
    inserted_count, _ = run_concurrently(
        spark,
        lambda: _log_file_stats(store, file_stats, load_no),
        lambda: refresh_stale_win_rates(store),
    )
    store.loaded_files.replace(listing)
    return inserted_count


def _compute_file_stats(
    files: DataFrame,
    transformed_files: DataFrame,
    dockets: DataFrame,
    inserted_cases: DataFrame,
) -> DataFrame:
    """Compute load status and row counts per file. For externally staged files, ``records`` equals the row count."""
    docket_metrics = {
        "tidy_rows": F.lit(1),
        "with_id": has_raw_id(dockets),
        "invalid": F.col("reason").isNotNull(),
    }
    counts = sum_by_key(
        "file_name",
        (with_rejection_reason(dockets), docket_metrics),
        (
            transformed_files,
            {"other": F.expr("records - tidy_rows"), "malformed": F.col("malformed")},
        ),
        (
            inserted_cases.withColumnRenamed("source_file", "file_name"),
            {"inserted": F.lit(1)},
        ),
        (files, {"gone": F.col("change") == manifests.DELETED}),
    )
    is_loaded = F.col("with_id") > 0
    return counts.withColumns(
        {
            "status": F.when(is_loaded, "loaded")
            .when(F.col("gone") > 0, manifests.DELETED)
            .otherwise("skipped"),
            "records": F.col("tidy_rows") + F.col("other"),
            "rejected": F.when(is_loaded, F.col("invalid")).otherwise(0),
        }
    )


def _log_file_stats(store: Store, file_stats: DataFrame, load_no: str) -> int:
    log_entries = store.load_log.read_version(
        store.load_log.append(file_stats.withColumn("load_no", F.lit(load_no)), load_no)
    )
    inserted_count, skipped_count = log_entries.agg(
        total("inserted"), F.count_if(F.col("status") == "skipped")
    ).first()
    log.info(
        "Inserted %d cases and skipped %d files; %s names each file.",
        inserted_count,
        skipped_count,
        store.load_log.path,
    )
    return inserted_count


def get_last_load_status(store: Store) -> DataFrame:
    """Return the status of each tidy file as of the latest load. A file without any ``case_id`` is ``skipped``.

    Files that the load did not need to read keep their previous counts, with ``inserted`` set to 0.
    """
    latest = last_per_key(store.load_log.read(), "file_name", ["load_no"]).filter(
        F.col("status") != manifests.DELETED
    )
    inserted = F.when(
        F.col("load_no") == int(store.load_log.last_tag() or 0), F.col("inserted")
    ).otherwise(0)
    return latest.withColumn("inserted", inserted).drop("load_no")


def append_cases(
    store: Store,
    dockets: DataFrame,
    rejected: DataFrame,
    order: Sequence[str] = LOAD_ORDER,
    tag: str | None = None,
    keys: KeySet | None = None,
) -> None:
    """Quarantine ``rejected`` and append the first valid docket of each case that is not already in the store."""
    run_concurrently(
        store.spark,
        lambda: store.cases.append(
            new_cases(dockets, store.known_ids(keys or KeySet(dockets)), order), tag
        ),
        lambda: store.quarantine("cases").add(rejected),
    )


def load_delivery(df: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Append incoming ``filings``, ``parties`` or ``outcomes``, enforcing key constraints; return the table.

    Rows that conflict with each other or with the stored row for the same key are quarantined, as are rows that
    reference an unknown case. Rows with a merged case id are reassigned to the surviving case.
    """
    if table_name not in DELIVERY_KEYS:
        raise ValueError(
            f"Unknown table {table_name!r}; choose one of {', '.join(DELIVERY_KEYS)}."
        )
    table = getattr(store, table_name)
    key = DELIVERY_KEYS[table_name]
    table.create()
    df = remap_merged_ids(conform_to_schema(df, table.layout.schema), store, table_name)
    delivery = validate_delivery(
        df, key, table.near(KeySet(df, key), key), store.cases.near(KeySet(df))
    )
    run_concurrently(
        store.spark,
        lambda: table.append(delivery.accepted),
        lambda: store.quarantine(table_name).add(delivery.refused),
    )
    return table.read()


def retry_orphans(store: Store, table_name: str) -> DataFrame:
    """Reprocess quarantined rows that arrived before their parent case was stored; return the table."""
    return load_delivery(
        store.quarantine(table_name).records(UNKNOWN_CASE, DATASET[table_name]),
        store,
        table_name,
    )


def load_courts(court_file: str, store: Store) -> DataFrame:
    """Overwrite the courts table from the manually maintained file and return the table.

    Rows with empty or duplicate slugs are quarantined.
    """
    store.courts.create()
    with staged(read_court_file(store.spark, court_file)) as lines:
        validated = validate_court_file(lines)
        run_concurrently(
            store.spark,
            lambda: store.courts.replace(validated.filter("reason IS NULL")),
            lambda: store.quarantine("courts").add(validated.select("line", "reason")),
        )
    return store.courts.read()
