"""Compaction: rewrite each table in a store as a single version with a read-optimised layout."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from posixpath import relpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.frames import create_literal_df
from docketmill.runtime import run_concurrently
from docketmill.sources.store import CORE_TABLES, Store
from docketmill.sources.versioned import TableLayout, VersionedTable

_SIZE_COLUMNS = (
    "files_before",
    "bytes_before",
    "files_after",
    "bytes_after",
    "bytes_freed",
    "bytes_to_free",
)
_COMPACTION_LOG_LAYOUT = TableLayout(
    {"run_no": "int", "table_name": "string"} | dict.fromkeys(_SIZE_COLUMNS, "bigint")
)


def get_compaction_log(store: Store) -> VersionedTable:
    return store.table("compactions", _COMPACTION_LOG_LAYOUT)


@contextmanager
def postponed(store: Store) -> Iterator[None]:
    """Temporarily disable auto-compaction of the core tables, for writes that will be followed by ``compact``."""
    original_settings = {table: table.compacts_itself for table in store.core_tables()}
    for table in original_settings:
        table.compacts_itself = False
    try:
        yield
    finally:
        for table, auto_compact in original_settings.items():
            table.compacts_itself = auto_compact


def _compact_table(table: VersionedTable) -> tuple[int, ...]:
    size_before = table.footprint()
    table.compact()
    superseded_bytes = filesystem.footprint(table.spark, *table.superseded()).bytes
    remaining_bytes = filesystem.footprint(table.spark, *table.free_superseded()).bytes
    return (
        *size_before,
        *table.footprint(),
        superseded_bytes - remaining_bytes,
        remaining_bytes,
    )


def compact(store: Store) -> DataFrame:
    """Compact the tables, quarantines and logs without changing their data; return file and byte counts for each.

    After compaction, reads no longer need to apply earlier changes. Cases are Z-ordered by code, court and date, so a
    filter on any of these skips most row groups, and the other tables are bucketed by case. Each table is rewritten
    atomically, so an interrupted run leaves all of them intact.

    Superseded directories written by the current run are deleted, so DataFrames read before the call must be read
    again. Directories from earlier runs may still have readers: they are reported as ``bytes_to_free`` and listed by
    ``Store.superseded``.
    """
    all_tables = (
        *store.core_tables(),
        *map(store.quarantine, CORE_TABLES),
        store.merged_ids,
        store.load_log,
    )
    tables = [table for table in all_tables if table.versions()]
    compaction_log = get_compaction_log(store)
    sizes = (
        run_concurrently(
            store.spark, *(partial(_compact_table, table) for table in tables)
        )
        if tables
        else []
    )
    run_no = compaction_log.next_number()
    rows = [
        (run_no, relpath(table.path, store.path), *table_sizes)
        for table, table_sizes in zip(tables, sizes)
    ]
    compaction_log.append(
        create_literal_df(store.spark, rows, _COMPACTION_LOG_LAYOUT.schema)
    )
    return compaction_log.read().filter(F.col("run_no") == run_no).drop("run_no")
