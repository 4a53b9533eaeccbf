"""Streaming ingestion of raw dockets into the store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.jobs.ingest import append_cases
from docketmill.jobs.updates import upsert_latest_dockets
from docketmill.jobs.upkeep import refresh_stale_win_rates, sync_changed_labels
from docketmill.operators.keyed import first_per_key
from docketmill.operators.normalize import (
    parse_dockets,
    valid_dockets,
    with_rejection_reason,
)
from docketmill.runtime import staged
from docketmill.schemas import ARRIVAL, DOCKET
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.lines import add_row_ids
from docketmill.sources.manifests import FileSelection
from docketmill.sources.raw import loose_files, read_loose, stream_raw
from docketmill.sources.store import Store
from docketmill.sources.versioned import TableLayout
from docketmill.streaming.batches import compact_if_needed, process_available_batches

# Mappings from ``ARRIVAL`` fields to source columns, for table sources and file sources respectively. A file block is
# never split across batches, and ``row_id`` orders the lines within it.
LISTED_ARRIVAL_COLUMNS = {"landed_at": "landed_at", "place": "line_id"}
LANDED_ARRIVAL_COLUMNS = {name: name for name in ARRIVAL} | {"place": "block_start"}

_ORDER_COLUMNS = ("arrival", "row_id")


def _with_arrival(records: DataFrame, arrival: Mapping[str, str]) -> DataFrame:
    fields = [
        (F.col(arrival[name]) if name in arrival else F.lit(None)).cast(dtype)
        for name, dtype in ARRIVAL.items()
    ]
    return records.withColumn(
        "arrival",
        F.struct(*(field.alias(name) for field, name in zip(fields, ARRIVAL))),
    )


def _replace_with_earlier_arrivals(
    store: Store, records: DataFrame, keys: KeySet
) -> None:
    """Update previously streamed cases for which the batch has a valid record with an earlier ``arrival``."""
    stored_df = store.cases.near(keys).select(
        "case_id", F.col("arrival").alias("stored_arrival")
    )
    # Batches usually arrive in order, in which case this filters out every stored case and leaves nothing to shuffle.
    candidates_df = stored_df.filter(
        F.col("stored_arrival") > records.agg(F.min("arrival")).scalar()
    )
    earliest_df = first_per_key(
        valid_dockets(records), "case_id", _ORDER_COLUMNS
    ).withColumnRenamed("file_name", "source_file")
    updates_df = earliest_df.join(candidates_df, "case_id").filter(
        "arrival < stored_arrival"
    )
    with staged(
        updates_df.select(*DOCKET, "source_file", "arrival", "arrival.pull_id")
    ) as updates_df:
        if not updates_df.isEmpty():
            preserved_df = store.cases.matching(KeySet(updates_df)).drop(
                *updates_df.drop("case_id").columns
            )
            store.cases.amend(
                remove=updates_df, add=updates_df.join(preserved_df, "case_id")
            )


def store_first_arrivals(
    store: Store, records: DataFrame, arrival: Mapping[str, str]
) -> None:
    """Quarantine records with a rejection ``reason`` and store the earliest valid record for each case.

    Streamed cases retain their ``arrival``, so the earliest record wins regardless of batch order and replaying a batch
    is idempotent. Cases written or updated by another job have no ``arrival`` and are left unchanged.
    """
    arrivals_df = _with_arrival(records, arrival)
    keys = KeySet(records)
    if any(version.has_rows for version in store.cases.live()):
        _replace_with_earlier_arrivals(store, arrivals_df, keys)
    append_cases(store, arrivals_df, records, _ORDER_COLUMNS, keys=keys)


def store_last_arrivals(
    store: Store, records: DataFrame, arrival: Mapping[str, str]
) -> None:
    """Quarantine records with a rejection ``reason`` and upsert the latest valid record for each case.

    A later pull can close, reopen or correct a case, including one written by another job. The latest record wins
    regardless of batch order. Columns not sourced from dockets are preserved, as is the original ``source_file``.
    """
    arrivals_df = _with_arrival(records, arrival).withColumn(
        "pull_id", F.col("arrival.pull_id")
    )
    upsert_latest_dockets(store, arrivals_df, records, _ORDER_COLUMNS, "arrival_ledger")


def _parse_and_stage(
    lines: DataFrame, store: Store
) -> AbstractContextManager[DataFrame]:
    return staged(with_rejection_reason(parse_dockets(add_row_ids(lines))), store.spark)


def _get_write_strategy(
    upsert: bool,
) -> tuple[str, Callable[[Store, DataFrame, Mapping[str, str]], None]]:
    """Return the stream's checkpoint name and the function that writes each batch."""
    return (
        ("upsert", store_last_arrivals) if upsert else ("ingest", store_first_arrivals)
    )


def ingest_landed_lines(
    lines: DataFrame,
    store: Store,
    arrival: Mapping[str, str] = LISTED_ARRIVAL_COLUMNS,
    upsert: bool = False,
) -> DataFrame:
    """Insert the earliest record for each new case in a stream of raw lines, and return the stored cases.

    With ``upsert``, the latest record for every case is upserted instead. In both modes, the result is independent of
    file order and batch boundaries.
    """
    stream_name, write_batch = _get_write_strategy(upsert)

    def process_batch(batch_df: DataFrame) -> None:
        with _parse_and_stage(batch_df, store) as records:
            write_batch(store, records, arrival)

    store.create_tables()
    process_available_batches(lines, store, stream_name, process_batch)
    return store.cases.read()


def ingest_landed_files(
    raw_dir: str, store: Store, files_per_batch: int | None = None, upsert: bool = False
) -> DataFrame:
    """Ingest new or modified files in ``raw_dir`` as ``ingest_landed_lines`` does, then refresh labels and win rates.

    Spark's file source processes each path once, so it would miss the rest of a partially written file or a pull that
    was rerun. The store therefore records each file's size and modification time when it is read, and the file is
    reprocessed if either changes.
    """
    spark, (stream_name, write_batch) = store.spark, _get_write_strategy(upsert)
    processed_files = store.table(
        f"{stream_name}_stream_files", TableLayout({"signature": "bigint"})
    )

    def process_batch(batch_df: DataFrame, files_df: DataFrame | None = None) -> None:
        with _parse_and_stage(batch_df, store) as records:
            write_batch(store, records.drop("signature"), LANDED_ARRIVAL_COLUMNS)
            processed_files.append(
                records.select("signature").dropna().distinct()
                if files_df is None
                else files_df
            )

    store.create_tables()
    process_available_batches(
        stream_raw(spark, raw_dir, files_per_batch), store, stream_name, process_batch
    )
    with staged(
        loose_files(spark, raw_dir).join(
            processed_files.read(), "signature", "left_anti"
        )
    ) as unprocessed_df:
        if signatures := FileSelection(unprocessed_df, "signature"):
            process_batch(read_loose(spark, raw_dir, signatures), unprocessed_df)
    compact_if_needed(processed_files)
    sync_changed_labels(store)
    refresh_stale_win_rates(store)
    return store.cases.read()
