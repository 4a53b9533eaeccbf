"""Micro-batch stream processing, and running totals that are idempotent under batch replay."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.schemas import Schema
from docketmill.sources.store import Store
from docketmill.sources.versioned import TableLayout, VersionedTable

CHECKPOINT_DIR = "checkpoints"
MOST_LEDGER_VERSIONS = 32


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Call ``process_batch`` on each micro-batch of the available data, then stop.

    Progress is checkpointed in the store under ``name``, so the next call resumes there. After an interruption the last
    batch may be replayed. There is no watermark: backfilled dockets are years old and must still be processed.
    """
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{store.path}/{CHECKPOINT_DIR}/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def compact_if_needed(*tables: VersionedTable) -> None:
    """Compact each table that has more than ``MOST_LEDGER_VERSIONS`` live versions."""
    for table in tables:
        if len(table.live()) > MOST_LEDGER_VERSIONS:
            table.compact()


class RunningTotals:
    """Per-key totals in the store, backed by a ledger of per-case deltas.

    Per-case state lives in the ledger, a Parquet table, so it can grow as large as the store itself. A batch's
    entries are computed against the ledger, so a replayed batch produces none. The totals are tagged with the
    last ledger version applied, so after an interruption only the missing versions are applied.

    Only entries matching the ``counted`` predicate are aggregated. ``ratios`` are stored alongside the totals.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Schema,
        measures: list[str],
        case_state: Schema | None = None,
        counted: str = "true",
        ratios: dict[str, Column] | None = None,
    ):
        totals_schema = keys | dict.fromkeys(measures, "bigint")
        self.keys = list(keys)
        self.measures = measures
        self._counted = counted
        self._ratios = ratios or {}
        self.sums = store.table(
            name, TableLayout(totals_schema | dict.fromkeys(self._ratios, "double"))
        )
        ledger_schema = {"case_id": "bigint"} | (case_state or {}) | totals_schema
        self.ledger = store.keyed_table(
            f"{name}_ledger", TableLayout(ledger_schema, sort_by=["case_id"]), "case_id"
        )

    def add(self, entries: DataFrame) -> None:
        """Append a batch's ``entries`` to the ledger and update the totals."""
        self.ledger.append(entries)
        self.settle()

    def settle(self) -> None:
        """Apply pending ledger entries to the totals, then compact the ledger if needed."""
        last_applied_version = max(
            (int(version.tag) for version in self.sums.versions()), default=0
        )
        live_versions = self.ledger.live()
        if pending_versions := [
            version
            for version in live_versions
            if version.number > last_applied_version and version.mode == "append"
        ]:
            entries = reduce(
                DataFrame.union, map(self.ledger.read_version, pending_versions)
            )
            deltas_df = entries.filter(self._counted).select(*self.keys, *self.measures)
            grouped = (
                self.sums.read()
                .select(deltas_df.columns)
                .union(deltas_df)
                .groupBy(*self.keys)
            )
            totals_df = grouped.agg(
                *(F.sum(name).alias(name) for name in self.measures)
            )
            self.sums.replace(
                totals_df.withColumns(self._ratios),
                tag=str(pending_versions[-1].number),
            )
        compact_if_needed(self.ledger)
