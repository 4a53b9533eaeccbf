"""Load the store's four core tables from feeds whose rows may arrive out of order.

A row that arrives before its parent case is buffered in a separate table. A key with several distinct rows is a conflict,
and none of them is kept in the target table, since there is no way to tell which is correct. Every step compares the batch
with stored data, and rows are written to their destination before being deleted from their source. A batch can therefore
be interrupted at any point and replayed, and primary and foreign key constraints always hold.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.frames import conform_to_schema
from docketmill.jobs.duplicates import remap_merged_ids
from docketmill.jobs.ingest import DELIVERY_KEYS
from docketmill.operators.integrity import CONFLICT, find_unknown_case_ids
from docketmill.operators.keyed import anti_join_stored
from docketmill.operators.normalize import with_rejection_reason
from docketmill.operators.skew import join_lookup
from docketmill.runtime import (
    materialize,
    release_materialized,
    run_concurrently,
    staged,
)
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.store import Store
from docketmill.sources.tidy import conform_tidy
from docketmill.sources.versioned import TableLayout
from docketmill.streaming.batches import compact_if_needed, process_available_batches
from docketmill.streaming.ingest import store_first_arrivals

FEED_NAMES = ("tidy_dockets", *DELIVERY_KEYS)

_STAGED_ARRIVAL_COLUMNS = {"file_name": "file_name", "place": "row_id"}


class Feed:
    """A filings, parties or outcomes feed, with rows split across the ``stored``, ``waiting`` and ``conflict`` tables."""

    def __init__(self, store: Store, name: str):
        self._store = store
        self._name = name
        self._key = DELIVERY_KEYS[name]
        self.stored = getattr(store, name)
        layout = TableLayout(
            self.stored.layout.schema, sort_by=[self._key], amended_by=self._key
        )
        self.waiting = store.keyed_table(
            f"{name}_waiting", layout, self._key, "case_id"
        )
        self.conflict = store.keyed_table(f"{name}_in_conflict", layout, self._key)

    def take(self, batch_df: DataFrame) -> None:
        """Route each row in a batch to the appropriate table, and move conflicting existing rows to ``conflict``."""
        key, spark = self._key, self._store.spark
        with staged(
            conform_to_schema(batch_df, self.stored.layout.schema), spark
        ) as incoming_df:
            null_key_df = incoming_df.filter(F.col(key).isNull()).withColumn(
                "reason", F.lit(f"null_{key}")
            )
            with (
                staged(
                    self._versions(
                        remap_merged_ids(
                            incoming_df.dropna(subset=key), self._store, self._name
                        )
                    )
                ) as row_versions_df,
                staged(
                    row_versions_df.groupBy(key).count().filter("count > 1").select(key)
                ) as conflict_keys_df,
                staged(
                    join_lookup(row_versions_df, conflict_keys_df, key, "left_semi")
                ) as conflicts_df,
            ):
                rejected_df = conflicts_df.select(
                    *incoming_df.columns, F.lit(CONFLICT).alias("reason")
                ).union(null_key_df)
                new_df = row_versions_df.filter("NOT (stored OR waiting OR conflict)")
                run_concurrently(
                    spark,
                    partial(self._store.quarantine(self._name).add, rejected_df),
                    partial(
                        self._accept,
                        join_lookup(new_df, conflict_keys_df, key, "left_anti"),
                    ),
                )
                self._set_aside(conflicts_df)
        compact_if_needed(self.waiting, self.conflict)

    def _versions(self, incoming_df: DataFrame) -> DataFrame:
        """The different rows, new or known, of each key that has arrived, with a flag for each place that has them."""
        keys = KeySet(incoming_df, self._key)
        statuses = ("stored", "waiting", "conflict")
        existing_dfs = [
            getattr(self, status)
            .matching(keys, self._key)
            .withColumn("place", F.lit(status))
            for status in statuses
        ]
        combined_df = reduce(
            DataFrame.unionByName,
            existing_dfs,
            incoming_df.withColumn("place", F.lit("")),
        )
        flags = [
            F.bool_or(F.col("place") == status).alias(status) for status in statuses
        ]
        return combined_df.groupBy(*incoming_df.columns).agg(*flags)

    def _accept(self, df: DataFrame) -> None:
        unknown_ids_df = find_unknown_case_ids(self._store.cases.near(KeySet(df)), df)
        run_concurrently(
            df.sparkSession,
            partial(
                self.stored.append,
                join_lookup(df, unknown_ids_df, "case_id", "left_anti"),
            ),
            partial(
                self.waiting.append,
                join_lookup(df, unknown_ids_df, "case_id", "left_semi"),
            ),
        )
        release_materialized(unknown_ids_df)

    def _set_aside(self, conflicts_df: DataFrame) -> None:
        flags_df = conflicts_df.selectExpr(
            "any(NOT conflict)", "any(stored)", "any(waiting)"
        )
        any_new, any_stored, any_waiting = flags_df.first()
        if any_new:
            self.conflict.append(conflicts_df.filter("NOT conflict"))
        if any_stored:
            self.stored.remove_rows(conflicts_df.filter("stored"))
        if any_waiting:
            self.waiting.amend(remove=conflicts_df.filter("waiting"))

    def admit(self, case_keys: KeySet | None = None) -> None:
        """Move waiting rows whose parent case has arrived to ``stored``. If given, ``case_keys`` prunes the scan."""
        if not self.waiting.versions():
            return
        waiting_df = (
            self.waiting.read()
            if case_keys is None
            else self.waiting.near(case_keys, "case_id")
        )
        unknown_ids_df = find_unknown_case_ids(
            self._store.known_ids(KeySet(waiting_df)), waiting_df
        )
        with staged(
            join_lookup(waiting_df, unknown_ids_df, "case_id", "left_anti")
        ) as ready_df:
            if not ready_df.isEmpty():
                deduped_df = remap_merged_ids(
                    ready_df, self._store, self._name
                ).dropDuplicates([self._key])
                self.stored.append(
                    anti_join_stored(
                        deduped_df,
                        self.stored.near(KeySet(deduped_df, self._key), self._key),
                        self._key,
                    )
                )
                self.waiting.amend(remove=ready_df)
        release_materialized(unknown_ids_df)

    def report(self) -> DataFrame:
        """Return ``(table_name, key_value, case_id, versions, status)`` for each key."""
        key = F.col(self._key).alias("key_value")
        version_count = F.lit(1).cast("bigint").alias("versions")
        report_df = self.stored.read().select(
            key, "case_id", version_count, F.lit("stored").alias("status")
        )
        report_df = report_df.union(
            self.waiting.read().select(key, "case_id", version_count, F.lit("waiting"))
        )
        conflict_counts_df = self.conflict.read().groupBy(key).count()
        conflicts_df = conflict_counts_df.select(
            "key_value", F.lit(None), "count", F.lit("conflict")
        )
        return report_df.union(conflicts_df).select(
            F.lit(self._name).alias("table_name"), "*"
        )


def ingest_feeds(store: Store, streams: Mapping[str, DataFrame]) -> None:
    """Ingest available data from any of the ``tidy_dockets``, ``filings``, ``parties`` and ``outcomes`` streams.

    Cases are loaded first to minimise buffering. The other three feeds write to separate tables and run concurrently.
    """
    if unknown_feeds := streams.keys() - set(FEED_NAMES):
        raise ValueError(
            f"Unknown feeds {sorted(unknown_feeds)}; choose from {', '.join(FEED_NAMES)}."
        )
    feeds = {name: Feed(store, name) for name in DELIVERY_KEYS}

    def ingest_cases(batch_df: DataFrame) -> None:
        with staged(
            with_rejection_reason(conform_tidy(batch_df)), store.spark
        ) as dockets_df:
            store_first_arrivals(store, dockets_df, _STAGED_ARRIVAL_COLUMNS)
            case_keys = KeySet(dockets_df)
            run_concurrently(
                store.spark,
                *(partial(feed.admit, case_keys) for feed in feeds.values()),
            )

    def process_feed(name: str) -> None:
        # Another job may have stored cases since the last call.
        feeds[name].admit()
        if name in streams:
            process_available_batches(
                streams[name], store, f"{name}_feed", feeds[name].take
            )

    store.create_tables()
    if "tidy_dockets" in streams:
        process_available_batches(
            streams["tidy_dockets"], store, "cases_feed", ingest_cases
        )
    run_concurrently(store.spark, *(partial(process_feed, name) for name in feeds))


def build_feed_report(store: Store) -> DataFrame:
    """Union ``Feed.report`` for all three feeds, adding ``new_case`` to flag stored rows whose case came from a load."""
    report_df = reduce(
        DataFrame.union, (Feed(store, name).report() for name in DELIVERY_KEYS)
    )
    loaded_cases_df = materialize(
        store.cases.read()
        .filter("source_file IS NOT NULL")
        .selectExpr("case_id", "true AS new_case")
    )
    is_new_case = F.coalesce(
        F.col("new_case") & (F.col("status") == "stored"), F.lit(False)
    )
    return join_lookup(report_df, loaded_cases_df, "case_id", "left").select(
        *report_df.columns, is_new_case.alias("new_case")
    )
