"""Change data capture (CDC) for the cases table, for audits and downstream replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.merging import diff_cases
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.store import Store


def get_case_changes(
    store: Store, start_version: int, end_version: int | None = None
) -> DataFrame:
    """Return the net changes between two versions of the cases table.

    Version 0 is the empty store, and ``end_version`` defaults to the latest version.

    The output matches ``diff_cases``, except that a case merged into another is marked ``merged`` and carries its
    ``kept_case_id``. Cases that were inserted and then deleted, or updated and then reverted, produce no row. Only ids
    written between the versions are compared, falling back to a full comparison if they can no longer be determined.
    Compaction does not count as a change.

    Raises ``LookupError`` if either version never existed or its directories have been deleted.
    """
    end_version = store.cases.last_number() if end_version is None else end_version
    before = store.cases.as_of(start_version)
    after = store.cases.as_of(end_version)
    if before is None or after is None:
        raise LookupError(
            f"Version {start_version if before is None else end_version} of {store.cases.path} cannot be read."
        )
    if start_version > end_version:
        raise ValueError(f"Version {start_version} comes after version {end_version}.")
    if (changed_keys := after.keys_changed_since(start_version)) is None:
        old_cases = before.read()
        new_cases = after.read()
        id_mapping = store.merged_ids.read()
    else:
        keys = KeySet(changed_keys)
        old_cases = before.matching(keys)
        new_cases = after.matching(keys)
        id_mapping = store.merged_ids.near(keys)
    merge_targets = id_mapping.select(
        "case_id", F.lit("deleted").alias("change"), "kept_case_id"
    )
    diff = diff_cases(old_cases, new_cases)
    changes = diff.join(merge_targets, ["case_id", "change"], "left").select(
        *diff.columns, "kept_case_id"
    )
    return changes.withColumn(
        "change", F.nvl2("kept_case_id", F.lit("merged"), "change")
    )
