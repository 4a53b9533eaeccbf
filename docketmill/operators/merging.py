"""Merge incoming dockets and outcomes into the stored cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.keyed import (
    first_per_key,
    size_aware_join,
    join_stored,
    last_per_key,
    anti_join_stored,
)
from docketmill.operators.normalize import (
    has_raw_id,
    valid_dockets,
    with_rejection_reason,
)
from docketmill.operators.skew import join_lookup
from docketmill.runtime import fits_in_memory
from docketmill.schemas import CASES, DOCKET, LOAD_ORDER

DETAIL_COLUMNS = ("cause", "case_name", "judge_id")


def new_cases(
    dockets: DataFrame, stored: DataFrame, order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first valid docket for each case not yet stored, with ``file_name`` renamed to ``source_file``."""
    valid = valid_dockets(dockets)
    stored = stored.select("case_id")
    if fits_in_memory(stored):
        inserts = first_per_key(
            valid.join(F.broadcast(stored), "case_id", "left_anti"), "case_id", order_by
        )
    else:
        inserts = anti_join_stored(
            first_per_key(valid, "case_id", order_by), stored, "case_id"
        )
    return inserts.withColumnRenamed("file_name", "source_file")


def rejected_dockets(dockets: DataFrame) -> DataFrame:
    """Return invalid dockets with their rejection ``reason``. Files with no ``case_id`` at all are skipped instead."""
    files_with_ids = dockets.filter(has_raw_id(dockets)).select("file_name").distinct()
    return join_lookup(
        with_rejection_reason(dockets).filter(F.col("reason").isNotNull()),
        files_with_ids,
        "file_name",
        "left_semi",
    )


def load_report(dockets: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows per file that a load would treat as skipped, rejected, already stored, inserted or duplicate."""
    valid = valid_dockets(dockets).select("case_id", *LOAD_ORDER)
    row_counts = (
        with_rejection_reason(dockets)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows_read"),
            F.count("case_id").alias("with_id"),
            F.count("reason").alias("invalid"),
        )
    )
    stored_counts = (
        valid.groupBy("case_id", "file_name")
        .count()
        .join(stored, "case_id", "left_semi")
        .groupBy("file_name")
        .agg(F.sum("count").alias("already_stored"))
    )
    insert_counts = (
        first_per_key(valid, "case_id", LOAD_ORDER)
        .join(stored, "case_id", "left_anti")
        .groupBy("file_name")
        .agg(F.count("*").alias("inserted"))
    )
    skipped = F.when(F.col("with_id") == 0, F.col("rows_read")).otherwise(0)
    return (
        row_counts.join(stored_counts, "file_name", "left")
        .join(insert_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "rows_read",
            skipped.alias("skipped"),
            (F.col("invalid") - skipped).alias("rejected"),
            "already_stored",
            "inserted",
            F.expr("rows_read - invalid - already_stored - inserted").alias("repeated"),
        )
    )


def merge_win_labels(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Overwrite ``win_bool`` for each case that has an outcome, even if the outcome's value is null.

    Adds ``old_win_bool`` and ``changed``.
    """
    labels = outcomes.select(
        "case_id", F.col("win_bool").alias("label"), F.lit(True).alias("has_outcome")
    )
    label = F.when(F.col("has_outcome"), F.col("label")).otherwise(F.col("win_bool"))
    return (
        size_aware_join(cases, labels, "case_id", "left")
        .withColumns(
            {
                "old_win_bool": F.col("win_bool"),
                "changed": ~label.eqNullSafe(F.col("win_bool")),
                "win_bool": label,
            }
        )
        .drop("label", "has_outcome")
    )


def latest_versions(dockets: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest valid docket for each case according to ``order_by``."""
    return last_per_key(valid_dockets(dockets), "case_id", order_by)


def changed_cases(cases: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the new or changed cases to upsert from ``versions``, with ``action`` set to inserted or updated.

    A version overwrites all docket fields, including with nulls, so a closed case can reopen. Other stored
    columns are preserved, and new cases record their source file. ``arrival`` is dropped, so streaming
    ingestion no longer updates the case.
    """
    fields = [name for name in DOCKET if name != "case_id"]
    stored = cases.withColumn("stored", F.struct(*fields)).drop(*fields)
    is_new = F.col("stored").isNull()
    incoming = versions.select(
        *DOCKET, "file_name", F.col("pull_id").alias("new_pull_id")
    )
    return (
        join_stored(incoming, stored, "case_id", "left")
        .filter(~F.col("stored").eqNullSafe(F.struct(*fields)))
        .withColumns(
            {
                "source_file": F.when(is_new, F.col("file_name")).otherwise(
                    F.col("source_file")
                ),
                "pull_id": F.when(is_new, F.col("new_pull_id")).otherwise(
                    F.col("pull_id")
                ),
                "action": F.when(is_new, "inserted").otherwise("updated"),
            }
        )
        .drop("stored", "file_name", "new_pull_id", "arrival")
    )


def diff_cases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cases that differ between two snapshots, with ``change`` set to inserted, updated or deleted.

    Deleted cases have their old values; all others have their new values. ``differing`` lists the columns
    changed by an update in alphabetical order. Comparisons are null-safe.
    """
    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = [
        F.when((change == "updated") & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(CASES)
    ]
    return (
        before.select("case_id", F.struct(*CASES).alias("old"))
        .join(after.select("case_id", F.struct(*CASES).alias("new")), "case_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(F.coalesce(new, old), change, F.array_compact(F.array(changed_columns)))
        .toDF("case", "change", "differing")
        .select("case.*", "change", "differing")
    )


def backfill_case_details(
    cases: DataFrame, details: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Fill each null detail column with its latest non-null value in ``details``, according to ``order_by``.

    Returns only the updated cases, with the number of backfilled columns in ``filled``.
    """
    latest = [
        F.max(F.when(F.col(name).isNotNull(), F.struct(*order_by, name)))[name].alias(
            name
        )
        for name in DETAIL_COLUMNS
    ]
    updates = (
        details.dropna(subset="case_id")
        .groupBy("case_id")
        .agg(F.struct(*latest).alias("offered"))
    )
    n_filled = sum(
        (F.col(name).isNull() & F.col("offered")[name].isNotNull()).cast("int")
        for name in DETAIL_COLUMNS
    )
    return (
        size_aware_join(
            cases.filter(" OR ".join(f"{name} IS NULL" for name in DETAIL_COLUMNS)),
            updates,
            "case_id",
        )
        .withColumns(
            {"filled": n_filled}
            | {
                name: F.coalesce(name, F.col("offered")[name])
                for name in DETAIL_COLUMNS
            }
        )
        .filter("filled > 0")
        .drop("offered")
    )
