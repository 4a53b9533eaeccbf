"""Deduplicate lawsuits stored under multiple ids by merging each into a single case."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.operators.keyed import size_aware_join
from docketmill.operators.quality import duplicate_dockets
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize, run_concurrently
from docketmill.schemas import CASES
from docketmill.sources.keyed_tables import KeySet
from docketmill.sources.store import Store
from docketmill.sources.versioned import VersionedTable

SURPLUS_OUTCOME = "surplus_outcome"


def _build_merge_plan(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``(case_id, kept_case_id, gave_outcome)`` for each case in a duplicate group.

    ``gave_outcome`` is true for the case with the group's latest outcome, and null for cases without an outcome.
    """
    members = materialize(duplicate_dockets(cases).select("case_id", "kept_case_id"))
    with_outcome = members.join(outcomes.select("case_id", "outcome_date"), "case_id")
    latest_first = F.struct(
        F.col("outcome_date").isNull(), -F.unix_date("outcome_date"), "case_id"
    )
    outcome_sources = with_outcome.groupBy("kept_case_id").agg(
        F.min_by("case_id", latest_first).alias("case_id")
    )
    flags = (
        with_outcome.select("case_id", F.lit(False))
        .union(outcome_sources.select("case_id", F.lit(True)))
        .toDF("case_id", "gave")
    )
    case_flags = flags.groupBy("case_id").agg(F.max("gave").alias("gave_outcome"))
    return materialize(members.join(case_flags, "case_id", "left"))


def _update_id_mapping(
    existing_mapping: DataFrame, plan: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return the id mapping after this merge, remapping existing entries whose target case is itself being merged."""
    new_entries = duplicates.join(existing_mapping, "case_id", "left_anti")
    new_targets = plan.join(new_entries, "kept_case_id", "left_semi").selectExpr(
        "case_id AS kept_case_id", "kept_case_id AS heir", "gave_outcome AS still_gives"
    )
    remapped = join_lookup(
        existing_mapping, new_targets, "kept_case_id", "left"
    ).select(
        "case_id",
        F.coalesce("heir", "kept_case_id").alias("kept_case_id"),
        (F.col("gave_outcome") & F.coalesce("still_gives", F.lit(True))).alias(
            "gave_outcome"
        ),
    )
    inherited_outcomes = existing_mapping.filter("gave_outcome").selectExpr(
        "kept_case_id AS case_id", "true AS passes_on"
    )
    flagged_entries = new_entries.join(inherited_outcomes, "case_id", "left")
    return remapped.union(
        flagged_entries.selectExpr(
            "case_id", "kept_case_id", "gave_outcome AND passes_on IS NULL"
        )
    )


def merge_duplicates(store: Store) -> None:
    """Merge each duplicate group into its lowest case id, reassigning the entries, parties and latest outcome to it.

    The removed cases and the other outcomes are quarantined, and ``Store.merged_ids`` records the id mapping. Cases
    are deleted last, so an interrupted run leaves no orphaned rows and a rerun completes the merge.
    """
    cases = store.cases.read()
    outcomes = store.outcomes.read()
    plan = _build_merge_plan(cases, outcomes)
    duplicates = plan.filter("case_id <> kept_case_id")
    if duplicates.isEmpty():
        return

    def quarantine_rows(
        table_name: str, df: DataFrame, case_ids: DataFrame, reason: str
    ) -> None:
        store.quarantine(table_name).add(
            df.join(case_ids, "case_id", "left_semi").withColumn(
                "reason", F.lit(reason)
            )
        )

    def reassign_rows(
        table: VersionedTable, delete_keys: DataFrame, id_mapping: DataFrame
    ) -> None:
        df = join_lookup(
            table.read(), id_mapping.select("case_id", "kept_case_id"), "case_id"
        )
        table.amend(delete_keys, add=df.withColumn("case_id", F.col("kept_case_id")))

    surplus_ids = plan.filter("NOT gave_outcome")
    run_concurrently(
        store.spark,
        lambda: store.merged_ids.replace(
            _update_id_mapping(store.merged_ids.read(), plan, duplicates)
        ),
        partial(
            quarantine_rows, "cases", cases.select(*CASES), duplicates, "duplicate_case"
        ),
        partial(quarantine_rows, "outcomes", outcomes, surplus_ids, SURPLUS_OUTCOME),
    )
    run_concurrently(
        store.spark,
        partial(reassign_rows, store.filings, duplicates, duplicates),
        partial(reassign_rows, store.parties, duplicates, duplicates),
        partial(
            reassign_rows,
            store.outcomes,
            duplicates.union(surplus_ids),
            duplicates.filter("gave_outcome"),
        ),
    )
    store.cases.amend(remove=duplicates)


def remap_merged_ids(df: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Replace each merged case id with its surviving id in the incoming rows for ``table_name``.

    A case can have only one outcome, so a merged id's outcome is quarantined if the surviving case already has one,
    either stored or in the incoming rows.
    """
    if not store.merged_ids.versions():
        return df
    columns = df.columns
    id_mapping = materialize(store.merged_ids.matching(KeySet(df)).drop("gave_outcome"))
    if table_name == "outcomes":
        ids_with_outcome = (
            store.outcomes.near(KeySet(id_mapping, "kept_case_id"))
            .unionByName(df)
            .select("case_id")
        )
        surplus_ids = materialize(
            id_mapping.join(
                ids_with_outcome.toDF("kept_case_id"), "kept_case_id", "left_semi"
            )
        )
        rejected = df.join(surplus_ids, "case_id", "left_semi")
        store.quarantine(table_name).add(
            rejected.withColumn("reason", F.lit(SURPLUS_OUTCOME))
        )
        df = df.join(surplus_ids, "case_id", "left_anti")
    joined = join_lookup(df, id_mapping, "case_id", "left")
    return joined.withColumn("case_id", F.coalesce("kept_case_id", "case_id")).select(
        *columns
    )


def summarise_case_records(store: Store) -> DataFrame:
    """Return each stored case with its ``entry_rows`` and ``party_rows`` counts, ``outcome`` and ``has_outcome``."""
    report = store.cases.read()
    for count_col, table in (
        ("entry_rows", store.filings),
        ("party_rows", store.parties),
    ):
        counts = table.read().groupBy("case_id").agg(F.count("*").alias(count_col))
        report = size_aware_join(report, counts, "case_id", "left")
    outcomes = store.outcomes.read().select(
        "case_id", "outcome", F.lit(True).alias("has_outcome")
    )
    return size_aware_join(report, outcomes, "case_id", "left").fillna(
        0, ["entry_rows", "party_rows"]
    )


def build_merge_report(store: Store) -> DataFrame:
    """Return each stored case with its merged ids, entry and party counts, outcome and the outcome's source case."""
    merged = (
        store.merged_ids.read()
        .groupBy("kept_case_id")
        .agg(
            F.sort_array(F.collect_list("case_id")).alias("merged_ids"),
            F.min(F.when(F.col("gave_outcome"), F.col("case_id"))).alias("giver"),
        )
    )
    return (
        summarise_case_records(store)
        .join(merged.withColumnRenamed("kept_case_id", "case_id"), "case_id", "left")
        .select(
            "case_id",
            F.coalesce("merged_ids", F.array()).alias("merged_ids"),
            "entry_rows",
            "party_rows",
            F.when(F.col("has_outcome"), F.coalesce("giver", "case_id")).alias(
                "outcome_from"
            ),
            "outcome",
        )
    )
