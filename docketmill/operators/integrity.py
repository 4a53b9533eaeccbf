"""Table-level checks for the store's not-null, primary-key and foreign-key constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.operators.keyed import size_aware_join, anti_join_stored
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize

CONFLICT = "conflicting_rows"
UNKNOWN_CASE = "unknown_case"
DIFFERS_FROM_STORED = "differs_from_stored"


@dataclass(frozen=True)
class ValidatedDelivery:
    """Validation result: new rows to insert, one per key, and rejected rows with their ``reason``."""

    accepted: DataFrame
    refused: DataFrame


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")


def find_unknown_case_ids(cases: DataFrame, *child_dfs: DataFrame) -> DataFrame:
    """Return each ``case_id`` referenced by ``child_dfs`` but missing from ``cases``. Null foreign keys are allowed.

    The ids are deduplicated before the anti join, so a mass action contributes only one row.
    """
    referenced_ids = reduce(DataFrame.union, (df.select("case_id") for df in child_dfs))
    return materialize(
        referenced_ids.dropna().distinct().join(cases, "case_id", "left_anti")
    )


def _orphan_keys(df: DataFrame, key: str, unknown_case_ids: DataFrame) -> DataFrame:
    return join_lookup(
        df.select(*dict.fromkeys([key, "case_id"])),
        unknown_case_ids,
        "case_id",
        "left_semi",
    ).select(key)


def _to_violations(
    df: DataFrame, table: str, rule: Column, key: str, n_rows: Column
) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        rule.alias("rule"),
        F.col(key).alias("key_value"),
        n_rows.cast("bigint").alias("n_rows"),
    )


def null_violations(
    df: DataFrame, table: str, key: str, required_cols: list[str]
) -> DataFrame:
    """Return one violation per null required column in each row, identified by the row's unique ``key``."""
    failed_rules = F.array_compact(
        F.array(
            *(F.when(F.col(name).isNull(), f"null_{name}") for name in required_cols)
        )
    )
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in required_cols))
    return _to_violations(invalid_df, table, F.explode(failed_rules), key, F.lit(1))


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Return one violation per duplicate key."""
    return _to_violations(
        _duplicate_keys(df, key), table, F.lit("repeated_key"), key, F.col("count")
    )


def foreign_key_violations(
    df: DataFrame, table: str, key: str, unknown_case_ids: DataFrame
) -> DataFrame:
    """Return one violation per key with rows that reference a case in ``unknown_case_ids``."""
    orphan_counts = _orphan_keys(df, key, unknown_case_ids).groupBy(key).count()
    return _to_violations(
        orphan_counts, table, F.lit(UNKNOWN_CASE), key, F.col("count")
    )


def constraint_violations(
    tidy_dockets: DataFrame,
    filings: DataFrame,
    parties: DataFrame,
    outcomes: DataFrame,
    cases: DataFrame,
) -> DataFrame:
    """Return ``(table_name, rule, key_value, n_rows)`` for every constraint violation in a delivery."""
    unknown_case_ids = find_unknown_case_ids(cases, filings, parties, outcomes)
    violations = [
        null_violations(
            tidy_dockets, "tidy_dockets", "row_id", ["case_id", "url", "court_slug"]
        ),
        key_violations(tidy_dockets, "tidy_dockets", "case_id"),
        key_violations(filings, "filings", "filing_id"),
        key_violations(parties, "parties", "party_id"),
        foreign_key_violations(filings, "filings", "filing_id", unknown_case_ids),
        foreign_key_violations(parties, "parties", "party_id", unknown_case_ids),
        foreign_key_violations(outcomes, "outcomes", "case_id", unknown_case_ids),
    ]
    return reduce(DataFrame.unionByName, violations)


def _suspect_keys(df: DataFrame, key: str, cases: DataFrame) -> DataFrame:
    """Return ``(key, is_orphan)`` for each key that is duplicated or references an unknown case."""
    duplicates = _duplicate_keys(df, key).select(key, F.lit(False).alias("is_orphan"))
    orphans = _orphan_keys(df, key, find_unknown_case_ids(cases, df)).withColumn(
        "is_orphan", F.lit(True)
    )
    return (
        duplicates.union(orphans)
        .groupBy(key)
        .agg(F.bool_or("is_orphan").alias("is_orphan"))
    )


def _with_rejection_reason(suspect_df: DataFrame, key: str) -> DataFrame:
    """Replace ``is_orphan`` with a ``reason``, which is null if a key's rows are exact duplicates of a valid row."""
    reason = F.when(F.count("*") > 1, CONFLICT).when(
        F.bool_or("is_orphan"), UNKNOWN_CASE
    )
    reasons_by_key = materialize(
        suspect_df.distinct().groupBy(key).agg(reason.alias("reason"))
    )
    return join_lookup(suspect_df, reasons_by_key, key).drop("is_orphan")


def _changed_rows(df: DataFrame, key: str, stored_df: DataFrame) -> DataFrame:
    """Return the rows whose key exists in ``stored_df`` with different values."""
    row_struct = F.struct(*df.columns)
    matched_df = stored_df.join(df, key, "left_semi").select(
        key, row_struct.alias("stored")
    )
    return df.join(matched_df, key).filter(row_struct != F.col("stored")).drop("stored")


def validate_delivery(
    df: DataFrame, key: str, stored_df: DataFrame, cases: DataFrame
) -> ValidatedDelivery:
    """Split a delivery into rows to insert into ``stored_df`` and rows that violate a key constraint.

    Identical rows are deduplicated. Differing rows with the same key conflict, as nothing indicates which is newer.
    Suspect keys are found from the primary and foreign key columns alone, so only their rows need a full comparison.
    """
    suspect_keys = materialize(_suspect_keys(df, key, cases))
    checked_df = _with_rejection_reason(
        materialize(join_lookup(df, suspect_keys, key)), key
    )
    deduplicated_df = checked_df.filter("reason IS NULL").drop("reason").distinct()
    valid_df = join_lookup(
        df.filter(F.col(key).isNotNull()), suspect_keys, key, "left_anti"
    ).unionByName(deduplicated_df)
    rejected_dfs = [
        df.filter(F.col(key).isNull()).withColumn("reason", F.lit(f"null_{key}")),
        checked_df.filter("reason IS NOT NULL"),
        _changed_rows(valid_df, key, stored_df).withColumn(
            "reason", F.lit(DIFFERS_FROM_STORED)
        ),
    ]
    return ValidatedDelivery(
        anti_join_stored(valid_df, stored_df, key),
        reduce(DataFrame.unionByName, rejected_dfs),
    )


def plan_deletion(
    requested: DataFrame, filings: DataFrame, parties: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Add each requested case's deletion ``status`` and the counts of filings and parties the delete cascades to.

    A case with an outcome is ``blocked`` and none of its rows are removed. All other cases are marked ``deleted``.
    """
    is_deletable = F.col("has_outcome").isNull()
    plan = size_aware_join(
        requested,
        outcomes.select("case_id", F.lit(True).alias("has_outcome")),
        "case_id",
        "left",
    )
    plan = plan.withColumn(
        "status", F.when(is_deletable, "deleted").otherwise("blocked")
    )
    for count_col, child_df in (
        ("filings_removed", filings),
        ("parties_removed", parties),
    ):
        counts = child_df.groupBy("case_id").agg(F.count("*").alias(count_col))
        removed_count = F.coalesce(F.when(is_deletable, F.col(count_col)), F.lit(0))
        plan = size_aware_join(plan, counts, "case_id", "left").withColumn(
            count_col, removed_count
        )
    return plan.drop("has_outcome")
