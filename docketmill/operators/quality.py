"""Data quality checks for issues in the stored cases that would silently distort reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.functions.dates import abs_days_between, iso_day
from docketmill.operators.keyed import last_per_key
from docketmill.operators.skew import join_lookup
from docketmill.operators.subjects import with_subject
from docketmill.runtime import materialize


def find_missing_lookups(
    cases: DataFrame,
    court_districts: DataFrame,
    boundaries: DataFrame,
    nos_codes: DataFrame,
) -> DataFrame:
    """Return ``(kind, item, n_cases)`` for courts, districts and codes with no match in the lookup tables.

    The map or the treemap omits the affected cases.
    """
    code = F.col("nature_of_suit_numeric").alias("nos")
    counts = materialize(
        cases.groupBy("court_slug", code).agg(F.count("*").alias("cnt"))
    )
    districts = court_districts.dropna().distinct()
    unmatched_districts = counts.join(districts, "court_slug").join(
        boundaries, "district", "left_anti"
    )

    def label_missing(kind: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(item_col).cast("string").alias("item"),
            "cnt",
        )

    return (
        label_missing(
            "court_without_district",
            counts.join(districts, "court_slug", "left_anti"),
            "court_slug",
        )
        .union(label_missing("district_without_shape", unmatched_districts, "district"))
        .union(
            label_missing(
                "code_without_chapter",
                with_subject(counts.dropna(), nos_codes, how="left_anti"),
                "nos",
            )
        )
        .groupBy("kind", "item")
        .agg(F.sum("cnt").alias("n_cases"))
    )


def duplicate_dockets(cases: DataFrame) -> DataFrame:
    """Find cases that share a court and docket number, along with the lowest case ID in each duplicate group.

    Docket numbers are lowercased and trimmed before comparison.
    """
    normalized = cases.select(
        "case_id", "court_slug", F.trim(F.lower("docket_number")).alias("number_key")
    )
    normalized = normalized.filter(F.col("number_key") != "")
    keys = ["court_slug", "number_key"]
    groups = normalized.groupBy(*keys).agg(
        F.min("case_id").alias("kept_case_id"), F.count("*").alias("group_size")
    )
    duplicates = join_lookup(normalized, groups.filter("group_size > 1"), keys)
    return duplicates.select(*normalized.columns, "kept_case_id", "group_size")


def stale_open_cases(
    cases: DataFrame, outcomes: DataFrame, staged: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Find cases stored as open whose outcome or latest staged docket (by ``order_by``) shows they are closed."""
    latest = last_per_key(
        staged.select("case_id", "closing_date", *order_by), "case_id", order_by
    )
    staged_date = F.col("pulled_closing")
    outcome_date = F.col("outcome_date")
    evidence = (
        F.when(outcome_date.isNull(), "pull")
        .when(staged_date.isNull(), "outcome")
        .otherwise("both")
    )
    return (
        cases.filter(F.col("closing_date").isNull())
        .join(
            latest.select(
                "case_id", iso_day(F.col("closing_date")).alias("pulled_closing")
            ),
            "case_id",
            "left",
        )
        .join(outcomes.select("case_id", outcome_date), "case_id", "left")
        .filter(staged_date.isNotNull() | outcome_date.isNotNull())
        .select(
            "case_id",
            "court_slug",
            staged_date,
            outcome_date,
            evidence.alias("evidence"),
            abs_days_between(
                F.coalesce(staged_date, outcome_date), "filing_date"
            ).alias("days_to_close"),
        )
    )
