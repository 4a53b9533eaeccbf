"""Docket change history, arrival lag and source schema drift, derived from repeated pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.dates import to_utc_date
from docketmill.functions.json_shapes import json_leaf_types, json_skeleton
from docketmill.functions.numbers import total
from docketmill.functions.strict_json import json_integer, with_json_object
from docketmill.operators.keyed import (
    first_per_key,
    assign_range_blocks,
    with_previous,
    with_running_totals,
)
from docketmill.operators.normalize import parse_dockets, valid_dockets
from docketmill.operators.skew import hot_key_condition, join_lookup
from docketmill.runtime import materialize
from docketmill.schemas import ARRIVAL_ORDER


def _extract_snapshots(lines: DataFrame) -> DataFrame:
    """Extract the ``case_id``, if any, and a snapshot of the case's ``state`` from each raw line."""
    fields = "id: variant, date_terminated: string, nature_of_suit: string"
    return with_json_object(lines, "docket", F.col("line"), fields).select(
        json_integer(F.col("docket.id")).alias("case_id"),
        *ARRIVAL_ORDER,
        F.struct("docket.date_terminated", "docket.nature_of_suit").alias("state"),
    )


def _versions_in_one_window(snapshots: DataFrame) -> DataFrame:
    case_window = Window.partitionBy("case_id").orderBy(*ARRIVAL_ORDER)
    changes = snapshots.withColumn("before", F.lag("state").over(case_window)).filter(
        "NOT state <=> before"
    )
    return changes.withColumns(
        {
            "version_no": F.row_number().over(case_window),
            "valid_to": F.lead("landed_at").over(case_window),
        }
    )


def _versions_in_blocks(snapshots: DataFrame) -> DataFrame:
    """Build versions for hot keys too large for one task. A self-join on ``version_no`` finds the next version."""
    lagged = with_previous(
        assign_range_blocks(snapshots, "case_id", ARRIVAL_ORDER),
        "case_id",
        ARRIVAL_ORDER,
        ["state"],
    )
    changes = materialize(
        lagged.filter("NOT state <=> previous.state").drop("previous")
    ).withColumn("one", F.lit(1))
    versions = with_running_totals(
        changes, ["case_id"], F.col("block"), ARRIVAL_ORDER, {"version_no": "one"}
    )
    next_versions = versions.selectExpr(
        "case_id", "version_no - 1 AS version_no", "landed_at AS valid_to"
    )
    return versions.join(next_versions, ["case_id", "version_no"], "left")


def version_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each docket's closing date and subject, with validity based on landing time."""
    snapshots = materialize(_extract_snapshots(lines)).filter(
        F.col("case_id").isNotNull()
    )
    is_hot = hot_key_condition(snapshots, ["case_id"])
    columns = [
        "case_id",
        "int(version_no) AS version_no",
        "state.*",
        "landed_at AS valid_from",
        "valid_to",
    ]
    regular_df = _versions_in_one_window(snapshots.filter(~is_hot))
    hot_df = _versions_in_blocks(snapshots.filter(is_hot))
    return regular_df.selectExpr(*columns).union(hot_df.selectExpr(*columns))


def arrival_lag(lines: DataFrame, within_days: int = 7) -> DataFrame:
    """Compute each court's lag in days from filing to first landing, and the share arriving within ``within_days``.

    A low share means that an incremental pull with a ``within_days`` lookback would miss many of that court's dockets.
    """
    dated_dockets = valid_dockets(parse_dockets(lines)).dropna(subset="filing_date")
    arrivals = dated_dockets.select(
        "case_id", *ARRIVAL_ORDER, "court_slug", "filing_date"
    )
    first_arrivals = first_per_key(arrivals, "case_id", ARRIVAL_ORDER)
    lag_days = F.datediff(to_utc_date(F.col("landed_at")), "filing_date").alias("days")
    frequency = F.col("count")
    return (
        first_arrivals.groupBy("court_slug", lag_days)
        .count()
        .groupBy("court_slug")
        .agg(
            F.sum(frequency).alias("dockets"),
            (
                total(F.when(F.col("days") <= within_days, frequency))
                / F.sum(frequency)
            ).alias("timely_share"),
            F.percentile("days", 0.5, frequency).alias("median_days"),
            F.percentile("days", 0.9, frequency).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Profile each leaf ``path`` and ``json_type`` in the raw lines, with counts and first and last landing times.

    Lines are first stripped of values and grouped, so only the few distinct JSON structures are parsed into leaves.
    """
    landing_bounds = F.min("landed_at").alias("first_landed"), F.max("landed_at").alias(
        "last_landed"
    )
    by_shape_and_file = lines.groupBy(
        json_skeleton(F.col("line")).alias("shape"), "file_name"
    )
    counts = materialize(
        by_shape_and_file.agg(F.count("*").alias("records"), *landing_bounds)
    )
    shapes = materialize(
        counts.select("shape")
        .dropna()
        .distinct()
        .withColumn("leaves", json_leaf_types(F.col("shape")))
    )
    return (
        join_lookup(counts, shapes, "shape")
        .select("*", F.inline("leaves"))
        .groupBy("path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("file_name").alias("files"),
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
        )
    )
