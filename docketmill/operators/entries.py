"""Case activity metrics derived from docket entries.

A mass action can account for a large share of all entries. To avoid skewed window partitions, its entries are
first aggregated by day or split into blocks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.numbers import total
from docketmill.operators.keyed import assign_range_blocks, with_previous
from docketmill.operators.skew import hot_key_condition


def docket_activity(
    cases: DataFrame, filings: DataFrame, dormant_before: date
) -> DataFrame:
    """Return each stored case's entry count, entry date range, longest gap and count of missing entry numbers.

    An open case is ``dormant`` if its last entry is dated before ``dormant_before``.
    """
    entry_number = F.when(F.col("seq_no") > 0, F.col("seq_no"))
    counts = filings.groupBy("case_id").agg(
        F.count_distinct("filing_id").alias("entries"),
        (F.max(entry_number) - F.count_distinct(entry_number)).alias("missing_numbers"),
    )
    previous_entry_date = F.lag("entry_date").over(
        Window.partitionBy("case_id").orderBy("entry_date")
    )
    date_stats = (
        filings.select("case_id", "entry_date")
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff("entry_date", previous_entry_date))
        .groupBy("case_id")
        .agg(
            F.min("entry_date").alias("first_entry"),
            F.max("entry_date").alias("last_entry"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    is_dormant = F.col("closing_date").isNull() & (F.col("last_entry") < dormant_before)
    return (
        cases.join(counts, "case_id", "left")
        .join(date_stats, "case_id", "left")
        .withColumn("dormant", is_dormant)
        .fillna({"entries": 0, "missing_numbers": 0, "dormant": False})
        .select(
            "case_id",
            "entries",
            "first_entry",
            "last_entry",
            "longest_gap_days",
            "missing_numbers",
            "dormant",
        )
    )


def _with_previous_entry(filings: DataFrame) -> DataFrame:
    """Deduplicate the dated entries and add the category and date of the ``previous`` entry in the same case."""
    category = F.coalesce(F.lower("category"), F.lit("unknown")).alias("category")
    dated_filings = filings.filter(
        F.col("case_id").isNotNull() & F.col("entry_date").isNotNull()
    )
    entries = dated_filings.select(
        "case_id", "entry_date", "seq_no", "filing_id", category
    )
    order_by = ["entry_date", F.asc_nulls_last("seq_no"), "filing_id", "category"]
    lag_cols = ["category", "entry_date"]
    is_hot_key = hot_key_condition(filings, ["case_id"])

    # For non-skewed cases, the distinct and the window share a single shuffle.
    regular_entries = entries.filter(~is_hot_key).repartition("case_id").distinct()
    previous = F.lag(F.struct(*lag_cols)).over(
        Window.partitionBy("case_id").orderBy(*order_by)
    )
    blocks = assign_range_blocks(
        entries.filter(is_hot_key).distinct(), "case_id", order_by
    )
    hot_key_entries = with_previous(blocks, "case_id", order_by, lag_cols).drop("block")
    return regular_entries.withColumn("previous", previous).unionByName(hot_key_entries)


def entry_transitions(filings: DataFrame) -> DataFrame:
    """Return the count, share and mean gap in days of each transition between entry categories within a case."""
    entries = _with_previous_entry(filings)
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_category")
    )
    return (
        entries.filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.category").alias("from_category"),
            F.col("category").alias("to_category"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(F.datediff("entry_date", "previous.entry_date")).alias("avg_days"),
        )
        .select(
            "from_category",
            "to_category",
            "transitions",
            share.alias("share"),
            "avg_days",
        )
    )


def motion_ruling_lag(filings: DataFrame, cases: DataFrame) -> DataFrame:
    """Summarise the days from each motion to the next order in its case, per court and year.

    This as-of join avoids pairing motions with orders: a window over each case's dates in descending order
    backfills the date of the next order.
    """
    category = F.lower("category")
    daily_activity = (
        filings.filter(
            category.isin("motion", "order") & F.col("entry_date").isNotNull()
        )
        .select(
            "case_id",
            "entry_date",
            F.when(category == "motion", F.col("filing_id")).alias("motion_id"),
        )
        .distinct()
        .groupBy("case_id", "entry_date")
        .agg(
            F.count("motion_id").alias("n"),
            F.bool_or(F.col("motion_id").isNull()).alias("has_order"),
        )
    )
    descending_window = Window.partitionBy("case_id").orderBy(F.desc("entry_date"))
    next_order_date = F.min(F.when(F.col("has_order"), F.col("entry_date"))).over(
        descending_window
    )
    lag_counts = (
        daily_activity.withColumn("wait", F.datediff(next_order_date, "entry_date"))
        .filter("n > 0")
        .join(cases.select("case_id", "court_slug"), "case_id")
        .groupBy("court_slug", F.year("entry_date").alias("motion_year"), "wait")
        .agg(F.sum("n").alias("n"))
    )
    ruled_count = total(F.when(F.col("wait").isNotNull(), F.col("n")))
    return lag_counts.groupBy("court_slug", "motion_year").agg(
        F.sum("n").alias("motions"),
        ruled_count.alias("ruled"),
        F.try_divide(F.sum(F.col("wait") * F.col("n")), ruled_count).alias("avg_days"),
        F.percentile("wait", 0.5, F.col("n")).alias("median_days"),
    )
