"""Case aggregations by Nature of Suit: titles, chapters and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketmill.functions.text import (
    clean_subject_title,
    extract_chapter_code,
    prefix_chapter_title,
    subject_label,
)
from docketmill.operators.rankings import code_counts
from docketmill.operators.series import count_per_bucket, fill_observed_gaps
from docketmill.operators.slicing import ALL_CASES, CaseSlice
from docketmill.runtime import materialize

# A code must account for at least 1/N of the cases to appear in the hierarchy.
MIN_LEAF_SHARE_DENOMINATOR = 10_000


def get_subject_lookup(nos_codes: DataFrame, *columns: str) -> DataFrame:
    """Return the code lookup table with ``nos`` cast to int to match the case schema."""
    return nos_codes.select(F.col("nos").try_cast("int").alias("nos"), *columns)


def with_subject(
    counts: DataFrame, nos_codes: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join aggregated rows to the code lookup on ``nos`` to add columns such as ``title`` or ``chapter``."""
    return counts.join(get_subject_lookup(nos_codes, *columns), "nos", how)


def build_subject_leaves(
    cases: DataFrame,
    nos_codes: DataFrame,
    case_slice: CaseSlice = ALL_CASES,
    min_share_denominator: int = MIN_LEAF_SHARE_DENOMINATOR,
) -> DataFrame:
    """Return ``(chapter, nos, title, label, cnt)`` for codes in the lookup that meet the minimum share of cases."""
    matched_counts = with_subject(
        code_counts(cases, case_slice), nos_codes, "chapter", "title", how="inner"
    )
    matched_total = matched_counts.agg(F.sum("cnt")).scalar()
    label = subject_label(F.col("nos"), F.col("title")).alias("label")
    return matched_counts.filter(
        F.col("cnt") * min_share_denominator >= matched_total
    ).select("chapter", "nos", "title", label, "cnt")


def build_subject_hierarchy(
    cases: DataFrame, nos_codes: DataFrame, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return treemap rows: one per leaf code, plus a subtotal of the leaves in each chapter."""
    is_chapter = F.grouping("nos") == 1
    return (
        build_subject_leaves(cases, nos_codes, case_slice)
        .groupingSets([["chapter", "nos"], ["chapter"]], "chapter", "nos")
        .agg(
            F.when(is_chapter, "chapter").otherwise("leaf").alias("kind"),
            F.when(is_chapter, F.col("chapter"))
            .otherwise(F.min("label"))
            .alias("label"),
            F.sum("cnt").alias("cnt"),
        )
        .select("kind", "chapter", "nos", "label", "cnt")
    )


def resolve_subject_titles(cases: DataFrame, nos_codes: DataFrame) -> DataFrame:
    """Map each spelling of a subject to its official title, falling back to its cleaned raw text."""
    spelling_counts = (
        cases.filter(F.col("nature_of_suit").isNotNull())
        .groupBy("nature_of_suit", F.col("nature_of_suit_numeric").alias("nos"))
        .agg(F.count("*").alias("cnt"))
    )
    return with_subject(spelling_counts, nos_codes, "title").select(
        "nature_of_suit",
        "nos",
        F.col("title").isNotNull().alias("official"),
        F.coalesce("title", clean_subject_title(F.col("nature_of_suit"))).alias(
            "title"
        ),
        "cnt",
    )


def count_by_prefix_chapter(cases: DataFrame) -> DataFrame:
    """Count cases by the approximate chapter parsed from the subject text. Each distinct value is parsed once."""
    subject = F.col("nature_of_suit")
    return (
        cases.groupBy(subject)
        .count()
        .groupBy(
            extract_chapter_code(subject).alias("chapter_code"),
            prefix_chapter_title(subject).alias("chapter_title"),
        )
        .agg(F.sum("count").alias("cnt"))
    )


def compute_subject_growth(
    cases: DataFrame, nos_codes: DataFrame, case_slice: CaseSlice = ALL_CASES
) -> DataFrame:
    """Return yearly filings per code, with the share of that year's total and year-over-year growth."""
    counts = count_per_bucket(
        cases, case_slice, "Yearly", F.col("nature_of_suit_numeric").alias("nos")
    )
    yearly_counts = fill_observed_gaps(
        materialize(counts.dropna()), "nos", "filings", "Yearly"
    )
    prev_filings = F.lag("filings").over(Window.partitionBy("nos").orderBy("bucket"))
    return with_subject(yearly_counts, nos_codes, "chapter").select(
        "nos",
        F.year("bucket").alias("filing_year"),
        "chapter",
        "filings",
        F.try_divide(
            "filings", F.sum("filings").over(Window.partitionBy("bucket"))
        ).alias("year_share"),
        F.try_divide(F.col("filings") - prev_filings, prev_filings).alias("growth"),
    )
