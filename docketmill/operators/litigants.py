"""Cross-case litigant analysis. Litigants are identified by name, normalized for letter case and whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketmill.functions.text import party_key
from docketmill.operators.components import connected_components
from docketmill.operators.judges import with_decision
from docketmill.operators.similarity import find_similar_pairs
from docketmill.operators.skew import join_lookup
from docketmill.operators.slicing import ALL_CASES
from docketmill.runtime import materialize

# HyperLogLog sketches with 2**15 buckets have a standard error of about 0.6%.
_SKETCH_BITS = 15


def _appearances(parties: DataFrame, *roles: str) -> DataFrame:
    """Return the distinct ``(litigant, role, case_id)`` rows for the given ``roles``."""
    named = parties.filter(F.lower("role").isin(*roles) & F.col("name").rlike(r"\S"))
    return named.select(
        party_key(F.col("name")).alias("litigant"),
        F.lower("role").alias("role"),
        "case_id",
    ).distinct()


def repeat_litigants(
    parties: DataFrame, cases: DataFrame, outcomes: DataFrame, min_cases: int = 2
) -> DataFrame:
    """Summarize the plaintiffs and defendants that appear in at least ``min_cases`` stored cases in that role.

    Includes case and court counts, the filing date range and the plaintiff win rate.
    """
    case_outcomes = with_decision(cases, outcomes, "left").select(
        "case_id", "court_slug", "filing_date", "won"
    )
    return (
        join_lookup(
            _appearances(parties, "plaintiff", "defendant"),
            case_outcomes,
            "case_id",
            like=parties,
        )
        .groupBy("litigant", "role")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_distinct("court_slug").alias("n_courts"),
            F.min("filing_date").alias("first_filed"),
            F.max("filing_date").alias("last_filed"),
            F.count("won").alias("decided"),
            F.avg(F.col("won").cast("int")).alias("plaintiff_win_rate"),
        )
        .filter(F.col("n_cases") >= min_cases)
    )


def related_case_groups(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """Group stored cases into connected components, where cases are connected by shared plaintiffs.

    Each case is linked to the lowest case ID of each of its plaintiffs, so a plaintiff with n cases adds only n edges.
    """
    plaintiffs = _appearances(parties, "plaintiff").drop("role")
    plaintiff_cases = materialize(
        join_lookup(
            plaintiffs, cases.select("case_id"), "case_id", "left_semi", like=parties
        )
    )
    first_cases = plaintiff_cases.groupBy("litigant").agg(
        F.min("case_id").alias("first_case"), F.count("*").alias("n_cases")
    )
    edges = join_lookup(plaintiff_cases, first_cases.filter("n_cases > 1"), "litigant")
    components = connected_components(
        edges.select(F.col("case_id").alias("a"), F.col("first_case").alias("b"))
    )
    case_components = components.toDF("case_id", "component")
    groups = (
        case_components.join(cases, "case_id")
        .groupBy("component")
        .agg(
            F.min("case_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count_distinct("court_slug").alias("n_courts"),
        )
    )
    return (
        cases.join(join_lookup(case_components, groups, "component"), "case_id", "left")
        .select(
            "case_id",
            F.coalesce("group_id", "case_id").alias("group_id"),
            "group_size",
            "n_courts",
        )
        .fillna(1, ["group_size", "n_courts"])
    )


def litigant_sketches(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """Count party rows and build a HyperLogLog ``sketch`` of their names per court and filing year."""
    named = parties.filter(F.col("name").rlike(r"\S"))
    name_hashes = named.select(
        "party_id", "case_id", F.xxhash64(party_key(F.col("name"))).alias("litigant")
    )
    case_dimensions = ALL_CASES.dated(cases).select(
        "case_id", "court_slug", F.year("filing_date").alias("filing_year")
    )
    return (
        join_lookup(name_hashes, case_dimensions, "case_id", like=parties)
        .groupBy("court_slug", "filing_year")
        .agg(
            F.count("*").alias("party_rows"),
            F.hll_sketch_agg("litigant", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_litigants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct litigants by court and year, with totals (null court or year), from any subset of sketches."""
    return sketches.cube("court_slug", "filing_year").agg(
        F.sum("party_rows").alias("party_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("litigants"),
    )


def similar_company_names(
    parties: DataFrame, max_edits: int = 2, min_length: int = 12
) -> DataFrame:
    """Find all company name pairs within edit distance ``max_edits``, ignoring names shorter than ``min_length``."""
    raw_names = (
        parties.filter(F.lower("party_type") == "company").select("name").distinct()
    )
    names = raw_names.select(party_key(F.col("name")).alias("name")).filter(
        F.length("name") >= min_length
    )
    return find_similar_pairs(names.distinct(), max_edits)
