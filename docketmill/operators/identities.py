"""Entity resolution: map party rows to one identity per person, firm or office.

1. Normalization. Matching ignores letter case, accents, punctuation, spacing and "et al.", and "Lee, Ann" matches
   "Ann Lee".
2. Typo correction. A spelling one edit away from another is corrected to it given enough evidence; see ``typos``.
3. Initials. "A. Lee" expands to the unique A... Lee in the same case, falling back to the same court. A missing middle
   initial is filled in if the name has exactly one in that court. Names with different initials are treated as
   different people.
4. Disambiguation. A personal name is scoped to its court if a name collision is more likely than one person appearing
   in two courts, unless it occurs too often for collisions to explain. Firms and offices match across all courts.

Names are deduplicated before comparison, so a litigant with millions of cases costs no more to match than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.functions.text import regexp_extract_or_null, plain_spelling
from docketmill.operators.judges import with_decision
from docketmill.operators.skew import join_growing_lookup, join_lookup
from docketmill.operators.typos import find_typo_corrections
from docketmill.runtime import materialize, spread

_NAME_WITH_INITIAL = r"\A(\S{2,}) (\p{L}) (\S{2,})\z"

# Tokens that can follow a comma but are not given names.
_SUFFIXES = "jr|sr|ii|iii|iv|esq|et al|inc|llc|llp|ltd|co|corp"
_FAMILY_NAME_FIRST = (
    rf"(?i)\A([^,]++),(?!\s*(?:{_SUFFIXES})\b)([^,]+?)(?:,?\s+et al\.?\s*)?\z"
)

# Maximum party rows expected per typical person. A more frequent name is treated as a repeat litigant.
_COMMON_USE_THRESHOLD = 5


def _extract_mentions(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """Deduplicate party rows and add the court, normalized ``spelling`` and middle ``initial``."""
    party_aggs = F.max(F.lower("party_type")).alias("stated_type"), F.max(
        F.lower("role")
    ).alias("role")
    deduplicated = spread(
        parties.groupBy("party_id", "case_id", "name").agg(*party_aggs)
    )
    name = F.col("name")
    normalized = F.col("plain")
    may_be_person = F.col("may_be_person")
    reordered_name = F.when(
        may_be_person & name.contains(","),
        F.regexp_replace(name, _FAMILY_NAME_FIRST, "$2 $1"),
    )
    return (
        join_growing_lookup(
            deduplicated,
            cases.select("case_id", "court_slug"),
            "case_id",
            "left",
            like=parties,
        )
        .withColumn(
            "may_be_person",
            F.coalesce(F.col("stated_type").isin("", "person"), F.lit(True)),
        )
        .withColumn("plain", plain_spelling(reordered_name.otherwise(name)))
        .withColumn(
            "spelling",
            F.when(
                may_be_person, F.regexp_replace(normalized, _NAME_WITH_INITIAL, "$1 $3")
            ).otherwise(normalized),
        )
        .withColumn(
            "initial",
            F.when(
                may_be_person,
                regexp_extract_or_null(normalized, _NAME_WITH_INITIAL, group=2),
            ),
        )
        .drop("plain")
    )


def _unique_value_or_null(col_name: str) -> Column:
    return F.when(F.min(col_name) == F.max(col_name), F.min(col_name))


def _with_full_names(mentions: DataFrame, max_typo_ratio: float) -> DataFrame:
    """Replace ``spelling`` with ``full_name``, correcting typos and expanding abbreviated given names.

    Only rows with abbreviated names go through the expansion joins.
    """
    joined = join_lookup(
        mentions,
        materialize(find_typo_corrections(mentions, max_typo_ratio)),
        "spelling",
        "left",
    )
    correction_cols = {
        "full_name": F.coalesce("corrected", "spelling"),
        "typo_corrected": F.col("corrected").isNotNull(),
    }
    corrected = materialize(
        joined.withColumns(correction_cols).drop("spelling", "corrected")
    )
    abbreviation = F.when(
        F.col("may_be_person"), F.regexp_replace("full_name", r"\A(\p{L})\S* ", "$1 ")
    )
    short_name = F.coalesce(abbreviation, "full_name").alias("short_name")
    is_abbreviated = (
        F.col("may_be_person") & F.col("full_name").rlike(r"\A\p{L} ")
    ).eqNullSafe(True)
    abbreviated = materialize(corrected.filter(is_abbreviated).select("*", short_name))
    if abbreviated.isEmpty():
        return corrected
    unabbreviated = corrected.filter(~is_abbreviated)
    scopes = ("case_id", "court_slug")
    lookup_keys = materialize(abbreviated.select("short_name").distinct())
    full_names = unabbreviated.select(short_name, "full_name", *scopes)
    candidates = materialize(
        join_lookup(full_names, lookup_keys, "short_name", "left_semi")
    )
    expanded = abbreviated
    for scope in scopes:
        lookup = candidates.groupBy("short_name", scope).agg(
            _unique_value_or_null("full_name").alias(f"by_{scope}")
        )
        expanded = join_lookup(
            expanded, lookup, ["short_name", scope], "left", like=abbreviated
        )
    expanded = expanded.withColumn(
        "full_name", F.coalesce("by_case_id", "by_court_slug", "full_name")
    )
    return unabbreviated.union(materialize(expanded.select(*corrected.columns)))


def _name_statistics(mentions: DataFrame) -> DataFrame:
    """Compute each ``full_name``'s count (``uses``), most frequent ``party_type`` and multi-court flag (``travels``)."""
    stated_type = F.nullif(F.col("stated_type"), F.lit("")).alias("party_type")
    stats_by_type = (
        mentions.dropna(subset="full_name")
        .groupBy("full_name", stated_type)
        .agg(
            F.count("*").alias("uses"),
            F.min("court_slug").alias("first_court"),
            F.max("court_slug").alias("last_court"),
        )
    )
    return stats_by_type.groupBy("full_name").agg(
        F.sum("uses").alias("uses"),
        F.max(F.struct(F.col("party_type").isNotNull(), "uses", "party_type"))[
            "party_type"
        ].alias("party_type"),
        F.coalesce(F.min("first_court") != F.max("last_court"), F.lit(False)).alias(
            "travels"
        ),
    )


def _common_names(name_stats: DataFrame, collision_threshold: float) -> DataFrame:
    """Find personal names likely to be shared by different people, assuming independent given and family names.

    The rate at which one person appears in multiple courts is estimated from names with no expected collisions.
    """
    people = name_stats.filter(F.col("party_type") == "person").withColumns(
        {
            "given": F.substring_index("full_name", " ", 1),
            "family": F.substring_index("full_name", " ", -1),
        }
    )
    enriched = people
    for part in ("given", "family"):
        part_counts = people.groupBy(part).agg(
            (F.count("*") - 1.0).alias(f"others_{part}")
        )
        enriched = join_lookup(enriched, part_counts, part, like=people)
    expected_collisions = (
        F.col("others_given") * F.col("others_family") / max(people.count(), 1)
    )
    n_multi_court, n_unique = (
        enriched.filter(expected_collisions == 0)
        .agg(F.count_if("travels"), F.count("*"))
        .first()
    )
    is_common = expected_collisions >= min(
        collision_threshold, (n_multi_court + 1) / (n_unique + 1)
    )
    common_names = enriched.filter(
        is_common & (F.col("uses") <= _COMMON_USE_THRESHOLD * (1 + expected_collisions))
    )
    return common_names.select("full_name", F.lit(True).alias("is_common"))


def _initials_by_court(mentions: DataFrame) -> DataFrame:
    """Build a court-to-initial map per ``full_name``, covering the courts where it has exactly one middle initial."""
    keys = ["full_name", "court_slug"]
    initials = (
        mentions.dropna(subset=["initial", *keys])
        .groupBy(*keys)
        .agg(_unique_value_or_null("initial").alias("initial"))
    )
    court_to_initial = F.map_from_entries(
        F.collect_list(F.struct("court_slug", "initial"))
    )
    return (
        initials.dropna()
        .groupBy("full_name")
        .agg(court_to_initial.alias("local_initials"))
    )


def _litigant_id() -> Column:
    hash_key = F.md5(F.concat_ws("@", "litigant", "home_court"))
    return F.when(F.col("litigant").isNotNull(), hash_key).alias("litigant_id")


def resolve_litigants(
    parties: DataFrame,
    cases: DataFrame,
    max_typo_ratio: float = 0.03,
    collision_threshold: float = 0.1,
) -> DataFrame:
    """Return one row per distinct ``(party_id, case_id, name)`` with its resolved litigant.

    ``litigant`` is the resolved name, and ``litigant_id`` is the same wherever that litigant appears. Both are
    null for a blank name. ``home_court`` is set for common personal names, which only match within that court.

    ``max_typo_ratio`` limits how often a typo may recur relative to the correct spelling. ``collision_threshold``
    caps the estimated number of expected name collisions at which a name is treated as common.
    """
    mentions = _with_full_names(
        materialize(_extract_mentions(parties, cases)), max_typo_ratio
    )
    stats = materialize(_name_statistics(mentions))
    name_lookup = stats.join(
        _common_names(stats, collision_threshold), "full_name", "left"
    ).drop("uses", "travels")
    name_lookup = materialize(
        name_lookup.join(_initials_by_court(mentions), "full_name", "left")
    )
    name = F.col("full_name")
    initial = F.coalesce("initial", F.try_element_at("local_initials", "court_slug"))
    name_with_initial = F.overlay(
        name,
        F.concat(F.lit(" "), initial),
        F.nullif(F.instr(name, " "), F.lit(0)),
        F.lit(0),
    )
    return (
        join_growing_lookup(mentions, name_lookup, "full_name", "left")
        .withColumn("litigant", F.coalesce(name_with_initial, name))
        .withColumn("home_court", F.when(F.col("is_common"), F.col("court_slug")))
        .select(
            "party_id",
            "case_id",
            "name",
            "role",
            _litigant_id(),
            "litigant",
            F.coalesce("party_type", F.nullif(F.col("stated_type"), F.lit(""))).alias(
                "party_type"
            ),
            "home_court",
            "typo_corrected",
        )
    )


def litigant_profiles(
    resolved_parties: DataFrame, cases: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Aggregate statistics over the stored cases for each resolved litigant, across all name variants.

    ``prevailed`` counts decided cases that the litigant won as plaintiff, or defended without the plaintiff winning.
    ``resolved_parties`` comes from ``resolve_litigants``, whose ids are hashes of the name and home court. The ids are
    longer than both and do not compress, so they are recomputed at the end instead of being shuffled.
    """
    role = F.col("role")
    is_plaintiff = F.col("sues")
    is_defendant = F.col("is_sued")
    won = F.col("won")
    litigant_keys = ["litigant", "home_court"]
    appearances = materialize(
        resolved_parties.filter(F.col("litigant").isNotNull())
        .groupBy(*litigant_keys, "case_id")
        .agg(
            F.bool_or(role == "plaintiff").alias("sues"),
            F.bool_or(role == "defendant").alias("is_sued"),
        )
    )
    case_details = with_decision(cases, outcomes, "left").select(
        "case_id", "court_slug", "filing_date", "won"
    )
    profiles = (
        join_lookup(appearances, case_details, "case_id")
        .groupBy(*litigant_keys)
        .agg(
            F.count("*").alias("n_cases"),
            F.size(F.collect_set("court_slug")).cast("bigint").alias("n_courts"),
            F.min("filing_date").alias("first_filed"),
            F.max("filing_date").alias("last_filed"),
            F.count_if(is_plaintiff).alias("as_plaintiff"),
            F.count_if(is_defendant).alias("as_defendant"),
            F.count_if((is_plaintiff | is_defendant) & won.isNotNull()).alias(
                "decided"
            ),
            F.count_if((is_plaintiff & won) | (is_defendant & ~won)).alias("prevailed"),
        )
    )
    return profiles.select(_litigant_id(), "*")
