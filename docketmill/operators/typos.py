"""Distinguish misspelled names from similar names that belong to different parties.

A typo is a single-character insertion, deletion or substitution, or an adjacent transposition. A spelling is treated as
a typo of another only if it is relatively rare, few other names contain the word that would change, and its match score
reaches the threshold. The score approximates log-odds in bits and combines:

* the relative frequency of the other spelling;
* the word length, since long words are rarely similar by chance;
* the edit type, since distinct real names mostly differ by a substitution;
* co-occurrence of both spellings in a case or court. This is ignored for a substitution in a given name, since
  John and Joan Peterson may well sue together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize, spread

_MIN_MATCH_SCORE = 5
_OTHER_EDIT_SCORE = 2
_COOCCURRENCE_SCORES = {"case_id": 4, "court_slug": 2}

_NUM_SEGMENTS = 3


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep only the rows whose ``keys`` occur more than once."""
    return (
        df.withColumn("alike", F.count("*").over(Window.partitionBy(*keys)))
        .filter("alike > 1")
        .drop("alike")
    )


def _generate_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Generate a blocking key, ``frame``, for each segment that may contain an edit by hashing the text around it.

    Two spellings one edit apart share a blocking key. The shorter one's segment spans ``(low, high]``, and the other's
    is ``extra`` characters longer. Segments overlap by one character so that any transposition falls within one.
    """
    low = F.col("low")
    high = F.col("high")
    size = F.col("size")
    return (
        spread(spellings.select("spelling"))
        .withColumn("extra", F.explode(F.lit([0, 1])))
        .withColumn("stretch", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .withColumn("size", F.length("spelling") - F.col("extra"))
        .filter(size >= 0)
        .withColumn("low", F.expr(f"int(stretch * size DIV {_NUM_SEGMENTS})"))
        .withColumn(
            "high",
            F.expr(f"least(int((stretch + 1) * size DIV {_NUM_SEGMENTS}) + 1, size)"),
        )
        .withColumn(
            "frame",
            F.hash(
                size,
                "stretch",
                F.left("spelling", low),
                F.right("spelling", size - high),
            ),
        )
        .select("frame", "spelling", "low", "high", "extra")
    )


def _generate_deletion_variants(spellings: DataFrame) -> DataFrame:
    """Generate each spelling's single-character deletion variants, plus the original (``at`` = 0).

    Digits are never deleted, because Local 41 and Local 47 are different entities. Variants are generated in the task
    that holds their block, and only those whose ``rest`` hash is duplicated within the block are shuffled.
    """
    variant = F.expr("if(at = 0, spelling, overlay(spelling PLACING '' FROM at FOR 1))")
    variants = (
        _filter_duplicate_keys(_generate_blocking_keys(spellings), "frame")
        .withColumn("at", F.expr("explode(sequence(low + extra, high + extra))"))
        .withColumn("at", F.expr("if(at = low, 0, at)"))
        .withColumn("letter", F.expr("if(at = 0, '', substr(spelling, at, 1))"))
        .filter(~F.col("letter").between("0", "9"))
        .select(
            "frame",
            F.xxhash64(variant).alias("rest"),
            F.xxhash64("spelling").alias("name"),
            "at",
            "letter",
        )
    )
    return _filter_duplicate_keys(variants, "frame", "rest").drop("frame")


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return ``(name, other, replaces)`` for spellings one edit apart, identified by their hashes.

    The number of rows per join key is bounded by the alphabet size.
    """
    variants = _generate_deletion_variants(spellings).repartition("rest").distinct()
    pairs = variants.join(
        variants.toDF("rest", "other", "other_at", "other_letter"), "rest"
    ).filter("name <> other")
    is_transposition = "abs(at - other_at) = 1 AND letter = other_letter"
    single_edit_pairs = pairs.filter(
        f"at = 0 OR other_at = 0 OR at = other_at OR ({is_transposition})"
    )
    return single_edit_pairs.groupBy("name", "other").agg(
        F.bool_or(F.col("at") == F.col("other_at")).alias("replaces")
    )


def _first_differing_word(spelling_col: str, other_col: str) -> Column:
    return F.coalesce(
        F.get(F.array_except(F.split(spelling_col, " "), F.split(other_col, " ")), 0),
        F.lit(""),
    )


def _find_correction_candidates(
    spellings: DataFrame, max_typo_ratio: float
) -> DataFrame:
    """Return candidate ``(spelling, corrected)`` pairs, scored on the names alone without co-occurrence."""
    hashed_spellings = spellings.select(F.xxhash64("spelling").alias("name"), "*")
    words = spellings.select(
        F.explode(F.array_distinct(F.split("spelling", " "))).alias("word")
    )
    word_counts = materialize(
        words.groupBy("word").agg(F.count("*").alias("bearers")).filter("bearers > 1")
    )
    pairs = materialize(
        _find_single_edit_pairs(spellings)
        .join(hashed_spellings, "name")
        .join(
            hashed_spellings.selectExpr(
                "name AS other", "spelling AS corrected", "uses AS usual"
            ),
            "other",
        )
        .filter(F.col("uses") - 1 <= max_typo_ratio * F.col("usual"))
        .withColumns(
            {
                "word": _first_differing_word("spelling", "corrected"),
                "usual_word": _first_differing_word("corrected", "spelling"),
            }
        )
    )
    pairs_with_counts = join_lookup(pairs, word_counts, "word", "left")
    pairs_with_counts = join_lookup(
        pairs_with_counts,
        word_counts.toDF("usual_word", "usual_bearers"),
        "usual_word",
        "left",
        like=pairs,
    )
    is_lower_ranked = F.expr(
        "(uses, bearers, corrected) < (usual, usual_bearers, spelling)"
    )
    length_score = (F.least(F.length("usual_word"), F.lit(8)) - 4) / 2
    edit_type_score = F.when(F.col("replaces"), 0).otherwise(_OTHER_EDIT_SCORE)
    changes_given_name = (
        F.col("may_be_person")
        & F.col("replaces")
        & F.col("spelling").startswith(F.col("word"))
    )
    return (
        pairs_with_counts.fillna(1, ["bearers", "usual_bearers"])
        .filter(
            is_lower_ranked
            & (F.col("bearers") - 1 <= max_typo_ratio * F.col("usual_bearers"))
        )
        .filter((F.length("word") != 1) & (F.length("usual_word") != 1))
        .select(
            "spelling",
            "corrected",
            (
                F.log2(F.col("usual") / F.col("uses")) + length_score + edit_type_score
            ).alias("points"),
            (~changes_given_name).alias("place_counts"),
        )
    )


def _score_cooccurrence(candidates: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return ``(spelling, corrected, place_points)`` with each pair's highest score for a shared case or court."""
    context_structs = [
        F.struct(F.lit(score), F.col(column).cast("string"))
        for column, score in _COOCCURRENCE_SCORES.items()
    ]
    candidate_spellings = materialize(
        candidates.selectExpr("stack(2, spelling, corrected) AS spelling").distinct()
    )
    candidate_mentions = join_lookup(
        mentions, candidate_spellings, "spelling", "left_semi"
    )
    contexts = (
        candidate_mentions.select(
            "spelling", F.inline(F.array(*context_structs)).alias("worth", "place")
        )
        .dropna()
        .distinct()
    )
    return (
        candidates.join(contexts, "spelling")
        .join(
            contexts.toDF("corrected", "worth", "place"),
            ["corrected", "worth", "place"],
        )
        .groupBy("spelling", "corrected")
        .agg(F.max("worth").alias("place_points"))
    )


def find_typo_corrections(mentions: DataFrame, max_typo_ratio: float) -> DataFrame:
    """Return ``(spelling, corrected)`` for typos in ``(spelling, may_be_person, case_id, court_slug)`` mentions.

    A spelling that is itself a typo is never a correction target, so corrections never chain.
    """
    agg_exprs = F.count("*").alias("uses"), F.bool_and("may_be_person").alias(
        "may_be_person"
    )
    spellings = materialize(
        mentions.dropna(subset="spelling").groupBy("spelling").agg(*agg_exprs)
    )
    candidates = materialize(_find_correction_candidates(spellings, max_typo_ratio))
    needs_cooccurrence = candidates.filter(
        F.col("place_counts") & (F.col("points") < _MIN_MATCH_SCORE)
    )
    matches = (
        candidates.join(
            _score_cooccurrence(needs_cooccurrence, mentions),
            ["spelling", "corrected"],
            "left",
        )
        .withColumn("points", F.col("points") + F.coalesce("place_points", F.lit(0)))
        .filter(F.col("points") >= _MIN_MATCH_SCORE)
    )
    return (
        matches.join(
            matches.select(F.col("spelling").alias("corrected")),
            "corrected",
            "left_anti",
        )
        .groupBy("spelling")
        .agg(F.max(F.struct("points", "corrected"))["corrected"].alias("corrected"))
    )
