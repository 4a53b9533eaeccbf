"""Exact edit-distance self-join on names that avoids all-pairs comparison within large buckets.

If a name is split into k + 1 segments, k edits leave at least one segment unchanged and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", 2011), so only names that share such a segment need to be compared. Some
segments, like " holdings inc.", are very common and produce oversized buckets. In those buckets the shared segment
is removed and the remainder is partitioned the same way, until every bucket is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize, spread

_MAX_PAIRS_PER_ROW = 128


def _get_segment_shifts(
    length_diff: int, is_probe: bool, max_edits: int
) -> list[tuple[int, int]]:
    """Return the ``(segment, shift)`` combinations to extract from a name.

    An indexed name is split at its own segment boundaries. A probe name uses the boundaries of a name that is
    ``length_diff`` characters shorter. At least one unchanged segment has no more edits than segments on each side
    of it, which bounds its shift.
    """
    return [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if (abs(shift - length_diff) <= max_edits - segment if is_probe else shift == 0)
    ]


def _segment_shifts_literal(segment_shifts: list[tuple[int, int]]) -> Column:
    return F.expr(
        f"array({', '.join(f'struct({segment} AS piece, {shift} AS shift)' for segment, shift in segment_shifts)})"
    )


def _bigram_signature(name: Column) -> Column:
    """Hash a name's bigrams into a 64-bit bitmap. One edit clears at most two bits and sets at most two."""
    bits = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda pos: F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.hash(F.substr(name, pos, F.lit(2)))
        ),
    )
    return F.aggregate(
        bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
    )


def _split_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into one sub-bucket per segment and shift, removing that segment from ``rest``."""
    remainder = F.col("rest")
    length_diff = F.col("longer_by")
    probe_shifts = F.array(
        *(
            _segment_shifts_literal(_get_segment_shifts(diff, True, max_edits))
            for diff in range(max_edits + 1)
        )
    )
    segment_shifts = F.when(
        length_diff.isNull(),
        _segment_shifts_literal(_get_segment_shifts(0, False, max_edits)),
    ).otherwise(probe_shifts[length_diff])
    length = F.col("length")
    start, end = (
        F.floor((F.col("piece") + offset) * length / (max_edits + 1)) + F.col("shift")
        for offset in (0, 1)
    )
    return (
        df.withColumn("length", F.length(remainder) - F.coalesce(length_diff, F.lit(0)))
        .filter(length >= 0)
        .select("*", F.inline(segment_shifts))
        .withColumns({"begins": start.cast("int"), "ends": end.cast("int")})
        .filter((F.col("begins") >= 0) & (F.col("ends") <= F.length(remainder)))
        .select(
            F.xxhash64(
                "bucket",
                length,
                "piece",
                F.expr("substr(rest, begins + 1, ends - begins)"),
            ).alias("bucket"),
            "name",
            "signature",
            "longer_by",
            F.expr("concat(left(rest, begins), substr(rest, ends + 1))").alias("rest"),
        )
    )


def _match_within_buckets(
    probe_df: DataFrame, index_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return each bucket's pairs within ``max_edits``, pruning by bigram signature before computing distances."""
    shorter_names = index_df.selectExpr(
        "bucket", "name AS shorter", "signature AS other"
    )
    signature_distance = F.expr(
        "greatest(bit_count(signature & ~other), bit_count(other & ~signature))"
    )
    is_canonical_order = (F.col("longer_by") > 0) | (F.col("shorter") < F.col("name"))
    return (
        probe_df.join(shorter_names, "bucket")
        .filter((signature_distance <= 2 * max_edits) & is_canonical_order)
        .select(
            F.least("name", "shorter").alias("name_a"),
            F.greatest("name", "shorter").alias("name_b"),
        )
        .distinct()
        # Wrapping the distance in explode evaluates it once per pair and prevents filter pushdown into the join.
        .withColumn(
            "distance", F.explode(F.array(F.levenshtein("name_a", "name_b", max_edits)))
        )
        .filter("distance > 0")
    )


def find_similar_pairs(
    names: DataFrame, max_edits: int, max_pairs_per_row: int = _MAX_PAIRS_PER_ROW
) -> DataFrame:
    """Return ``(name_a, name_b, distance)`` for all pairs of distinct ``name`` values within ``max_edits`` edits.

    A bucket is joined once it yields at most ``max_pairs_per_row`` candidate pairs per row, and is split again
    otherwise. This threshold trades extra passes for fewer comparisons and never changes the result.
    """
    # Each name appears once on the index side (null) and once on the probe side per allowed length difference.
    length_diffs = F.array(F.lit(None), *map(F.lit, range(max_edits + 1)))
    signatures = materialize(
        spread(names).select(
            "name", _bigram_signature(F.col("name")).alias("signature")
        )
    )
    pending = signatures.withColumns(
        {
            "bucket": F.lit(0),
            "rest": F.col("name"),
            "longer_by": F.explode(length_diffs),
        }
    )
    is_indexed = F.col("longer_by").isNull()
    index_count = F.count_if(is_indexed).cast("double")
    probe_count = F.count_if(~is_indexed)
    # Once at most max_edits characters remain, all names in a bucket are similar, so splitting cannot help.
    can_split = F.max(F.when(is_indexed, F.length("rest"))) > max_edits
    is_oversized = can_split & (
        index_count * probe_count > max_pairs_per_row * (index_count + probe_count)
    )
    has_pairs = (index_count * probe_count > 0) & (
        F.min(F.xxhash64("name")) != F.max(F.xxhash64("name"))
    )

    finalized_dfs = []
    while not finalized_dfs or not pending.isEmpty():
        bucketed = _split_buckets(pending, max_edits)
        bucket_stats = bucketed.groupBy("bucket").agg(
            is_oversized.alias("crowded"), has_pairs.alias("has_pairs")
        )
        flagged = materialize(
            join_lookup(
                bucketed,
                bucket_stats.filter("has_pairs").select("bucket", "crowded"),
                "bucket",
            )
        )
        finalized_dfs.append(flagged.filter(~F.col("crowded")))
        pending = flagged.filter("crowded")

    candidates = reduce(DataFrame.unionByName, finalized_dfs)
    return _match_within_buckets(
        candidates.filter(~is_indexed), candidates.filter(is_indexed), max_edits
    )
