"""Mix the sources of a corpus to target weights using only DataFrame operations.

Each document gets a pseudo-random hash key. Documents are range-sorted by that key within each source, and a
distributed prefix sum gives each one's word offset. A source's budget is a number of full epochs plus a remainder. The
last epoch is truncated where the prefix sum reaches the remainder, mid-document if necessary.

Null text has no words and is never sampled. A null source is treated like any other source. Duplicate rows count as
separate documents, and empty input gives empty output. The mix is deterministic for the same rows and seed, regardless
of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.copies import HotKeys
from docketmill.llm.corpus import (
    NON_SPACE,
    SPACE,
    document_key,
    to_keyed_documents,
    or_empty,
    serialise_non_text_columns,
    unpack_with_text,
)
from docketmill.llm.prefix_sums import with_prefix_sum
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: ``share`` times the corpus size, with each source capped at ``max_epochs`` epochs."""

    share: float = 1.0
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 0:
            raise ValueError("A budget cannot be negative.")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("pool")


def _mix_key(docs: DataFrame) -> Column:
    """Build a key that matches only for rows that are equal in every column."""
    return (
        document_key()
        .withField("source", F.col("source"))
        .withField("rest", F.xxhash64(serialise_non_text_columns(docs)))
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code-point order, nulls last."""
    ranked = with_prefix_sum(
        docs.select("source").distinct(), F.lit(1), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in cycle])[F.col("before") % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(budget.max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "pool",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = (budget.share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget(), seed: int = 0
) -> DataFrame:
    """Return the sampling plan, one row per document: ``doc_id, size, source_size, target, taken, source, key``.

    ``weights`` has ``source`` and ``weight`` columns. Weights are summed per source; a missing, null or negative total
    counts as zero. ``size`` is the document's word count and ``taken`` is the number of words sampled from it across
    all epochs. Within each source, ``taken`` sums to exactly ``floor(target)``.
    """
    word_count = F.regexp_count(or_empty("text"), F.lit(f"{NON_SPACE}+")).cast("long")
    # The row id breaks ties between identical, interchangeable rows, so that a range boundary can fall between them.
    row_id = F.monotonically_increasing_id().alias("serial")
    sizes = materialize(
        docs.select(
            _mix_key(docs).alias("key"),
            _null_safe_source_key(),
            word_count.alias("size"),
            row_id,
        )
    )
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = (
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "pool", "left")
    )
    targets = _allocate_budget(
        materialize(sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))),
        budget,
    )

    with_random_key = sizes.withColumn(
        "random_key", F.xxhash64(F.lit(seed), F.col("key").dropFields("rest"))
    )
    with_offsets = with_prefix_sum(
        with_random_key, F.col("size"), ["random_key", "key", "serial"], within=["pool"]
    )
    epochs = F.expr("floor(target) DIV greatest(source_size, 1)")
    remainder = F.floor("target") - epochs * F.col("source_size")
    last_epoch_words = F.least(
        "size", F.greatest(remainder - F.col("before"), F.lit(0))
    )
    sampled_words = (epochs * F.col("size") + last_epoch_words).alias("taken")
    plan = join_lookup(with_offsets, targets, "pool", like=sizes)
    return plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "pool.source",
        "key",
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate ``text`` to its first ``num_words`` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<={NON_SPACE})(?={SPACE})"), 1, num_words.cast("int")
        ),
        "",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget(), seed: int = 0
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, once for each epoch in which ``plan_mix`` samples them.

    At most one row per source has its text truncated, at the word where the budget runs out.
    """
    plan = (
        plan_mix(docs, weights, budget, seed)
        .filter("taken > 0")
        .select("key", "size", "taken")
    )
    key = _mix_key(docs)
    sampled = HotKeys(docs, key).join(
        plan, to_keyed_documents(docs, key).dropDuplicates(["key"])
    )
    exploded = sampled.withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    truncated_text = _truncate_to_words(F.col("document.text"), F.col("left"))
    return unpack_with_text(
        exploded, F.when(F.col("left") < F.col("size"), truncated_text)
    )
