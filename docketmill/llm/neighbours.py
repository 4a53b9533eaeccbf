"""Pair each document with the next one, avoiding an unpartitioned window over the corpus."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.llm.corpus import or_empty
from docketmill.runtime import get_shuffle_partitions

# Ranges are hash-partitioned, so each partition needs several to balance the load.
_RANGES_PER_PARTITION = 16
_MAX_RANGES = 1 << 20
_SALT_BUCKETS = 1024


def _text_salt() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(_SALT_BUCKETS))


def _assign_range_blocks(docs: DataFrame) -> DataFrame:
    """Add a ``block`` column that increases with ``doc_id``. Hot ids become range bounds, and their rows are salted."""
    num_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession), _MAX_RANGES
    )
    quantiles = docs.approxQuantile(
        "doc_id", [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
    )
    bounds = F.from_json(
        F.lit(json.dumps(sorted({min(int(bound), 2**63 - 1) for bound in quantiles}))),
        "array<long>",
    )
    steps = F.lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])
    range_index = F.aggregate(
        steps,
        F.lit(-1),
        lambda i, step: F.when(
            F.get(bounds, i + step) <= F.col("doc_id"), i + step
        ).otherwise(i),
    )
    is_bound = F.get(bounds, F.col("range")).eqNullSafe(F.col("doc_id"))
    block = F.col("range").cast("long") * (_SALT_BUCKETS + 1) + F.when(
        is_bound, _text_salt()
    ).otherwise(_SALT_BUCKETS)
    return (
        docs.withColumn("range", range_index).withColumn("block", block).drop("range")
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, next_text)``, paired by descending id with wraparound, shuffling the texts only once.

    The first document of each block is replicated to the preceding block, where it sorts last. Null ids sort last,
    and ties on id are broken by a hash of the text. Null text is treated as empty, duplicate rows each get a result,
    other columns are ignored, and empty input gives empty output.
    """
    with_blocks = _assign_range_blocks(
        docs.select("doc_id", or_empty("text").alias("text"))
    )
    block_window = Window.orderBy("block")
    replica_block = F.coalesce(
        F.lead("block").over(block_window), F.first("block").over(block_window)
    )
    block_heads = (
        with_blocks.groupBy("block")
        .agg(F.max("doc_id").alias("head"))
        .withColumn("borrower", replica_block)
    )
    target_blocks = F.when(
        F.col("doc_id").eqNullSafe(F.col("head")), F.array("block", "borrower")
    ).otherwise(F.array("block"))
    replicated = with_blocks.join(F.broadcast(block_heads), "block").select(
        "doc_id", "text", F.posexplode(target_blocks).alias("lent", "place")
    )
    doc_window = Window.partitionBy("place").orderBy(
        "lent", F.desc_nulls_last("doc_id"), _text_salt().desc(), "text"
    )
    return (
        replicated.withColumn("next_text", F.lead("text").over(doc_window))
        .filter("lent = 0")
        .drop("lent", "place")
    )
