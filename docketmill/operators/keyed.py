"""Per-key deduplication, join and window helpers that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.runtime import fits_in_memory, materialize


def _deduplicate_by_key(
    rows: DataFrame, key: str, order: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in rows.columns if name != key and name not in order]
    deduplicated = rows.groupBy(key).agg(
        agg_func(F.struct(*order, *value_cols)).alias("picked")
    )
    return deduplicated.select(key, "picked.*").select(*rows.columns)


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the first row per key according to ``order``. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(rows, key, order, F.min)


def last_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row per key according to ``order``."""
    return _deduplicate_by_key(rows, key, order, F.max)


def size_aware_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting a side only if it is small in memory, not just on disk."""
    if fits_in_memory(right):
        return left.join(F.broadcast(right), key, how)
    if how == "inner" and fits_in_memory(left):
        return F.broadcast(left).join(right, key)
    return left.join(right.hint("merge"), key, how)


def join_stored(
    incoming_df: DataFrame, stored_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Left join or anti join an incoming batch to a stored table.

    Spark cannot broadcast the left side of these joins, so a plain join would shuffle the table for even the smallest
    batch. For a small batch, the table is therefore pre-filtered with a broadcast semi join on the batch's keys.
    """
    if fits_in_memory(keys := incoming_df.select(key)):
        return incoming_df.join(
            stored_df.join(F.broadcast(keys), key, "left_semi"), key, how
        )
    return size_aware_join(incoming_df, stored_df, key, how)


def anti_join_stored(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored_df``."""
    return join_stored(incoming_df, stored_df.select(key), key, "left_anti")


def assign_range_blocks(
    rows: DataFrame, key: str, order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition by ``key`` and ``order`` into task-sized blocks, adding the partition id as ``block``.

    Boundaries adapt to the data distribution. The result is materialized because they could change on recomputation.
    """
    return materialize(
        rows.repartitionByRange(key, *order).withColumn("block", F.spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    totals: dict[str, str],
) -> DataFrame:
    """Add running totals per key, including the current row; ``totals`` maps output columns to source columns.

    ``block`` must be non-decreasing along ``order``, and neither it nor a key may be null. Rows are summed
    within each block, so the per-key window processes only one subtotal per block.
    """
    rows = rows.withColumn("block", block)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offsets = (
        rows.groupBy(*keys, "block")
        .agg(*(F.sum(source_col).alias(name) for name, source_col in totals.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(prior_blocks_window), F.lit(0))
                for name in totals
            }
        )
    )
    return (
        rows.join(block_offsets, [*keys, "block"])
        .withColumns(
            {
                name: F.col(name) + F.sum(source_col).over(block_window)
                for name, source_col in totals.items()
            }
        )
        .drop("block")
    )


def with_previous(
    rows: DataFrame, key: str, order: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    ``rows`` must come from ``assign_range_blocks``. The lag is computed within each block, so the per-key
    window processes only the first and last row of each block.
    """
    key_window = Window.partitionBy(key).orderBy(*order)
    block_window = Window.partitionBy(key, "block").orderBy(*order)
    previous = F.lag(F.struct(*columns))
    flagged = rows.withColumns(
        {
            "previous": previous.over(block_window),
            "closes_block": F.lead(F.lit(False), 1, True).over(block_window),
        }
    )
    flagged = flagged.withColumn("opens_block", F.col("previous").isNull())
    boundary_rows = flagged.filter("opens_block OR closes_block").withColumn(
        "previous", previous.over(key_window)
    )
    return (
        flagged.filter("NOT opens_block")
        .union(boundary_rows.filter("opens_block"))
        .drop("opens_block", "closes_block")
    )
