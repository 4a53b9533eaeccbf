"""Distributed prefix sums (running totals) over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.runtime import materialize


def with_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``values``, grouped by ``within``, sorted by ``order_by``.

    Rows are range-partitioned into blocks, so a large group spans many tasks. Each block computes its own running
    totals, and only the block totals are combined across blocks. The ``within`` columns must not be null.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        "block", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both sides of the join and any retried task the same blocks.
    blocks_df = materialize(partitioned_df)
    keys = [*within, "block"]
    totals_df = blocks_df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_window = Window.partitionBy(*within).orderBy("block")
    offsets_df = totals_df.withColumns(
        {name: F.sum(name).over(offset_window) - F.col(name) for name in values}
    )
    row_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        name: F.col(name) + F.sum(value).over(row_window) - value
        for name, value in values.items()
    }
    return blocks_df.join(offsets_df, keys).withColumns(prefix_sums).drop("block")


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` as the ``before`` column. See ``with_prefix_sums``."""
    return with_prefix_sums(df, {"before": value}, order_by, within)
