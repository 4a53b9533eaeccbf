"""Z-ordering: a single sort key that preserves data locality across several columns (Morton, 1966)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_DIMENSION = 6
_SAMPLE_SIZE = 8192


def _interleaved_rank(
    value: Column,
    sorted_sample: list,
    shift: int,
    stride: int,
    bits: int = _BITS_PER_DIMENSION,
    rank: int = 0,
) -> Column:
    """Binary-search the quantiles of ``sorted_sample`` for ``value``. Each step sets one bit, ``stride`` apart."""
    if not bits or len(set(sorted_sample)) < 2:
        return F.lit(rank << shift + stride * bits)
    pivot = max(
        sorted_sample[len(sorted_sample) // 2],
        min(x for x in sorted_sample if x > sorted_sample[0]),
    )
    split_index = sorted_sample.index(pivot)
    lower, upper = (
        _interleaved_rank(value, half, shift, stride, bits - 1, rank << stride | bit)
        for bit, half in enumerate(
            [sorted_sample[:split_index], sorted_sample[split_index:]]
        )
    )
    return F.when(value >= pivot, upper).otherwise(lower)


def z_order(df: DataFrame, row_count: int, dimensions: Sequence[Column]) -> Column:
    """Build a Z-order sort key for ``df``, so that consecutive rows span a narrow range of every dimension.

    Each dimension is split recursively at the sample median, so frequent values get narrow buckets and rare values
    share one. Nulls sort with the smallest values. Sampling affects only the ordering; every row gets a key.
    """
    sample = (
        df.select(*dimensions)
        .sample(min(1.0, _SAMPLE_SIZE / max(row_count, 1)), seed=0)
        .toArrow()
    )
    return sum(
        _interleaved_rank(
            column,
            sorted(sample[i].drop_null().to_pylist()),
            len(dimensions) - 1 - i,
            len(dimensions),
        )
        for i, column in enumerate(dimensions)
    )
