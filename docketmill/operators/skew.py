"""Skew-aware joins for data where a few hot keys, such as a mass action or a frequently sued firm, hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.runtime import get_default_parallelism, fits_broadcast, fits_in_memory

ROWS_PER_TASK = 2_000_000

_MAX_SALT_BUCKETS = 1024
_MAX_LARGE_KEYS = 200_000
_SAMPLE_ROWS_PER_TASK = 100


def _get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets, n, per hot key. A key is hot if it holds more than 1/n of the rows."""
    return min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALT_BUCKETS,
    )


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return (
        F.expr(f"xxhash64({', '.join(keys)}) IN ({hash_literals})")
        if hashes
        else F.lit(False)
    )


def _frequent_key_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every key with a large share of ``df``. False positives are possible.

    Detection takes one pass over the key columns without a shuffle and collects at most 1,024 hashes to the driver.
    A table small enough to broadcast fits in a single task, so it is treated as having no hot keys.
    """
    if fits_broadcast(df):
        return F.lit(False)
    # Build one frequency summary per core instead of per file split to keep the merge cheap.
    hashes = df.select(F.xxhash64(*keys).alias("key")).coalesce(
        max(_get_salt_bucket_count(df), get_default_parallelism(df.sparkSession))
    )
    return _key_hash_in(
        keys, hashes.freqItems(["key"], 1 / _get_salt_bucket_count(df)).first()[0]
    )


def hot_key_condition(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> Column:
    """Return a predicate matching every key too large for one window partition. False positives are possible.

    A key is hot if it has a large share of ``df`` or, regardless of table size, more than ``rows_per_task`` rows. The
    latter are detected from a sample with about 100 rows of each. The predicate only selects how a key is processed.
    """
    is_hot = _frequent_key_condition(df, keys)
    if df.count() > _get_salt_bucket_count(df) * rows_per_task:
        fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task)
        sample_counts = (
            df.select(F.xxhash64(*keys).alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .count()
        )
        large_keys = sample_counts.filter(
            F.col("count") > fraction * rows_per_task / 2
        ).orderBy(F.desc("count"))
        is_hot |= _key_hash_in(
            keys, [row.key for row in large_keys.take(_MAX_LARGE_KEYS)]
        )
    return is_hot


def _check_join_key_types(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> None:
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"Both sides must have the same types in {keys}, or equal keys would hash differently."
        )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one or a few rows per key. Supports inner, left, semi and anti joins.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted, and only their lookup rows are
    replicated for each salt value. If ``df`` is expensive to compute, pass its source table as ``like`` to detect
    hot keys from that table instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _check_join_key_types(df, lookup, keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how, like)


def join_growing_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, like: DataFrame | None = None
) -> DataFrame:
    """Like ``join_lookup``, for a lookup that scales with ``df`` and may be small on disk but large in memory."""
    _check_join_key_types(df, lookup, [key])
    if fits_in_memory(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return join_salted(df, lookup.hint("merge"), [key], how, like)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup that is known to be large, salting hot keys. See ``join_lookup``."""
    is_hot = _frequent_key_condition(df if like is None else like, keys)
    num_salts = _get_salt_bucket_count(df)
    # The partition ID spreads duplicate rows across salts. Unlike a random salt, this is stable across task retries.
    salt = F.pmod(F.hash("*", F.spark_partition_id()), F.lit(num_salts))
    salted = df.withColumn("salt", F.when(is_hot, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")
