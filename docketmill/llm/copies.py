"""Skew handling for joins back to documents that contain heavily duplicated rows.

Duplicate rows share a join key, so a plain join would send them all to one task. They also share a ``doc_id``, so
counting that column alone shows whether any key can be hot. The text column is read only if one can.

Hot key detection affects only the query plan, never the result. Null IDs and texts are treated as ordinary values, and
an empty table has no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import document_key
from docketmill.runtime import get_shuffle_partitions

COPIES_PER_TASK = 20_000

# Maximum number of key hashes inlined in a query plan. The most frequent keys take priority.
_MAX_HOT_KEYS = 4096


def _find_hot_key_hashes(rows: DataFrame, value: Column, threshold: int) -> list[int]:
    """Return the hashes of values that occur in more than ``threshold`` rows."""
    counts = (
        rows.groupBy(F.xxhash64(value).alias("hash"))
        .count()
        .filter(F.col("count") > threshold)
    )
    return [
        row.hash for row in counts.orderBy(F.desc("count"), "hash").take(_MAX_HOT_KEYS)
    ]


def _is_hot_key(value: Column, hashes: Sequence[int]) -> Column:
    return F.xxhash64(value).isin(*hashes)


class HotKeys:
    """Keys that occur in more than ``COPIES_PER_TASK`` rows of ``docs``. A custom ``key`` must include ``doc_id``."""

    def __init__(self, docs: DataFrame, key: Column | None = None):
        self._key = document_key() if key is None else key
        id_hashes = _find_hot_key_hashes(docs, F.col("doc_id"), COPIES_PER_TASK)
        self._hashes = id_hashes and _find_hot_key_hashes(
            docs.filter(_is_hot_key(F.col("doc_id"), id_hashes)),
            self._key,
            COPIES_PER_TASK,
        )

    def __len__(self) -> int:
        return len(self._hashes)

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Deduplicate rows with hot keys. Each task shuffles one copy of each, and other rows are not shuffled."""
        if not self:
            return docs
        is_hot = _is_hot_key(self._key, self._hashes)
        return docs.filter(~is_hot).union(docs.filter(is_hot).distinct())

    def join(
        self, copies: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on ``key``, salting the hot keys. ``lookup`` must have one row per key.

        No column distinguishes duplicate rows, so the salt comes from the partition ID, which is stable across retries.
        """
        if not self:
            return copies.join(lookup, "key", how)
        num_salts = F.when(
            _is_hot_key(F.col("key"), self._hashes),
            get_shuffle_partitions(copies.sparkSession),
        ).otherwise(1)
        salted = copies.withColumn("salt", F.spark_partition_id() % num_salts)
        replicated_lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, ["key", "salt"], how).drop("salt")
