"""Detect which files have changed since a job's last run, using only file listing metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.frames import is_in_integers

NEW = "new"
REWRITTEN = "rewritten"
DELETED = "deleted"


def file_signature() -> Column:
    """Hash a file's path, size and modification time to detect rewrites without reading its contents."""
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    return F.xxhash64(*metadata_cols).alias("signature")


def aggregate_file_signatures(parts: DataFrame) -> DataFrame:
    """Combine the signatures of all parts that share a ``file_name`` into one ``signature``."""
    return parts.groupBy(*parts.drop("signature").columns).agg(
        F.bit_xor("signature").alias("signature")
    )


def diff_manifest(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return every file in either input, with the columns of ``listing`` and a ``change`` type (null if unchanged)."""
    join_keys = listing.drop("signature").columns
    current = F.col("signature")
    previous = F.col("before")
    change = (
        F.when(previous.isNull(), NEW)
        .when(current.isNull(), DELETED)
        .when(current != previous, REWRITTEN)
    )
    joined = listing.join(
        manifest.select(*join_keys, current.alias("before")), join_keys, "full"
    )
    return joined.withColumn("change", change).drop("before")


class FileSelection:
    """A subset of a directory's files to scan. It is no larger than the listing Spark holds to plan that scan."""

    def __init__(self, files: DataFrame, column: str = "file_name"):
        names, hashes = files.select(column, F.xxhash64(column)).toArrow().columns
        self._hashes = dict(zip(names.to_pylist(), hashes.to_pylist()))

    def __contains__(self, name: str) -> bool:
        return name in self._hashes

    def __len__(self) -> int:
        return len(self._hashes)

    def include(self, column: str = "file_name") -> Column:
        """Return a predicate for the selected files. If ``column`` derives from the path, other files are pruned."""
        return is_in_integers(f"xxhash64({column})", self._hashes.values())
