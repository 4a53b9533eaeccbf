"""Directory and marker-file utilities built on the Hadoop FileSystem API, so any URI scheme Spark reads works."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.frames import create_literal_df

# Hadoop and Arrow use different URI schemes for S3.
_TO_ARROW_SCHEME = ("^s3a:", "s3:")

_made_in_this_run: set[str] = set()


class StorageUsage(NamedTuple):
    files: int
    bytes: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so it is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a URI for Arrow filesystems, which Python tasks can use on executors."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return re.sub(
        *_TO_ARROW_SCHEME, fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching ``pattern``, or an empty list if the directory does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching ``pattern`` to its modification time in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in fs.globStatus(hadoop_path) or []
    }


def list_empty_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``file_name`` of each zero-byte file matching ``pattern``. Spark scans silently skip these files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    empty_files = [
        status
        for status in fs.globStatus(hadoop_path) or []
        if not status.getLen() and status.isFile()
    ]
    names_df = create_literal_df(
        spark,
        [[status.getPath().getName()] for status in empty_files],
        {"file_name": "string"},
    )
    return names_df if empty_files else names_df.limit(0)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def footprint(spark: SparkSession, *paths: str) -> StorageUsage:
    """Return the count and total size of all files at or under ``paths``."""
    summaries = [
        fs.getContentSummary(hadoop_path)
        for fs, hadoop_path in (_get_filesystem_and_path(spark, path) for path in paths)
    ]
    return StorageUsage(
        sum(summary.getFileCount() for summary in summaries),
        sum(summary.getLength() for summary in summaries),
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. Fails if ``new_path`` already exists."""
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"{path} could not be renamed to {new_path}")


def make_temp_directory(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Fails if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(fs.makeQualified(hadoop_path))


def remove_temp_directory(spark: SparkSession, path: str) -> None:
    """Immediately delete a directory this application created with ``make_temp_directory``. Ignores other paths."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(fs.makeQualified(hadoop_path)):
        fs.delete(hadoop_path, True)


def claim_directory(spark: SparkSession, path: str) -> None:
    """Register a directory that this run is about to create. Fails if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    _made_in_this_run.add(qualify_path(spark, path))


def remove_claimed_directory(spark: SparkSession, path: str) -> bool:
    """Delete a directory only if this run claimed and created it. Return whether it was deleted."""
    if (qualified_path := qualify_path(spark, path)) not in _made_in_this_run:
        return False
    _made_in_this_run.remove(qualified_path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.delete(hadoop_path, True)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the file exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _url_decode(column_name: str) -> Column:
    return F.url_decode(F.replace(F.col(column_name), F.lit("+"), F.lit("%2B")))


def source_file_path() -> Column:
    """Return the decoded path of each row's source file. Spark reports it percent-encoded."""
    return _url_decode("_metadata.file_path")


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return _url_decode("_metadata.file_name")


def source_file_uri() -> Column:
    """Return the URI of each row's source file, in the same format as ``to_arrow_uri``."""
    return F.regexp_replace("_metadata.file_path", *_TO_ARROW_SCHEME)
