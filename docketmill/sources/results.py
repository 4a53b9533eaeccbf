"""Publish results for downstream tools. ``PATH/current`` holds only the plain files of the latest completed run.

Each run writes to a staging directory that is renamed to ``current`` on completion. The previous result is kept as
``PATH/_replaced-NUMBER``. Spark and most other readers ignore names that start with an underscore.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docketmill import filesystem
from docketmill.sources.versioned import COMMIT_MARKER


def resolve_current_dir(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed result, or ``path`` itself if it was never published to."""
    # A run interrupted between its two renames leaves only the replaced result.
    if commit_markers := filesystem.glob(
        spark, f"{path}/{{_replaced-*,current}}/{COMMIT_MARKER}"
    ):
        return f"{path.rstrip('/')}/{commit_markers[-1].split('/')[-2]}"
    if filesystem.count_glob_matches(spark, f"{path}/_draft-*"):
        raise FileNotFoundError(f"No write to {path} was completed.")
    return path


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging path and rename it to ``PATH/current`` if the ``with`` block succeeds."""
    current_dir = f"{path}/current"
    exists = filesystem.count_glob_matches(spark, current_dir)
    if exists and not filesystem.count_glob_matches(
        spark, f"{current_dir}/{COMMIT_MARKER}"
    ):
        raise FileExistsError(
            f"{current_dir} is in the way, and is not an earlier result."
        )
    previous_dirs = filesystem.glob(spark, f"{path}/_{{draft,replaced}}-[0-9]*")
    run_number = 1 + max(
        (int(directory.rpartition("-")[2]) for directory in previous_dirs), default=0
    )
    staging_dir = f"{path}/_draft-{run_number:06d}"
    yield staging_dir
    filesystem.write_note(spark, f"{staging_dir}/{COMMIT_MARKER}")
    if exists:
        filesystem.rename(spark, current_dir, f"{path}/_replaced-{run_number:06d}")
    filesystem.rename(spark, staging_dir, current_dir)


def publish_files(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> str:
    """Replace the result at ``path`` with ``rows``, and return the output directory."""
    with replacing(rows.sparkSession, path) as staging_dir:
        rows.write.save(staging_dir, file_format, **options)
    return f"{path.rstrip('/')}/current"


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the result table at ``path`` with ``rows``, and return a DataFrame that reads the published files."""
    return rows.sparkSession.read.schema(rows.schema).parquet(publish_files(rows, path))


def is_published(spark: SparkSession, path: str) -> bool:
    return (
        filesystem.count_glob_matches(
            spark, f"{path}/{{_replaced-*,current}}/{COMMIT_MARKER}"
        )
        > 0
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a result table written by ``publish``."""
    return spark.read.parquet(resolve_current_dir(spark, path))
