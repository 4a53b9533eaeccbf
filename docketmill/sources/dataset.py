"""Batch and streaming readers for a dataset directory with one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from docketmill import filesystem
from docketmill.runtime import get_default_parallelism
from docketmill.schemas import DATASET, to_ddl

BATCH_BYTES_PER_CORE = 512 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(to_ddl(DATASET[name])).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, in arrival order.

    A backlog is split into micro-batches, by default a few tasks per core, so a restart reprocesses only one batch.
    """
    # By default, the file source ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", get_default_parallelism(spark) * BATCH_BYTES_PER_CORE
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream with its declared schema."""
    reader = create_file_stream_reader(spark, to_ddl(DATASET[name]), files_per_batch)
    path = table_path(data_dir, name)
    # The file source rejects a single file path, but accepts a glob that matches only that file.
    return reader.parquet(
        path
        if filesystem.is_directory(spark, path)
        else table_path(data_dir, f"{{{name}}}")
    )
