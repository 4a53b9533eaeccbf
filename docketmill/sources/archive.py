"""Restore files archived as dataset tables to scratch directories, for use by file-based jobs.

Rows are written unchanged, preserving their original file names and order.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from docketmill.runtime import create_scratch_dir
from docketmill.sources.dataset import read_table
from docketmill.sources.lookups import write_district_lookup
from docketmill.sources.raw import write_raw


def restore_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``docket_lines`` as JSONL files to a raw directory and return its path."""
    raw_dir = create_scratch_dir(spark, "raw")
    write_raw(read_table(spark, data_dir, "docket_lines"), raw_dir, order_by="line_id")
    return raw_dir


def restore_staged_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``tidy_dockets``, with each row's file name and position, to a tidy directory and return its path."""
    tidy_dir = create_scratch_dir(spark, "tidy")
    writer = read_table(spark, data_dir, "tidy_dockets").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        f"{tidy_dir}/dockets_all.parquet"
    )
    return tidy_dir


def restore_court_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the manually maintained court file from ``courts_csv`` and return its path."""
    path = f"{create_scratch_dir(spark, 'courts')}/courts.csv"
    read_table(spark, data_dir, "courts_csv").orderBy("line_no").select(
        "line"
    ).write.text(path)
    return path


def restore_district_lookup(spark: SparkSession, data_dir: str) -> str:
    """Write ``court_districts`` as a CSV with a header row and return its path."""
    return write_district_lookup(
        read_table(spark, data_dir, "court_districts"),
        create_scratch_dir(spark, "districts"),
    )
