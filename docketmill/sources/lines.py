"""Helpers for reading and writing text files while preserving line order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.functions.text import regexp_extract_or_null
from docketmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def extract_part_number() -> Column:
    """Extract the part number from a ``part-00007-...`` file name, or null if the file is not a part file."""
    return regexp_extract_or_null(
        F.col("_metadata.file_name"), r"\Apart-([0-9]+)-"
    ).cast("int")


def block_position_columns() -> list[Column]:
    """Return columns for each line's part number and block offset. Select them directly from the file scan."""
    return [
        extract_part_number().alias("part_no"),
        F.col("_metadata.file_block_start").alias("block_start"),
    ]


def add_row_ids(lines: DataFrame) -> DataFrame:
    """Add a ``row_id`` that increases monotonically within each block. Call this before any shuffle.

    Text files have no row index, and numbering lines would require reading each file in a single task. Sorting by
    block position and ``row_id`` gives the same order.
    """
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield ``(name, buffer)`` for each run of consecutive lines with the same file name.

    Arrow stores the lines contiguously, so slicing the buffer avoids per-line processing.
    """
    for batch in filter(len, batches):
        names = pc.run_end_encode(batch["name"])
        lines = batch["line"].cast(pa.large_binary())
        _, offsets, data = lines.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            lines.offset + np.append(0, names.run_ends)
        ].tolist()
        yield from zip(
            names.values.to_pylist(),
            (data[start:end] for start, end in pairwise(bounds)),
        )


def write_named_files(lines: DataFrame, output_dir: str, order_by: str) -> None:
    """Write ``(name, line)`` rows in order to ``part-NUMBER-NAME`` text files directly under ``output_dir``.

    Large files are split by the ``part_no`` column if present, or else by range partitioning, which costs an extra
    pass. ``partitionBy`` is avoided because it creates a directory per name, then moves and lists them sequentially.
    Each file is written atomically, and task retries are idempotent.
    """
    filesystem.make_directory(lines.sparkSession, output_dir)
    output_uri = filesystem.to_arrow_uri(lines.sparkSession, output_dir)
    has_part_no = "part_no" in lines.columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, root) = TaskContext.get(), FileSystem.from_uri(output_uri)
        temp_path = f"{root}/_draft-{task.taskAttemptId()}"
        prefix = "" if has_part_no else f"{task.partitionId():05d}-"
        for name, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            with fs.open_output_stream(temp_path) as file:
                file.writelines(map(itemgetter(1), chunks))
            fs.move(temp_path, f"{root}/part-{prefix}{name}")
        return iter(())

    if has_part_no:
        parts = lines.withColumn(
            "name", F.concat(F.format_string("%05d-", "part_no"), "name")
        )
        sorted_lines = parts.repartition("name").sortWithinPartitions("name", order_by)
    else:
        sorted_lines = lines.orderBy("name", order_by)
    encoded = sorted_lines.select(
        "name", F.concat("line", F.lit("\n")).cast("binary").alias("line")
    )
    encoded.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
