"""Pack small records into binary packets to reduce shuffle overhead.

A Spark row's overhead far exceeds the size of a hash or a suffix. Each task therefore packs all its records for one
receiver into a single binary value (a packet), and Spark shuffles the packets.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from docketmill.runtime import get_shuffle_partitions


def compute_num_tasks(spark: SparkSession, total_size: float, max_per_task: int) -> int:
    """Return the task count needed to stay within ``max_per_task``, and at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), ceil(total_size / max_per_task))


def group_by_receiver(
    df: DataFrame, receiver_col: str, num_receivers: int
) -> GroupedData:
    """Group by the integer ``receiver_col`` with one partition per value, avoiding hash partitioning collisions."""
    return df.repartitionById(num_receivers, F.col(receiver_col)).groupBy(receiver_col)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def pack_records(
    records: np.ndarray, receivers: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct ``receivers`` and one packet of ``records`` for each, preserving record order."""
    order = receivers.astype(np.min_scalar_type(receivers.max(initial=0))).argsort(
        kind="stable"
    )
    starts = find_run_starts(receivers[order])
    offsets = (np.append(starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    return receivers[order[starts]].astype(np.int32), pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    )


def unpack_records(
    packets: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in all ``packets`` and the packet index of each record."""
    sizes = pc.binary_length(packets).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(packets.to_pylist()), dtype), np.arange(
        len(sizes), dtype=np.int32
    ).repeat(sizes)
