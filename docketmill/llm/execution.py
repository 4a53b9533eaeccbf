"""Keeping the memory and disk of corpus jobs bounded."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill.runtime import bind_to_session, materialize, clone_session

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand texts to Python a few megabytes at a time, unless the session sets a limit of its own."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


@cache
def freeze_modules() -> None:
    """A worker collects its garbage after every task. This spares it walking through all its modules each time."""
    # Arrow loads further modules when it first converts a list.
    pa.array([0])
    gc.freeze()


def _with_memory_release(
    work: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Give freed memory back to the system after ``work``. Python workers are reused, and each would keep its peak."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            trim(0)

    run.__name__ = work.__name__
    return run


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """``mapInArrow`` over batches of bounded size."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(_with_memory_release(work), schema)


def map_column(
    work: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
    column: Column,
) -> Column:
    """A column that ``work`` computes from bounded batches of ``column``."""
    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(_with_memory_release(work), result_type)(column)


def write_and_clean_shuffle(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as Parquet and free the shuffle files behind them at once."""
    _with_shuffle_cleanup(rows).write.parquet(folder)


def _with_shuffle_cleanup(
    rows: DataFrame, settings: dict[str, str] | None = None
) -> DataFrame:
    return bind_to_session(
        rows,
        clone_session(
            rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"} | (settings or {})
        ),
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and free the shuffle files behind them at once, not at some later garbage collection."""
    return materialize(_with_shuffle_cleanup(rows), rows.sparkSession)


def checkpoint_high_cardinality(rows: DataFrame) -> DataFrame:
    """``settle`` for values that seldom repeat. Parquet would hash them all for a dictionary, and then drop it."""
    return materialize(
        _with_shuffle_cleanup(rows, {"parquet.enable.dictionary": "false"}),
        rows.sparkSession,
    )
