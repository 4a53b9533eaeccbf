"""Spark session management, shared scratch space and helpers for running Spark actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from posixpath import dirname
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from docketmill import filesystem

PYTHON_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"

# Minimum split size Spark uses when assigning file reads to tasks.
_MIN_SPLIT_BYTES = 4 * 1024**2

# Per-row overhead of a broadcast hash table, excluding the row's values.
_HASH_TABLE_ROW_BYTES = 40
# Factor by which a few columns of compressed files may exceed their size estimate in a broadcast hash table.
_DECOMPRESSION_FACTOR = 256

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("scoped_folders")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        PYTHON_PUSHDOWN_CONF: "true",
    }
    builder = SparkSession.builder.appName("docketmill").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone ``spark`` on the same cluster with ``settings`` as config overrides. Other sessions are unaffected."""
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        # Cluster-level configs cannot be set on a session, and already apply to it.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    return new_session


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the query plan of ``rows`` to ``spark`` so that it runs with that session's config."""
    view_name = f"moved_{uuid.uuid4().hex}"
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(f"{global_temp_db}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors. It is removed when the application exits.

    The directory is created under ``spark.checkpoint.dir``, which may be unset only on a single machine.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = f"file://{tempfile.gettempdir()}"
    scratch_dir = f"{root.rstrip('/')}/docketmill-{label}-{uuid.uuid4().hex}"
    filesystem.make_temp_directory(spark, scratch_dir)
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, remove the scratch directories this thread created inside the ``with`` block."""
    token = _scoped_scratch_dirs.set(created_dirs := [])
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in created_dirs:
            filesystem.remove_temp_directory(spark, scratch_dir)


def _parquet_round_trip(
    rows: DataFrame, scratch_dir: str, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, optionally into another session.

    This truncates the lineage, survives executor loss, and lets Spark plan joins using the actual data size.
    """
    spark = spark or rows.sparkSession
    return _parquet_round_trip(rows, create_scratch_dir(spark, "step"), spark)


def release_materialized(rows: DataFrame) -> None:
    """Delete the scratch files backing a ``materialize`` result. The DataFrame must not be read afterwards."""
    for file in rows.inputFiles()[:1]:
        filesystem.remove_temp_directory(
            rows.sparkSession, dirname(dirname(unquote(file)))
        )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, optionally into another session."""
    spark = spark or rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    try:
        yield _parquet_round_trip(rows, scratch_dir, spark)
    finally:
        filesystem.remove_temp_directory(spark, scratch_dir)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for ``rows``. For a plain scan, this is roughly the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Catalyst puts the size of ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def fits_in_memory(rows: DataFrame) -> bool:
    """Whether ``rows`` stay within ``spark.sql.autoBroadcastJoinThreshold`` once unpacked into a hash table.

    Catalyst goes by a share of the compressed files, which for a column of ids can be less than a byte a row. So the
    rows are counted, unless its estimate leaves no doubt.
    """
    estimated_bytes = estimate_size_bytes(rows)
    threshold = _get_broadcast_threshold(rows.sparkSession)
    if (
        estimated_bytes > threshold
        or estimated_bytes * _DECOMPRESSION_FACTOR <= threshold
    ):
        return estimated_bytes <= threshold
    return (
        rows.count() * (rows._jdf.schema().defaultSize() + _HASH_TABLE_ROW_BYTES)
        <= threshold
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before a CPU-bound step.

    Spark sizes tasks by input bytes, so such a step would otherwise get very few tasks. Large inputs are unchanged.
    """
    num_partitions = get_default_parallelism(rows.sparkSession)
    return (
        rows.repartition(num_partitions)
        if estimate_size_bytes(rows) < num_partitions * _MIN_SPLIT_BYTES
        else rows
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that none is blocked by another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
