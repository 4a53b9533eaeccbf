"""The tidy layer: normalised dockets staged in Parquet for loading.

A tidy directory may contain the table written by the transform job, plus ``dockets_*.parquet`` files, or directories
with a ``_SUCCESS`` marker, staged by other tools. Rows that have both a ``file_name`` and a ``row_id`` keep them.
Other rows get their source file name and row index. Every row records its file's landing time in ``landed_at``.
"""

from __future__ import annotations

from functools import partial, reduce
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketmill import filesystem
from docketmill.frames import conform_to_schema, empty, literal_map, create_literal_df
from docketmill.operators.keyed import last_per_key
from docketmill.operators.normalize import INEXACT_ID
from docketmill.schemas import LANDING, ORIGIN, TIDY_DOCKET, to_ddl
from docketmill.sources import manifests, staged_files
from docketmill.sources.lines import extract_part_number
from docketmill.sources.manifests import FileSelection
from docketmill.sources.staged_files import STAGED_FILE_GLOB
from docketmill.sources.versioned import TableLayout, VersionedTable, Version

_LAYOUT = TableLayout(ORIGIN | LANDING | TIDY_DOCKET, amended_by="file_name")
_STAGED_SCHEMA = _LAYOUT.schema | {"nos_code": "int"}
_FILE_LOG_SCHEMA = {
    "run_no": "int",
    "file_name": "string",
    "change": "string",
} | dict.fromkeys(("signature", "records", "malformed", "tidy_rows"), "bigint")


def get_tidy_table(spark: SparkSession, tidy_dir: str) -> VersionedTable:
    """Return the table that jobs write. The source file is a column, so small pulls do not create small files."""
    return VersionedTable(spark, tidy_dir, _LAYOUT)


def _versions(
    spark: SparkSession, tidy_dir: str, selection: FileSelection | None
) -> list[Version]:
    return [
        version
        for version in get_tidy_table(spark, tidy_dir).live()
        if selection is None or basename(version.path) in selection
    ]


def write_file_log(files_df: DataFrame, version: Version) -> None:
    """Write a run's raw file log inside its version directory, so the log and the data commit atomically."""
    conform_to_schema(
        files_df.withColumn("run_no", F.lit(version.number)), _FILE_LOG_SCHEMA
    ).write.parquet(f"{version.path}/_files")


def read_file_log(
    spark: SparkSession, tidy_dir: str, versions: list[Version] | None = None
) -> DataFrame:
    """Return ``(run_no, file_name, change, signature, records, malformed, tidy_rows)`` per run and processed file."""
    versions = (
        get_tidy_table(spark, tidy_dir).versions() if versions is None else versions
    )
    log_dirs = [f"{version.path}/_files" for version in versions]
    log_globs = [
        f"{log_dir}/part-*" for log_dir in log_dirs if filesystem.exists(spark, log_dir)
    ]
    return (
        spark.read.schema(to_ddl(_FILE_LOG_SCHEMA)).parquet(*log_globs)
        if log_globs
        else empty(spark, _FILE_LOG_SCHEMA)
    )


def get_transformed_files(
    spark: SparkSession, tidy_dir: str, selection: FileSelection | None = None
) -> DataFrame:
    """Return the latest file log entry for each raw file in the current tidy table, including empty files."""
    log_df = read_file_log(
        spark, tidy_dir, versions := _versions(spark, tidy_dir, selection)
    )
    latest_df = (
        last_per_key(log_df, "file_name", ["run_no"]) if len(versions) > 1 else log_df
    )
    return latest_df.filter(F.col("change") != manifests.DELETED)


def list_tidy_files(spark: SparkSession, tidy_dir: str) -> DataFrame:
    """Return ``(file_name, signature, is_file)`` for each raw or staged file and each directory holding their rows."""
    table = get_tidy_table(spark, tidy_dir)
    commit_times = table.commit_times()
    live_versions = table.live()
    dir_commit_times = {
        version.path: commit_times.get(version) for version in live_versions
    } | _list_completed_dirs(spark, tidy_dir)
    dirs_df = create_literal_df(
        spark, dir_commit_times.items(), {"path": "string", "time": "bigint"}
    )
    files_df = get_transformed_files(spark, tidy_dir).select("file_name", "signature")
    if _has_standalone_files(spark, tidy_dir):
        files_df = files_df.union(
            staged_files.list_files(spark, tidy_dir).select(
                "own_name", manifests.file_signature()
            )
        )
        files_df = files_df.union(
            filesystem.list_empty_files(spark, f"{tidy_dir}/{STAGED_FILE_GLOB}").select(
                "*", F.lit(0)
            )
        )
        files_df = manifests.aggregate_file_signatures(files_df)
    dir_signatures_df = dirs_df.select(
        F.substring_index("path", "/", -1), F.xxhash64("path", "time"), F.lit(False)
    )
    return files_df.withColumn("is_file", F.lit(True)).union(dir_signatures_df)


def read_tidy(
    spark: SparkSession, tidy_dir: str, selection: FileSelection | None = None
) -> DataFrame:
    """Read tidy dockets with origin columns, optionally limited to a ``selection`` of names from ``list_tidy_files``."""
    dfs = [get_tidy_table(spark, tidy_dir).read(_versions(spark, tidy_dir, selection))]
    dir_commit_times = _list_completed_dirs(spark, tidy_dir)
    if dir_commit_times := {
        path: mtime
        for path, mtime in dir_commit_times.items()
        if selection is None or basename(path) in selection
    }:
        dfs.append(_read_folders(spark, dir_commit_times))
    if _has_standalone_files(spark, tidy_dir):
        for staged_df in staged_files.scan_files(
            spark, tidy_dir, _STAGED_SCHEMA, selection
        ):
            dfs.append(
                _with_origin(
                    staged_df,
                    F.col("own_time"),
                    file_name=F.col("own_name"),
                    row_id=F.col("own_row"),
                )
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def conform_tidy(staged_df: DataFrame) -> DataFrame:
    """Conform staged rows to the tidy schema. Older files store ``nature_of_suit_numeric`` as ``nos_code``."""
    conformed_df = conform_to_schema(
        staged_df,
        _STAGED_SCHEMA
        | ({INEXACT_ID: "string"} if INEXACT_ID in staged_df.columns else {}),
    )
    nos_code = F.coalesce("nature_of_suit_numeric", "nos_code")
    return conformed_df.withColumn("nature_of_suit_numeric", nos_code).drop("nos_code")


def _with_origin(
    staged_df: DataFrame, landed_at: Column, **origin_defaults: Column
) -> DataFrame:
    is_origin_missing = F.col("file_name").isNull() | F.col("row_id").isNull()
    origin_columns = {
        name: F.when(is_origin_missing, value).otherwise(F.col(name))
        for name, value in origin_defaults.items()
    }
    return conform_tidy(
        staged_df.withColumns(
            origin_columns | {"landed_at": F.coalesce("landed_at", landed_at)}
        )
    )


def _list_completed_dirs(spark: SparkSession, tidy_dir: str) -> dict[str, int]:
    marker_times = filesystem.get_modification_times(
        spark, f"{tidy_dir}/{STAGED_FILE_GLOB}/_SUCCESS"
    )
    return {dirname(marker): mtime for marker, mtime in marker_times.items()}


def _has_standalone_files(spark: SparkSession, tidy_dir: str) -> bool:
    staged_glob = f"{tidy_dir}/{STAGED_FILE_GLOB}"
    return filesystem.count_glob_matches(
        spark, staged_glob
    ) > filesystem.count_glob_matches(spark, f"{staged_glob}/_SUCCESS")


def _read_folders(spark: SparkSession, dir_commit_times: dict[str, int]) -> DataFrame:
    """Read staged directories, assuming the declared types. ``landed_at`` defaults to the ``_SUCCESS`` marker's time."""
    dir_name = F.regexp_extract(
        filesystem.source_file_path(), r"/(dockets_[^/]*\.parquet)/[^/]+\z", 1
    )
    landed_at = F.timestamp_millis(
        literal_map(
            {basename(path): mtime for path, mtime in dir_commit_times.items()}
        )[dir_name]
    )
    staged_df = spark.read.schema(to_ddl(_STAGED_SCHEMA)).parquet(*dir_commit_times)
    return _with_origin(
        staged_df,
        landed_at,
        file_name=dir_name,
        part_no=extract_part_number(),
        row_id=F.col("_metadata.row_index"),
    )
