"""Read Parquet files staged by other tools, each with its own inferred schema.

DataFrame libraries infer types per file: an all-null column has no type, ids become doubles if any are missing,
and an empty pull has no columns at all. Spark's reader applies a single schema to all files, so executors read the
footers, files are grouped by schema, and each group gets one native scan. No row data passes through Python.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from docketmill import filesystem
from docketmill.operators.normalize import INEXACT_ID
from docketmill.runtime import register_pickle_by_value, staged
from docketmill.schemas import Schema, to_ddl
from docketmill.sources.manifests import FileSelection

STAGED_FILE_GLOB = "dockets_*.parquet"

_READ_OPTIONS = {"pathGlobFilter": STAGED_FILE_GLOB, "recursiveFileLookup": True}

# At or above these magnitudes, distinct integers can share the same floating-point representation.
_EXACT_INTEGER_LIMITS = {"float": 2**24, "double": 2**53}

register_pickle_by_value(__name__)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List non-empty staged files without opening them, with the file name in ``own_name``."""
    return (
        spark.read.format("binaryFile")
        .load(directory, **_READ_OPTIONS)
        .withColumn("own_name", filesystem.source_file_name())
    )


def _to_spark_type(arrow_type: pa.DataType, physical_type: str | None) -> str | None:
    """Return the Spark type of a flat column, or None if unsupported (e.g. nanosecond precision or a list)."""
    if physical_type == "INT96":
        return "timestamp"
    if pa.types.is_unsigned_integer(arrow_type):
        return "decimal(20,0)" if arrow_type.bit_width == 64 else "bigint"
    if (
        physical_type is None
        or pa.types.is_time(arrow_type)
        or pa.types.is_float16(arrow_type)
        or getattr(arrow_type, "unit", "") == "ns"
    ):
        return None
    return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()


def _read_footer_types(uri: str, column_names: list[str]) -> str:
    """Return the Spark types of the given columns as JSON, omitting missing and null-typed columns."""
    fs, path = FileSystem.from_uri(uri)
    parquet_schema = pq.read_metadata(path, filesystem=fs).schema
    physical_types = {column.path: column.physical_type for column in parquet_schema}
    arrow_types = {
        field.name: field.type
        for field in parquet_schema.to_arrow_schema()
        if not pa.types.is_null(field.type)
    }
    value_types = {
        name: dtype.value_type if pa.types.is_dictionary(dtype) else dtype
        for name, dtype in arrow_types.items()
    }
    return json.dumps(
        {
            name: _to_spark_type(value_types[name], physical_types.get(name))
            for name in column_names
            if name in value_types
        }
    )


def _cast_to_declared_type(
    name: str, source_type: str | None, declared_type: str
) -> Column:
    """Cast a column to its declared type. Integer casts return null for values that are not exact integers."""
    value = F.col(name) if source_type else F.lit("(a type that cannot be read)")
    if declared_type not in ("int", "bigint"):
        return value.try_cast(declared_type)
    if source_type in _EXACT_INTEGER_LIMITS:
        value = F.when(F.abs(value) < _EXACT_INTEGER_LIMITS[source_type], value)
    if source_type in _EXACT_INTEGER_LIMITS or (source_type or "").startswith(
        "decimal"
    ):
        return F.when(value % 1 == 0, value.try_cast(declared_type))
    return (
        value if (source_type or "").endswith("int") else value.cast("string")
    ).try_cast(declared_type)


def scan_files(
    spark: SparkSession,
    directory: str,
    schema: Schema,
    selection: FileSelection | None = None,
) -> Iterator[DataFrame]:
    """Yield one DataFrame, cast to ``schema``, per group of files with the same types and a ``case_id`` column.

    Rows also carry their file name (``own_name``), file modification time (``own_time``) and row index (``own_row``).
    A ``case_id`` that is not an exact integer becomes null and is preserved as a string in ``INEXACT_ID``.
    """
    column_names = list(schema)
    files_df = list_files(spark, directory)
    footer_types = F.udf(
        lambda uri: _read_footer_types(uri, column_names), useArrow=True
    )(filesystem.source_file_uri())
    selected_df = (
        files_df if selection is None else files_df.where(selection.include("own_name"))
    )
    with staged(
        selected_df.select("_metadata.file_path", footer_types.alias("types"))
    ) as footers_df:
        for (types_json,) in footers_df.select("types").distinct().collect():
            if "case_id" not in (source_types := json.loads(types_json)):
                continue
            file_group = FileSelection(
                footers_df.where(F.col("types") == types_json), "file_path"
            )
            read_schema = {
                name: dtype for name, dtype in source_types.items() if dtype
            } or {"no column": "int"}
            df = spark.read.schema(to_ddl(read_schema)).parquet(
                directory, **_READ_OPTIONS
            )
            df = df.where(file_group.include("_metadata.file_path"))
            cast_columns = {
                name: _cast_to_declared_type(name, dtype, schema[name])
                for name, dtype in source_types.items()
            }
            yield df.select(
                *(
                    cast_columns.get(name, F.lit(None).cast(dtype)).alias(name)
                    for name, dtype in schema.items()
                ),
                F.when(
                    cast_columns["case_id"].isNull(),
                    _cast_to_declared_type(
                        "case_id", source_types["case_id"], "string"
                    ),
                ).alias(INEXACT_ID),
                filesystem.source_file_name().alias("own_name"),
                F.col("_metadata.file_modification_time").alias("own_time"),
                F.col("_metadata.row_index").alias("own_row"),
            )
