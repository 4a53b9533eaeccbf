"""Helpers for building DataFrames and conforming them to a declared schema."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from docketmill.schemas import Schema, to_ddl


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Missing columns become null and extra columns are dropped."""
    exprs = dict.fromkeys(schema, "NULL") | {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into one column per leaf field, named by its path. Arrays are left intact."""

    def iter_leaves(column: Column, path: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    column[field.name], f"{path}{separator}{field.name}", field.dataType
                )
        else:
            yield column.alias(path)

    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in iter_leaves(df[field.name], field.name, field.dataType)
        ]
    )


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimised away."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(schema)}>>"))
    )


def literal_map(mapping: Mapping[str, int]) -> Column:
    """Build a string-to-integer map literal as a single expression, regardless of the number of entries."""
    return F.from_json(F.lit(json.dumps(mapping)), "map<string, bigint>")


def is_in_integers(expression: str, values: Collection[int]) -> Column:
    """Build a SQL ``IN`` predicate over 64-bit integers. ``Column.isin`` would make one JVM call per value."""
    return (
        F.expr(f"{expression} IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else F.lit(False)
    )


def sum_by_key(key: str, *inputs: tuple[DataFrame, Mapping[str, Column]]) -> DataFrame:
    """Union the ``(df, metrics)`` inputs and sum their numeric or boolean metrics by ``key`` in a single shuffle."""
    projected_dfs = [
        df.select(key, *(metrics[name].cast("bigint").alias(name) for name in metrics))
        for df, metrics in inputs
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), projected_dfs
    )
    return union_df.groupBy(key).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in union_df.drop(key).columns
        )
    )
