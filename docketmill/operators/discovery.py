"""Infer the schema of JSON lines and flatten them into one typed column per field.

Nested keys are joined into dotted paths, and arrays are treated as leaves. For duplicate keys, or leaves in one line
that share a path, the last value is kept. Lines that are not a single JSON object are dropped.

Spark parses each line as a variant, and the lines are grouped by variant schema. Paths and types are inferred from one
sample line per schema, and the columns are extracted from the variants. Only the rare lines that the variant approach
cannot handle, such as those with duplicate or dotted keys, fall back to parsing in Python.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.functions.json_shapes import json_leaf_values
from docketmill.functions.strict_json import parse_json_strict

MAX_COLUMNS = 5_000

# Maps each column type to its Spark type and its value column in the unpivoted table.
_COLUMN_TYPES = {
    "bigint": ("bigint", "long_value"),
    "double": ("double", "double_value"),
    "boolean": ("boolean", "bool_value"),
    "array": ("array<string>", "array_value"),
    "string": ("string", "text_value"),
}


def _parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a variant ``record``, keeping the original row as ``rest``.

    ``shape`` holds the variant's schema, or an empty string if the line needs the Python fallback.
    """
    record = F.explode(F.array(parse_json_strict(F.col("line"), "variant"))).alias(
        "record"
    )
    parsed = lines.select(F.struct("*").alias("rest"), "line", record)
    # In a schema, these characters can only come from keys. Such keys are unsupported or ambiguous in a path.
    supported_schema = F.regexp_extract(
        F.schema_of_variant("record"), r'\AOBJECT<[^."?]*+\z', 0
    )
    return parsed.withColumn(
        "shape", F.explode(F.array(F.coalesce(supported_schema, F.lit(""))))
    )


def discover_fields(lines: DataFrame) -> dict[str, str]:
    """Map every leaf path found in ``line`` to a column type compatible with all its values, sorted by path."""
    parsed = _parse_records(lines)
    samples = parsed.groupBy("shape", F.when(F.col("shape") == "", F.col("line"))).agg(
        F.first("line").alias("line")
    )
    fields = (
        samples.select(F.explode(json_leaf_values(F.col("line"))))
        .groupBy("key")
        .agg(F.collect_set("value.kind"))
    )
    field_rows = fields.take(MAX_COLUMNS + 1)
    if len(field_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The lines have more than {MAX_COLUMNS} paths; some object probably has data for its keys."
        )

    def infer_column_type(types: set[str]) -> str:
        return (
            "double"
            if types == {"bigint", "double"}
            else types.pop() if len(types) == 1 else "string"
        )

    return {
        path: infer_column_type(set(types) - {"null"})
        for path, types in sorted(field_rows)
    }


def _unique_column_names(
    paths: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    """Name each column after its path, adding a numeric suffix on collision. As in Spark, names ignore case."""
    names = []
    used = {"", *map(str.lower, reserved_names)}
    for path in paths:
        candidates = (f"{path}#{suffix}" if suffix > 1 else path for suffix in count(1))
        names.append(next(name for name in candidates if name.lower() not in used))
        used.add(names[-1].lower())
    return names


def flatten_all_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with one column per field from ``discover_fields``, with ``path`` and ``column_type`` metadata."""
    fields = discover_fields(lines)
    passthrough_cols = lines.drop("line").columns
    leaves = json_leaf_values(F.when(F.col("shape") == "", F.col("line")))
    parsed = _parse_records(lines).withColumn("leaves", F.explode(F.array(leaves)))

    def extract_field(path: str, column_type: str) -> Column:
        spark_type = _COLUMN_TYPES[column_type][0]
        leaf = F.try_element_at("leaves", F.lit(path))
        json_path = "$" + "".join(f'["{key}"]' for key in path.split("."))
        variant_value = (
            F.lit(None)
            if set(path) & set('"?')
            else F.variant_get("record", json_path, "variant")
        )
        if column_type == "string":
            variant_value = F.when(
                ~F.schema_of_variant(variant_value).startswith("OBJECT"), variant_value
            )
        fallback_value = leaf["items" if column_type == "array" else "text"].try_cast(
            spark_type
        )
        return F.when(F.col("shape") == "", fallback_value).otherwise(
            variant_value.try_cast(spark_type)
        )

    columns = [
        extract_field(path, column_type).alias(
            name, metadata={"path": path, "column_type": column_type}
        )
        for (path, column_type), name in zip(
            fields.items(), _unique_column_names(fields, passthrough_cols)
        )
    ]
    objects = parsed.filter("shape <> '' OR leaves IS NOT NULL")
    return objects.select(
        *(F.col("rest")[name].alias(name) for name in passthrough_cols), *columns
    )


def unpivot_fields(wide: DataFrame) -> DataFrame:
    """Unpivot ``flatten_all_fields`` output to one row per non-null cell: ``path``, ``column_type`` and typed value."""
    id_cols = [field.name for field in wide.schema if "path" not in field.metadata]
    renamed = wide.toDF(
        *(
            name if name in id_cols else f"field {i}"
            for i, name in enumerate(wide.columns)
        )
    )

    def to_cell(
        value: Column, path: str | None = None, column_type: str | None = None
    ) -> Column:
        values = dict.fromkeys(_COLUMN_TYPES, F.lit(None)) | {column_type: value}
        value_cols = [
            values[key].cast(spark_type).alias(name)
            for key, (spark_type, name) in _COLUMN_TYPES.items()
        ]
        meta_cols = F.lit(path).cast("string").alias("path"), F.lit(column_type).cast(
            "string"
        ).alias("column_type")
        return F.when(value.isNotNull(), F.struct(*meta_cols, *value_cols))

    cells = [
        to_cell(renamed[i], **field.metadata)
        for i, field in enumerate(wide.schema)
        if field.name not in id_cols
    ]
    return renamed.select(
        *id_cols, F.inline(F.array(*cells or [to_cell(F.lit(None))]))
    ).filter("path IS NOT NULL")
