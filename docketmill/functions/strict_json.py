"""Strict JSON parsing on top of ``from_json``.

By default Spark accepts single quotes, ``NaN`` and trailing content after the first value, and parses a truncated
line into a partially populated row. Such malformed records must be detected rather than loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _parse_in_envelope(text: Column, data_type: str) -> Column:
    """Parse ``text`` inside an envelope that is valid only if the text is a single value with no trailing content."""
    envelope = F.concat(
        F.lit('{"enclosed":['), text, F.lit(',null],"reached_end":true}')
    )
    return F.from_json(
        envelope,
        f"enclosed array<{data_type}>, reached_end boolean, fault string",
        _PARSER_OPTIONS,
    )


def _is_single_valid_value(parsed: Column) -> Column:
    values = parsed["enclosed"]
    return (
        parsed["fault"].isNull()
        & parsed["reached_end"]
        & (F.size(values) == 2)
        & F.get(values, 1).isNull()
    )


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a single JSON value of Spark type ``data_type``; null if malformed or on any type mismatch."""
    validated = F.transform(
        F.array(_parse_in_envelope(text, data_type)),
        lambda parsed: F.when(
            _is_single_valid_value(parsed), F.get(parsed["enclosed"], 0)
        ),
    )
    return validated[0]


def _build_last_value_sql(json_expr: str, schema: StructType, depth: int = 0) -> str:
    """Build SQL that parses the well-formed JSON object ``json_expr`` field by field.

    When the last value of a duplicate key does not match its type, Spark keeps an earlier one. Any value can be read as
    a string, so each field is read as a string first and then parsed. It is also read as a variant to detect whether
    the value was quoted.
    """
    lambda_var = f"read_{depth}"

    def parse_fields_as(field_type: str) -> str:
        return f"from_json({json_expr}, '{', '.join(f'{name} {field_type}' for name in schema.names)}')"

    def build_field_sql(field: StructField) -> str:
        raw = f"{lambda_var}.raw.{field.name}"
        typed = f"{lambda_var}.typed.{field.name}"
        is_quoted = f"schema_of_variant({typed}) = 'STRING' AND string({typed}) = {raw}"
        nested = f"if({is_quoted} OR left({raw}, 1) NOT IN ('{{', '['), NULL, {raw})"
        if isinstance(field.dataType, StructType):
            return _build_last_value_sql(nested, field.dataType, depth + 1)
        if isinstance(field.dataType, ArrayType):
            return f"from_json({nested}, '{field.dataType.simpleString()}')"
        if isinstance(field.dataType, VariantType):
            return f"nvl2({nested}, try_parse_json({raw}), {typed})"
        return raw

    parsed = f"named_struct('raw', {parse_fields_as('string')}, 'typed', {parse_fields_as('variant')})"
    struct_args = ", ".join(
        f"'{field.name}', {build_field_sql(field)}" for field in schema
    )
    return f"if({json_expr} RLIKE r'\\A\\s*\\{{', transform(array({parsed}), {lambda_var} -> named_struct({struct_args}))[0], NULL)"


def with_json_object(
    df: DataFrame, column_name: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Add the struct column ``column_name``, which is null unless ``text`` is exactly one JSON object.

    ``schema_ddl`` lists the keys to extract and their types: strings, variants, and arrays and structs of these. A
    field with a mismatched JSON type is null, and duplicate keys use their last value. Only rows that fail the first
    parse are parsed again. Each step is wrapped in a generator so that it is evaluated once per row: in a projection,
    Catalyst would inline it into every downstream filter.
    """
    parsed = F.col(column_name)
    source_column = f"{column_name}_source"
    fallback = F.when(
        parse_json_strict(F.col(source_column), "struct<>").isNotNull(),
        F.expr(_build_last_value_sql(source_column, StructType.fromDDL(schema_ddl))),
    )
    value = F.when(
        _is_single_valid_value(parsed), F.get(parsed["enclosed"], 0)
    ).otherwise(fallback)
    return (
        df.withColumn(source_column, text)
        .withColumn(
            column_name,
            F.explode(
                F.array(
                    _parse_in_envelope(F.col(source_column), f"struct<{schema_ddl}>")
                )
            ),
        )
        .withColumn(column_name, F.explode(F.array(value)))
        .drop(source_column)
    )


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer of at most 64 bits. ``"7"`` and ``7.0`` return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def variant_to_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number, otherwise return null."""
    return F.when(
        F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is ``true`` or ``false``, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_texts(value: Column) -> Column:
    """Cast a variant to an array of strings if it is a JSON array, otherwise return null."""
    return value.try_cast("array<string>")
