"""Permissive JSON parsing against a declared schema: invalid values become null without affecting other fields."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    left,
    lit,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from sproutline.functions.values import parse_integer, parse_decimal, let
from sproutline.schemas import DOUBLE, LONG, STRING, build_schema

# JSON allows duplicate keys in an object, and the last value is used. Spark rejects them unless this is set.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Spark's parser ignores anything after the first JSON value. To detect trailing content, the input is wrapped
# in an array whose second element must parse as this sentinel. It is random so that no input can forge it.
_END_SENTINEL = uuid.uuid4().hex


def parse_json_object(line: Column, schema: StructType) -> Column:
    """Parse a line and apply :func:`cast_structure`. Returns null unless the line is exactly one JSON object."""

    def unwrap(wrapped: Column) -> Column:
        is_fully_parsed = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return when(
            is_fully_parsed,
            cast_structure(try_variant_get(wrapped, "$[0]", "variant"), schema),
        )

    return let(
        try_parse_json(concat(lit("["), line, lit(f', "{_END_SENTINEL}"]'))), unwrap
    )


def parse_json_array(text: Column) -> Column:
    """Parse text into an array of variants. Returns null unless the text is exactly one JSON array."""

    def unwrap(wrapped: Column) -> Column:
        return when(
            get(get(wrapped, 1), 0).try_cast(STRING) == _END_SENTINEL, get(wrapped, 0)
        )

    return let(
        from_json(
            concat(lit("["), text, lit(f', ["{_END_SENTINEL}"]]')),
            "array<array<variant>>",
        ),
        unwrap,
    )


def cast_structure(value: Column, data_type: DataType) -> Column:
    """Cast a variant to the structs and arrays of ``data_type``, leaving the leaf values as variants.

    Keys are case-sensitive, unknown keys are dropped, and any part with a mismatched structure becomes null.
    """
    return value.try_cast(_with_variant_leaves(data_type))


def cast_leaf_values(value: Column, data_type: DataType) -> Column:
    """Cast the variant leaves from :func:`cast_structure` to their declared types.

    Accepts strings, JSON numbers and quoted plain decimals. Fractions are truncated for integer fields.
    """
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: cast_leaf_values(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            cast_leaf_values(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(isnotnull(value), struct(*fields))
    # Strings stay quoted in JSON text, so only JSON numbers cast to numeric types and only containers start with { or [.
    json_text = to_json(value)
    string_value = value.try_cast(STRING)
    if data_type == STRING:
        return when(~left(json_text, lit(1)).isin("{", "["), string_value)
    if data_type == DOUBLE:
        return coalesce(json_text.try_cast(DOUBLE), parse_decimal(string_value))
    if data_type == LONG:
        return coalesce(
            json_text.try_cast(LONG),
            parse_integer(string_value),
            json_text.try_cast(DOUBLE).try_cast(LONG),
        )
    return value.try_cast(data_type)


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return build_schema(
            **{field.name: _with_variant_leaves(field.dataType) for field in data_type}
        )
    return VariantType()
