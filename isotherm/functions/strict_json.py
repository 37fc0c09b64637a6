"""Strictly typed JSON parsing.

By default, Spark's parser ignores content after the first value, accepts single quotes, coerces
numbers to strings and infers timestamp formats. Here the entire input must be valid JSON, and a
field of the wrong type becomes null without affecting the other fields.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    rtrim,
    schema_of_variant,
    size,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from isotherm.functions.clock import parse_date, parse_timestamp
from isotherm.functions.columns import bind_once

JSON_WHITESPACE = " \t\r\n"

# The field name is random so that input data cannot forge the sentinel.
_SENTINEL = f"m{secrets.token_hex(6)}"
_CORRUPT_RECORD_COLUMN = "fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches numeric types in a Spark schema string. Quoted field names are captured so they can be preserved.
_NUMERIC_TYPE_PATTERN = (
    r"(`[^`]*+`)|(?<=[ <])(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))(?=[,>])"
)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ~text.startswith("{") & ~text.rlike(r"\P{IsWhite_Space}")


def parse_strict_json(
    text: Column, schema: DataType, trailing_comma: bool = False
) -> Column:
    """Parse ``text`` as exactly one JSON value, returning null for any other input.

    The input is parsed as the first element of ``[text, sentinel]``. The sentinel is the second
    and last element only if the input is a complete value with no trailing content. Structs in
    the result have one extra field for the sentinel, which is always null.

    Spark skips fields it cannot convert, even when the cause is a syntax error. The few records
    flagged as corrupt are therefore reparsed without type conversion, to distinguish type
    mismatches from malformed JSON.
    """
    separator = lit(",")
    if trailing_comma:
        # Trimming scans the whole string, so check the common case first.
        has_comma = text.endswith(",") | rtrim(text, lit(JSON_WHITESPACE)).endswith(",")
        separator = when(has_comma, "").otherwise(separator)
    element_type, sentinel_json, is_sentinel = _build_sentinel_spec(schema)
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['),
        text,
        separator,
        lit(f'{sentinel_json}],"ended":true}}'),
    )
    is_well_formed = from_json(wrapped_json, "ended boolean", _STRICT_JSON_OPTIONS)[
        "ended"
    ]

    def extract_value(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_complete = (size(elements) == 2) & is_sentinel(get(elements, 1))
        return when(
            is_complete & (parsed[_CORRUPT_RECORD_COLUMN].isNull() | is_well_formed),
            elements[0],
        )

    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_type))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return bind_once(
        from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS), extract_value
    )


def _build_sentinel_spec(
    schema: DataType,
) -> tuple[DataType, str, Callable[[Column], Column]]:
    """Return a type that fits both ``schema`` and the sentinel, the sentinel's JSON, and a predicate to detect it."""
    if isinstance(schema, ArrayType):
        element_type, sentinel_json, is_sentinel = _build_sentinel_spec(
            schema.elementType
        )
        return (
            ArrayType(element_type),
            f"[{sentinel_json}]",
            lambda value: is_sentinel(get(value, 0)),
        )
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    if isinstance(schema, VariantType):
        return (
            schema,
            sentinel_json,
            lambda value: try_variant_get(value, f"$.{_SENTINEL}", "boolean"),
        )
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    return schema, sentinel_json, lambda value: value[_SENTINEL].isNotNull()


def infer_json_schema(text: Column) -> Column:
    """Return a JSON value's schema string with all numeric types treated as equal, or null if inference fails."""
    return regexp_replace(
        schema_of_variant(parse_strict_json(text, VariantType())),
        _NUMERIC_TYPE_PATTERN,
        "$1",
    )


def raw_type(declared_type: DataType) -> DataType:
    """Return the type to parse a field as, so that ``cast_raw_value`` can validate it against ``declared_type``."""
    if isinstance(declared_type, StructType):
        return StructType(
            [
                StructField(field.name, raw_type(field.dataType))
                for field in declared_type
            ]
        )
    if isinstance(declared_type, StringType):
        return VariantType()
    if isinstance(declared_type, (TimestampNTZType, DateType)):
        return StringType()
    return declared_type


def cast_raw_value(raw_value: Column, declared_type: DataType) -> Column:
    """Cast a value parsed as ``raw_type(declared_type)`` to its declared type, returning null on a mismatch."""
    if isinstance(declared_type, StringType):
        return when(schema_of_variant(raw_value) == "STRING", raw_value.cast("string"))
    if isinstance(declared_type, TimestampNTZType):
        return parse_timestamp(raw_value)
    if isinstance(declared_type, DateType):
        return parse_date(raw_value)
    return raw_value


def cast_raw_fields(raw_struct: Column, schema: StructType) -> list[Column]:
    """Return one typed, aliased column per field of a struct parsed as ``raw_type(schema)``."""
    return [
        cast_raw_value(raw_struct[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
