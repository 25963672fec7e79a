"""Strict parsing of JSON stored in a string column.

By default, ``from_json`` accepts single quotes, ignores content after the first value and coerces
numbers to strings. This module validates syntax separately and expects leaf fields declared as
``variant``, which preserves their JSON type and distinguishes null from missing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    size,
    when,
)

# Corrupt record column. If declared, it is populated when part of the JSON mismatches the schema.
SHAPE_ERROR = "shape_error"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": SHAPE_ERROR,
}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    # Wrap the text in an array so trailing content causes a syntax error or changes its length.
    parsed = from_json(
        concat(lit("["), text, lit("]")),
        "array<struct<_: string>>",
        _STRICT_JSON_OPTIONS,
    )
    length_with_sentinel = json_array_length(concat(lit("["), text, lit(",0]")))
    is_valid = (
        text.rlike(r"\A\s*\{") & (size(parsed) == 1) & (length_with_sentinel == 2)
    )
    return coalesce(is_valid, lit(False))


def parse_object(text: Column, schema: str) -> Column:
    """Parse the text with ``schema``, returning null unless it is a valid JSON object."""
    return when(is_json_object(text), from_json(text, schema, _STRICT_JSON_OPTIONS))


def string_value(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def number_value(variant: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    is_number = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, variant.try_cast("double"))


def integer_value(variant: Column) -> Column:
    """Return the value if it is a 64-bit integer with no fraction or exponent, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))
