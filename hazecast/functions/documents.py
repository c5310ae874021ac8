"""Strict JSON parsing and field access using Spark's variant type.

Variants preserve each value's JSON type, so a malformed entry does not affect its siblings, and the string
``"7"`` is never coerced to the number 7.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    ltrim,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from hazecast.functions.values import finite

# Randomized per run so that a stored payload cannot forge the end of the envelope.
_END_SENTINEL = uuid.uuid4().hex


def parse_envelope(text: Column) -> Column:
    """Parse text that starts like a JSON object. Select the result, then pass it to ``unwrap_envelope``.

    Spark's parser ignores anything after the first value. Wrapping the input as ``[text, sentinel]``
    makes trailing content detectable.
    """
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    return when(ltrim(text, lit(" \t\r\n")).startswith("{"), try_parse_json(wrapped))


def unwrap_envelope(envelope: Column) -> Column:
    """Return the wrapped object, or null if the input text was not exactly one JSON object."""
    has_sentinel = try_variant_get(envelope, "$[1]", "string") == _END_SENTINEL
    return when(has_sentinel, get_json_value(envelope, "$[0]"))


def get_json_value(document: Column, path: str) -> Column:
    """Return the value at a case-sensitive JSON path, or null if the path does not exist."""
    return try_variant_get(document, path, "variant")


def is_present(value: Column) -> Column:
    """Check that a value is neither missing nor JSON ``null``."""
    return value.isNotNull() & ~is_variant_null(value)


def as_array(value: Column) -> Column:
    """Extract the elements of a JSON array, returning null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def as_text(value: Column) -> Column:
    """Extract a JSON string, returning null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Extract a finite JSON number, or null otherwise. Other JSON types fail the cast once serialized."""
    return finite(to_json(value).try_cast("double"))
