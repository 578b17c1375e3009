"""Decoding JSON text fragments inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the page framework writes for a missing value.
UNDEFINED_MARKER = "$undefined"

_SENTINEL = "__end_of_object__"

_STRICT = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false"}


def decode_json_string(literal: Column) -> Column:
    """Decode a JSON string literal (with its quotes) into its text; null if it is not valid.

    Escapes, including ``\\uXXXX`` surrogate pairs, are resolved by the JSON reader.
    """
    arr = F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>", _STRICT)
    return F.when(F.size(arr) == 1, F.get(arr, 0))


def decode_field_value(literal: Column) -> Column:
    """A string field as stored: the decoded text, with the undefined marker read as null."""
    text = decode_json_string(literal)
    return F.when(text != F.lit(UNDEFINED_MARKER), text)


def is_single_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, white space around it allowed.

    The lenient readers accept trailing garbage, so the text is parsed inside a two-element array
    whose second element is a sentinel; anything after the object breaks the array.
    """
    arr = F.from_json(F.concat(F.lit("["), text, F.lit(',"' + _SENTINEL + '"]')), "array<string>", _STRICT)
    return (
        F.coalesce(F.size(arr) == 2, F.lit(False))
        & (F.get(arr, 1) == F.lit(_SENTINEL))
        & F.coalesce(F.get(arr, 0).startswith("{"), F.lit(False))
    )


def variant_type(v: Column, path: str) -> Column:
    """Schema name of the JSON value at ``path`` of a variant ('STRING', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def variant_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null (numbers are not converted)."""
    return F.when(variant_type(v, path) == F.lit("STRING"), F.variant_get(v, path, "string"))
