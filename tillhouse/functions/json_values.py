"""Strict JSON parsing.

Spark's JSON functions ignore any content after the first value. A loader built on them would
silently keep only one record of a newline-delimited file, so the parsers here first check that the
input is exactly one value. Spark also parses fractional numbers as doubles, so these are wrapped
in strings before parsing and unwrapped afterwards to preserve precision.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps a value's first character to its JSON type, after strings have been blanked and decoded.
JSON_TYPES = {"": "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean"}

# Two Unicode noncharacters, which are reserved for internal use.
_FRACTION_SENTINEL = chr(0xFDD0) + chr(0xFDEF)
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Faster, and sufficient when strings are left unchanged for the parser to validate.
_QUOTED_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INTEGER_PATTERN = r"(?:0|-?[1-9]\d*+)(?![.eE\d])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Each match is anchored to the end of the previous one and skips whole string literals.
_NEXT_FRACTION_PATTERN = rf'\G((?:[^"\d-]++|{_QUOTED_PATTERN}|{_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}'
)


def is_single_value(text: Column) -> Column:
    """Check whether ``text`` is a single JSON value with no trailing content."""
    wrapped_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    # Append an element to catch input that passes the first check by closing the array itself.
    padded_length = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return wrapped_length.eqNullSafe(1) & padded_length.eqNullSafe(2)


def _null_if_trailing_content(text: Column) -> Column:
    """Return ``text``, or null if there is content after its first value.

    Skips the extra parse for an object whose only closing brace is the last character.
    """
    before_first_brace = F.substring_index(text, "}", 1)
    ends_at_first_brace = F.octet_length(before_first_brace) + 1 == F.octet_length(text)
    return F.when(ends_at_first_brace | is_single_value(text), text)


def extract_object_fields(text: Column, keys: Iterable[str]) -> Column:
    """Extract the top-level ``keys`` into a struct of strings in a single parse.

    Strings are decoded. Other values are returned as JSON text, with numbers preserved verbatim.
    Missing keys, JSON nulls and non-object documents all yield null.
    """
    schema = StructType([StructField(key, StringType()) for key in keys])
    parsed = F.from_json(
        _wrap_fractions(_null_if_trailing_content(text)), schema, STRICT_JSON_OPTIONS
    )

    def unwrap_fields(fields: Column) -> Column:
        return F.struct(
            *(_unwrap_fractions(fields[key]).alias(key) for key in schema.names)
        )

    return F.transform(F.array(parsed), unwrap_fields)[0]


def extract_object_keys(text: Column) -> Column:
    """Return the top-level keys of a JSON object, or null for any other input."""
    return F.map_keys(
        F.from_json(
            _null_if_trailing_content(text), "map<string,string>", STRICT_JSON_OPTIONS
        )
    )


def parse_object_members(text: Column) -> Column:
    """Parse a JSON object into a map of values for ``json_type``. Other input yields null."""
    return F.from_json(
        _blank_string_values(_null_if_trailing_content(text)),
        "map<string,string>",
        STRICT_JSON_OPTIONS,
    )


def json_type(member: Column) -> Column:
    """Return the member's type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    type_map = F.create_map(
        *(F.lit(part) for pair in JSON_TYPES.items() for part in pair)
    )
    fallback_type = F.when(member.isNull(), "null").otherwise("number")
    return F.coalesce(
        F.try_element_at(type_map, F.substring(member, 1, 1)), fallback_type
    )


def split_records(text: Column) -> Column:
    """Split a JSON array or single object into an array of JSON strings, one per record.

    Numbers, Unicode escapes and duplicate keys are preserved verbatim. Any other input, such as a
    scalar, a truncated array or two consecutive values, yields null.
    """
    json_array = F.when(text.rlike(r"\A\s*\["), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    # Mask Unicode escapes, since decoding them would corrupt unpaired surrogates.
    escape = F.lit(r"\u")
    placeholder = F.lit(rf"\b{_FRACTION_SENTINEL}")
    masked = F.replace(_wrap_fractions(json_array), escape, placeholder)

    def restore_json(element: Column, blanked: Column) -> Column:
        quoted = F.when(blanked == "", F.to_json(element.cast("variant"))).otherwise(
            element
        )
        return F.coalesce(
            _unwrap_fractions(F.replace(quoted, placeholder, escape)), F.lit("null")
        )

    parsed_arrays = (
        F.from_json(doc, "array<string>")
        for doc in (masked, _blank_string_values(json_array))
    )
    return F.when(
        text.rlike(r"\A\s*[\[{]") & is_single_value(text),
        F.zip_with(*parsed_arrays, restore_json),
    )


def _wrap_fractions(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_FRACTION_PATTERN, f'$1"{_FRACTION_SENTINEL}$2"')


def _unwrap_fractions(value: Column) -> Column:
    return (
        F.when(
            value.startswith(_FRACTION_SENTINEL),
            F.substr(value, F.lit(len(_FRACTION_SENTINEL) + 1)),
        )
        .when(
            value.contains(_FRACTION_SENTINEL),
            F.regexp_replace(value, f'"{_FRACTION_SENTINEL}({_NUMBER_PATTERN})"', "$1"),
        )
        .otherwise(value)
    )


def _blank_string_values(text: Column) -> Column:
    """Blank string values but not keys, so an empty parsed value identifies a JSON string."""
    return F.regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '$1""')
