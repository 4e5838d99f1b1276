"""Strict JSON parsing and typed access to leaf values, executed entirely in the JVM.

`parse_typed` and `parse_flat` are fast paths for the well-formed majority of documents. For the
rest, `parse_object` with VARIANT leaves preserves two distinctions that a typed parse loses: a
missing key (SQL null) versus a JSON null, and the string "1.5" versus the number 1.5.
"""

import math
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.functions.evaluation import evaluate_once

# String representations of non-finite numbers, which have no JSON literal.
NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

# Regular expressions for a well-formed JSON string and number.
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Feeds are untrusted, so the end marker is random to prevent a document from forging it.
_END_KEY = "end_of_document"
_END_VALUE = secrets.token_hex(16)
_END_MARKER = f'{{"{_END_KEY}":"{_END_VALUE}"}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "defect",
}

_DATETIME_PATTERN = r"\A(?:\d{4}|[+-]\d{4,6})-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_STRING_CONTENT_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Regex replacements that normalise two ISO 8601 variants: the basic format (no separators) and
# the decimal comma.
_TIMESTAMP_REWRITES = {
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)": "$1-$2-$3T$4:$5:$6",
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)": "$1-$2-$3T$4:$5",
    ",": ".",
}

# The timestamp range, minus a margin at each end so that rounding to a day cannot overflow.
_MAX_EPOCH_SECONDS = 2**63 // 10**6 - 7 * 86_400


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one complete, well-formed JSON object."""
    # A STRING field accepts any value, so only a syntax error can fail this parse.
    return parse_typed(text, "anything: STRING").isNotNull()


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse text that passes `is_object` into a struct, with null fields for type mismatches.

    On other input, Spark may ignore a syntax error just as it ignores a type mismatch.
    """
    return F.from_json(text, f"STRUCT<{fields_ddl}>", _STRICT_JSON_OPTIONS)


def parse_typed(text: Column, fields_ddl: str) -> Column:
    """Parse text into a struct, returning null unless it is one JSON object matching the schema.

    `from_json` stops after the first value and ignores trailing content. To detect this, the text
    is parsed as the first element of an array and accepted only if the second is the end marker.
    """
    wrapped_text = F.concat(F.lit('{"values":['), text, F.lit(f",{_END_MARKER}]}}"))
    schema = f"values ARRAY<STRUCT<{fields_ddl}, {_END_KEY}: STRING>>, defect STRING"
    return evaluate_once(
        F.when(
            ~_has_nonstandard_infinity(text),
            F.from_json(wrapped_text, schema, _STRICT_JSON_OPTIONS),
        ),
        lambda parsed: F.when(
            parsed["defect"].isNull(), _get_value_before_end_marker(parsed["values"])
        ),
    )


def parse_flat(text: Column, fields_ddl: str) -> Column:
    """Parse a small object at minimal cost. Only reliable where `is_valid_flat_parse` is true."""
    return F.from_json(
        text, f"STRUCT<{fields_ddl}, defect: STRING>", _STRICT_JSON_OPTIONS
    )


def is_valid_flat_parse(text: Column, parsed: Column) -> Column:
    """Check that all values match the schema and the only closing brace is the last character."""
    bytes_before_brace = F.octet_length(F.substring_index(text, "}", 1))
    ends_at_first_brace = bytes_before_brace + 1 == F.octet_length(text)
    return (
        parsed["defect"].isNull()
        & ends_at_first_brace
        & ~_has_nonstandard_infinity(text)
    )


def members(text: Column) -> Column:
    """Return the top-level (`key`, `value`) pairs as strings, or null if not a JSON object."""
    return F.when(
        is_object(text), F.map_entries(F.from_json(text, "MAP<STRING, STRING>"))
    )


def extract_key_types(text: Column) -> Column:
    """Return the top-level (`key`, `type`) pairs in order, or null if not a JSON object.

    Every string literal is first prefixed with a marker, because a map of strings cannot otherwise
    distinguish a quoted number from an unquoted one.
    """
    marked_text = F.regexp_replace(text, _STRING_CONTENT_PATTERN, '"s$1"')

    def infer_key_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"), json_type.alias("type")
        )

    return F.transform(members(marked_text), infer_key_type)


def is_finite(number: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return (F.abs(number) < math.inf).eqNullSafe(True)


def parse_number(variant: Column, allowed_strings: tuple[str, ...] = ()) -> Column:
    """Cast a numeric VARIANT to a double. Strings are accepted only if in `allowed_strings`."""
    is_numeric = ~F.schema_of_variant(variant).isin("STRING", "BOOLEAN")
    if allowed_strings:
        is_numeric = is_numeric | variant.cast("string").isin(*allowed_strings)
    return F.when(is_numeric, variant.try_cast("double"))


def parse_timestamp(variant: Column) -> Column:
    """An ISO 8601 string or an integer of epoch seconds as a timestamp; else null."""
    epoch_seconds = variant.try_cast("long")
    in_range = epoch_seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(
        F.schema_of_variant(variant) == "BIGINT",
        F.when(in_range, F.timestamp_seconds(epoch_seconds)),
    ).otherwise(parse_iso_timestamp(variant.cast("string")))


def is_iso_timestamp_with_offset(text: Column) -> Column:
    """Check for ISO 8601 with seconds and an offset, which casts identically in any session."""
    return text.rlike(rf"{_DATETIME_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 datetime, assuming UTC if it has no offset; return null if invalid."""
    normalized_text = text
    for pattern, replacement in _TIMESTAMP_REWRITES.items():
        normalized_text = F.regexp_replace(normalized_text, pattern, replacement)
    text_with_offset = F.when(is_iso_timestamp_with_offset(text), text).otherwise(
        evaluate_once(normalized_text, _normalize_iso_timestamp)
    )
    return text_with_offset.try_cast("timestamp_ltz")


def _normalize_iso_timestamp(text: Column) -> Column:
    minute_precision_pattern = rf"({_DATETIME_PATTERN})({_UTC_OFFSET_PATTERN})\z"
    return (
        F.when(is_iso_timestamp_with_offset(text), text)
        .when(
            text.rlike(rf"{_DATETIME_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(minute_precision_pattern),
            F.regexp_replace(text, minute_precision_pattern, "$1:00$2"),
        )
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for an unquoted +INF, -INF or +Infinity, which Spark would parse as a number."""
    contains_inf = text.contains("INF") | text.contains("+Inf")
    return contains_inf & F.regexp_replace(text, STRING, '""').rlike(r"INF|\+Inf")


def _get_value_before_end_marker(values: Column) -> Column:
    has_end_marker = (F.size(values) == 2) & (F.get(values, 1)[_END_KEY] == _END_VALUE)
    return F.when(has_end_marker, F.get(values, 0))
