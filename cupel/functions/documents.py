"""Strict JSON parsing and top-level field extraction.

A valid document is exactly one RFC 8259 value, with no single quotes, trailing commas, trailing
text or duplicate keys. Top-level fields are extracted as text: strings are unescaped, numbers keep
their original formatting, and other values become compact JSON. A field is null if it is missing
or JSON null, or if the input is not a valid JSON object.

This requires two workarounds for Spark's parsers. They ignore anything after the first value, so
the text is wrapped in an array and accepted only if a sentinel is parsed as the second element.
They also reformat some numbers (1.50 becomes 1.5), so those are passed through as strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    lower,
    ltrim,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from cupel.functions.reuse import let, eval_once
from cupel.functions.text import texts

# Random token that will not collide with input data. It never appears in the output.
_SENTINEL = f"m{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_FIELD_COUNT_THRESHOLD = 4

_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
_LOSSY_NUMBER_PATTERN = r"(?:-0|-?\d++[.eE][\d.eE+-]*+|-?\d{39,})\s*+[,}\]]"
_NEXT_NUMBER_PATTERN = (
    rf'\G(?<before>(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(?<number>{_NUMBER_PATTERN})'
)


def is_json(text: Column) -> Column:
    """Check whether the text is a valid JSON document of any type. Never returns null."""
    return _has_sentinel(try_parse_json(_wrap_with_sentinel(text)))


def parse(text: Column, data_type: str) -> Column:
    """Parse a document as the SQL type `data_type`. Values with a mismatched type become null."""

    def unwrap_document(wrapped: Column) -> Column:
        return when(_has_sentinel(wrapped), try_variant_get(wrapped, "$[0]", data_type))

    return let(try_parse_json(_wrap_with_sentinel(text)), unwrap_document)


def get_variant_field(text: Column, name: str) -> Column:
    """Extract a field as a variant, which distinguishes JSON null from a missing field."""
    return parse(text, f"struct<`{name}`: variant>")[name]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    is_number = ~type_name.isin("string", "boolean", "array", "object")
    return (
        when(type_name == "void", "null").when(is_number, "number").otherwise(type_name)
    )


def with_json_fields(df: DataFrame, text: str, names: Sequence[str]) -> DataFrame:
    """Extract the named fields from the JSON column `text` and add them as columns."""
    parsed_df = df.withColumn("_fields", eval_once(_fields(text, tuple(names))))
    field_exprs = (f"_fields[{index}] AS `{name}`" for index, name in enumerate(names))
    return parsed_df.selectExpr("* EXCEPT (_fields)", *field_exprs)


def escape_numbers(text: Column) -> Column:
    """Encode a document's numbers as sentinel-delimited strings if parsing could reformat any."""
    needs_escaping = text.rlike(
        rf"[:,\[](?=[\s\d-])\s*+{_LOSSY_NUMBER_PATTERN}"
    ) & is_json(text)
    replacement = f'${{before}}"<{_SENTINEL}>${{number}}<{_SENTINEL}>"'
    return when(
        needs_escaping, regexp_replace(text, _NEXT_NUMBER_PATTERN, replacement)
    ).otherwise(text)


def unescape_numbers(text: Column) -> Column:
    """Reverse `escape_numbers` in an extracted field or in JSON text."""
    restored = regexp_replace(
        text, f'"?<{_SENTINEL}>({_NUMBER_PATTERN})<{_SENTINEL}>"?', "$1"
    )
    return when(text.contains(f"<{_SENTINEL}>"), restored).otherwise(text)


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{_SENTINEL}":""}}]'))


def _has_sentinel(wrapped: Column) -> Column:
    return try_variant_get(wrapped, f"$[1].{_SENTINEL}", "string").isNotNull()


def _may_be_reformatted(value: Column) -> Column:
    return value.rlike(rf"\A(?:[{{\[]|(?:{_NUMBER_PATTERN}|-?Infinity)\z)")


@cache
def _fields(column: str, names: tuple[str, ...]) -> Column:
    """Extract fields in a single parse where possible, choosing the faster parser by field count.

    Fall back to the slow path only for documents that the fast path cannot parse reliably.
    """
    fast_parser = (
        _parse_string_fields
        if len(names) <= _FIELD_COUNT_THRESHOLD
        else _parse_flat_fields
    )
    return coalesce(
        fast_parser(col(column), names), _parse_arbitrary_fields(col(column), names)
    )


def _parse_string_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named fields, or return null if any may be numeric or nested."""

    def extract_values(parsed: Column) -> Column:
        values = array(*(parsed[name] for name in names))
        return when(~exists(values, _may_be_reformatted).eqNullSafe(True), values)

    schema = ", ".join(f"`{name}`: string" for name in names)
    return let(parse(text, f"struct<{schema}>"), extract_values)


def _parse_flat_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract fields from a flat object whose numbers parse losslessly; otherwise return null."""

    def extract_values(wrapped: Column) -> Column:
        parsed = get(wrapped, 0)
        sentinel_map = get(wrapped, 1)
        keys = map_keys(parsed)
        requested_keys = texts(names)
        values = when(keys == requested_keys, map_values(parsed)).when(
            array_size(array_distinct(keys)) == array_size(keys),
            transform(requested_keys, lambda name: parsed[name]),
        )
        is_flat = ~text.rlike(rf':\s*+(?!")(?:[{{\[]|{_LOSSY_NUMBER_PATTERN})')
        return when(map_contains_key(sentinel_map, _SENTINEL) & is_flat, values)

    return let(
        from_json(
            _wrap_with_sentinel(text),
            "array<map<string, string>>",
            _STRICT_JSON_OPTIONS,
        ),
        extract_values,
    )


def _parse_arbitrary_fields(text: Column, names: Sequence[str]) -> Column:
    def extract_values(parsed: Column) -> Column:
        return transform(texts(names), lambda name: unescape_numbers(parsed[name]))

    is_object = ltrim(text, lit(" \t\r\n")).startswith("{") & is_json(text)
    return when(
        is_object,
        let(from_json(escape_numbers(text), "map<string, string>"), extract_values),
    )
