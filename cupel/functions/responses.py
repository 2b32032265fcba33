"""Flattening of the API's nested records into profile messages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    substring,
    to_json,
    transform,
    when,
)

from cupel.functions import documents
from cupel.functions.reuse import let, eval_once
from cupel.schemas import PROFILE_FIELDS

# Profile fields copied from a single leaf of the nested record, preserving its JSON type.
COPIED_FIELDS = {
    "id": "login.uuid",
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "post_code": "location.postcode",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "email": "email",
    "username": "login.username",
    "id_name": "id.name",
    "id_value": "id.value",
    "dob": "dob.date",
    "age": "dob.age",
    "registered_date": "registered.date",
    "phone": "phone",
    "picture": "picture.large",
    "nationality": "nat",
}
# Profile fields concatenated from several leaves, as (separator, leaf paths).
JOINED_FIELDS = {
    "country": (", ", ("location.country", "location.state", "location.city")),
    "address": (" ", ("location.street.number", "location.street.name")),
    "timezone": (", ", ("location.timezone.offset", "location.timezone.description")),
}
# Represents null in concatenated fields and file names.
NULL_PLACEHOLDER = "None"
SUCCESS_STATUS = 200

_LEAF_PATHS = (
    *COPIED_FIELDS.values(),
    *(p for _, paths in JOINED_FIELDS.values() for p in paths),
)


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Flatten each API response into a `message`, reporting any validation error in `fault`.

    Failed requests and responses with no results are dropped. A record is complete if every leaf
    field is present, even as JSON null. Only the first record in each body is used.
    """
    body, leaves = col("body"), col("leaves")
    successful_df = responses_df.where(col("status_code") == SUCCESS_STATUS)
    parsed_df = successful_df.withColumn(
        "leaves", eval_once(let(documents.escape_numbers(body), _extract_leaf_json))
    )
    missing_field_errors = (
        expr(f"if(leaves[{index}] IS NULL, 'missing {path}', NULL)")
        for index, path in enumerate(_LEAF_PATHS)
    )
    return parsed_df.where(leaves.isNotNull() | ~documents.is_json(body)).select(
        *responses_df.columns,
        coalesce(when(leaves.isNull(), "malformed body"), *missing_field_errors).alias(
            "fault"
        ),
        _build_message(leaves).alias("message"),
    )


def _extract_leaf_json(body: Column) -> Column:
    """Extract each leaf of the first record as JSON text, or null if the leaf is missing.

    Only a variant distinguishes a missing field from JSON null, but it sorts object keys. The rare
    leaf that is itself nested is therefore re-parsed as a string to preserve key order.
    """
    raw_leaves = let(
        from_json(body, _body_schema("string"))["results"][0], _get_leaf_values
    )

    def restore_formatting(text: Column, index: Column) -> Column:
        is_nested = text.startswith("{") | text.startswith("[")
        return documents.unescape_numbers(
            when(is_nested, raw_leaves[index]).otherwise(text)
        )

    def serialize_leaves(record: Column) -> Column:
        return transform(
            transform(_get_leaf_values(record), lambda leaf: to_json(leaf)),
            restore_formatting,
        )

    records = documents.parse(body, _body_schema("variant"))["results"]
    return get(transform(F.slice(records, 1, 1), serialize_leaves), 0)


def _get_leaf_values(record: Column) -> Column:
    return array(*(reduce(getitem, path.split("."), record) for path in _LEAF_PATHS))


def _build_message(leaves: Column) -> Column:
    """Build the flattened profile message from the JSON text of each leaf."""
    values = {
        name: leaves[_LEAF_PATHS.index(path)] for name, path in COPIED_FIELDS.items()
    }
    for name, (separator, paths) in JOINED_FIELDS.items():
        fragments = transform(
            array(*(leaves[_LEAF_PATHS.index(path)] for path in paths)),
            _to_string_fragment,
        )
        values[name] = concat(lit('"'), array_join(fragments, separator), lit('"'))
    key_value_pairs = (
        concat(lit(f'"{name}":'), values[name]) for name in PROFILE_FIELDS
    )
    return concat(lit("{"), concat_ws(",", *key_value_pairs), lit("}"))


def _to_string_fragment(text: Column) -> Column:
    """Format a JSON value for embedding in a JSON string."""
    return (
        when(text.startswith('"'), substring(text, 2, length(text) - 2))
        .when(text == "null", NULL_PLACEHOLDER)
        .otherwise(regexp_replace(text, r'["\\]', r"\\$0"))
    )


def _body_schema(leaf_type: str) -> str:
    return f"struct<results: array<{_nested_schema(_LEAF_PATHS, leaf_type)}>>"


def _nested_schema(paths: Iterable[str], leaf_type: str) -> str:
    """Build a nested struct schema with a `leaf_type` field at each dotted path."""
    subpaths: dict[str, list[str]] = {}
    for name, _, rest in (path.partition(".") for path in paths):
        subpaths.setdefault(name, []).extend([rest] if rest else [])
    fields = (
        f"`{n}`: {_nested_schema(sub, leaf_type) if sub else leaf_type}"
        for n, sub in subpaths.items()
    )
    return f"struct<{', '.join(fields)}>"
