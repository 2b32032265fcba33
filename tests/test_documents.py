"""Tests comparing strict JSON parsing with Python's json module. All documents are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import col

from cupel.functions import documents
from cupel.functions.responses import flatten_responses
from cupel.schemas import API_RESPONSES_SCHEMA, PROFILE_FIELDS
from tests.odd_tables import MALFORMED_JSON, NON_PROFILE_JSON
from tests.support import make_api_record, frame, profile, records, response

MALFORMED = object()
NUMBERS = [
    "1.50",
    "44.0",
    "1e2",
    "1E+2",
    "-0",
    "0.0001",
    "1e999",
    "9" * 45,
    "-12.5e-3",
    "7",
]
BAD_VALUES = [
    "01",
    "1.",
    ".5",
    "+1",
    "NaN",
    "Infinity",
    "'a'",
    '"a\nb"',
    '"\\q"',
    '{"a":1,"a":2}',
]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def strict(text):
    def reject(_):
        raise ValueError

    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    hooks = {
        "parse_int": RawJsonNumber,
        "parse_float": RawJsonNumber,
        "parse_constant": reject,
    }
    try:
        return json.loads(text, object_pairs_hook=reject_duplicate_keys, **hooks)
    except (TypeError, ValueError):
        return MALFORMED


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def field(document, name):
    value = document.get(name) if isinstance(document, dict) else None
    return value if value is None or isinstance(value, str) else compact(value)


def generate_mutations(text: str, count: int):
    rng = Random(1)
    for _ in range(count):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *'{}[]",:\\\n 0.e-'])
        yield text[:position] + inserted + text[position + rng.randrange(3) :]


@pytest.fixture(scope="module")
def texts():
    template = json.dumps(profile(id="@"))
    values = [
        *NUMBERS,
        *BAD_VALUES,
        '{"z": 1.50, "a": [true, null, "é"]}',
        "[ 1.0 ]",
        '"1.50"',
    ]
    suffixes = [" ", "\n", "]", ",{}", " {}", ',{"a":1}]', "\x00"]
    return [
        *MALFORMED_JSON,
        *NON_PROFILE_JSON,
        *(template.replace('"@"', value) for value in values),
        *(template + suffix for suffix in suffixes),
        template.replace('"gender"', '"id"'),
        template.replace('"id"', '"\\u0069d"'),
        template.replace('"id"', '"ID"'),
        template.replace('"@",', '"a\\q,'),
        "\ufeff" + template,
        *generate_mutations(template, 1500),
        *generate_mutations(
            '{"id": 10.50, "username": {"b": [1e1, "x"], "a": null}}', 1500
        ),
    ]


def test_is_json_accepts_only_strict_json(spark, texts):
    df = frame(spark, zip(texts), "text string")
    rows = records(df.select("text", documents.is_json(col("text")).alias("ok")))
    assert [
        row for row in rows if row["ok"] != (strict(row["text"]) is not MALFORMED)
    ] == []


@pytest.mark.parametrize("names", [["id"], ["username", "id", "age"], PROFILE_FIELDS])
def test_extracted_fields_preserve_original_literals(spark, texts, names):
    df = frame(spark, zip(texts), "text string")
    for row in records(documents.with_json_fields(df, "text", names)):
        document = strict(row["text"])
        assert row == {
            "text": row["text"],
            **{name: field(document, name) for name in names},
        }


def flatten(spark, *responses):
    return records(
        flatten_responses(frame(spark, responses, API_RESPONSES_SCHEMA)).orderBy(
            "response_id"
        )
    )


def test_message_preserves_null_fields_and_json_types(spark):
    overrides = {
        "post_code": 4658,
        "id_value": None,
        "age": "41",
        "last_name": 'a "b"\\\n😀',
    }
    [row] = flatten(
        spark, response(1, make_api_record(**overrides), make_api_record(id="second"))
    )
    assert row["fault"] is None
    assert list(json.loads(row["message"]).items()) == list(
        profile(**overrides).items()
    )


def test_copied_and_concatenated_fields_preserve_original_literals(spark):
    values = [*NUMBERS, "true", '{"z":"\\"","a":[1.50]}']
    record = make_api_record(latitude="@")
    record["location"]["street"] = {"number": "@", "name": None}
    body = response(0, record)["body"]
    rows = flatten(
        spark, *(response(n, body=body.replace('"@"', v)) for n, v in enumerate(values))
    )
    messages = [strict(row["message"]) for row in rows]
    assert [compact(message["latitude"]) for message in messages] == values
    assert [message["address"] for message in messages] == [
        f"{value} None" for value in values
    ]


def test_invalid_responses_are_dropped_or_flagged(spark):
    valid_body = response(0, make_api_record(age=41.5))["body"]
    rows = flatten(
        spark,
        response(1, make_api_record(), status_code=503),
        response(2),
        response(3, body='{"error": "busy"}'),
        response(4, body=valid_body[:-1]),
        response(5, body=valid_body.replace('"page"', "1.5")),
        response(6, make_api_record() | {"picture": {}}),
        response(7, make_api_record() | {"name": None}),
    )
    assert {row["response_id"]: row["fault"] for row in rows} == {
        4: "malformed body",
        5: "malformed body",
        6: "missing picture.large",
        7: "missing name.first",
    }
