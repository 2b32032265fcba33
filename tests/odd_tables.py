"""Small synthetic tables with nulls, duplicates, ties, key collisions and malformed records.

Values are sampled from short lists so that rows often collide in ways the jobs must disambiguate.
"""

from __future__ import annotations

import json
from random import Random

from cupel.schemas import GOLD_SCHEMA
from tests.support import (
    make_api_record,
    timestamp_at,
    make_clean_profile,
    make_landing_file,
    message,
    profile,
    response,
    staged,
)

BLANKS = [None, "", " ", "None", "NULL", "\\N"]
EDGE_CASE_TEXTS = [*BLANKS, 'a "b", c', "x\ny", "x\r\ny", "tail\\", "é", "😀", "ｚ"]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "{",
    "{'id': 'a'}",
    '{"id": "a",}',
    '{"id": "a"} x',
    '{"id":1,"id":2}',
]
NON_PROFILE_JSON = [
    "[]",
    "17",
    "null",
    '"ping"',
    "{}",
    '[{"id": "a", "username": "a"}]',
]
SECONDS = [
    0,
    1,
    59,
    60,
    60.000001,
    120,
    900,
    3599,
    3600,
    3601,
    7200,
    86_400,
    4 * 86_400,
]

_SHARED_CHOICES = {
    "first_name": ["Ilka", "ILKA ", "Ikla", "Ilkä", "Bo", *EDGE_CASE_TEXTS],
    "last_name": ["Torvane", "Torvan", "Ek", *EDGE_CASE_TEXTS],
    "country": [
        "Chad, Lac, Bol",
        "Chad, None, Bol, East",
        "Chad, ",
        "Chad",
        ", , ",
        *EDGE_CASE_TEXTS,
    ],
    "address": ["None Elm Road", "7  Elm Road, flat 2", "x" * 9000, *EDGE_CASE_TEXTS],
    "post_code": ["AB1 2CD", "0042", *EDGE_CASE_TEXTS],
    "email": [
        " A@example.com",
        "a@example.com",
        "a@exampleXcom",
        "a@b@c",
        "@b",
        *EDGE_CASE_TEXTS,
    ],
    "username": ["guest"] * 12 + ["Guest", "a/b", *EDGE_CASE_TEXTS],
    "id_name": ["SSN", *EDGE_CASE_TEXTS],
    "id_value": ["1", "2", *EDGE_CASE_TEXTS],
    "phone": ["016977 78911", "555-0100", "abc", "٥٥٥", *EDGE_CASE_TEXTS],
    "nationality": ["TD", "no", "NOR", *EDGE_CASE_TEXTS],
    "age": [None, -1, 0, 9, 120, 121],
}
_RAW_TIMES = [
    "2020-01-01T23:59:59+05:00",
    "2021-02-30T10:00:00Z",
    "2020-01-01",
    "",
    None,
]
_RAW_CHOICES = _SHARED_CHOICES | {
    "gender": ["male", "Male", "x", None],
    "latitude": ["-0.0", "1e1", "+95", " 1", "NaN", "", None],
    "longitude": ["180", "0", "1,5", None],
    "dob": _RAW_TIMES,
    "registered_date": [
        timestamp and timestamp.replace("202", "200") for timestamp in _RAW_TIMES
    ],
}
_JSON_CHOICES = {
    "id": [None, 17, ""],
    "age": [44.5, -0.5, "44", "44.49", "1e2", "forty", "", True, 2**31, [1]],
    "post_code": [12345, 0, {"zip": 1, "area": ["b", 2.5]}],
    "username": [None, 42, False],
    "Email": ["b@example.com"],
}
_CLEAN_TIMES = [
    "1970-01-01 00:00",
    "1970-01-01 10:00",
    "2016-11-01 00:00",
    "2016-13-01",
    "",
    None,
]
_CLEAN_CHOICES = _SHARED_CHOICES | {
    "gender": ["Male", "male", None],
    "latitude": [0.0, -0.0, 0.25, 58.21, 90.0, -90.0, 91.0, float("nan"), 1e-5, None],
    "longitude": [0.0, 8.25, 180.0, -180.0, 179.999, 181.0, None],
    "dob": _CLEAN_TIMES,
    "registered_date": _CLEAN_TIMES,
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    texts = (
        [_random_document_text(rng) for _ in range(90)]
        + MALFORMED_JSON
        + NON_PROFILE_JSON
    )
    texts += texts[:1] * 39 + [f"{texts[0]},{texts[0]}"]
    bronze_rows = _with_duplicates(
        rng, [_random_raw_profile(rng, ids=40) for _ in range(70)]
    )
    silver_rows = _with_duplicates(
        rng, [_random_clean_profile(rng, ids=22) for _ in range(60)]
    )
    customers = _with_duplicates(
        rng, silver_rows[:8] + [_random_clean_profile(rng, 8) for _ in range(70)]
    )
    trackers = rng.sample(range(-2, 130), len(customers))
    gold_rows = [
        {"customer_tracker": tracker, **row}
        for tracker, row in zip(trackers, customers)
    ]
    messages = [
        _random_message(rng, offset, rng.choice(texts)) for offset in range(0, 400, 2)
    ]
    landing_files = [
        _random_landing_file(rng, version, rng.choice(messages))
        for version in range(200)
    ]
    stage_rows = [
        staged(rng.randrange(100), None, raw=text, batch_id=rng.choice([1, 2, 5]))
        | {"file_modification_time": _random_time(rng)}
        for text in texts
    ]
    return {
        "api_responses": [
            _random_response(rng, response_id) for response_id in range(90)
        ],
        "topic_messages": _with_duplicates(rng, messages),
        "offset_commits": [
            _random_offset_commit(rng, commit_id) for commit_id in range(14)
        ],
        "landing_files": landing_files,
        "load_history": [
            _random_load_attempt(rng, load_id, rng.choice(landing_files))
            for load_id in range(160)
        ],
        "stage_records": _with_duplicates(rng, stage_rows),
        "bronze_profiles": bronze_rows,
        "silver_profiles": silver_rows,
        "gold_profiles": gold_rows,
        "export_records": _random_export_records(rng, gold_rows),
        "match_labels": [_random_match_label(rng, pair_id) for pair_id in range(120)],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 6) + rows[:1] * (len(rows) // 4)
    return rng.sample(all_rows, len(all_rows))


def _changes(rng: Random, choices: dict[str, list], probability: float) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }


def _random_time(rng: Random):
    return timestamp_at(rng.choice(SECONDS))


def _random_short_id(rng: Random, ids: int) -> str:
    return rng.choice([f"a{n:04x}" for n in range(ids)] + ["A0001", "😀ｚé 1"])


def _random_raw_profile(rng: Random, ids: int) -> dict:
    full_id = _random_short_id(rng, ids) + rng.choice(["", "-1", "-2"])
    key_fields = {"id": full_id, "username": f"user{rng.randrange(ids)}"}
    return profile(**(key_fields | _changes(rng, _RAW_CHOICES, 0.15)))


def _random_clean_profile(rng: Random, ids: int) -> dict:
    identifiers = {
        name: f"{rng.randrange(150)}@{name}" for name in ("email", "phone", "id_value")
    }
    key_fields = {
        "id": _random_short_id(rng, ids),
        "username": f"user{rng.randrange(ids)}",
    }
    return make_clean_profile(
        **(identifiers | key_fields | _changes(rng, _CLEAN_CHOICES, 0.3))
    )


def _random_document_text(rng: Random) -> str:
    document = _random_raw_profile(rng, ids=60) | _changes(rng, _JSON_CHOICES, 0.12)
    fields = [item for item in document.items() if rng.random() > 0.02]
    if rng.random() < 0.2:
        rng.shuffle(fields)
    indent = rng.choice([None, None, 2])
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5, indent=indent)


def _random_response(rng: Random, response_id: int) -> dict:
    record = make_api_record(
        **(_random_raw_profile(rng, ids=80) | _changes(rng, _JSON_CHOICES, 0.1))
    )
    record["location"] |= _changes(
        rng, {"city": EDGE_CASE_TEXTS, "state": [7], "street": [None]}, 0.1
    )
    record = {name: value for name, value in record.items() if rng.random() > 0.01}
    results = rng.choice([[record]] * 9 + [[], [None], [record, make_api_record()]])
    error_overrides = _changes(
        rng,
        {"status_code": [None, 500], "body": MALFORMED_JSON + NON_PROFILE_JSON},
        0.1,
    )
    return response(
        response_id, *results, fetched_at=_random_time(rng), **error_overrides
    )


def _random_message(rng: Random, offset: int, text: str | None) -> dict:
    payload = None if text is None else text.encode()
    if rng.random() < 0.03:
        payload = b'{"id": "a", "username": "\xff"}'
    metadata = {
        "topic_partition": rng.choice([0, 0, 0, 1, 4]),
        "published_at": _random_time(rng),
    }
    return message(offset, None, payload=payload, **metadata)


def _random_landing_file(rng: Random, version: int, source_message: dict) -> dict:
    text = (
        None
        if source_message["payload"] is None
        else source_message["payload"].decode(errors="replace")
    )
    try:
        username = json.loads(text)["username"]
    except (TypeError, ValueError, KeyError):
        username = rng.choice(["guest", "broken"])
    prefix = rng.choice(
        ["customer_details"] * 12 + ["Customer_details", "customer_details_old"]
    )
    path = f"{prefix}/{username}.json"
    return make_landing_file(
        version,
        username,
        text,
        file_path=path,
        file_modification_time=_random_time(rng),
    )


def _random_offset_commit(rng: Random, commit_id: int) -> dict:
    return {
        "commit_id": commit_id,
        "consumer_group": rng.choice(["profiles_group"] * 3 + ["Profiles_group", ""]),
        "topic_partition": rng.choice([0, 1, 7]),
        "next_offset": rng.randrange(150),
        "committed_at": timestamp_at(rng.randrange(3)),
    }


def _random_load_attempt(rng: Random, load_id: int, landing_file: dict) -> dict:
    status = rng.choice(["Loaded"] * 6 + ["Load failed", "loaded"])
    return {
        "load_id": load_id,
        **{name: value for name, value in landing_file.items() if name != "file_text"},
        "pipe_name": rng.choice(["profiles_pipe"] * 4 + ["PROFILES_PIPE", None]),
        "table_name": rng.choice(["customer_details_json_stage"] * 5 + ["other"]),
        "last_load_time": _random_time(rng),
        "load_status": status,
        "row_count": rng.choice([1, 1, 1, 0, 2]),
        "error_count": int(status != "Loaded"),
        "first_error": None,
        "batch_id": rng.randrange(1, 4),
    }


def _random_export_records(rng: Random, gold_rows: list[dict]) -> list[dict]:
    def format_csv_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return rng.choice(["\\N", ""]) if value is None else str(value)

    lines = []
    for row in rng.choices(gold_rows, k=90):
        overrides = _changes(
            rng, {"customer_tracker": [500, None], **_CLEAN_CHOICES}, 0.04
        )
        line = ",".join(map(format_csv_field, (row | overrides).values()))
        lines.append(rng.choice([line] * 12 + [line[:-1], line + ",1", "x" + line, ""]))
    return [
        {"file_name": f"part{part}.csv", "record_no": record_no, "csv_text": text}
        for part in range(3)
        for record_no, text in enumerate(
            [",".join(GOLD_SCHEMA.names), *lines[part::3]], 1
        )
    ]


def _random_match_label(rng: Random, pair_id: int) -> dict:
    tracker_a, tracker_b = rng.choices(range(-2, 130), k=2)
    is_match = rng.choice([True, False, None])
    return {
        "pair_id": pair_id,
        "tracker_a": tracker_a,
        "tracker_b": tracker_b,
        "same_person": is_match,
    }
