"""Tests for the bronze and silver cleaning rules. All values are synthetic."""

from __future__ import annotations

import pytest

from cupel.plans.bronze import extract_profiles
from cupel.plans.silver import clean_profiles
from cupel.schemas import BRONZE_SCHEMA, STAGE_SCHEMA
from tests.support import make_clean_profile, frame, profile, records, staged

REJECTED = object()
SILVER_CASES = {
    "id": {
        "abcdef": "abcde",
        "ab": "ab",
        "😀😀😀😀😀😀": "😀😀😀😀😀",
        "": "",
        None: None,
    },
    "gender": {
        "male": "Male",
        "female": "Female",
        "MALE": "MALE",
        " male": " male",
        None: None,
    },
    "email": {
        "example.com@example.com": "yahoo.com@yahoo.com",
        "a@exampleXcom": "a@exampleXcom",
    },
    "id_name": {"": "NULL", " ": " ", None: None},
    "id_value": {"": "", None: None},
    "phone": {
        "(555) 123-4567": "+15551234567",
        "016977 78911": "01697778911",
        "abc": "",
        "٥٥٥ 12": "12",
        None: None,
    },
    "latitude": {
        "-40.3229": -40.3229,
        "+1e2": 100.0,
        None: None,
        **dict.fromkeys(
            ["", " 1", "1\n", "1d", "NaN", "Infinity", "1,5", "0x10"], REJECTED
        ),
    },
    "dob": {
        "2020-01-01T10:00:00+05:00": "2020-01-01 10:00",
        "2020-02-29T23:59:59.9999999Z": "2020-02-29 23:59",
        "1500-01-01T00:00:00": "1500-01-01 00:00",
        None: None,
        **dict.fromkeys(["", "2020-01-01", "2020-01-01 10:00:00"], REJECTED),
        **dict.fromkeys(["2021-02-29T10:00:00Z", "2020-01-01T24:00:00Z"], REJECTED),
        "1990-05-06T07: 08: 09.100Z": REJECTED,
    },
}


def test_cleans_valid_profile(spark):
    cleaned = records(clean_profiles(frame(spark, [profile()], BRONZE_SCHEMA)))
    assert cleaned == [make_clean_profile(rejection=None)]


@pytest.mark.parametrize("column", SILVER_CASES)
def test_silver_cleaning_rule(spark, column):
    cases = SILVER_CASES[column]
    rows = records(
        clean_profiles(
            frame(spark, [profile(**{column: v}) for v in cases], BRONZE_SCHEMA)
        )
    )
    assert [REJECTED if row["rejection"] else row[column] for row in rows] == list(
        cases.values()
    )
    assert {row["rejection"]["reason"] for row in rows if row["rejection"]} <= {
        f"unreadable {column}"
    }


def test_ages_are_rounded_half_away_from_zero_or_flagged(spark):
    cases = [
        *[
            (44, 44),
            (44.5, 45),
            (-44.5, -45),
            ("44.49", 44),
            ("+007", 7),
            (1e-7, 0),
            (None, None),
        ],
        *[(2**31 - 1, 2**31 - 1), ("0.49999999999999999999", 0)],
        *(
            (age, REJECTED)
            for age in (2**31, 2**31 - 0.5, 1e300, "1e2", " 44", "", True, [44])
        ),
    ]
    stage_df = frame(
        spark, [staged(1, profile(age=age)) for age, _ in cases], STAGE_SCHEMA
    )
    ages = [
        REJECTED if row["bad_age"] else row["age"]
        for row in records(extract_profiles(stage_df))
    ]
    assert ages == [expected for _, expected in cases]
