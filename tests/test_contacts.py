"""Tests for per-country contact standardization. Phone numbers and addresses are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from cupel.analytics.contacts import contact_standardization, standardize_contacts
from cupel.schemas import BRONZE_SCHEMA
from cupel.sources.lake import read_table
from tests.support import to_multiset, frame, profile, records, read_stored_rows

GERMAN_CONTACT = {
    "country": "Germany, Hessen, Kassel",
    "phone": "0561-000111",
    "post_code": "34117",
}
CANADIAN_CONTACT = {
    "country": "Canada, Yukon, Faro",
    "phone": "(555) 010-0100",
    "post_code": "Y0B 1K0",
}


def standardize_values(
    spark, base_contact: dict, column: str, values: list, *output_columns: str
) -> list[tuple]:
    base_rows = [profile(**base_contact, id=f"usual{n}") for n in range(3)]
    case_rows = [
        profile(**base_contact | {column: value, "id": str(n)})
        for n, value in enumerate(values)
    ]
    result_df = (
        standardize_contacts(frame(spark, base_rows + case_rows, BRONZE_SCHEMA))
        .orderBy("id")
        .select(*output_columns)
    )
    return [tuple(row.values()) for row in records(result_df)[: len(values)]]


def test_phones_use_country_format_and_calling_code(spark):
    values = ["(0561) 000 222 ext. 7", "٠٥٦١٠٠٠٢٢٢", "+33 1 00 00 00 00", "12", "n/a"]
    output_columns = ("phone_standard", "phone_e164", "phone_extension", "phone_status")
    assert standardize_values(
        spark, GERMAN_CONTACT, "phone", values, *output_columns
    ) == [
        ("0561-000222", "+49561000222", "7", "reformatted"),
        ("0561-000222", "+49561000222", None, "reformatted"),
        (None, "+33100000000", None, "international"),
        (None, None, None, "irregular"),
        (None, None, None, "missing"),
    ]


def test_e164_strips_exit_and_trunk_prefixes_and_is_null_for_irregular_numbers(spark):
    uk_contact = {"country": "United Kingdom, Kent, Deal", "phone": "020 7946 0001"}
    values = ["020 7946 0002", "0044 20 7946 0003", "+44 (0)20 7946 0004"]
    values += ["7946 0005", "+044 1234567"]
    actual = standardize_values(
        spark, uk_contact, "phone", values, "phone_e164", "phone_status"
    )
    assert actual == [
        ("+442079460002", "standard"),
        ("+442079460003", "international"),
        ("+442079460004", "international"),
        (None, "irregular"),
        (None, "irregular"),
    ]


@pytest.mark.parametrize(
    ("others", "expected"),
    [
        ([f"+999 61 000 20{n}" for n in range(6)], "+99961000222"),
        ([f"+999 61 000 20{n}" for n in range(4)] * 9, None),
        ([f"+99{n % 2} 61 000 2{n:02d}" for n in range(20)], None),
        ([f"+1 555 010 020{n}" for n in range(6)], None),
    ],
    ids=["agreeing", "too few", "divided", "of another length"],
)
def test_calling_code_is_inferred_only_from_consistent_numbers(spark, others, expected):
    unknown_country_contact = {"country": "Verania, North, Olm", "phone": "061-000111"}
    values = ["061-000222"] * 40 + others
    assert standardize_values(
        spark, unknown_country_contact, "phone", values, "phone_e164"
    )[0] == (expected,)


def test_post_codes_use_country_format(spark):
    values = ["Y1A 2B3", " y1a-2b3", "12345", ""]
    output_columns = ("post_code_standard", "post_code_status")
    assert standardize_values(
        spark, CANADIAN_CONTACT, "post_code", values, *output_columns
    ) == [
        ("Y1A 2B3", "standard"),
        ("Y1A 2B3", "reformatted"),
        (None, "irregular"),
        (None, "missing"),
    ]


def test_restores_leading_zero_of_numeric_post_code(spark):
    actual = standardize_values(
        spark, GERMAN_CONTACT, "post_code", ["1067", "67"], "post_code_standard"
    )
    assert actual == [("01067",), (None,)]


def test_house_number_position_follows_country_format(spark):
    values = [
        " 7a  Lindenweg ",
        "None Lindenweg",
        "7 Lindenweg\nHinterhaus",
        "None None",
    ]
    assert standardize_values(
        spark, GERMAN_CONTACT, "address", values, "address_standard"
    ) == [
        ("Lindenweg 7a",),
        ("Lindenweg",),
        ("Lindenweg 7, Hinterhaus",),
        (None,),
    ]
    assert standardize_values(
        spark, CANADIAN_CONTACT, "address", ["7  Elm"], "address_standard"
    ) == [("7 Elm",)]


@pytest.mark.parametrize("tables", ["given_dir", "odd_dir", "empty_dir"])
def test_preserves_row_count_and_phone_digits(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = records(contact_standardization(spark, data_dir))
    assert len(rows) == len(read_stored_rows(data_dir, "bronze_profiles"))
    for row in (row for row in rows if row["phone_standard"]):
        standardized = row["phone_standard"] + (row["phone_extension"] or "")
        input_digits, output_digits = (
            [int(d) for d in re.findall(r"\d", t)] for t in (row["phone"], standardized)
        )
        assert input_digits == output_digits


def test_phone_standardization_covers_most_rows_and_is_idempotent(spark, given_dir):
    bronze_df = read_table(spark, given_dir, "bronze_profiles")
    standardized_df = standardize_contacts(bronze_df).where(
        col("phone_standard").isNotNull()
    )
    rerun_input_df = standardized_df.select(
        *("id", "username", "address", "post_code"),
        col("country_name").alias("country"),
        col("phone_standard").alias("phone"),
    )
    [(status, count)] = to_multiset(
        standardize_contacts(rerun_input_df).select("phone_status")
    ).items()
    assert status == ("standard",) and count > 0.85 * bronze_df.count()
