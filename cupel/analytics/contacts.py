"""Standardize phone numbers, post codes and addresses by country.

Silver prefixes every ten-digit phone number with +1, regardless of country. This module instead
uses the country of residence, inferring its phone and post code formats from the profiles. A
calling code is added only when the number matches its country's format and the code is either
published or agreed on by that country's international numbers. The standardized phone number
contains only the input digits.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract,
    struct,
    trim,
    when,
)

from cupel.functions import contacts
from cupel.functions.places import country_name
from cupel.functions.text import shape
from cupel.operators.joins import lookup_join
from cupel.schemas import BOOLEAN, TEXT, schema_of
from cupel.sources.frames import create_small_df
from cupel.sources.lake import read_table
from cupel.sources.scratch import materialize

_FORMATTED_COLUMNS = ("phone", "post_code")
_CONVENTIONS_SCHEMA = schema_of(
    country_name=TEXT,
    calling_code=TEXT,
    trunk_prefix=TEXT,
    number_first=BOOLEAN,
    exit_prefix=TEXT,
)
# Minimum count and fraction of phone numbers that must agree to infer a calling code.
_MIN_VOTES = 5
_MIN_AGREEMENT_RATIO = 0.8


def infer_formats(profiles: DataFrame) -> DataFrame:
    """Infer the most common phone and post code format for each country.

    Duplicate profiles are counted once.
    """
    deduplicated = profiles.select(
        "id", country_name().alias("country_name"), *_FORMATTED_COLUMNS
    ).distinct()
    unpivoted = deduplicated.unpivot(
        "country_name", _FORMATTED_COLUMNS, "column", "value"
    )
    mask_counts = unpivoted.groupBy(
        "country_name", "column", shape(trim("value")).alias("mask")
    ).count()
    digit_masks = mask_counts.where(col("mask").contains("9"))
    sort_key = struct(-col("count"), "mask")
    mode_exprs = (
        F.min(when(col("column") == name, sort_key))["mask"].alias(name)
        for name in _FORMATTED_COLUMNS
    )
    top_masks = digit_masks.groupBy("country_name").agg(*mode_exprs)
    format_exprs = (
        contacts.compile_format_mask(col(name)).alias(f"{name}_layout")
        for name in _FORMATTED_COLUMNS
    )
    return top_masks.select("country_name", *format_exprs)


def infer_calling_codes(profiles: DataFrame, formats: DataFrame) -> DataFrame:
    """Infer `learned_code` and `learned_trunk` for countries with a clear majority vote.

    Each distinct number with a delimited calling code votes for that code if its remaining digits
    match the national number length, or are one short because the trunk prefix is omitted.
    """
    phone_parts = contacts.parse_phone(col("phone"))
    calling_code = regexp_extract("phone", r"\A\s*\+([1-9][0-9]{0,2})[ (.-]", 1)
    international_numbers = profiles.where(phone_parts["has_plus"]).select(
        country_name().alias("country_name"),
        calling_code.alias("learned_code"),
        contacts.strip_prefix(phone_parts["phone_digits"], calling_code).alias("rest"),
    )
    length_diff = length("phone_layout.takes") - length("rest")
    trunk_prefix = when(length_diff == 0, "").when(length_diff == 1, "0")
    is_valid = (col("learned_code") != "") & ~col("rest").startswith("0")
    by_candidate = lookup_join(
        international_numbers.distinct(), formats, ["country_name"]
    ).groupBy(
        "country_name",
        "learned_code",
        when(is_valid, trunk_prefix).alias("learned_trunk"),
    )
    top_candidate = F.max(struct("count", "learned_code", "learned_trunk")).alias(
        "leading"
    )
    vote_counts = (
        by_candidate.count()
        .groupBy("country_name")
        .agg(top_candidate, F.sum("count").alias("votes"))
    )
    required_votes = greatest(lit(_MIN_VOTES), _MIN_AGREEMENT_RATIO * col("votes"))
    accepted_codes = vote_counts.select("country_name", "leading.*", "votes").where(
        col("count") >= required_votes
    )
    return accepted_codes.select(
        "country_name", "learned_code", "learned_trunk"
    ).dropna()


def standardize_contacts(
    profiles: DataFrame,
    conventions: Mapping[str, contacts.CountryConvention] = contacts.CONVENTIONS,
) -> DataFrame:
    """Return one row per input row with the original and standardized contacts and their status.

    The status is `standard`, `reformatted`, `international` (phones only), `irregular` for a value
    that does not match its country's format, or `missing`.
    """
    convention_rows = [
        {"country_name": name, **asdict(convention)}
        for name, convention in conventions.items()
    ]
    formats = materialize(infer_formats(profiles))
    country_lookup = formats.join(
        infer_calling_codes(profiles, formats), "country_name", "left"
    ).join(
        create_small_df(profiles.sparkSession, convention_rows, _CONVENTIONS_SCHEMA),
        "country_name",
        "left",
    )
    with_country = profiles.withColumn("country_name", country_name())
    parsed = lookup_join(
        with_country, materialize(country_lookup), ["country_name"]
    ).withColumns(
        {
            **contacts.parse_phone(col("phone")),
            **contacts.parse_address(col("address")),
            "post_code_symbols": contacts.post_code_symbols(col("post_code")),
        }
    )
    phone_digits = col("phone_digits")
    phone_format = col("phone_layout")
    post_code_format = col("post_code_layout")
    plus_prefix_matches = col("has_plus") == phone_format["mask"].startswith("+")
    formatted_phone = contacts.apply_format(col("phone"), phone_digits, phone_format)
    standardized = parsed.withColumns(
        {
            "phone_standard": when(plus_prefix_matches, formatted_phone),
            "post_code_standard": contacts.apply_format(
                col("post_code"),
                contacts.restore_leading_zero(
                    col("post_code_symbols"), post_code_format
                ),
                post_code_format,
            ),
        }
    )
    standardized = standardized.withColumn("phone_e164", _international_number())
    is_international = col("phone_standard").isNull() & col("phone_e164").isNotNull()
    phone_status = when(is_international, "international")
    return standardized.select(
        *("id", "username", "country_name"),
        *("phone", "phone_standard", "phone_e164", "phone_extension"),
        phone_status.otherwise(_standardization_status("phone", "phone_digits")).alias(
            "phone_status"
        ),
        *("post_code", "post_code_standard"),
        _standardization_status("post_code", "post_code_symbols").alias(
            "post_code_status"
        ),
        *("address", "house_number", "street", "address_extra"),
        _address_line().alias("address_standard"),
    )


def _international_number() -> Column:
    """Build the E.164 number, preserving any existing calling code.

    A calling code is added only to national numbers that match the country's format.
    """
    phone_digits = col("phone_digits")
    exit_prefix = col("exit_prefix")
    calling_code = coalesce("calling_code", "learned_code")
    national_number = contacts.strip_prefix(
        phone_digits, coalesce("trunk_prefix", "learned_trunk")
    )
    is_valid_national = col("phone_standard").isNotNull() & ~national_number.startswith(
        "0"
    )
    return contacts.to_e164(
        when(col("has_plus"), phone_digits)
        .when(
            phone_digits.startswith(exit_prefix),
            contacts.strip_prefix(phone_digits, exit_prefix),
        )
        .when(is_valid_national, concat(calling_code, national_number))
    )


def _standardization_status(column: str, parsed_column: str) -> Column:
    standardized = col(f"{column}_standard")
    return (
        when(col(parsed_column).isNull(), "missing")
        .when(standardized.isNull(), "irregular")
        .when(standardized == col(column), "standard")
        .otherwise("reformatted")
    )


def _address_line() -> Column:
    street_first = concat_ws(" ", "street", "house_number")
    number_first = concat_ws(" ", "house_number", "street")
    line = when(~col("number_first"), street_first).otherwise(number_first)
    return when(col("street").isNotNull(), concat_ws(", ", line, "address_extra"))


def contact_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize bronze phone numbers, post codes and addresses by country."""
    return standardize_contacts(read_table(spark, data_dir, "bronze_profiles"))
