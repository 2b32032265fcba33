"""Parsing and formatting of phone numbers, post codes and addresses."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

from cupel.functions.responses import NULL_PLACEHOLDER
from cupel.functions.text import digits, shape


@dataclass(frozen=True)
class CountryConvention:
    """A country's calling code, trunk and international exit prefixes, and address order."""

    calling_code: str
    trunk_prefix: str
    number_first: bool
    exit_prefix: str = "00"


# Published conventions for the countries that profiles usually come from.
CONVENTIONS = {
    "Australia": CountryConvention("61", "0", True, "0011"),
    "Brazil": CountryConvention("55", "0", False),
    "Canada": CountryConvention("1", "1", True, "011"),
    "Denmark": CountryConvention("45", "", False),
    "Finland": CountryConvention("358", "0", False),
    "France": CountryConvention("33", "0", True),
    "Germany": CountryConvention("49", "0", False),
    "India": CountryConvention("91", "0", True),
    "Iran": CountryConvention("98", "0", False),
    "Ireland": CountryConvention("353", "0", True),
    "Mexico": CountryConvention("52", "", False),
    "Netherlands": CountryConvention("31", "0", False),
    "New Zealand": CountryConvention("64", "0", True),
    "Norway": CountryConvention("47", "", False),
    "Serbia": CountryConvention("381", "0", False),
    "Spain": CountryConvention("34", "", False),
    "Switzerland": CountryConvention("41", "0", False),
    "Turkey": CountryConvention("90", "0", False),
    "Ukraine": CountryConvention("380", "0", False),
    "United Kingdom": CountryConvention("44", "0", True),
    "United States": CountryConvention("1", "1", True, "011"),
}

# The digit zero in Arabic-Indic, Persian, Devanagari and full-width forms.
_NON_ASCII_ZEROS = "٠۰०０"
_EXTENSION_PATTERN = r"(?i)(?:ext\.?|x)\s*([0-9]+)\s*\z"
# Matches a trunk prefix after a calling code, as in "+44 (0)20". It is not dialled from abroad.
_TRUNK_PREFIX_PATTERN = r"\A(\s*(?:\+|0[01])[\d\s]{1,8})\(0\)"
_E164_PATTERN = r"\A\+[1-9][0-9]{6,14}\z"
_ADDRESS_PATTERN = (
    rf"(?s)\A\s*(?:(?:{NULL_PLACEHOLDER}|([0-9]\S*))\s+)?([^,\t\r\n]*)[,\s]*(.*)\z"
)


def parse_phone(phone: Column) -> dict[str, Column]:
    """Parse a phone number into ASCII digits, an extension and a leading-plus flag."""
    non_ascii_digits = "".join(
        chr(ord(zero) + n) for zero in _NON_ASCII_ZEROS for n in range(10)
    )
    text = translate(phone, non_ascii_digits, string.digits * len(_NON_ASCII_ZEROS))
    number = regexp_replace(
        regexp_replace(text, _EXTENSION_PATTERN, ""), _TRUNK_PREFIX_PATTERN, "$1"
    )
    return {
        "phone_digits": _null_if_empty(digits(number)),
        "phone_extension": _null_if_empty(regexp_extract(text, _EXTENSION_PATTERN, 1)),
        "has_plus": ltrim(phone).startswith("+"),
    }


def post_code_symbols(post_code: Column) -> Column:
    return _null_if_empty(upper(regexp_replace(post_code, "[^0-9A-Za-z]", "")))


def parse_address(address: Column) -> dict[str, Column]:
    """Extract house number, street and text after a comma or line break, normalizing whitespace."""
    house_number, street, extra = (
        _null_if_empty(
            trim(
                regexp_replace(
                    regexp_extract(address, _ADDRESS_PATTERN, group), r"\s+", " "
                )
            )
        )
        for group in (1, 2, 3)
    )
    return {
        "house_number": house_number,
        "street": nullif(street, lit(NULL_PLACEHOLDER)),
        "address_extra": extra,
    }


def compile_format_mask(mask: Column) -> Column:
    """Compile a mask such as '(999) 999' into symbol types and positions for `apply_format`."""

    def build_slot(character: Column, index: Column) -> Column:
        symbol_position = regexp_count(left(mask, index + 1), lit("[9A]"))
        return struct(
            when(character.isin("9", "A"), symbol_position).alias("symbol"),
            character.alias("filler"),
        )

    return struct(
        regexp_replace(mask, "[^9A]", "").alias("takes"),
        mask.alias("mask"),
        transform(split(mask, ""), build_slot).alias("slots"),
    )


def apply_format(raw_value: Column, symbols: Column, compiled_mask: Column) -> Column:
    """Format the digits and letters of `raw_value` with a mask; return null on a mismatch."""
    characters = transform(
        compiled_mask["slots"],
        lambda slot: coalesce(substring(symbols, slot["symbol"], 1), slot["filler"]),
    )
    return when(shape(raw_value) == compiled_mask["mask"], upper(raw_value)).when(
        shape(symbols) == compiled_mask["takes"], array_join(characters, "")
    )


def restore_leading_zero(symbols: Column, compiled_mask: Column) -> Column:
    """Restore the leading zero that a post code loses when serialized as a JSON number."""
    padded = concat(lit("0"), symbols)
    needs_padding = symbols.rlike(r"\A[1-9][0-9]*\z") & (
        shape(padded) == compiled_mask["takes"]
    )
    return when(needs_padding, padded).otherwise(symbols)


def strip_prefix(number: Column, prefix: Column) -> Column:
    return substr(
        number, when(number.startswith(prefix), length(prefix)).otherwise(0) + 1
    )


def to_e164(calling_code_and_number: Column) -> Column:
    """Format digits as an E.164 number; return null if the first digit or length is invalid."""
    return _null_if_empty(
        regexp_extract(concat(lit("+"), calling_code_and_number), _E164_PATTERN, 0)
    )


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
