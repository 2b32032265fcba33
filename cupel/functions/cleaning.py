"""Value cleaning and conversion rules for the bronze and silver layers.

Conversions return null for unparseable text; `unreadable` distinguishes that from a null input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    replace,
    substring,
    when,
)

from cupel.functions.reuse import eval_each_once
from cupel.functions.text import digits

# Constants for the silver rules: key length, gender mapping, email domain and its replacement,
# the placeholder for a missing identity document, and the phone prefix rule.
SHORT_ID_LENGTH = 5
GENDERS = {"male": "Male", "female": "Female"}
PLACEHOLDER_DOMAIN = "example.com"
REPLACEMENT_DOMAIN = "yahoo.com"
NO_DOCUMENT = "NULL"
PREFIXED_PHONE_DIGITS = 10
PHONE_PREFIX = "+1"

VALID_AGE_RANGE = (0, 120)
VALID_PHONE_LENGTH_RANGE = (7, 15)

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_DECIMAL_TO_TENTHS_PATTERN = r"\A([+-]?[0-9]++(?:\.[0-9])?)[0-9]*\z"
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = rf"\A\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse_age(text: Column, is_json_number: Column) -> Column:
    """Parse an age, rounding half away from zero. Only JSON numbers may have an exponent."""
    decimal_text = regexp_extract(text, _DECIMAL_TO_TENTHS_PATTERN, 1)
    return (
        when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
        .when(
            decimal_text != "",
            F.round(decimal_text.try_cast("decimal(18, 1)")).try_cast("int"),
        )
        .when(is_json_number, F.round(text.try_cast("double")).try_cast("int"))
    )


def short_id(full_id: Column, length: int = SHORT_ID_LENGTH) -> Column:
    return substring(full_id, 1, length)


def standardize_gender(gender: Column) -> Column:
    return coalesce(
        *(when(gender == raw, clean) for raw, clean in GENDERS.items()), gender
    )


def replace_email_domain(email: Column) -> Column:
    return replace(email, lit(PLACEHOLDER_DOMAIN), lit(REPLACEMENT_DOMAIN))


def standardize_document_type(
    id_name: Column, placeholder: str | None = NO_DOCUMENT
) -> Column:
    return when(id_name == "", lit(placeholder)).otherwise(id_name)


def normalize_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number and prepend `PHONE_PREFIX` if ten digits remain."""
    phone_digits = digits(phone)
    prefix = when(
        F.length(phone_digits) == PREFIXED_PHONE_DIGITS, PHONE_PREFIX
    ).otherwise("")
    return concat(prefix, phone_digits)


def decimal_number(text: Column) -> Column:
    """Parse decimal text as a double. Unlike a plain cast, reject padding, 'NaN' and '1d'."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def wall_clock_minute(text: Column) -> Column:
    """Format an ISO 8601 timestamp as 'yyyy-MM-dd HH:mm'. The offset is dropped, not applied."""
    date_part = substring(text, 1, 10)
    time_part = substring(text, 12, 5)
    is_valid = (
        text.rlike(_ISO_TIMESTAMP_PATTERN) & date_part.try_cast("date").isNotNull()
    )
    return when(is_valid, concat_ws(" ", date_part, time_part))


# Silver conversions that can fail, keyed by column name.
CONVERSIONS = {
    "latitude": decimal_number,
    "longitude": decimal_number,
    "dob": wall_clock_minute,
    "registered_date": wall_clock_minute,
}


def with_conversions(bronze_df: DataFrame) -> DataFrame:
    """Add the converted columns used by `unreadable`, `conversion_error` and `silver_values`."""
    converted_cols = (
        convert(col(name)).alias(f"_{name}") for name, convert in CONVERSIONS.items()
    )
    return bronze_df.select("*", eval_each_once(*converted_cols))


def unreadable(name: str) -> Column:
    """Check whether the bronze column `name` has a non-null value that failed conversion."""
    return expr(f"{name} IS NOT NULL AND _{name} IS NULL")


def conversion_error() -> Column:
    """Return the first conversion error for a bronze row, or null if there is none."""
    return coalesce(
        *(when(unreadable(name), f"unreadable {name}") for name in CONVERSIONS)
    )


def silver_values(
    document_placeholder: str | None = NO_DOCUMENT, id_length: int = SHORT_ID_LENGTH
) -> dict[str, Column]:
    """Return expressions over a bronze row for the columns that the silver layer transforms."""
    return {
        "id": short_id(col("id"), id_length),
        "gender": standardize_gender(col("gender")),
        "email": replace_email_domain(col("email")),
        "id_name": standardize_document_type(col("id_name"), document_placeholder),
        "phone": normalize_phone(col("phone")),
        **{name: col(f"_{name}") for name in CONVERSIONS},
    }
