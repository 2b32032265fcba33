"""String expression helpers. Only ASCII characters count as digits and letters."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, translate, trim


def texts(names: Iterable[str]) -> Column:
    """Build a string array literal in a single JVM call instead of one call per name."""
    return expr(f"array({', '.join(map(repr, names))})")


def digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def is_not_blank(text: Column) -> Column:
    """Check that the text is not null, empty or all spaces."""
    return text.isNotNull() & (trim(text) != "")


def shape(text: Column) -> Column:
    """Return the text's format mask, replacing each digit with 9 and each letter with A."""
    mask_chars = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, mask_chars)
