"""Expressions for the personal identifiers in a cleaned profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, length, substring, when

from cupel.functions.cleaning import NO_DOCUMENT
from cupel.functions.text import normalize_text, is_not_blank


def birth_date() -> Column:
    return substring("dob", 1, 10)


def identifiers() -> dict[str, Column]:
    """Return match keys for email, phone and identity document; null if blank or missing."""
    email, phone, document_type, document_number = map(
        col, ("email", "phone", "id_name", "id_value")
    )
    has_document = (
        is_not_blank(document_type)
        & (document_type != NO_DOCUMENT)
        & is_not_blank(document_number)
    )
    return {
        "email": when(is_not_blank(email), normalize_text(email)),
        "phone": when(is_not_blank(phone), phone),
        "document": when(
            has_document,
            concat_ws(":", length(document_type), document_type, document_number),
        ),
    }
