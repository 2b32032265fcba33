"""The staging table: one row per loaded file, with its JSON document as a string in `raw`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cupel.functions.documents import with_json_fields

# Sort order of a profile's staged versions, oldest first.
STAGE_ORDER = ("file_modification_time", "version_id", "raw")


def staged_fields(stage: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given JSON fields to the staged rows as string columns."""
    return with_json_fields(stage, "raw", field_names)
