"""Fixed-size hashes for comparing entire rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, unhex
from pyspark.sql.types import StructField, StructType

from cupel.schemas import DOUBLE, TEXT


def row_fingerprint(schema: StructType) -> Column:
    """Hash the columns in `schema` with SHA-256, so comparisons shuffle only 32 bytes per row.

    Rows get the same fingerprint if all columns match, where null equals null, NaN equals NaN,
    and -0.0 equals 0.0.
    """
    return unhex(
        sha2(expr(f"concat_ws(',', {', '.join(map(_serialize_field, schema))})"), 256)
    )


def _serialize_field(field: StructField) -> str:
    """Build SQL to serialize a field, length-prefixing strings to keep boundaries unambiguous."""
    quoted_name = f"`{field.name}`"
    if field.dataType == TEXT:
        return f"coalesce(string(octet_length({quoted_name})), ''), {quoted_name}"
    return f"coalesce(string({quoted_name}{' + 0d' if field.dataType == DOUBLE else ''}), '')"
