"""Column helpers that let operators work on DataFrames with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, make_valid_utf8


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(name)), lit(""))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of `struct_expr` as columns, replacing any columns with the same names.

    The struct is evaluated once per row, regardless of how many downstream steps use its fields.
    """
    fields = inline(array(struct_expr))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
