"""Strict parsing of individual CSV records.

`from_csv` repairs malformed input, such as an unclosed quote, so it cannot distinguish a truncated
record from a complete one. This module validates each record's format before parsing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from cupel.functions.cleaning import decimal_number
from cupel.functions.reuse import eval_once
from cupel.schemas import DOUBLE, TEXT

NULL_MARKER = "\\N"

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_CELLS_COLUMN = "_cells"


def with_csv_columns(df: DataFrame, record_col: str, schema: StructType) -> DataFrame:
    """Parse `record_col` into the columns of `schema`, reporting any parse error in `fault`.

    Quotes within a quoted field are escaped by doubling; backslash is not an escape character.
    `\\N` and unquoted empty fields are null; a quoted empty field is an empty string.
    """
    terminated_record = concat(col(record_col), lit(","))
    is_well_formed = terminated_record.rlike(
        rf"\A(?:{_CELL_PATTERN},){{{len(schema)}}}\z"
    )
    cells = transform(
        regexp_extract_all(terminated_record, lit(rf"\G({_CELL_PATTERN}),"), 1),
        _unquote_cell,
    )
    cells_df = df.withColumn(_CELLS_COLUMN, eval_once(when(is_well_formed, cells)))

    values = {}
    errors = [when(col(_CELLS_COLUMN).isNull(), "malformed record")]
    for index, field in enumerate(schema):
        cell = col(_CELLS_COLUMN)[index]
        values[field.name] = value = _cast_cell(cell, field.dataType)
        if field.dataType != TEXT:
            errors.append(
                when(cell.isNotNull() & value.isNull(), f"unreadable {field.name}")
            )
    return cells_df.withColumns({**values, "fault": coalesce(*errors)}).drop(
        _CELLS_COLUMN
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    is_null = cell.isin("", NULL_MARKER, f'"{NULL_MARKER}"')
    return when(is_null, None).when(cell.startswith('"'), unquoted).otherwise(cell)


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return cell
    if data_type == DOUBLE:
        return decimal_number(cell)
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))
