"""Deduplication to the latest or earliest row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order` for each key, plus any extra per-key aggregates.

    This uses an aggregation instead of a window: each task shuffles one candidate per key, so a
    hot key with a third of the rows costs no more than any other.
    """
    return _select_row_per_key(F.max, rows, keys, order, extra_aggs)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Like `latest_per_key`, but return the row with the smallest `order`."""
    return _select_row_per_key(F.min, rows, keys, order, extra_aggs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    selected_row = agg_func(struct(*order, *other_cols)).alias("_chosen")
    deduplicated_df = rows.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return deduplicated_df.select(*keys, "_chosen.*", *extra_aggs).select(
        *rows.columns, *extra_aggs
    )
