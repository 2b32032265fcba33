"""Skew-tolerant many-to-one joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit

from cupel.sources.scratch import materialize


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation by key can replace a full outer join and avoids task skew.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup table that has few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small enough. Otherwise it splits
    skewed partitions of `rows`, but only if both sides come directly from a shuffle, which is not
    true of a table just aggregated by the join keys. Null-safe equality partitions by expressions
    other than the bare keys, so each side gets its own shuffle and the skew join optimization
    applies.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(right_keys)
    if not nulls_match:
        for right_key in right_keys.values():
            lookup_df = lookup_df.where(col(right_key).isNotNull())
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(lookup_df, join_conditions, how).drop(*right_keys.values())


def semi_join(
    rows: DataFrame, known: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose keys exist in `known`."""
    return lookup_join(
        rows, known.select(*keys).distinct(), keys, "left_semi", nulls_match=nulls_match
    )


def without_known_keys(
    rows: DataFrame, known: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose keys do not exist in `known` (left anti-join)."""
    return lookup_join(
        rows, known.select(*keys).distinct(), keys, "left_anti", nulls_match=nulls_match
    )


def anti_join_stored(
    rows: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join an incremental batch against its target table, like `without_known_keys`.

    Spark underestimates the size of a single column of a wide table, and would broadcast the keys
    of all earlier batches for each new one. Instead, the key intersection is computed eagerly by
    shuffling only the keys, and `rows` is joined against that intersection.
    """
    all_keys = union_by_name(
        rows.select(*keys), stored_df.select(*keys, lit(True).alias("_stored"))
    )
    is_in_both = bool_or(isnull("_stored")) & bool_or("_stored")
    shared_keys = (
        all_keys.groupBy(*keys)
        .agg(is_in_both.alias("_shared"))
        .where("_shared")
        .select(*keys)
    )
    return lookup_join(rows, materialize(shared_keys), keys, "left_anti")


def filter_to_key_range(rows: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is between the minimum and maximum key of `batch_df`.

    The bounds are collected first, because both are pushed down to the scan only as literals. If
    the table is appended in key order, a small batch then reads only a small part of it.
    """
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return rows.where(col(key).between(min_key, max_key))


def flag_known_keys(
    rows: DataFrame,
    known: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's keys exist in `known`."""
    known_keys = known.select(*keys).distinct().withColumn(flag_col, lit(True))
    flagged_df = lookup_join(rows, known_keys, keys, nulls_match=nulls_match)
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def filter_not_in(rows: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that satisfy `key NOT IN (SELECT key FROM target_df)`.

    Spark executes a literal NOT IN by broadcasting the whole target, regardless of size. This uses
    a regular anti-join and two EXISTS subqueries instead.
    """
    return without_known_keys(
        rows.where(not_in_null_condition(target_df, key)), target_df, [key]
    )


def not_in_null_condition(target_df: DataFrame, key: str) -> Column:
    """Return the predicate that gives an anti-join the null semantics of NOT IN.

    All rows pass if the target is empty, and none pass if it contains a null key. Otherwise only
    rows with a non-null key pass.
    """
    target_keys = target_df.select(key)
    has_null_key = target_keys.where(col(key).isNull()).exists()
    return ~has_null_key & (col(key).isNotNull() | ~target_keys.exists())
