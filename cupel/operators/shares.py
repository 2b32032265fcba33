"""Per-group shares, quantiles and samples, computed without a window over all of a group's rows."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    md5,
    percentile_approx,
    posexplode,
    row_number,
    substring,
    when,
)

from cupel.operators.joins import lookup_join
from cupel.operators.sequences import with_window_measures, sum_before
from cupel.sources.scratch import materialize

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000
# Sampling splits each group into 16^4 slices by hash prefix.
_SLICE_DIGITS = 4


def with_share(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add `share`: `count_col` divided by its total over all rows with the same keys."""
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    joined_df = lookup_join(counts, totals, keys, nulls_match=True)
    return joined_df.select(
        *counts.columns, (col(count_col) / col("_total")).alias("share")
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return the value at ascending rank ceiling(q * n) for each quantile q and group of n rows.

    Spark's exact percentile would hold all of a group's values in one task's memory. Instead, a
    sketch with a known rank error gives lower and upper bounds for each quantile. Clamping values
    to those bounds preserves the quantile and leaves very few distinct values to sort.
    """
    margin = 2 / _SKETCH_ACCURACY
    percentiles = [
        min(max(q + sign * margin, 0.0), 1.0)
        for q in quantiles.values()
        for sign in (-1, 1)
    ]
    group_stats = rows.groupBy(*keys).agg(
        F.count("*").alias("total"),
        percentile_approx(value, percentiles, _SKETCH_ACCURACY).alias("ends"),
    )
    joined_df = lookup_join(rows, materialize(group_stats), keys, nulls_match=True)
    # Skip clamping for small groups, where rank rounding could exceed the margin.
    bounds = when(col("total") >= _SKETCH_ACCURACY, col("ends"))
    clamped = (
        least(greatest(value, bounds[i]), bounds[i + 1])
        for i in range(0, len(percentiles), 2)
    )
    per_quantile = posexplode(array(*clamped)).alias("quantile", value)
    counts = joined_df.select(*keys, "total", per_quantile)
    counts = counts.groupBy(*counts.columns).count()
    ranked_df = with_window_measures(
        counts, [*keys, "quantile"], [value], below=sum_before(col("count"))
    )

    def get_quantile_value(index: int, quantile: Fraction) -> Column:
        is_within_rank = _is_below_fraction(col("below"), col("total"), quantile)
        return F.max(when((col("quantile") == index) & is_within_rank, col(value)))

    return ranked_df.groupBy(*keys).agg(
        *(
            get_quantile_value(i, quantile).alias(name)
            for i, (name, quantile) in enumerate(quantiles.items())
        )
    )


def stratified_sample(
    rows: DataFrame, keys: Sequence[str], unique_col: str, fraction: Fraction
) -> DataFrame:
    """Take the first ceiling(fraction * n) of each group's n rows, ordered by MD5 of `unique_col`.

    Adds n as `stratum_rows`. Counts per hash prefix identify the slices that overlap the sample,
    so only those rows are ranked, and each slice is ranked independently.
    """
    digest = md5(col(unique_col).cast("string"))
    sliced_df = rows.withColumn("_slice", substring(digest, 1, _SLICE_DIGITS))
    stratum_window = Window.partitionBy(*keys)
    slice_stats = (
        sliced_df.groupBy(*keys, "_slice")
        .count()
        .select(
            *keys,
            "_slice",
            (
                F.sum("count").over(stratum_window.orderBy("_slice")) - col("count")
            ).alias("_ahead"),
            F.sum("count").over(stratum_window).alias("stratum_rows"),
        )
    )
    preceding_count = col("_ahead")
    stratum_size = col("stratum_rows")
    sampled_slices = slice_stats.where(
        _is_below_fraction(preceding_count, stratum_size, fraction)
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(digest, unique_col)
    )
    return (
        lookup_join(
            sliced_df, sampled_slices, [*keys, "_slice"], "inner", nulls_match=True
        )
        .withColumn("_ahead", preceding_count + rank_in_slice - 1)
        .where(_is_below_fraction(preceding_count, stratum_size, fraction))
        .drop("_slice", "_ahead")
    )


def _is_below_fraction(count: Column, total: Column, fraction: Fraction) -> Column:
    return count * fraction.denominator < total * fraction.numerator
