"""Skew-tolerant window functions that split hot keys across tasks.

Sampling identifies the hot keys and the boundaries that split their rows into consecutive slices.
The window then runs per key and slice in one shuffle, and each slice's results are merged with
summaries of the other slices. Sampling affects only how balanced the slices are, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cupel.functions.reuse import let, eval_once
from cupel.functions.times import JSON_TIMESTAMP_OPTIONS
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize, materialize_with_count

HOT_KEY_SETTING = "spark.cupel.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32

_ROW = "_row"
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    `scan` applies the function to `value` over a window. `summarize` reduces a slice's values,
    given their positions, to the single value that other slices need. `merge` combines the
    within-slice result with the cross-slice result.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's value (lag). Wrap nullable values in a struct."""
    return WindowMeasure(value, lambda v, w: lag(v).over(w), max_by, coalesce)


def following(value: Column) -> WindowMeasure:
    """Return a measure for the next row's value (lead). Wrap nullable values in a struct."""
    return WindowMeasure(value, lambda v, w: lead(v).over(w), min_by, coalesce)


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows, which is 0 for the first row."""
    return _preceding_rows_measure(
        value, F.sum, lambda a, b: a + coalesce(b, lit(0)), first=lit(0)
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null value over all preceding rows."""
    return _preceding_rows_measure(value, F.max, greatest, first=lit(None))


def min_before(value: Column) -> WindowMeasure:
    """Return a measure for the minimum non-null value over all preceding rows."""
    return _preceding_rows_measure(value, F.min, least, first=lit(None))


def _preceding_rows_measure(
    value: Column,
    agg_func: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    first: Column,
) -> WindowMeasure:
    def scan(values: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(agg_func(values).over(preceding_window), first)

    return WindowMeasure(value, scan, lambda values, _position: agg_func(values), merge)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted by `order` ascending."""
    return KeyedSequences.of(rows, keys, order).add(**measures).frame()


@dataclass(frozen=True)
class KeyedSequences:
    """Rows ordered within each key, for chaining window measures and filters in one shuffle."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedSequences:
        """Create sequences for an arbitrary sort order.

        A materialized row ID breaks ties, so identical rows can also be split across slices. The
        slice size is a quarter of a shuffle partition, but at least `spark.cupel.hotKeyRows`.
        Keys with more rows than that are treated as hot.
        """
        materialized_df, row_count = materialize_with_count(
            rows.withColumn(_ROW, monotonically_increasing_id())
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        size = max(
            row_count // (num_partitions * _SLICES_PER_PARTITION),
            _get_hot_key_threshold(rows),
        )
        sequences = cls(materialized_df, keys, [*order, _ROW])
        return sequences._sliced(size) if row_count > size else sequences

    @classmethod
    def numbered(
        cls, rows: DataFrame, keys: Sequence[str], number: str
    ) -> KeyedSequences:
        """Create sequences ordered and range-sliced by an integer `number` that is unique per key."""
        sliced_df = rows.withColumn(
            _SLICE, expr(f"`{number}` DIV {_get_hot_key_threshold(rows)}")
        )
        return cls(sliced_df, keys, [number])

    def add(self, **measures: WindowMeasure) -> KeyedSequences:
        if _SLICE not in self.rows.columns:
            return replace(self, rows=self._scanned(self.keys, measures))
        slice_keys = [*self.keys, _SLICE]
        partial_df = self._scanned(slice_keys, measures)
        joined_df = lookup_join(
            partial_df, self._across_slices(measures), slice_keys, nulls_match=True
        )
        merged_cols = {
            name: m.merge(col(name), col(f"_{name}")) for name, m in measures.items()
        }
        return replace(
            self, rows=joined_df.withColumns(merged_cols).select(*partial_df.columns)
        )

    def where(self, condition: Column) -> KeyedSequences:
        return replace(self, rows=self.rows.where(condition))

    def frame(self) -> DataFrame:
        return self.rows.drop(_ROW, _SLICE)

    def _scanned(
        self, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        window_cols = {name: m.scan(m.value, window) for name, m in measures.items()}
        return self.rows.withColumns(window_cols)

    def _across_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute, for each slice, the contribution of its key's other slices as `_<measure>`."""
        position = struct(*self.order)
        slices = self.rows.where(col(_SLICE).isNotNull()).groupBy(*self.keys, _SLICE)
        summaries = slices.agg(
            *(
                m.summarize(m.value, position).alias(f"_{name}")
                for name, m in measures.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        window_cols = {
            f"_{name}": m.scan(col(f"_{name}"), window) for name, m in measures.items()
        }
        return materialize(summaries.withColumns(window_cols))

    def _sliced(self, size: int) -> KeyedSequences:
        """Assign slice IDs for keys with more than `size` rows. Collects one row per slice."""
        key_hash = xxhash64(*self.keys)
        position = struct(key_hash.alias("_key"), *self.order)
        samples_per_slice = min(size, _SAMPLES_PER_SLICE)
        sample_df = self.rows.select(position.alias("cut")).sample(
            samples_per_slice / size, seed=0
        )
        row_number = F.row_number().over(Window.partitionBy("cut._key").orderBy("cut"))
        boundary_df = sample_df.withColumn("place", row_number).where(
            col("place") % samples_per_slice == 0
        )
        boundary_rows = boundary_df.select(
            "cut._key", to_json("cut", JSON_TIMESTAMP_OPTIONS)
        ).collect()
        if not boundary_rows:
            return self
        hot_keys, boundaries = zip(*boundary_rows)
        schema = ArrayType(sample_df.schema["cut"].dataType)
        boundary_array = sort_array(
            from_json(lit(f"[{','.join(boundaries)}]"), schema, JSON_TIMESTAMP_OPTIONS)
        )
        slice_id = let(
            position, lambda pos: _bisect(boundary_array, len(boundaries), pos)
        )
        sliced_df = self.rows.withColumn(
            _SLICE, eval_once(when(key_hash.isin(set(hot_keys)), slice_id))
        )
        return replace(self, rows=sliced_df)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def _bisect(boundaries: Column, num_boundaries: int, position: Column) -> Column:
    """Count the sorted `boundaries` that are at or below `position`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= position, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(num_boundaries.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
