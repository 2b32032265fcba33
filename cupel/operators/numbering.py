"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from cupel.session import default_settings
from cupel.sources.frames import create_small_df
from cupel.sources.scratch import materialize

CHUNK = "_chunk"
POSITION = "_place"
_SOURCE_PARTITION = "_origin"
_SAMPLED_KEYS = 100_000
_SAMPLED_KEYS_PER_CHUNK = 100
_MAX_NARROW_KEY_COLUMNS = 4
_ROWS_PER_WIDE_KEY_SAMPLE = 1_000
_MIN_WIDE_KEY_SAMPLES = 400


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order as `output_col`, starting at `after + 1`."""
    return number_chunked_rows(sort_into_chunks(df, order), output_col, after)


def sort_into_chunks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort rows into evenly sized chunks and record their positions; see `materialize_positions`.

    The source partition ID breaks ties, so even a large group of identical rows is spread across
    many chunks, and a retried task sends its rows to the same chunks.
    """
    partitioned_df = df.withColumn(
        _SOURCE_PARTITION, spark_partition_id()
    ).repartitionByRange(*order, _SOURCE_PARTITION)
    sorted_df = partitioned_df.drop(_SOURCE_PARTITION).sortWithinPartitions(*order)
    with default_settings(df.sparkSession, _range_sampling_conf(df, len(order))):
        return materialize_positions(sorted_df, spark_partition_id())


def _range_sampling_conf(df: DataFrame, num_key_columns: int) -> dict[str, str]:
    """Return the Spark config that limits the sample size for range partitioning.

    Spark collects a sample of sort keys for each chunk, and here a key may be an entire row. The
    sample only determines chunk boundaries, so wide keys are sampled at a low rate.
    """
    num_chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = _SAMPLED_KEYS
    if num_key_columns > _MAX_NARROW_KEY_COLUMNS:
        sample_size = min(
            max(df.count() // _ROWS_PER_WIDE_KEY_SAMPLE, _MIN_WIDE_KEY_SAMPLES),
            sample_size,
        )
    samples_per_chunk = min(max(sample_size // num_chunks, 1), _SAMPLED_KEYS_PER_CHUNK)
    return {
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": str(
            samples_per_chunk
        )
    }


def materialize_positions(df: DataFrame, chunk_id: Column) -> DataFrame:
    """Add CHUNK, the ID of a run of rows read by one task, and POSITION, which increments within it.

    The result is materialized because range boundaries are sampled, so recomputing it could assign
    the same row a different position.
    """
    return materialize(
        df.withColumns({CHUNK: chunk_id, POSITION: monotonically_increasing_id()})
    )


def number_chunked_rows(
    chunked_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Convert the positions from `materialize_positions` to consecutive numbers, in chunk order.

    One row per chunk is collected and broadcast, which is bounded by the number of tasks or files.
    """
    chunk_stats = chunked_df.groupBy(CHUNK).agg(F.min(POSITION), count("*")).collect()
    offsets = []
    for chunk_id, first_position, row_count in sorted(chunk_stats):
        offsets.append({CHUNK: chunk_id, "_shift": after + 1 - first_position})
        after += row_count
    schema = chunked_df.select(CHUNK, col(POSITION).alias("_shift")).schema
    joined_df = chunked_df.join(
        broadcast(create_small_df(chunked_df.sparkSession, offsets, schema)), CHUNK
    )
    return joined_df.withColumn(output_col, col(POSITION) + col("_shift")).drop(
        CHUNK, POSITION, "_shift"
    )


def max_or_zero(df: DataFrame, column: str) -> int:
    """Return the maximum value of `column`, or 0 if there are no rows."""
    return df.agg(F.max(column)).first()[0] or 0
