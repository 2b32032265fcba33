"""Processes each topic message exactly once, however often or late it is redelivered.

A streaming `dropDuplicates` would shuffle every copy of a message to one task and, without a
watermark, keep every offset in executor state indefinitely. Here duplicates are dropped before the
shuffle, and consumed messages are recorded in a ledger table, with one commit per batch. A separate
table tracks each commit's offset range per partition, so a batch is deduplicated only against the
commits that it overlaps: none, if it arrives in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cupel.operators.joins import without_known_keys
from cupel.schemas import LONG, schema_of
from cupel.sources.keyed_tables import KeyedTable
from cupel.sources.lake import Lake
from cupel.sources.tables import Table, Written
from cupel.sources.topic import MESSAGE_KEY
from cupel.streaming.runner import BatchWriter, run_stream

# Transforms messages into a consumer's ledger rows, preserving their partitions and offsets.
MessageTransform = Callable[[DataFrame], DataFrame]

_OFFSET_RANGES_SCHEMA = schema_of(
    topic_partition=LONG, first_offset=LONG, last_offset=LONG, version=LONG
)


def consume_exactly_once(
    lake: Lake,
    name: str,
    messages: DataFrame,
    transform: MessageTransform,
    write_batch: BatchWriter = lambda _new_rows, _label: Written(),
) -> Written:
    """Apply `transform` and record each message exactly once in the table `<name>_ledger`.

    Each batch's new rows are then read back and passed to `write_batch`. It receives the same rows
    again after a restart, so it must label its writes to make them idempotent.
    """
    ledger = lake.table(f"{name}_ledger", transform(messages).schema)
    offset_ranges = lake.table(f"{name}_extents", _OFFSET_RANGES_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> Written:
        if not ledger.has_write(label):
            incoming = transform(batch).distinct()
            existing = _read_overlapping_rows(batch, ledger, offset_ranges)
            ledger.append(without_known_keys(incoming, existing, MESSAGE_KEY), label)
        commit = ledger.find_write(label)
        new_rows = ledger.read_writes([commit])
        new_ranges = _extents(new_rows).withColumn(
            "version", lit(commit.version).cast("long")
        )
        offset_ranges.replace(offset_ranges.read().union(new_ranges).coalesce(1), label)
        return write_batch(new_rows, label)

    return run_stream(lake, name, messages, process_batch)


def maintain_aggregates(
    lake: Lake,
    name: str,
    messages: DataFrame,
    transform: MessageTransform,
    keys: Sequence[str],
    /,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Incrementally update per-key aggregates in the table `name` and return its contents.

    `aggregations` maps columns from `transform` to aggregate functions, such as sum or max, that
    can also merge the stored result with the new messages' values.
    """
    columns = [*keys, *aggregations]
    table = KeyedTable(
        lake.table(name, transform(messages).select(*columns).schema), keys
    )

    def upsert_aggregates(new_rows: DataFrame, label: str) -> Written:
        combined = new_rows.select(*columns).unionByName(table.read(only=new_rows))
        agg_exprs = (
            agg_func(column).alias(column) for column, agg_func in aggregations.items()
        )
        return table.upsert(combined.groupBy(*keys).agg(*agg_exprs), label)

    consume_exactly_once(lake, name, messages, transform, upsert_aggregates)
    return table.read()


def _extents(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic_partition").agg(
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )


def _read_overlapping_rows(
    batch: DataFrame, ledger: Table, offset_ranges: Table
) -> DataFrame:
    """Read the rows of the ledger commits whose offset ranges overlap the batch."""
    versions = set()
    if offset_ranges.exists():
        batch_ranges = _extents(batch).toDF("topic_partition", "lowest", "highest")
        range_pairs = offset_ranges.read().join(batch_ranges, "topic_partition")
        overlaps = range_pairs.where(
            "lowest <= last_offset AND first_offset <= highest"
        )
        versions = {
            row.version for row in overlaps.select("version").distinct().collect()
        }
    return ledger.read_writes(
        ledger.commits.newest_first(lambda commit: commit.version in versions)
    )
