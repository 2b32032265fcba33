"""Run a streaming query over all available data, then stop."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.session import default_settings, is_local
from cupel.sources.keyed_tables import KeyedTable
from cupel.sources.lake import Lake
from cupel.sources.scratch import temporary_results
from cupel.sources.tables import Written

BatchWriter = Callable[[DataFrame, str], Written]

# These jobs never drop late rows, so state is never evicted and must be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    lake: Lake, name: str, stream: DataFrame, write_batch: BatchWriter
) -> Written:
    """Call `write_batch` with each micro-batch of new or changed rows and its batch label.

    Progress is checkpointed in the lake under `name`. An interrupted batch is replayed with the
    same label, so tables can skip writes that they have already committed.
    """
    total = Written()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal total
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_results(lake.spark):
            total += write_batch(batch_df, f"batch-{batch_id}-of-{query_id}")

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(availableNow=True)
    )
    with default_settings(
        stream.sparkSession, _get_state_store_settings(stream.sparkSession)
    ):
        query = writer.start(checkpointLocation=lake.path(f"checkpoints/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return total


def upsert_stream_to_table(
    lake: Lake, name: str, stream: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's changed rows into table `name` and return its contents."""
    table = KeyedTable(lake.table(name, stream.schema), keys)
    run_stream(
        lake, name, stream, lambda batch_df, _batch_label: table.upsert(batch_df)
    )
    return table.read()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, which a streaming query copies at startup."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store; the default 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
