"""Streaming monitors for topic traffic and staging loads.

None uses a watermark: late data always counts toward its event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    length,
    lit,
    window,
)

from cupel.sources.lake import Lake, stream_table, create_scratch_lake
from cupel.sources.landing import filter_stage_attempts, was_loaded
from cupel.sources.topic import MESSAGE_KEY, validate_messages
from cupel.streaming.ledger import maintain_aggregates
from cupel.streaming.runner import upsert_stream_to_table

ALERT_FAILURE_PERCENT = 5
# How long a consumer waits for the next message before it stops.
IDLE_SECONDS = 60


def track_hourly_intake(lake: Lake, messages: DataFrame) -> DataFrame:
    """Update and return the message volume per one-hour tumbling window."""

    def to_volume_metrics(batch: DataFrame) -> DataFrame:
        return validate_messages(batch).select(
            *MESSAGE_KEY,
            window("published_at", "1 hour")["start"].alias("hour_start"),
            lit(1).cast("long").alias("messages"),
            col("reason").isNotNull().cast("long").alias("unusable"),
            coalesce(length("payload"), lit(0)).cast("long").alias("payload_bytes"),
        )

    aggregations = dict.fromkeys(("messages", "unusable", "payload_bytes"), F.sum)
    return maintain_aggregates(
        lake,
        "hourly_intake",
        messages,
        to_volume_metrics,
        ["hour_start"],
        **aggregations,
    )


def track_load_alerts(lake: Lake, history: DataFrame) -> DataFrame:
    """Update and return load failures and alerts over one-hour windows sliding every 15 minutes."""
    attempts = count("*")
    failures = count_if(~was_loaded())
    windowed_counts = (
        filter_stage_attempts(history)
        .groupBy(
            window("last_load_time", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            )
        )
        .agg(
            attempts.alias("attempts"),
            failures.alias("failures"),
            (failures * 100 > attempts * ALERT_FAILURE_PERCENT).alias("alert"),
        )
    )
    return upsert_stream_to_table(
        lake, "load_alerts", windowed_counts, ["window_start"]
    )


def track_bursts(lake: Lake, messages: DataFrame) -> DataFrame:
    """Update each topic partition's activity and return its message bursts.

    One row is stored per partition and slot (a tumbling window of `IDLE_SECONDS`), so all messages
    in a slot belong to the same burst. This spreads a hot partition across tasks, and a late
    message updates only its own slot, even if it merges two bursts.
    """

    def to_slot_metrics(batch: DataFrame) -> DataFrame:
        return batch.select(
            *MESSAGE_KEY,
            window("published_at", f"{IDLE_SECONDS} seconds")["start"].alias("slot"),
            col("published_at").alias("first_at"),
            col("published_at").alias("last_at"),
            lit(1).cast("long").alias("messages"),
        )

    keys = ["topic_partition", "slot"]
    aggregations = {"first_at": F.min, "last_at": F.max, "messages": F.sum}
    slots = maintain_aggregates(
        lake, "topic_activity", messages, to_slot_metrics, keys, **aggregations
    )
    return _merge_slots(slots)


def _merge_slots(slots: DataFrame) -> DataFrame:
    """Sessionize slots into bursts. One row per slot bounds the window by time span, not volume."""
    window_spec = Window.partitionBy("topic_partition").orderBy("slot")
    gap = col("first_at") - lag("last_at").over(window_spec)
    flagged = slots.withColumn("opens", gap > expr(f"INTERVAL {IDLE_SECONDS} SECONDS"))
    bursts = flagged.withColumn("burst", count_if("opens").over(window_spec))
    burst_stats = bursts.groupBy("topic_partition", "burst").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    )
    return burst_stats.drop("burst")


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hourly message count, invalid message count and payload bytes."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return track_hourly_intake(create_scratch_lake(spark, data_dir), messages)


def stream_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging load counts per one-hour sliding window, flagging high failure rates."""
    history = stream_table(spark, data_dir, "load_history")
    return track_load_alerts(create_scratch_lake(spark, data_dir), history)


def stream_producer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each topic partition into bursts separated by more than a minute of inactivity."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return track_bursts(create_scratch_lake(spark, data_dir), messages)
