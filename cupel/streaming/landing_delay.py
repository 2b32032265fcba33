"""Measures the delay between publishing a message and its arrival in the landing store.

A stream-stream join would pair every resend of a payload with every file that contains it. Instead,
the streams are unioned as content events, and each message matches the next landing of its content.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, unhex, when

from cupel.functions.times import EPOCH, micros_between, timestamp_ntz_literal
from cupel.operators.joins import union_by_name, semi_join
from cupel.operators.sequences import with_window_measures, min_before, previous
from cupel.schemas import BYTES, LONG, TEXT, TIME, schema_of
from cupel.sources.keyed_tables import KeyedTable
from cupel.sources.lake import Lake, stream_table, create_scratch_lake
from cupel.sources.landing import landing_path, filter_profile_files
from cupel.sources.tables import Written
from cupel.sources.topic import MESSAGE_KEY, validate_messages
from cupel.streaming.runner import run_stream

MAX_DELAY = timedelta(hours=1)

_CONTENT_KEY = ("file_path", "digest")
_CONTENT_EVENTS_SCHEMA = schema_of(
    file_path=TEXT, digest=BYTES, seen_at=TIME, topic_partition=LONG, topic_offset=LONG
)
_DELAYS_SCHEMA = schema_of(
    topic_partition=LONG,
    topic_offset=LONG,
    file_path=TEXT,
    landed_at=TIME,
    delay_us=LONG,
)


def to_content_events(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Union message and landing events, keyed by path and digest. Only messages have an offset."""
    valid_messages = validate_messages(messages).where(col("reason").isNull())
    message_events = valid_messages.select(
        landing_path(col("username")).alias("file_path"),
        _digest("payload"),
        col("published_at").alias("seen_at"),
        *MESSAGE_KEY,
    )
    landing_events = filter_profile_files(versions).select(
        "file_path",
        _digest("file_text"),
        col("file_modification_time").alias("seen_at"),
    )
    return union_by_name(message_events, landing_events)


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256)).alias("digest")


def match_landings(events: DataFrame) -> DataFrame:
    """Match each message to the first landing of its content within `MAX_DELAY`, if any."""
    seen_at = col("seen_at")
    is_landing = col("topic_offset").isNull()
    # Sort by time descending, with landings before messages that have the same timestamp.
    sort_keys = {
        "age": micros_between(seen_at, timestamp_ntz_literal(EPOCH)),
        "is_message": ~is_landing,
    }
    message_key = struct(*MESSAGE_KEY)
    windowed = with_window_measures(
        events.withColumns(sort_keys),
        _CONTENT_KEY,
        [*sort_keys, *MESSAGE_KEY],
        landing=min_before(when(is_landing, seen_at)),
        neighbour=previous(message_key),
    )
    is_redelivery = message_key.eqNullSafe(col("neighbour"))
    landed_at = when(col("landing") <= seen_at + lit(MAX_DELAY), col("landing"))
    return windowed.where(~is_landing & ~is_redelivery).withColumns(
        {"landed_at": landed_at, "delay_us": micros_between(seen_at, landed_at)}
    )


def track_landing_delays(
    lake: Lake, messages: DataFrame, versions: DataFrame
) -> DataFrame:
    """Incrementally update each message's landing delay and return all delays.

    Each batch recomputes matches only for its own content keys and near its own time range.
    """
    events = lake.table("content_sightings", _CONTENT_EVENTS_SCHEMA)
    delays = KeyedTable(lake.table("landing_delays", _DELAYS_SCHEMA), MESSAGE_KEY)
    seen_at = col("seen_at")

    def upsert_delays(batch: DataFrame, label: str) -> Written:
        prior_events = events.read()
        events.append(batch, label)
        new_events = events.read(after=events.version() - 1)
        min_time, max_time = new_events.agg(F.min("seen_at"), F.max("seen_at")).first()
        if min_time is None:
            return Written()
        start = timestamp_ntz_literal(min_time - MAX_DELAY)
        end = timestamp_ntz_literal(max_time + MAX_DELAY)
        related_events = semi_join(
            prior_events.where(seen_at.between(start, end)), new_events, _CONTENT_KEY
        )
        matched = match_landings(new_events.unionByName(related_events))
        return delays.upsert(matched.where(seen_at <= timestamp_ntz_literal(max_time)))

    run_stream(
        lake, "landing_delays", to_content_events(messages, versions), upsert_delays
    )
    return delays.read()


def stream_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message with its landing time, null if it did not land within an hour."""
    return track_landing_delays(
        create_scratch_lake(spark, data_dir),
        stream_table(spark, data_dir, "topic_messages"),
        stream_table(spark, data_dir, "landing_files"),
    )
