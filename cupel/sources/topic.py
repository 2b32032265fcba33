"""The profile topic: message parsing, consumer offsets and Kafka integration.

Jobs read the topic as rows of (topic_offset, topic_partition, published_at, payload), whether the
source is Kafka or a table that stands in for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, try_validate_utf8, when

from cupel.functions import documents
from cupel.functions.times import to_utc_ntz
from cupel.operators.latest import latest_per_key

TOPIC = "profiles"
LANDING_CONSUMER_GROUP = "profiles_group"

MESSAGE_KEY = ("topic_partition", "topic_offset")
MESSAGE_ORDER = ("published_at", *MESSAGE_KEY)


def with_payload_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the decoded payload as `text` (null if not valid UTF-8) and the given JSON fields."""
    decoded = messages.withColumn(
        "text", try_validate_utf8(col("payload").cast("string"))
    )
    return documents.with_json_fields(decoded, "text", field_names)


def validate_messages(
    messages: DataFrame, field_names: Sequence[str] = ()
) -> DataFrame:
    """Like `with_payload_fields`, plus `username` and a rejection `reason` (null if valid)."""
    text = col("text")
    reason = (
        when(col("username").isNotNull(), None)
        .when(col("payload").isNull() | (length("payload") == 0), "no_payload")
        .when(text.isNull(), "bad_utf8")
        .when(~documents.is_json(text), "bad_json")
        .when(documents.parse(text, "map<string, variant>").isNull(), "not_object")
        .when(documents.get_variant_field(text, "username").isNull(), "no_username")
    )
    return with_payload_fields(messages, ["username", *field_names]).withColumn(
        "reason", reason
    )


def extract_profile_messages(
    messages: DataFrame, field_names: Sequence[str] = ()
) -> DataFrame:
    """Select publish time, partition, offset, `id` and the given fields of messages with an id."""
    parsed = with_payload_fields(messages, ["id", *field_names])
    return parsed.where(col("id").isNotNull()).select(
        *MESSAGE_ORDER, "id", *field_names
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's resume offset per partition: its latest commit, not its highest."""
    keys = ["consumer_group", "topic_partition"]
    return latest_per_key(commits, keys, ["committed_at", "commit_id"]).select(
        *keys, "next_offset"
    )


def is_unread() -> Column:
    """Check whether a message is at or after `next_offset`; true if `next_offset` is null."""
    return col("topic_offset") >= coalesce("next_offset", "topic_offset")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic message schema."""
    return records.select(
        col("offset").alias("topic_offset"),
        col("partition").cast("long").alias("topic_partition"),
        to_utc_ntz("timestamp").alias("published_at"),
        col("value").alias("payload"),
    )


def stream_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC
) -> DataFrame:
    """Stream a topic from the earliest offset. Requires the Kafka connector on the classpath."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    reader = spark.readStream.format("kafka").options(
        **options, startingOffsets="earliest"
    )
    return from_kafka_records(reader.load())


def write_kafka(
    messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC
) -> None:
    """Publish each payload at least once, without a key. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    messages.select(col("payload").alias("value")).write.format("kafka").options(
        **options
    ).save()
