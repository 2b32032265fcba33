"""Producer that publishes captured API responses to the topic as flattened JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.functions.responses import flatten_responses
from cupel.operators.joins import filter_to_key_range, without_known_keys
from cupel.schemas import API_RESPONSES_SCHEMA, PROFILE_FIELDS
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import Lake, create_scratch_lake
from cupel.sources.quarantine import rejection, quarantine_side_output
from cupel.sources.tables import Written
from cupel.sources.topic import with_payload_fields

# The producer writes to a dedicated topic partition, using the response id as the message offset.
# Broker partitions start at 0. A topic partition's rows are still distributed across files and tasks.
PRODUCER_PARTITION = -1


def to_messages(responses_df: DataFrame) -> DataFrame:
    """Build one topic message per valid response, flagging malformed and incomplete responses."""
    return flatten_responses(responses_df).select(
        col("response_id").alias("topic_offset"),
        lit(PRODUCER_PARTITION).cast("long").alias("topic_partition"),
        col("fetched_at").alias("published_at"),
        col("message").cast("binary").alias("payload"),
        rejection("publish", col("fault"), API_RESPONSES_SCHEMA.names),
    )


def get_published_messages(topic_df: DataFrame) -> DataFrame:
    """Return the messages in the producer's partition, each with its source `response_id`."""
    published_df = topic_df.where(col("topic_partition") == PRODUCER_PARTITION)
    return published_df.withColumn("response_id", col("topic_offset"))


def publish_responses(lake: Lake) -> Written:
    """Publish the captured responses that are not on the topic yet."""
    topic = lake.topic
    increment = get_next_increment(lake.table("api_responses"), topic, "publish")
    if increment is None:
        return Written()
    published_df = filter_to_key_range(
        get_published_messages(topic.read()), increment.rows, "response_id"
    )
    unpublished_df = without_known_keys(increment.rows, published_df, ["response_id"])
    return topic.append(
        to_messages(unpublished_df), increment.label, quarantine_side_output()
    )


def profile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload fields of the message published for each valid API response."""
    lake = create_scratch_lake(spark, data_dir, "api_responses")
    publish_responses(lake)
    messages_df = with_payload_fields(
        get_published_messages(lake.topic.read()), PROFILE_FIELDS
    )
    return messages_df.select("response_id", *PROFILE_FIELDS)
