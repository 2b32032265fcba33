"""Streaming tables of the topic's profiles, unaffected by redelivered or late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from cupel.functions.cleaning import short_id
from cupel.operators.joins import lookup_join
from cupel.schemas import BOOLEAN, LONG, TEXT, TIME, schema_of
from cupel.sources.keyed_tables import KeyedTable
from cupel.sources.lake import Lake, stream_table, create_scratch_lake
from cupel.sources.scratch import materialize, temporary_results
from cupel.sources.tables import Written
from cupel.sources.topic import MESSAGE_KEY, MESSAGE_ORDER, extract_profile_messages
from cupel.streaming.ledger import consume_exactly_once, maintain_aggregates
from cupel.streaming.runner import run_stream

_NATIONALITIES_SCHEMA = schema_of(id=TEXT, nationality=TEXT)
_NATIONALITY_COUNTS_SCHEMA = schema_of(nationality=TEXT, profiles=LONG)
_UNSEEN_PROFILES_SCHEMA = schema_of(
    topic_partition=LONG,
    topic_offset=LONG,
    id=TEXT,
    published_at=TIME,
    short_id_taken=BOOLEAN,
)


def track_profiles(lake: Lake, messages: DataFrame) -> DataFrame:
    """Incrementally update and return the message aggregates for each profile id."""

    def prepare_aggregate_inputs(batch_df: DataFrame) -> DataFrame:
        return extract_profile_messages(batch_df, ["username"]).select(
            *MESSAGE_KEY,
            "id",
            lit(1).cast("long").alias("messages"),
            col("published_at").alias("first_seen"),
            struct(*MESSAGE_ORDER, "username").alias("newest"),
        )

    aggregations = {"messages": F.sum, "first_seen": F.min, "newest": F.max}
    return maintain_aggregates(
        lake,
        "profile_register",
        messages,
        prepare_aggregate_inputs,
        ["id"],
        **aggregations,
    ).select(
        "id",
        "messages",
        "first_seen",
        col("newest.published_at").alias("last_seen"),
        col("newest.username").alias("last_username"),
    )


def track_nationalities(lake: Lake, messages: DataFrame) -> DataFrame:
    """Incrementally update and return the profile count per current nationality.

    Each micro-batch updates only the profiles it contains, decrementing the count for their
    previous nationality and incrementing the count for their new one.
    """
    nationalities_table = KeyedTable(
        lake.table("profile_nationalities", _NATIONALITIES_SCHEMA), ["id"]
    )
    counts_table = lake.table("nationality_counts", _NATIONALITY_COUNTS_SCHEMA)

    def update_counts(batch_df: DataFrame, batch_label: str) -> Written:
        updates_df = materialize(batch_df)
        increments_df = updates_df.select("nationality", lit(1).alias("profiles"))
        decrements_df = nationalities_table.read(only=updates_df).select(
            "nationality", lit(-1).alias("profiles")
        )
        combined_df = (
            counts_table.read().unionByName(increments_df).unionByName(decrements_df)
        )
        totals_df = combined_df.groupBy("nationality").agg(
            F.sum("profiles").alias("profiles")
        )
        # Write counts first: they depend on the old nationalities, and a replay skips them by label.
        counts_table.replace(totals_df.where(col("profiles") > 0), batch_label)
        return nationalities_table.upsert(updates_df)

    latest_nationality = max_by("nationality", struct(*MESSAGE_ORDER)).alias(
        "nationality"
    )
    profiles_df = (
        extract_profile_messages(messages, ["nationality"])
        .groupBy("id")
        .agg(latest_nationality)
    )
    run_stream(lake, "nationality_counts", profiles_df, update_counts)
    return counts_table.read()


def announce_unseen_profiles(lake: Lake, messages: DataFrame) -> DataFrame:
    """Record each message whose profile id is not in bronze, and return all recorded messages.

    The output table is also the consumer's ledger, so it deduplicates redelivered messages.
    """
    with temporary_results(lake.spark):
        bronze_ids_df = materialize(lake.bronze.read().select("id").distinct())
        silver_ids_df = materialize(
            lake.silver.read().select(col("id").alias("short_id")).distinct()
        )

        def select_unseen_profiles(batch_df: DataFrame) -> DataFrame:
            unseen_df = lookup_join(
                extract_profile_messages(batch_df), bronze_ids_df, ["id"], "left_anti"
            )
            keyed_df = unseen_df.withColumn("short_id", short_id(col("id")))
            flagged_df = lookup_join(
                keyed_df, silver_ids_df.withColumn("mark", lit(True)), ["short_id"]
            )
            short_id_taken = col("mark").isNotNull().alias("short_id_taken")
            return flagged_df.select(*MESSAGE_KEY, "id", "published_at", short_id_taken)

        consume_exactly_once(lake, "unseen_profiles", messages, select_unseen_profiles)
    return lake.table("unseen_profiles_ledger", _UNSEEN_PROFILES_SCHEMA).read()


def stream_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile id on the topic with its first-seen and last-seen timestamps."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return track_profiles(create_scratch_lake(spark, data_dir), messages)


def stream_current_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles by the nationality in their latest message."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return track_nationalities(create_scratch_lake(spark, data_dir), messages)


def stream_unseen_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages for profiles not in bronze, flagging short ids that already exist in silver."""
    lake = create_scratch_lake(spark, data_dir, "bronze_profiles", "silver_profiles")
    return announce_unseen_profiles(
        lake, stream_table(spark, data_dir, "topic_messages")
    )
