"""Topic consumer: lands the latest message for each username as a JSON document."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from cupel.functions.times import utc_now
from cupel.operators.joins import union_by_name, semi_join
from cupel.operators.latest import latest_per_key
from cupel.plans.landing_store import add_versions
from cupel.schemas import BYTES, DEAD_LETTERS_SCHEMA, LONG, TEXT, TIME, schema_of
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import Lake, stream_table, create_scratch_lake
from cupel.sources.landing import landing_path
from cupel.sources.run_log import JobRun
from cupel.sources.tables import Table, Written
from cupel.sources.topic import (
    LANDING_CONSUMER_GROUP,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    get_committed_offsets,
    is_unread,
    validate_messages,
)
from cupel.streaming.ledger import consume_exactly_once

# Columns that identify the source message of a landed file version.
MESSAGE_COLUMNS = {"published_at": TIME, "topic_partition": LONG, "topic_offset": LONG}

_LEDGER_SCHEMA = schema_of(
    file_path=TEXT,
    **MESSAGE_COLUMNS,
    id=TEXT,
    file_text=TEXT,
    reason=TEXT,
    payload=BYTES,
)
_OFFSETS_SCHEMA = schema_of(topic_partition=LONG, next_offset=LONG)


def drain_topic(lake: Lake, messages: DataFrame, run: JobRun | None = None) -> Written:
    """Land all available `messages`, resuming from the landing consumer group's offsets.

    Each affected path gets one new version in the landing store. Returns the number of messages
    landed and the number sent to the dead-letter table.
    """
    return (run or lake.start_run("drain")).step(
        "drain", _drain_messages, lake, messages
    )


def read_landed_documents(lake: Lake) -> DataFrame:
    """Return the latest valid message per path across all drains, with a count in `messages`."""
    valid_messages = _filter_valid_messages(_ledger(lake).read())
    return latest_per_key(
        valid_messages, ["file_path"], MESSAGE_ORDER, messages=count("*")
    )


def _drain_messages(lake: Lake, messages: DataFrame) -> Written:
    transform = partial(_parse_unread_messages, _get_starting_offsets(lake))
    result = consume_exactly_once(
        lake, "drain", messages, transform, partial(_commit_batch, lake)
    )
    _land_latest_messages(lake)
    return result


def _parse_unread_messages(positions: DataFrame, messages: DataFrame) -> DataFrame:
    unread = messages.join(positions, "topic_partition", "left").where(is_unread())
    is_valid = col("reason").isNull()
    return validate_messages(unread, ["id"]).select(
        landing_path(col("username")).alias("file_path"),
        *MESSAGE_ORDER,
        "id",
        when(is_valid, col("text")).alias("file_text"),
        "reason",
        when(~is_valid, col("payload")).alias("payload"),
    )


def _ledger(lake: Lake) -> Table:
    return lake.table("drain_ledger", _LEDGER_SCHEMA)


def _filter_valid_messages(messages: DataFrame) -> DataFrame:
    return messages.where(col("reason").isNull()).drop("reason", "payload")


def _land_latest_messages(lake: Lake) -> None:
    """Land each path's latest message since the last call, unless a newer one already landed."""
    landing = lake.landing.with_columns(**MESSAGE_COLUMNS)
    increment = get_next_increment(_ledger(lake), landing, "drain", only_once=True)
    if increment is None:
        return
    candidates = _filter_valid_messages(increment.rows).drop("id")
    if next(landing.commits.labelled("drain-", ever=True), None):
        min_published_at = candidates.agg(F.min("published_at")).scalar()
        existing = landing.read().where(col("published_at") >= min_published_at)
        existing = semi_join(
            existing.select("file_path", *MESSAGE_ORDER), candidates, ["file_path"]
        )
        candidates = union_by_name(candidates, existing)
    # Existing versions have a null `file_text` here and win ties, so no message lands twice.
    candidates = candidates.withColumn("is_landed", col("file_text").isNull())
    latest = latest_per_key(candidates, ["file_path"], [*MESSAGE_ORDER, "is_landed"])
    add_versions(
        lake, landing, latest.where("NOT is_landed").drop("is_landed"), increment.label
    )


def _get_group_offsets(commits: DataFrame) -> DataFrame:
    group_commits = commits.where(col("consumer_group") == LANDING_CONSUMER_GROUP)
    return get_committed_offsets(group_commits).select(*_OFFSETS_SCHEMA.names)


def _get_starting_offsets(lake: Lake) -> DataFrame:
    """Return the group's offsets as of the first drain; the checkpoint tracks later progress."""
    starting_offsets = lake.table("drain_start", _OFFSETS_SCHEMA)
    if not starting_offsets.exists():
        starting_offsets.replace(
            _get_group_offsets(lake.table("offset_commits").read())
        )
    return starting_offsets.read()


def _commit_batch(lake: Lake, messages: DataFrame, label: str) -> Written:
    """Write the dead letters, then commit the group's offsets once all messages are persisted."""
    dead_letters = messages.where(col("reason").isNotNull()).select(
        *DEAD_LETTERS_SCHEMA.names
    )
    lake.table("dead_letters").append(dead_letters, label)

    offset_log = lake.table("offset_commits")
    observation = Observation()
    if offset_log.has_write(label):
        return Written()
    commits = offset_log.read()
    progress = messages.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("reached"),
        count_if(col("reason").isNull()).alias("landed"),
        count("reason").alias("rejected"),
    )
    progress = progress.join(
        _get_group_offsets(commits), "topic_partition", "left"
    ).observe(
        observation,
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("landed", "rejected")),
    )
    max_commit_id = coalesce(commits.agg(F.max("commit_id")).scalar(), lit(0))
    new_commits = progress.select(
        (max_commit_id + 1 + monotonically_increasing_id()).alias("commit_id"),
        lit(LANDING_CONSUMER_GROUP).alias("consumer_group"),
        "topic_partition",
        greatest("reached", "next_offset").alias("next_offset"),
        utc_now().alias("committed_at"),
    )
    offset_log.append(new_commits, label)
    return Written(observation.get["landed"], observation.get["rejected"])


def topic_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic from the group's committed offsets and return the landed documents."""
    lake = create_scratch_lake(spark, data_dir, "offset_commits")
    drain_topic(lake, stream_table(spark, data_dir, "topic_messages"))
    return read_landed_documents(lake).select(
        "file_path", "messages", *MESSAGE_KEY, "id", "file_text"
    )
