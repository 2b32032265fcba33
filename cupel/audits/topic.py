"""Audits of topic messages and consumer progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from cupel.functions.times import micros_between
from cupel.operators.joins import (
    flag_known_keys,
    lookup_join,
    union_by_name,
    without_known_keys,
)
from cupel.operators.numbering import number_rows
from cupel.operators.sequences import KeyedSequences, max_before
from cupel.schemas import DATE, DEAD_LETTERS_SCHEMA, LONG, TEXT, schema_of
from cupel.sources.keyed_tables import KeyedTable
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.landing import landing_path
from cupel.sources.scratch import materialize
from cupel.sources.topic import (
    MESSAGE_KEY,
    MESSAGE_ORDER,
    get_committed_offsets,
    is_unread,
    validate_messages,
)

DRAIN_RUNS_SCHEMA = schema_of(
    run_day=DATE, processed=LONG, rejected=LONG, files_written=LONG, run_status=TEXT
)

_MIN_OFFSET = -(2**63)
_OFFSETS_PER_BLOCK = 2**14


def audit_message_order(messages: DataFrame) -> DataFrame:
    """Count redeliveries, missing offsets and late messages per partition.

    A message is late if its timestamp is earlier than that of a message with a lower offset.
    """
    deduped = messages.groupBy(*MESSAGE_ORDER).count()
    published_at = col("published_at")
    by_offset = KeyedSequences.numbered(
        materialize(deduped), ["topic_partition"], "topic_offset"
    )
    with_running_max = by_offset.add(peak=max_before(published_at)).frame()
    lateness = greatest(micros_between(published_at, col("peak")), lit(0))
    count = F.count("*")
    first_offset = F.min("topic_offset")
    last_offset = F.max("topic_offset")
    return with_running_max.groupBy("topic_partition").agg(
        count.alias("messages"),
        (F.sum("count") - count).alias("redelivered_rows"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - count + 1).alias("missing_offsets"),
        count_if(lateness > 0).alias("late_messages"),
        F.max(lateness).alias("max_lateness_us"),
    )


def collect_dead_letters(lake: Lake, messages: DataFrame) -> DataFrame:
    """Append invalid messages not already in the dead-letter table and return its contents."""
    table = lake.table("dead_letters")
    invalid_messages = validate_messages(messages).where(col("reason").isNotNull())
    dead_letters = invalid_messages.select(*DEAD_LETTERS_SCHEMA.names).distinct()
    table.append(without_known_keys(dead_letters, table.read(), MESSAGE_KEY))
    return table.read()


def measure_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset and unread backlog for each consumer group and partition."""
    end_offsets = messages.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("end_offset")
    )
    partitions = end_offsets.join(
        commits.select("topic_partition").distinct(), "topic_partition", "full"
    )
    positions = _expand_by_consumer_group(partitions, commits).join(
        get_committed_offsets(commits), ["consumer_group", "topic_partition"], "left"
    )
    start_offset = coalesce("next_offset", lit(_MIN_OFFSET))
    positions = materialize(positions.withColumn("start", start_offset))

    # Sort each consumer position after the range starting at the same offset, so that the range
    # counts as unread.
    lag_window = Window.partitionBy("topic_partition").orderBy(
        desc("start"), "consumer_group"
    )
    lag = union_by_name(_unread_offset_ranges(messages, positions), positions).select(
        *("consumer_group", "topic_partition", "next_offset", "end_offset"),
        coalesce(F.sum("messages").over(lag_window), lit(0)).alias("unread_messages"),
        F.min("oldest_at").over(lag_window).alias("oldest_unread_at"),
    )
    return lag.where(col("consumer_group").isNotNull())


def _expand_by_consumer_group(partitions: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per partition and consumer group.

    Only the group count is collected to the driver.
    """
    groups = number_rows(
        commits.select("consumer_group").distinct(), ["consumer_group"], "number"
    )
    group_number = explode(sequence(lit(1), lit(groups.count())))
    return lookup_join(
        partitions.withColumn("number", group_number), groups, ["number"], "inner"
    )


def _unread_offset_ranges(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate messages unread by at least one consumer group into offset ranges.

    A range is normally a whole block of offsets. The few blocks that contain a consumer position
    use one range per offset, so that no position splits a range.
    """
    min_offsets = positions.groupBy("topic_partition").agg(
        F.min("start").alias("next_offset")
    )
    unread = lookup_join(messages, min_offsets, ["topic_partition"], "inner").where(
        is_unread()
    )

    def floor_to_block(offset_column: str) -> Column:
        return col(offset_column).bitwiseAND(-_OFFSETS_PER_BLOCK).alias("block")

    unread = unread.select(*MESSAGE_ORDER, floor_to_block("topic_offset")).distinct()
    split_blocks = positions.select("topic_partition", floor_to_block("start"))
    unread = flag_known_keys(unread, split_blocks, split_blocks.columns, "is_divided")
    range_start = when(col("is_divided"), col("topic_offset")).otherwise(col("block"))
    return unread.groupBy("topic_partition", range_start.alias("start")).agg(
        F.count("*").alias("messages"), F.min("published_at").alias("oldest_at")
    )


def summarize_drains(messages: DataFrame) -> DataFrame:
    """Summarize drain outcomes for every UTC day from the first message to the last."""
    is_valid = col("reason").isNull()
    outcomes = validate_messages(messages).select(
        *MESSAGE_KEY,
        col("published_at").cast("date").alias("run_day"),
        when(is_valid, landing_path(col("username"))).alias("file_path"),
    )
    path_counts = outcomes.distinct().groupBy("run_day", "file_path").count()
    is_landed = col("file_path").isNotNull()
    daily_counts = materialize(
        path_counts.groupBy("run_day").agg(
            F.sum(when(is_landed, col("count"))).alias("processed"),
            F.sum(when(~is_landed, col("count"))).alias("rejected"),
            F.count("file_path").alias("files_written"),
        )
    )
    date_range = daily_counts.agg(
        sequence(F.min("run_day"), F.max("run_day")).alias("days")
    )
    status = (
        when(col("rejected") > 0, "with_rejects")
        .when(col("processed") > 0, "clean")
        .otherwise("empty")
    )
    calendar = date_range.select(explode("days").alias("run_day"))
    return (
        calendar.join(daily_counts, "run_day", "left")
        .fillna(0)
        .withColumn("run_status", status)
    )


def upsert_drain_runs(lake: Lake, messages: DataFrame) -> DataFrame:
    """Upsert one drain summary per day into the run log and return the full log."""
    run_log = KeyedTable(lake.table("drain_runs", DRAIN_RUNS_SCHEMA), ["run_day"])
    run_log.upsert(summarize_drains(messages))
    return run_log.read()


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps and out-of-order timestamps per topic partition."""
    return audit_message_order(read_table(spark, data_dir, "topic_messages"))


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages that cannot be landed, with their rejection reason and raw payload."""
    messages = read_table(spark, data_dir, "topic_messages")
    return collect_dead_letters(create_scratch_lake(spark, data_dir), messages)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of each consumer group per topic partition."""
    return measure_consumer_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "offset_commits"),
    )


def drain_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of profiles processed by each daily drain, including empty runs."""
    return upsert_drain_runs(
        create_scratch_lake(spark, data_dir),
        read_table(spark, data_dir, "topic_messages"),
    )
