"""Audits of landing files and their load history."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    md5,
    octet_length,
    struct,
)

from cupel.functions.times import micros_between, timestamp_ntz_literal, utc_now
from cupel.operators.joins import (
    flag_known_keys,
    lookup_join,
    union_by_name,
    without_known_keys,
)
from cupel.operators.latest import latest_per_key
from cupel.operators.numbering import number_rows
from cupel.operators.sequences import with_window_measures, following
from cupel.operators.shares import exact_quantiles
from cupel.sources import landing
from cupel.sources.lake import read_table
from cupel.sources.stage import staged_fields


def list_current_files(versions: DataFrame) -> DataFrame:
    """Return each path's version count and latest modification time, size and checksum."""
    file_metadata = versions.select(
        "file_path",
        *landing.VERSION_ORDER,
        octet_length("file_text").cast("long").alias("size_bytes"),
        md5("file_text").alias("content_md5"),
    )
    return landing.get_latest_file_versions(file_metadata, versions=count("*")).select(
        "file_path",
        "versions",
        col("file_modification_time").alias("last_modified"),
        "size_bytes",
        "content_md5",
    )


def find_overwritten_profiles(versions: DataFrame, stage: DataFrame) -> DataFrame:
    """Find ids absent from all current files, with the write that replaced their latest version."""
    files = landing.get_profile_files_with_id(versions)
    with_successor = with_window_measures(
        files.select("id", "file_path", *landing.VERSION_ORDER),
        ["file_path"],
        landing.VERSION_ORDER,
        successor=following(struct("file_modification_time", "id")),
    )
    is_current = bool_or(col("successor").isNull())
    latest = latest_per_key(
        with_successor, ["id"], landing.VERSION_ORDER, survives=is_current
    )
    overwritten = latest.where(col("id").isNotNull() & ~col("survives")).select(
        "id",
        "file_path",
        col("successor.file_modification_time").alias("lost_at"),
        col("successor.id").alias("replaced_by_id"),
    )
    return flag_known_keys(
        overwritten, staged_fields(stage, ["id"]), ["id"], "reached_stage"
    )


def get_recent_loads(
    history: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return stage loads in the `lookback` window ending at `as_of`, ranked newest first.

    `as_of` is in UTC and defaults to the current time.
    """
    end = timestamp_ntz_literal(as_of) if as_of else utc_now()
    is_recent = col("last_load_time").between(end - lit(lookback), end)
    newest_first = [desc("last_load_time"), desc("load_id")]
    recent = landing.filter_stage_attempts(history).where(is_recent)
    return number_rows(recent, newest_first, "recency_rank")


def filter_loads_by_pipe(
    history: DataFrame, pipe: str = landing.STAGE_PIPE
) -> DataFrame:
    return history.where(col("pipe_name") == pipe)


def describe_pipe(
    versions: DataFrame, history: DataFrame, pipe: str = landing.STAGE_PIPE
) -> DataFrame:
    """Return one row with the pending file backlog and the last successful load by `pipe`.

    A file version is pending if it has no stage load attempt.
    """
    attempts = landing.filter_stage_attempts(history)
    pending = without_known_keys(
        landing.filter_profile_files(versions), attempts, ["version_id"]
    )
    loads = filter_loads_by_pipe(attempts, pipe).where(landing.was_loaded())
    last_load = F.max("load")
    return union_by_name(
        pending.select("file_modification_time"),
        loads.select(struct("last_load_time", "load_id", "file_path").alias("load")),
    ).agg(
        lit(pipe).alias("pipe_name"),
        count("file_modification_time").alias("pending_files"),
        F.min("file_modification_time").alias("oldest_pending_at"),
        last_load["last_load_time"].alias("last_loaded_at"),
        last_load["file_path"].alias("last_loaded_path"),
    )


def load_delay() -> Column:
    """Return the delay in microseconds between a file landing and its load attempt."""
    return micros_between(col("file_modification_time"), col("last_load_time"))


def summarize_loads(history: DataFrame) -> DataFrame:
    """Aggregate load attempts, failures and delays by day, table and pipe.

    Delay quantiles are exact and cover successful loads only.
    """
    group_keys = ["load_day", "table_name", "pipe_name"]
    attempts = history.withColumn("load_day", col("last_load_time").cast("date"))
    load_counts = attempts.groupBy(*group_keys).agg(
        count("*").alias("attempts"),
        count_if(~landing.was_loaded()).alias("failures"),
        count_distinct("version_id").alias("versions"),
        F.sum("row_count").alias("rows_loaded"),
    )
    delay_quantiles = exact_quantiles(
        attempts.where(landing.was_loaded()).withColumn("delay", load_delay()),
        group_keys,
        "delay",
        p50_delay_us=Fraction(1, 2),
        p95_delay_us=Fraction(19, 20),
    )
    return lookup_join(load_counts, delay_quantiles, group_keys, nulls_match=True)


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current landing files with their size, checksum and modification time."""
    return list_current_files(read_table(spark, data_dir, "landing_files"))


def username_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles lost from the landing folder because their file was overwritten."""
    return find_overwritten_profiles(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "stage_records"),
    )


def load_history_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage loads in the hour up to the latest history entry, ranked newest first."""
    history = read_table(spark, data_dir, "load_history")
    return get_recent_loads(
        history, as_of=history.agg(F.max("last_load_time")).first()[0]
    )


def load_history_for_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full load history of the profile pipe."""
    return filter_loads_by_pipe(read_table(spark, data_dir, "load_history"))


def pipe_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the profile pipe's file backlog and last successful load."""
    return describe_pipe(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "load_history"),
    )


def load_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volume, failures and delay since landing, by table and pipe."""
    return summarize_loads(read_table(spark, data_dir, "load_history"))
