"""Audit the impact of truncating ids to five characters, and check gold trackers for gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    left,
    lit,
    sequence,
    substring,
)

from cupel.functions.cleaning import short_id
from cupel.operators.joins import flag_known_keys, lookup_join, union_by_name
from cupel.operators.sequences import KeyedSequences, with_window_measures, previous
from cupel.schemas import TRACKER_COLUMN
from cupel.sources.lake import read_table

UUID_LENGTH = 36


def with_short_id(df: DataFrame) -> DataFrame:
    return df.withColumn("short_id", short_id(col("id")))


def find_collisions(bronze: DataFrame) -> DataFrame:
    """Find short ids that map to more than one distinct full id."""
    id_counts = with_short_id(bronze.groupBy("id").count())
    short_id_stats = id_counts.groupBy("short_id").agg(
        count("id").alias("full_ids"),
        F.sum("count").alias("bronze_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return short_id_stats.where(col("full_ids") > 1)


def find_lost_profiles(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find bronze ids whose short id exists in silver, but only under other usernames."""
    silver_keys = silver.select(col("id").alias("short_id"), "username")
    bronze_accounts = with_short_id(bronze.groupBy("id", "username").count())
    profiles = (
        flag_known_keys(
            bronze_accounts,
            silver_keys,
            ["short_id", "username"],
            "loaded",
            nulls_match=True,
        )
        .groupBy("id", "short_id")
        .agg(F.sum("count").alias("bronze_rows"), bool_or("loaded").alias("loaded"))
    )
    silver_stats = silver_keys.groupBy("short_id").agg(
        count("*").alias("holder_rows"), F.min("username").alias("holder_username")
    )
    return lookup_join(
        profiles.where(~col("loaded")).drop("loaded"),
        silver_stats,
        ["short_id"],
        "inner",
    )


def sweep_id_lengths(bronze: DataFrame, max_length: int = UUID_LENGTH) -> DataFrame:
    """Compute collision statistics for distinct ids at each prefix length from 1 to `max_length`.

    In sorted order, an id repeats a prefix if and only if the previous id shares it. Only the few
    prefixes shared by adjacent ids are therefore aggregated, rather than every prefix of every id.
    """
    distinct_ids = (
        bronze.select("id", substring("id", 1, 1).alias("initial")).dropna().distinct()
    )
    adjacent_ids = with_window_measures(
        distinct_ids, ["initial"], ["id"], before=previous(col("id"))
    )
    prefix_lengths = explode(sequence(lit(1), lit(max_length))).alias("id_length")
    prefix = left("id", "id_length")
    collision_groups = (
        adjacent_ids.select("id", "before", prefix_lengths)
        .where(prefix == left("before", "id_length"))
        .groupBy("id_length", prefix)
        .agg((count("*") + 1).alias("size"))
        .select("id_length", "size")
    )
    all_lengths = bronze.sparkSession.range(1).select(prefix_lengths)
    total_ids = adjacent_ids.count()
    colliding_count = coalesce(F.sum("size"), lit(0))
    return (
        union_by_name(collision_groups, all_lengths)
        .groupBy("id_length")
        .agg(
            (total_ids - colliding_count + count("size")).alias("prefixes"),
            colliding_count.alias("colliding_ids"),
            coalesce(F.max("size"), lit(min(total_ids, 1))).alias("largest_group"),
        )
    )


def find_tracker_gaps(gold: DataFrame) -> DataFrame:
    """Find ranges of missing values between 1 and the maximum tracker."""
    tracker = col(TRACKER_COLUMN)
    trackers = gold.where(tracker > 0).select(
        lit(TRACKER_COLUMN).alias("sequence"), TRACKER_COLUMN
    )
    with_previous = KeyedSequences.numbered(trackers, ["sequence"], TRACKER_COLUMN).add(
        before=previous(tracker)
    )
    gap_start = coalesce("before", lit(0)) + 1
    return (
        with_previous.frame()
        .where(gap_start < tracker)
        .select(
            gap_start.alias("gap_start"),
            (tracker - 1).alias("gap_end"),
            (tracker - gap_start).alias("missing_trackers"),
        )
    )


def bronze_short_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the silver key (short id) for each bronze row."""
    return with_short_id(read_table(spark, data_dir, "bronze_profiles").select("id"))


def short_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report short ids shared by more than one profile."""
    return find_collisions(read_table(spark, data_dir, "bronze_profiles"))


def short_id_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profiles that can never be loaded into silver because of a short id collision."""
    return find_lost_profiles(
        read_table(spark, data_dir, "bronze_profiles"),
        read_table(spark, data_dir, "silver_profiles"),
    )


def id_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report id collisions at each prefix length to help choose a safe silver key length."""
    return sweep_id_lengths(read_table(spark, data_dir, "bronze_profiles"))


def tracker_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the gold tracker sequence."""
    return find_tracker_gaps(read_table(spark, data_dir, "gold_profiles"))
