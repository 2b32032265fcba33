"""Approximate queries using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from cupel.audits.landing import load_delay
from cupel.operators.bloom import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    flag_possible_members,
)
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.landing import filter_profile_files, was_loaded
from cupel.sources.stage import staged_fields
from cupel.sources.tables import Table
from cupel.sources.topic import with_payload_fields

HEAVY_HITTER_THRESHOLD = 0.005

# A theta sketch of 2^14 hashes is exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def estimate_daily_distinct(messages: DataFrame) -> DataFrame:
    """Estimate distinct ids and usernames per day, merging daily sketches for cumulative ids."""
    fields = ["id", "username"]
    unpivoted = (
        with_payload_fields(messages, fields)
        .withColumn("publish_day", col("published_at").cast("date"))
        .unpivot("publish_day", fields, "field", "value")
    )
    # The sketch ignores empty strings, so prefix every value to make sure they are counted.
    prefixed_value = concat(lit("="), "value")
    daily_sketches = unpivoted.groupBy("publish_day", "field").agg(
        theta_sketch_agg(prefixed_value, _SKETCH_BITS).alias("daily")
    )
    day_window = Window.partitionBy("field").orderBy("publish_day")
    cumulative_sketch = theta_union_agg("daily", _SKETCH_BITS).over(day_window)
    sketches = daily_sketches.withColumn("so_far", cumulative_sketch)

    def estimate_distinct(field: str, sketch_column: str) -> Column:
        return F.max(when(col("field") == field, theta_sketch_estimate(sketch_column)))

    return sketches.groupBy("publish_day").agg(
        estimate_distinct("id", "daily").alias("distinct_ids"),
        estimate_distinct("username", "daily").alias("distinct_usernames"),
        estimate_distinct("id", "so_far").alias("ids_so_far"),
    )


def estimate_load_latency(load_history: DataFrame) -> DataFrame:
    """Return the successful load count and approximate latency quantiles for each pipe."""
    quantiles = percentile_approx(
        load_delay(), list(_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    quantile_exprs = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    by_pipe = load_history.where(was_loaded()).groupBy("pipe_name")
    return by_pipe.agg(count("*").alias("loads"), *quantile_exprs)


def find_heavy_hitter_paths(
    file_versions: DataFrame, min_support: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find paths whose share of all writes is at least `min_support`, without a full shuffle.

    A frequent-items sketch yields at most 2 / `min_support` candidates with no false negatives.
    A second pass counts only those candidates.
    """
    paths = filter_profile_files(file_versions).select("file_path")
    candidates = paths.freqItems(["file_path"], min_support / 2).first()[0]
    by_path = paths.where(col("file_path").isin(candidates)).groupBy("file_path")
    return (
        by_path.agg(count("*").alias("estimated_writes"))
        .withColumn("total_writes", paths.agg(count("*")).scalar())
        .where(col("estimated_writes") / col("total_writes") >= min_support)
    )


def build_loaded_id_bloom_filter(lake: Lake) -> Table:
    """Persist a Bloom filter of bronze ids, rebuilding it only when the bronze version changes."""
    bloom_table = lake.table("bronze_id_filter", BLOOM_FILTER_SCHEMA)
    write_id = f"bronze-{lake.bronze.version()}"
    if not bloom_table.has_write(write_id):
        bloom_table.replace(build_bloom_filter(lake.bronze.read(), "id"), write_id)
    return bloom_table


def probe_staged_ids(stage: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each staged id with its row count and `maybe_loaded` (false means definitely new)."""
    staged_ids = staged_fields(stage, ["id"]).where(col("id").isNotNull())
    id_counts = staged_ids.groupBy("id").agg(count("*").alias("stage_rows"))
    return flag_possible_members(id_counts, "id", bloom_filter, "maybe_loaded")


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct profiles and usernames on the topic, plus cumulative profiles."""
    return estimate_daily_distinct(read_table(spark, data_dir, "topic_messages"))


def approx_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from landing to load for each pipe."""
    return estimate_load_latency(read_table(spark, data_dir, "load_history"))


def approx_heavy_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently overwritten per-username landing files."""
    return find_heavy_hitter_paths(read_table(spark, data_dir, "landing_files"))


def approx_pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged ids against a persisted Bloom filter of bronze ids."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", "bronze_profiles")
    return probe_staged_ids(
        lake.stage.read(), build_loaded_id_bloom_filter(lake).read()
    )
