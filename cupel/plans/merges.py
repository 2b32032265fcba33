"""Upserts that apply updates to existing profiles, which the insert-only loads ignore.

Each merge overwrites its table in a single write and records each row's outcome in `merge_action`.
Columns that other jobs have added to the table keep their values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from cupel.functions.cleaning import silver_values
from cupel.functions.fingerprints import row_fingerprint
from cupel.operators.joins import lookup_join, union_by_name, without_known_keys
from cupel.operators.latest import latest_per_key
from cupel.plans.bronze import validate_stage
from cupel.plans.gold import assign_trackers, last_tracker
from cupel.schemas import BRONZE_SCHEMA, PROFILE_FIELDS, TEXT, TRACKER_COLUMN
from cupel.sources.lake import Lake, create_scratch_lake
from cupel.sources.quarantine import (
    REJECTION_COLUMN,
    filter_accepted,
    is_rejected,
    quarantine_side_output,
)
from cupel.sources.scratch import materialize
from cupel.sources.stage import STAGE_ORDER
from cupel.sources.tables import Written

# Short ids can collide, so gold identifies a customer by a composite key that includes the username.
CUSTOMER_KEY = ("id", "username")


def merged_bronze(stage_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return bronze with all rows for each staged id replaced by its latest version; flag rejects."""
    source_df = _get_latest_versions(
        validate_stage(stage_df, "bronze merge", required=["id"]), ["id"]
    )
    incoming_df = filter_accepted(source_df)
    existing_df = bronze_df.groupBy("id").agg(
        count("*").alias("held_rows"),
        F.min(row_fingerprint(BRONZE_SCHEMA)).alias("held_row"),
        *(F.min(name).alias(name) for name in _get_extra_columns(bronze_df)),
    )
    is_unchanged = (col("held_rows") == 1) & (
        col("held_row") == row_fingerprint(BRONZE_SCHEMA)
    )
    action = (
        when(col("held_rows").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return union_by_name(
        incoming_df.join(existing_df, "id", "left").select(
            *bronze_df.columns, action.alias("merge_action")
        ),
        without_known_keys(bronze_df, incoming_df, ["id"]).withColumn(
            "merge_action", lit("untouched")
        ),
        source_df.where(is_rejected()),
    )


def merged_gold(stage_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Return gold upserted with each customer's latest cleaned version; flag rejects.

    Existing customers keep all their rows and trackers. New customers continue the tracker sequence.
    """
    validated_df = validate_stage(
        stage_df, "gold merge", required=CUSTOMER_KEY, cleanable=True
    )
    source_df = _get_latest_versions(
        validated_df.withColumns(silver_values()), CUSTOMER_KEY
    )
    incoming_df = filter_accepted(source_df)
    profile = struct(*PROFILE_FIELDS)
    action = (
        when(col("latest").isNull(), "untouched")
        .when(col("latest") == profile, "unchanged")
        .otherwise("updated")
    )
    existing_df = (
        lookup_join(
            gold_df,
            incoming_df.select(*CUSTOMER_KEY, profile.alias("latest")),
            CUSTOMER_KEY,
        )
        .withColumns({"kept": coalesce("latest", profile), "merge_action": action})
        .select(TRACKER_COLUMN, "kept.*", *_get_extra_columns(gold_df), "merge_action")
    )
    new_customers_df = without_known_keys(incoming_df, gold_df, CUSTOMER_KEY)
    inserted_df = assign_trackers(new_customers_df, last_tracker(gold_df), CUSTOMER_KEY)
    return union_by_name(
        existing_df,
        inserted_df.withColumn("merge_action", lit("inserted")),
        source_df.where(is_rejected()),
    )


def _get_extra_columns(layer_df: DataFrame) -> list[str]:
    return [
        name
        for name in layer_df.columns
        if name not in (TRACKER_COLUMN, *PROFILE_FIELDS)
    ]


def _get_latest_versions(validated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    versions_df = validated_df.select(*STAGE_ORDER, *PROFILE_FIELDS, REJECTION_COLUMN)
    latest_df = latest_per_key(versions_df, [*keys, REJECTION_COLUMN], STAGE_ORDER)
    return materialize(latest_df.select(*PROFILE_FIELDS, REJECTION_COLUMN))


def merge_into_bronze(lake: Lake) -> Written:
    """Upsert each profile's latest staged version into bronze."""
    merged_df = merged_bronze(lake.stage.read(), lake.bronze.read())
    return lake.bronze.replace(merged_df, aside=quarantine_side_output())


def merge_into_gold(lake: Lake) -> Written:
    """Upsert each customer's latest staged version into gold, preserving existing trackers."""
    merged_df = merged_gold(lake.stage.read(), lake.gold.read())
    return lake.gold.replace(merged_df, aside=quarantine_side_output())


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after upserting each profile's latest staged version."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", "bronze_profiles")
    merge_into_bronze(lake)
    return lake.bronze.with_columns(merge_action=TEXT).read()


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after upserting each customer's latest cleaned version."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", "gold_profiles")
    merge_into_gold(lake)
    return lake.gold.with_columns(merge_action=TEXT).read()
