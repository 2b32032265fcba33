"""Track profile changes over time, since the medallion layers keep only the first version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cupel.functions.fingerprints import row_fingerprint
from cupel.operators.sequences import (
    KeyedSequences,
    with_window_measures,
    following,
    previous,
    sum_before,
)
from cupel.schemas import (
    BOOLEAN,
    LONG,
    PROFILE_FIELDS,
    PROFILE_TEXT_SCHEMA,
    TEXT,
    TIME,
    schema_of,
)
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.stage import STAGE_ORDER, staged_fields
from cupel.sources.tables import Table
from cupel.sources.topic import MESSAGE_KEY, MESSAGE_ORDER, extract_profile_messages

PROFILE_HISTORY_SCHEMA = schema_of(
    **dict.fromkeys(PROFILE_FIELDS, TEXT),
    version_no=LONG,
    valid_from=TIME,
    valid_to=TIME,
    is_current=BOOLEAN,
)

_TRACKED_FIELDS = tuple(name for name in PROFILE_FIELDS if name != "id")


def build_profile_versions(stage: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each profile. Unchanged records create no new version."""
    staged_df = staged_fields(stage.select(*STAGE_ORDER), PROFILE_FIELDS).where(
        "id IS NOT NULL"
    )
    fingerprint = col("content")
    landed_at = col("file_modification_time")
    fingerprinted_df = staged_df.withColumn(
        "content", row_fingerprint(PROFILE_TEXT_SCHEMA)
    )
    versions = (
        KeyedSequences.of(fingerprinted_df, ["id"], STAGE_ORDER)
        .add(before=previous(fingerprint))
        .where(~fingerprint.eqNullSafe(col("before")))
        .add(earlier=sum_before(lit(1)), valid_to=following(landed_at))
    )
    return versions.frame().select(
        *PROFILE_FIELDS,
        (col("earlier") + 1).alias("version_no"),
        landed_at.alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def rebuild_history(lake: Lake) -> Table:
    """Fully rebuild the history table from the stage."""
    history = lake.table("profile_history", PROFILE_HISTORY_SCHEMA)
    history.replace(build_profile_versions(lake.stage.read()))
    return history


def detect_field_changes(messages: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive messages for the same id.

    A redelivery sorts directly after its original and has no changes, so no deduplication is needed.
    """
    profiles_df = extract_profile_messages(messages, _TRACKED_FIELDS)
    lagged_df = with_window_measures(
        profiles_df, ["id"], MESSAGE_ORDER, before=previous(struct(*_TRACKED_FIELDS))
    )
    stack_args = ", ".join(
        f"'{name}', before.{name}, {name}" for name in _TRACKED_FIELDS
    )
    unpivoted_df = lagged_df.where(
        col("before") != struct(*_TRACKED_FIELDS)
    ).selectExpr(
        *MESSAGE_ORDER,
        "id",
        f"stack({len(_TRACKED_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
    )
    return unpivoted_df.where(~col("old_value").eqNullSafe(col("new_value"))).select(
        *MESSAGE_KEY, "field_name", "id", "published_at", "old_value", "new_value"
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each staged profile with their validity periods."""
    return rebuild_history(create_scratch_lake(spark, data_dir, "stage_records")).read()


def profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level change events between consecutive topic messages for the same profile."""
    return detect_field_changes(read_table(spark, data_dir, "topic_messages"))
