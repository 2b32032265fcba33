"""Table maintenance: compaction, repair, archiving, deduplication and id migration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cupel.functions.cleaning import short_id
from cupel.functions.fingerprints import row_fingerprint
from cupel.operators.joins import flag_known_keys, lookup_join, without_known_keys
from cupel.operators.latest import latest_per_key
from cupel.plans.medallion import load_layers
from cupel.plans.staging import record_attempts
from cupel.schemas import (
    LONG,
    SILVER_SCHEMA,
    STAGE_SCHEMA,
    TEXT,
    TRACKER_COLUMN,
    schema_of,
)
from cupel.sources.files import StorageUsage
from cupel.sources.lake import Lake, create_scratch_lake
from cupel.sources.quarantine import rejection, quarantine_side_output
from cupel.sources.scratch import materialize
from cupel.sources.stage import staged_fields
from cupel.sources.tables import SideOutput, Table, Written

ARCHIVE = "archive"
REDIRECTS = "redirects"

_FULL_ID_COLUMNS = {"full_id": TEXT, "candidates": LONG, "resolution": TEXT}


@dataclass(frozen=True)
class RepairResult:
    """Counts of the null-id rows removed from a layer and of the rows loaded after the repair."""

    removed_rows: int
    caught_up_rows: int


@dataclass(frozen=True)
class CompactionResult:
    """A table's storage usage before and after compaction."""

    before: StorageUsage
    after: StorageUsage


def compact_lake(lake: Lake) -> dict[str, CompactionResult]:
    """Compact small files in the stage, layers and load history, preserving incremental load progress."""
    record_attempts(lake)
    run, results = lake.start_run("compaction"), {}
    for name, table in {
        "stage": lake.stage,
        **lake.layers,
        "history": lake.load_history,
    }.items():
        usage_before = table.footprint()
        run.step(name, table.compact)
        results[name] = CompactionResult(usage_before, table.footprint())
    return results


def repair_null_ids(lake: Lake) -> dict[str, RepairResult]:
    """Quarantine the null-id rows that block loads into the layers, then load the backlog."""
    run = lake.start_run("repair")
    quarantine_results = {
        layer: run.step(f"unblock {layer}", _quarantine_null_ids, table, layer)
        for layer, table in lake.layers.items()
    }
    loads = load_layers(lake, run)
    return {
        layer: RepairResult(quarantine_results[layer].set_aside, loads[layer].rows)
        for layer in loads
    }


def _quarantine_null_ids(table: Table, layer: str) -> Written:
    df = table.read()
    has_null_id = col("id").isNull()
    if df.where(has_null_id).isEmpty():
        return Written()
    rejection_col = rejection(
        f"unblock {layer}", when(has_null_id, "null id"), df.columns
    )
    return table.replace(df.select("*", rejection_col), aside=quarantine_side_output())


def purge_stage(lake: Lake) -> Written:
    """Archive the stage rows whose id is already in bronze, since they would never be loaded."""
    record_attempts(lake)
    staged_df = staged_fields(lake.stage.read(), ["id"])
    flagged_df = flag_known_keys(
        staged_df, lake.bronze.read(), ["id"], "in_bronze"
    ).drop("id")
    return lake.stage.replace(flagged_df, aside=SideOutput(ARCHIVE, col("in_bronze")))


def read_stage_archive(lake: Lake) -> DataFrame:
    return lake.stage.read_side_output(ARCHIVE, STAGE_SCHEMA)


def find_duplicates(gold: DataFrame) -> DataFrame:
    """Map each duplicate gold row's tracker to the lowest tracker among identical rows."""
    fingerprints_df = materialize(
        gold.select(TRACKER_COLUMN, row_fingerprint(SILVER_SCHEMA).alias("fingerprint"))
    )
    canonical_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min(TRACKER_COLUMN).alias("kept_tracker"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicates_df = lookup_join(fingerprints_df, canonical_df, ["fingerprint"], "inner")
    return duplicates_df.where(col(TRACKER_COLUMN) != col("kept_tracker")).select(
        TRACKER_COLUMN, "kept_tracker"
    )


def purge_gold_copies(lake: Lake) -> Written:
    """Remove exact duplicates from gold, recording a redirect for each removed tracker."""
    gold = lake.gold.read()
    redirects_output = SideOutput(REDIRECTS, col("kept_tracker").isNotNull())
    return lake.gold.replace(
        gold.join(find_duplicates(gold), TRACKER_COLUMN, "left"), aside=redirects_output
    )


def read_redirects(lake: Lake) -> DataFrame:
    """Return the latest redirect for each purged tracker, excluding trackers reused by a later load."""
    schema = schema_of(customer_tracker=LONG, kept_tracker=LONG, id=TEXT)
    redirects_df = lake.gold.read_side_output(REDIRECTS, schema, version="version")
    latest_redirects_df = latest_per_key(
        redirects_df, [TRACKER_COLUMN], ["version"]
    ).drop("version")
    active_redirects_df = without_known_keys(
        latest_redirects_df, lake.gold.read(), [TRACKER_COLUMN]
    )
    return active_redirects_df.withColumnRenamed(TRACKER_COLUMN, "removed_tracker")


def with_full_ids(gold: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add `full_id` to gold, set where exactly one bronze profile matches on short id and username."""
    profiles_df = bronze.select(col("id").alias("full_id"), "username").distinct()
    candidates_df = profiles_df.groupBy(
        short_id(col("full_id")).alias("id"), "username"
    ).agg(
        when(count("*") == 1, F.min("full_id")).alias("full_id"),
        count("*").alias("candidates"),
    )
    match_count = coalesce("candidates", lit(0))
    resolution = (
        when(match_count == 0, "orphan")
        .when(match_count == 1, "resolved")
        .otherwise("ambiguous")
    )
    joined_df = lookup_join(
        gold.drop(*_FULL_ID_COLUMNS), candidates_df, ["id", "username"]
    )
    return joined_df.withColumns({"candidates": match_count, "resolution": resolution})


def migrate_to_full_ids(lake: Lake) -> Written:
    """Add each row's full id to gold, so that the short key can be retired.

    The column is null in rows that are loaded later, until the migration is run again.
    """
    gold = lake.gold.with_columns(**_FULL_ID_COLUMNS)
    return gold.replace(with_full_ids(gold.read(), lake.bronze.read()))


def stage_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stage rows whose id is already in bronze and return the remaining rows."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", "bronze_profiles")
    purge_stage(lake)
    return lake.stage.read()


def gold_duplicate_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from gold and return the resulting redirects."""
    lake = create_scratch_lake(spark, data_dir, "gold_profiles")
    purge_gold_copies(lake)
    return read_redirects(lake)


def gold_full_id_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each gold row's short id against bronze and return its full id and match status."""
    lake = create_scratch_lake(spark, data_dir, "gold_profiles", "bronze_profiles")
    migrate_to_full_ids(lake)
    return lake.gold.read().select(
        TRACKER_COLUMN, col("id").alias("short_id"), *_FULL_ID_COLUMNS
    )
