"""Backfill bronze, silver and gold from the stage, equivalent to one daily run per batch.

Daily runs load each id from the first batch that has a valid row for it, and assign gold surrogate
keys in batch order. Both rules can be applied to all batches at once, so a backfill takes three
loads regardless of the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cupel.operators.joins import lookup_join, anti_join_stored
from cupel.plans.bronze import validate_stage
from cupel.plans.gold import TRACKER_ORDER, assign_trackers, last_tracker
from cupel.plans.silver import clean_profiles
from cupel.schemas import LONG, PROFILE_FIELDS
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import Lake, create_scratch_lake
from cupel.sources.quarantine import (
    REJECTION_COLUMN,
    is_rejected,
    quarantine_side_output,
)
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table, Written

_LoadFunction = Callable[[Table, DataFrame, str], Written]
# Sentinel for rows that another load wrote to bronze without a batch id, so that they sort first.
_MIN_BATCH_ID = -(2**63)


def replay_stage(lake: Lake, through_batch: int | None = None) -> dict[str, Written]:
    """Load the staged batches as if each had its own daily run, preserving `batch_id`.

    Null ids are quarantined so that they cannot block later loads. Subsequent calls are incremental:
    they read only newly staged rows, and resume after an interruption or a `through_batch` cutoff.
    """
    bronze, silver, gold = (
        table.with_columns(batch_id=LONG) for table in lake.layers.values()
    )
    run = lake.start_run("backfill")

    def load_layer(
        layer: str, source: Table, target: Table, load_fn: _LoadFunction
    ) -> Written:
        increment = get_next_increment(source, target, "replay")
        if increment is None:
            return Written()
        increment_df = increment.rows
        label = increment.label
        if target is bronze and through_batch is not None:
            increment_df = increment_df.where(col("batch_id") <= through_batch)
            label = ""
        return run.step(layer, load_fn, target, increment_df, label)

    return {
        "bronze": load_layer("bronze", lake.stage, bronze, _load_bronze),
        "silver": load_layer("silver", bronze, silver, _load_silver),
        "gold": load_layer("gold", silver, gold, _load_gold),
    }


def _load_bronze(bronze: Table, stage: DataFrame, label: str) -> Written:
    validated_df = validate_stage(stage, "bronze", required=["id"])
    source_df = materialize(
        validated_df.select(*PROFILE_FIELDS, "batch_id", REJECTION_COLUMN)
    )
    return _load_through_first_valid_batch(bronze, source_df, label)


def _load_silver(silver: Table, bronze: DataFrame, label: str) -> Written:
    return _load_through_first_valid_batch(silver, clean_profiles(bronze), label)


def _load_gold(gold: Table, silver: DataFrame, label: str) -> Written:
    existing_df = gold.read()
    pending_df = anti_join_stored(silver, existing_df, ["id"])
    order_by = ["batch_id", *TRACKER_ORDER]
    return gold.append(
        assign_trackers(pending_df, last_tracker(existing_df), order_by), label
    )


def _load_through_first_valid_batch(
    target: Table, source_df: DataFrame, label: str
) -> Written:
    """Load each new id's rows through its first valid batch; earlier rows are all quarantined."""
    pending_df = anti_join_stored(source_df, target.read(), ["id"])
    batch_id = coalesce("batch_id", lit(_MIN_BATCH_ID))
    # Either all of an id's rows are pending or none are, so its batch range needs only the source.
    batch_ranges_df = source_df.groupBy("id").agg(
        F.min(when(~is_rejected(), batch_id)).alias("first_batch"),
        F.max(batch_id).alias("last_batch"),
    )
    cutoffs_df = materialize(
        batch_ranges_df.where("first_batch < last_batch").drop("last_batch")
    )
    inserts_df = lookup_join(pending_df, cutoffs_df, ["id"]).where(
        batch_id <= coalesce("first_batch", batch_id)
    )
    return target.append(
        inserts_df.drop("first_batch"), label, quarantine_side_output()
    )


def medallion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all layers from the stage and return gold, including each row's batch id."""
    lake = create_scratch_lake(spark, data_dir, "stage_records")
    replay_stage(lake)
    return lake.gold.read()
