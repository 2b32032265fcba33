"""The bronze, silver and gold loads, run on each micro-batch of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cupel.operators.joins import not_in_null_condition, without_known_keys
from cupel.plans.bronze import validate_stage, nullify_rejected_ids
from cupel.plans.medallion import DOWNSTREAM_LAYERS, load_layers
from cupel.schemas import PROFILE_FIELDS, TRACKER_COLUMN
from cupel.sources.lake import LAYER_TABLES, Lake, stream_table, create_scratch_lake
from cupel.sources.quarantine import (
    REJECTION_COLUMN,
    is_rejected,
    quarantine_side_output,
)
from cupel.sources.tables import Written
from cupel.streaming.runner import run_stream

_JOB_NAME = "stream_loads"


def load_stream(lake: Lake, stage: DataFrame) -> Written:
    """Load the `stage` stream through all layers and return the gold write counts.

    Rows that any layer would reject are quarantined before bronze. Otherwise an invalid version
    could block a later valid one with the same id, making gold depend on batch boundaries.
    """

    def load_batch(batch: DataFrame, label: str) -> Written:
        validated = validate_stage(batch, "bronze", required=["id"], cleanable=True)
        bronze = lake.bronze.read()
        candidates = nullify_rejected_ids(validated).where(
            is_rejected() | not_in_null_condition(bronze, "id")
        )
        new_rows = without_known_keys(
            candidates.select(*PROFILE_FIELDS, REJECTION_COLUMN), bronze, ["id"]
        )
        run = lake.start_run(_JOB_NAME)
        run.step(
            "bronze", lake.bronze.append, new_rows, label, quarantine_side_output()
        )
        return load_layers(lake, run, DOWNSTREAM_LAYERS)["gold"]

    stream_result = run_stream(lake, _JOB_NAME, stage, load_batch)
    # Propagate pending bronze and silver rows even if no micro-batch ran.
    return (
        stream_result
        + load_layers(lake, lake.start_run(_JOB_NAME), DOWNSTREAM_LAYERS)["gold"]
    )


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table as a stream and return the ids added to gold, with their trackers."""
    lake = create_scratch_lake(spark, data_dir, *LAYER_TABLES)
    load_stream(lake, stream_table(spark, data_dir, "stage_records"))
    new_rows_by_id = lake.gold.read(after=0).groupBy("id")
    return new_rows_by_id.agg(
        F.min(TRACKER_COLUMN).alias("first_tracker"), count("*").alias("gold_rows")
    )
