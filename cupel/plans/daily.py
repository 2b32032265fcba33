"""The end-to-end daily pipeline, from captured API responses to the delivered export.

Every step resumes from persisted state, so an interrupted pipeline can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cupel.operators.joins import flag_known_keys
from cupel.plans.export import export_gold, read_export
from cupel.plans.medallion import has_unfinished_run, load_layers, check_pending_rows
from cupel.plans.publish import publish_responses
from cupel.schemas import PROFILE_FIELDS
from cupel.sources.lake import LAYER_TABLES, Lake, stream_table, create_scratch_lake
from cupel.sources.landing import VERSION_ORDER, get_latest_file_versions
from cupel.sources.run_log import JobRun
from cupel.sources.stage import staged_fields
from cupel.sources.tables import Written
from cupel.sources.topic import MESSAGE_KEY
from cupel.streaming.auto_ingest import auto_ingest, with_staged_profiles
from cupel.streaming.drain import drain_topic


def drain_and_stage(
    lake: Lake, messages: DataFrame, run: JobRun | None = None
) -> dict[str, Written]:
    """Drain the topic into the landing store, then auto-ingest all pending files into the stage."""
    run = run or lake.start_run("consume")
    return {
        "drain": drain_topic(lake, messages, run),
        "stage": auto_ingest(lake, lake.landing.stream(), run),
    }


def ingest_profiles(lake: Lake, run: JobRun | None = None) -> dict[str, Written]:
    """Publish the captured responses, drain the topic and stage the resulting files."""
    run = run or lake.start_run("ingest")
    publish_result = run.step("publish", publish_responses, lake)
    return {
        "publish": publish_result,
        **drain_and_stage(lake, lake.topic.stream(), run),
    }


def run_daily_chain(lake: Lake) -> dict[str, Written]:
    """Ingest profiles, load the layers if any work is pending, and always export gold."""
    run = lake.start_run("daily")
    step_results = ingest_profiles(lake, run)
    if check_pending_rows(lake, run) or has_unfinished_run(lake):
        step_results |= load_layers(lake, run)
    return step_results | {"export": run.step("export", export_gold, lake)}


def profile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the API responses through the topic and landing store, and return the staged rows."""
    lake = create_scratch_lake(spark, data_dir, "api_responses")
    ingest_profiles(lake)
    return staged_fields(lake.stage.read(), PROFILE_FIELDS).select(
        "file_path", *PROFILE_FIELDS
    )


def topic_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return the load attempts for both new and backlogged file versions."""
    table_names = ("offset_commits", "landing_files", "load_history", "stage_records")
    lake = create_scratch_lake(spark, data_dir, *table_names)
    drain_and_stage(lake, stream_table(spark, data_dir, "topic_messages"))

    attempts_df = with_staged_profiles(
        lake.load_history.read(after=0), lake.stage.read(after=0)
    )
    drained_df = lake.landing.read(after=0).select("version_id", *MESSAGE_KEY)
    latest_versions_df = get_latest_file_versions(
        lake.landing.read().select("file_path", *VERSION_ORDER)
    )
    attempts_df = flag_known_keys(
        attempts_df, latest_versions_df, ["version_id"], "is_current"
    )
    return attempts_df.join(drained_df, "version_id", "left").select(
        "file_path",
        when(col("topic_offset").isNull(), col("version_id")).alias(
            "stored_version_id"
        ),
        "version_id",
        *MESSAGE_KEY,
        *("load_status", "id", "username", "is_current", "batch_id"),
    )


def api_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the export, read back from its files."""
    lake = create_scratch_lake(
        spark, data_dir, "api_responses", "stage_records", *LAYER_TABLES
    )
    run_daily_chain(lake)
    return read_export(lake)
