"""Auto-ingest: loads new landing files into the staging table without failing on bad files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.landing_store import take_in_folder
from cupel.plans.staging import stage_files
from cupel.sources.lake import Lake, stream_table, create_scratch_lake
from cupel.sources.landing import filter_profile_files
from cupel.sources.run_log import JobRun
from cupel.sources.stage import staged_fields
from cupel.sources.tables import Written
from cupel.streaming.runner import run_stream


def auto_ingest(lake: Lake, versions: DataFrame, run: JobRun | None = None) -> Written:
    """Stage every file version in the stream that is not yet loaded, even if since overwritten."""
    run_query = partial(run_stream, lake, "auto_ingest", filter_profile_files(versions))
    return (run or lake.start_run("auto_ingest")).step(
        "stage", run_query, partial(stage_files, lake)
    )


def stage_changed_files(lake: Lake, landing_dir: str) -> Written:
    """Stage every file in `landing_dir` that is new or has changed since the last call."""
    run = lake.start_run("watch")
    run.step("land", take_in_folder, lake, landing_dir)
    return auto_ingest(lake, lake.landing.stream(), run)


def with_staged_profiles(attempts: DataFrame, stage: DataFrame) -> DataFrame:
    """Add the staged document's `id` and `username` to each load attempt."""
    staged = staged_fields(stage, ["id", "username"]).select(
        "version_id", "id", "username"
    )
    return attempts.join(staged, "version_id", "left")


def landing_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file version that auto-ingest attempts, with its status and staged profile."""
    lake = create_scratch_lake(spark, data_dir, "load_history")
    auto_ingest(lake, stream_table(spark, data_dir, "landing_files"))
    attempts = lake.load_history.read(after=0).select(
        "version_id", "file_path", "load_status"
    )
    return with_staged_profiles(attempts, lake.stage.read())
