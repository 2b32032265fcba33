"""Landing zone to staging table: permissive load, strict bulk copy, refresh and full reload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from cupel.functions.documents import is_json
from cupel.functions.times import utc_now
from cupel.operators.joins import (
    lookup_join,
    union_by_name,
    filter_to_key_range,
    without_known_keys,
)
from cupel.operators.numbering import max_or_zero
from cupel.schemas import LANDING_FILES_SCHEMA, LOAD_HISTORY_SCHEMA, STAGE_SCHEMA
from cupel.sources import landing
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.quarantine import QUARANTINE, is_rejected, rejection
from cupel.sources.scratch import materialize
from cupel.sources.stage import staged_fields
from cupel.sources.tables import SideOutput, Written

_COPY_ABORTED = "copy aborted"
_ATTEMPTS_LABEL_PREFIX = "attempts-"


def validate_json_files(files: DataFrame) -> DataFrame:
    """Add a `first_error` column, which is null if the file's text is exactly one JSON value."""
    text = col("file_text")
    error = when(text.isNull(), "no readable text").when(
        ~is_json(text), "not valid JSON"
    )
    return files.withColumn("first_error", error)


def stage_files(lake: Lake, files: DataFrame, label: str = "") -> Written:
    """Stage the file versions not yet loaded, quarantine invalid ones and record each attempt."""
    attempts_df = validate_json_files(_get_unloaded_files(lake, files, among=files))
    return _commit_attempts(lake, attempts_df, landing.STAGE_PIPE, label)


def refresh_stage(lake: Lake, versions: DataFrame) -> Written:
    """Load the latest version of each file if it was missed or previously failed to load."""
    files = _get_unloaded_files(
        lake, landing.get_latest_file_versions(versions), among=versions
    )
    return _commit_attempts(lake, validate_json_files(files), landing.STAGE_PIPE)


def reload_stage(lake: Lake, versions: DataFrame) -> Written:
    """Clear the staging table and its load history, then reload the latest version of each file."""
    history = lake.load_history
    if history.exists():
        history.replace(history.read().where(col("table_name") != landing.STAGE_TABLE))
    lake.stage.truncate()
    return _commit_attempts(
        lake, validate_json_files(landing.get_latest_file_versions(versions)), pipe=None
    )


def bulk_copy(lake: Lake, versions: DataFrame) -> DataFrame:
    """Copy the latest file versions not yet loaded, by day; one invalid file aborts that day's copy.

    Returns one row per day attempted.
    """
    files = validate_json_files(
        _get_unloaded_files(
            lake, landing.get_latest_file_versions(versions), among=versions
        )
    )
    attempts_df = materialize(files.select("*", _copy_day()))
    is_invalid = col("first_error").isNotNull()
    daily_summary_df = materialize(
        attempts_df.groupBy("copy_day").agg(
            count("*").alias("files"),
            count_if(is_invalid).alias("bad_files"),
            F.min(when(is_invalid, col("file_path"))).alias("first_bad_path"),
            when(bool_or(is_invalid), "aborted")
            .otherwise("loaded")
            .alias("copy_status"),
        )
    )
    joined_df = lookup_join(
        attempts_df, daily_summary_df.select("copy_day", "bad_files"), ["copy_day"]
    )
    error = coalesce("first_error", when(col("bad_files") > 0, _COPY_ABORTED))
    _commit_attempts(lake, joined_df.withColumn("first_error", error), pipe=None)

    staged_counts_df = (
        lake.stage.read().groupBy(_copy_day()).agg(count("*").alias("rows_staged"))
    )
    return daily_summary_df.join(staged_counts_df, "copy_day", "left").fillna(
        0, "rows_staged"
    )


def record_attempts(lake: Lake) -> None:
    """Append the latest staging load to the load history, unless it is already recorded.

    Entries are read from the staging commit itself. If a job stops between the two table writes,
    the next load backfills the history first, so nothing is staged twice.
    """
    commit = next(lake.stage.commits.labelled(_ATTEMPTS_LABEL_PREFIX), None)
    history = lake.load_history
    if commit is None or history.has_write(
        label := f"{_ATTEMPTS_LABEL_PREFIX}{commit.version}"
    ):
        return
    error = col("first_error")
    max_load_id = max_or_zero(history.read(), "load_id")
    history_columns = {
        "load_id": monotonically_increasing_id() + (max_load_id + 1),
        "table_name": lit(landing.STAGE_TABLE),
        "last_load_time": utc_now(),
        "load_status": when(error.isNull(), landing.LOADED).otherwise(
            landing.LOAD_FAILED
        ),
        "row_count": error.isNull().cast("long"),
        "error_count": error.isNotNull().cast("long"),
    }
    history.append(
        lake.stage.read_writes([commit], LOAD_HISTORY_SCHEMA).withColumns(
            history_columns
        ),
        label,
    )


def _copy_day() -> Column:
    return col("file_modification_time").cast("date").alias("copy_day")


def _get_unloaded_files(lake: Lake, files: DataFrame, among: DataFrame) -> DataFrame:
    """Return files with no successful load, reading history only for the version id range of `among`."""
    record_attempts(lake)
    loaded_df = landing.filter_stage_attempts(lake.load_history.read()).where(
        landing.was_loaded()
    )
    return without_known_keys(
        files, filter_to_key_range(loaded_df, among, "version_id"), ["version_id"]
    )


def _commit_attempts(
    lake: Lake, attempts_df: DataFrame, pipe: str | None, label: str = ""
) -> Written:
    """Write to the staging table, then the load history, with a batch id higher than any in either."""
    batch_ids_df = union_by_name(
        *(table.read().select("batch_id") for table in (lake.stage, lake.load_history))
    )
    batch_id = max_or_zero(batch_ids_df, "batch_id") + 1
    error = col("first_error")
    stage_columns = {"raw": col("file_text"), "batch_id": lit(batch_id).cast("long")}
    batch_df = attempts_df.withColumns(stage_columns).select(
        *STAGE_SCHEMA.names,
        error,
        lit(pipe).cast("string").alias("pipe_name"),
        rejection("stage", error, LANDING_FILES_SCHEMA.names),
    )
    output_name = when(error == _COPY_ABORTED, "aborted").otherwise(QUARANTINE)
    side_output = SideOutput(output_name, is_rejected())
    result = lake.stage.append(
        batch_df,
        f"{_ATTEMPTS_LABEL_PREFIX}{label or lake.stage.version()}",
        side_output,
    )
    record_attempts(lake)
    return result


def landing_bulk_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-day results of a strict copy from the landing zone into an empty staging table."""
    return bulk_copy(
        create_scratch_lake(spark, data_dir),
        read_table(spark, data_dir, "landing_files"),
    )


def landing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that a refresh attempts, with their prior attempt count and new load status."""
    lake = create_scratch_lake(spark, data_dir, "load_history")
    prior_counts_df = (
        landing.filter_stage_attempts(lake.load_history.read())
        .groupBy("version_id")
        .count()
    )
    refresh_stage(lake, read_table(spark, data_dir, "landing_files"))
    attempts_df = lake.load_history.read(after=0).join(
        prior_counts_df, "version_id", "left"
    )
    return attempts_df.select(
        "file_path",
        "version_id",
        "file_modification_time",
        coalesce("count", lit(0)).alias("earlier_attempts"),
        "load_status",
    )


def stage_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged row counts per id before and after a full reload from the landing zone."""
    lake = create_scratch_lake(spark, data_dir, "stage_records")
    before_df = lake.stage.read().select("raw", lit(False).alias("reloaded"))
    reload_stage(lake, read_table(spark, data_dir, "landing_files"))
    after_df = lake.stage.read().select("raw", lit(True).alias("reloaded"))
    ids_df = staged_fields(before_df.unionByName(after_df), ["id"])
    return ids_df.groupBy("id").agg(
        count_if(~col("reloaded")).alias("rows_before"),
        count_if("reloaded").alias("rows_after"),
    )
