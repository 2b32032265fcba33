"""The landing store, which holds one JSON document per username, and its load history.

The store is a table of file versions: (version_id, file_path, file_modification_time, file_text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from cupel.functions.documents import with_json_fields
from cupel.functions.responses import NULL_PLACEHOLDER
from cupel.operators.latest import latest_per_key

# Values used in landing paths and the load history.
LANDING_PREFIX = "customer_details/"
STAGE_TABLE = "customer_details_json_stage"
STAGE_PIPE = "profiles_pipe"
LOADED = "Loaded"
LOAD_FAILED = "Load failed"

VERSION_ORDER = ("file_modification_time", "version_id")


def landing_path(username: Column) -> Column:
    return concat(
        lit(LANDING_PREFIX), coalesce(username, lit(NULL_PLACEHOLDER)), lit(".json")
    )


def filter_profile_files(versions: DataFrame) -> DataFrame:
    """Keep the file versions in the profile directory, excluding similarly named directories."""
    return versions.where(col("file_path").startswith(LANDING_PREFIX))


def get_profile_files_with_id(versions: DataFrame) -> DataFrame:
    """Return the file versions in the profile directory with each document's nullable `id`."""
    return with_json_fields(filter_profile_files(versions), "file_text", ["id"])


def get_latest_file_versions(
    versions: DataFrame, /, **aggregations: Column
) -> DataFrame:
    """Return the latest version of each file in the profile directory."""
    return latest_per_key(
        filter_profile_files(versions), ["file_path"], VERSION_ORDER, **aggregations
    )


def filter_stage_attempts(history_df: DataFrame) -> DataFrame:
    """Keep the attempts to load a file into the stage, whether manual or through any pipe."""
    return history_df.where(col("table_name") == STAGE_TABLE)


def was_loaded() -> Column:
    return col("load_status") == LOADED
