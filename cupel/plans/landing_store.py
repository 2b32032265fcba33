"""Add file versions to the landing store, from the topic consumer or a filesystem directory.

All landed files go into this single table, so they are visible to auto-ingest, refresh, reload and
the audits.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    try_validate_utf8,
    unhex,
)

from cupel.functions.times import EPOCH, timestamp_ntz_literal, utc_now
from cupel.operators.joins import union_by_name, semi_join
from cupel.operators.latest import latest_per_key
from cupel.schemas import BYTES, LANDING_FILES_SCHEMA
from cupel.sources.folders import FILE_METADATA_SCHEMA, list_folder, with_contents
from cupel.sources.lake import Lake
from cupel.sources.landing import LANDING_PREFIX, VERSION_ORDER
from cupel.sources.scratch import materialize_with_count
from cupel.sources.tables import Table, Written

# A file read this soon after a change could change again within the filesystem's timestamp resolution.
_UNSETTLED_NS = 5 * 10**9


def add_versions(
    lake: Lake, landing_table: Table, files_df: DataFrame, label: str = ""
) -> Written:
    """Append `files_df`, which has one row per path, as the current versions of those paths.

    New version ids are higher than any in the landing table, the load history or the stage. A missing
    modification time defaults to now, or to just after the latest stored time if that is later.
    """
    existing_df = union_by_name(
        landing_table.read().select("version_id", "file_modification_time"),
        *(
            table.read().select("version_id")
            for table in (lake.load_history, lake.stage)
        ),
    )
    max_id, max_mtime = existing_df.agg(
        F.max("version_id"), F.max("file_modification_time")
    ).first()
    files_df = files_df.withColumn(
        "version_id", monotonically_increasing_id() + ((max_id or 0) + 1)
    )
    if "file_modification_time" not in files_df.columns:
        next_mtime = (
            timestamp_ntz_literal(max_mtime + timedelta(microseconds=1))
            if max_mtime
            else utc_now()
        )
        files_df = files_df.withColumn(
            "file_modification_time", greatest(utc_now(), next_mtime)
        )
    extra_columns = [
        name for name in files_df.columns if name not in LANDING_FILES_SCHEMA.names
    ]
    return landing_table.append(
        files_df.select(*LANDING_FILES_SCHEMA.names, *extra_columns), label
    )


def take_in_folder(lake: Lake, root: str) -> Written:
    """Ingest files from the profile directory under `root` that are new or whose content changed.

    A file is skipped without being read if its size and timestamps match any previously recorded read.
    """
    directory = f"{root}/{LANDING_PREFIX}"
    landing_table = lake.landing.with_columns(content_sha256=BYTES)
    metadata_table = lake.table("landing_folder_states", FILE_METADATA_SCHEMA)
    # Use a sort-merge join: both sides have unique join keys and are similar in size.
    seen_df = metadata_table.read().hint("merge")
    candidates_df = list_folder(lake.spark, directory).join(
        seen_df, FILE_METADATA_SCHEMA.names, "left_anti"
    )
    files_df, file_count = materialize_with_count(
        _as_versions(with_contents(candidates_df, directory))
    )
    if not file_count:
        return Written()

    versions = semi_join(
        _select_digest_or_text(landing_table.read()), files_df, ["file_path"]
    )
    stored_digest = coalesce("content_sha256", unhex(sha2("file_text", 256))).alias(
        "held"
    )
    latest_versions_df = latest_per_key(
        versions.select("file_path", *VERSION_ORDER, stored_digest),
        ["file_path"],
        VERSION_ORDER,
    )
    changed_df = files_df.join(latest_versions_df, "file_path", "left").where(
        "NOT held <=> content_sha256"
    )
    landed_at = greatest("modified_at", "file_modification_time").alias(
        "file_modification_time"
    )
    write_result = add_versions(
        lake,
        landing_table,
        changed_df.select("file_path", landed_at, "file_text", "content_sha256"),
    )
    is_stable = col("changed_ns") < col("read_ns") - _UNSETTLED_NS
    metadata_table.append(files_df.where(is_stable).select(*FILE_METADATA_SCHEMA.names))
    return write_result


def _select_digest_or_text(versions: DataFrame) -> DataFrame:
    """Keep `file_text` only for versions without a digest, so scans can prune it for the rest."""
    has_digest = col("content_sha256").isNotNull()
    return union_by_name(
        versions.where(has_digest).drop("file_text"), versions.where(~has_digest)
    )


def _as_versions(files_df: DataFrame) -> DataFrame:
    file_name = make_valid_utf8(col("name").cast("string"))
    since_epoch = expr("modified_ns DIV 1000 * INTERVAL 1 MICROSECOND")
    return files_df.select(
        *FILE_METADATA_SCHEMA.names,
        "read_ns",
        concat(lit(LANDING_PREFIX), file_name).alias("file_path"),
        (timestamp_ntz_literal(EPOCH) + since_epoch).alias("modified_at"),
        try_validate_utf8(col("content").cast("string")).alias("file_text"),
        unhex(sha2("content", 256)).alias("content_sha256"),
    )
