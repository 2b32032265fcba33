"""Invalid rows are flagged, passed through the step and routed to quarantine on write."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from cupel.functions.times import JSON_TIMESTAMP_OPTIONS
from cupel.operators.joins import lookup_join
from cupel.schemas import LONG, TEXT, schema_of
from cupel.sources.commits import parse_version_range
from cupel.sources.frames import create_small_df
from cupel.sources.tables import SideOutput, Table, Written

REJECTION_COLUMN = "rejection"
# The side outputs for rejected rows and for those that have since been corrected.
QUARANTINE = "quarantine"
RELEASED = "released"

_REJECTION_DETAILS_SCHEMA = schema_of(step=TEXT, reason=TEXT, record=TEXT)
_REJECTION_COLUMN_SCHEMA = schema_of(rejection=_REJECTION_DETAILS_SCHEMA)
_LATER_BATCH_PATTERN = re.compile("batch-[1-9]")
_RECORD_JSON_OPTIONS = {"ignoreNullFields": "false", **JSON_TIMESTAMP_OPTIONS}


class RejectedRowsError(ValueError):
    """Raised when a strict load finds invalid rows, after they have been quarantined."""

    def __init__(self, count: int):
        super().__init__(f"{count} pending rows cannot be read and were quarantined.")
        self.count = count


def rejection(step: str, reason: Column, record_columns: Sequence[str]) -> Column:
    """Build the rejection struct, with `record_columns` as JSON. Null if `reason` is null."""
    details = struct(
        lit(step).alias("step"),
        reason.alias("reason"),
        to_json(struct(*record_columns), _RECORD_JSON_OPTIONS).alias("record"),
    )
    return when(reason.isNotNull(), details.cast(_REJECTION_DETAILS_SCHEMA)).alias(
        REJECTION_COLUMN
    )


def is_rejected() -> Column:
    return col(REJECTION_COLUMN).isNotNull()


def filter_accepted(df: DataFrame) -> DataFrame:
    """Filter out rejected rows and drop the rejection column."""
    return df.where(~is_rejected()).drop(REJECTION_COLUMN)


def quarantine_side_output() -> SideOutput:
    """Return the side output that routes a write's rejected rows to quarantine."""
    return SideOutput(QUARANTINE, is_rejected())


def append_with_quarantine(
    table: Table, df: DataFrame, label: str, strict: bool = False
) -> Written:
    """Append the accepted rows and quarantine the rejected ones.

    If any rows are rejected, a `strict` call only quarantines them and raises `RejectedRowsError`.
    A retry with the same label then appends the accepted rows.
    """
    withheld_label = f"withheld-{label}"
    if table.has_write(withheld_label):
        return table.append(filter_accepted(df), label)
    if strict and not (rejected_df := df.where(is_rejected())).isEmpty():
        raise RejectedRowsError(
            table.append(
                rejected_df, withheld_label, quarantine_side_output()
            ).set_aside
        )
    return table.append(df, label, quarantine_side_output())


def read_quarantine(tables: Sequence[Table]) -> DataFrame:
    """Return the step, reason and record of each row still quarantined for these tables."""
    return reduce(DataFrame.unionByName, map(quarantined, tables)).select(
        f"{REJECTION_COLUMN}.*"
    )


def quarantined(table: Table) -> DataFrame:
    """Return the rejection details of rows quarantined for `table` and not released since.

    Duplicates in the source are preserved, but reprocessing the source does not add more.
    """
    rejections_df = table.read_side_output(
        QUARANTINE, _REJECTION_COLUMN_SCHEMA, version="version"
    )
    if table.writes_with_output(RELEASED):
        grouped_releases = table.read_side_output(
            RELEASED, _REJECTION_COLUMN_SCHEMA, version="version"
        ).groupBy(REJECTION_COLUMN)
        rejections_df = lookup_join(
            rejections_df,
            grouped_releases.agg(F.max("version").alias("released")),
            [REJECTION_COLUMN],
        )
        rejections_df = rejections_df.where(
            col("version") > coalesce("released", lit(0))
        )
    passes = _get_source_passes(table)
    if len({row["pass"] for row in passes}) > 1:
        schema = schema_of(**dict.fromkeys(("version", "pass"), LONG))
        rejections_df = lookup_join(
            rejections_df, create_small_df(table.spark, passes, schema), ["version"]
        )
        counts_df = rejections_df.groupBy(REJECTION_COLUMN, "pass").count()
        max_count_pass = F.max(struct("count", "pass"))["pass"].alias("pass")
        rejections_df = lookup_join(
            rejections_df,
            counts_df.groupBy(REJECTION_COLUMN).agg(max_count_pass),
            [REJECTION_COLUMN, "pass"],
            "inner",
        )
    return rejections_df.select(REJECTION_COLUMN)


def _get_source_passes(table: Table) -> list[dict[str, int]]:
    """Return the version and source `pass` of each commit with rejected rows.

    Within a pass, no source row is processed twice. A commit starts a new pass unless its label shows
    that it resumed from the previous one: at later source versions, or a stream's next micro-batch.
    """
    passes = []
    pass_start_version = 0
    next_source_version = 1
    for commit in table.writes_with_output(QUARANTINE):
        source_versions = parse_version_range(commit.label)
        if not (
            source_versions.start >= next_source_version
            or _LATER_BATCH_PATTERN.match(commit.label)
        ):
            pass_start_version = commit.version
        passes.append({"version": commit.version, "pass": pass_start_version})
        next_source_version = max(source_versions.stop, 1)
    return passes
