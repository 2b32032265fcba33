"""Ingests the API response bodies saved by a poller into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from cupel.functions.responses import SUCCESS_STATUS
from cupel.functions.times import to_utc_ntz
from cupel.operators.numbering import max_or_zero, number_rows
from cupel.schemas import API_RESPONSES_SCHEMA
from cupel.sources.files import NO_FILE_AGE_LIMIT
from cupel.sources.lake import Lake
from cupel.sources.tables import Written
from cupel.streaming.runner import run_stream


def capture_responses(lake: Lake, folder: str) -> Written:
    """Append the new files in `folder`, one response body per line, to `api_responses`.

    The file's modification time is used as `fetched_at`. Responses within a file are ordered by
    line.
    """
    responses = lake.table("api_responses")
    lines = lake.spark.readStream.options(**NO_FILE_AGE_LIMIT).text(folder)
    bodies = lines.select(
        to_utc_ntz("_metadata.file_modification_time").alias("fetched_at"),
        lit(SUCCESS_STATUS).alias("status_code"),
        col("value").alias("body"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
    )

    def write_batch(batch: DataFrame, label: str) -> Written:
        indexed = batch.withColumn("line", monotonically_increasing_id())
        max_id = max_or_zero(responses.read(), "response_id")
        numbered = number_rows(
            indexed, ["fetched_at", "block", "line"], "response_id", max_id
        )
        return responses.append(numbered.select(*API_RESPONSES_SCHEMA.names), label)

    return lake.start_run("capture").step(
        "capture", run_stream, lake, "capture", bodies, write_batch
    )
