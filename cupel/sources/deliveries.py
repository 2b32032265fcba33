"""CSV deliveries: sorted, gzip-compressed part files with headers."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from cupel.functions.csv_records import NULL_MARKER
from cupel.operators.numbering import materialize_positions, number_chunked_rows
from cupel.sources.commits import CommitLog, Kind
from cupel.sources.files import FileSystemClient
from cupel.sources.tables import Written

# The CSV dialect for deliveries. An explicit `lineSep` preserves carriage returns inside values,
# and an explicit `charToEscapeQuoteEscaping` does the same for U+0000.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.csv\.gz")
_MAX_CONCURRENT_RENAMES = 32


def write_delivery(
    df: DataFrame, path: str, order_by: str, max_records: int = 0
) -> Written:
    """Write a new delivery under `path`, sorted by `order_by` when read in file name order.

    It is written to its own directory and replaces the previous delivery only once complete, so
    readers never see stale or missing part files. `max_records` limits the rows per file.
    """
    observation = Observation()
    sorted_df = df.orderBy(order_by).observe(observation, count("*").alias("rows"))
    writer = sorted_df.write.options(
        **_CSV_OPTIONS, **_COMPRESSION_OPTIONS, maxRecordsPerFile=max_records
    )
    with CommitLog(df.sparkSession, path).commit(Kind.REPLACE) as commit_dir:
        writer.csv(commit_dir)
        _rename_part_files(FileSystemClient(df.sparkSession, commit_dir), commit_dir)
    return Written(observation.get["rows"])


def get_current_delivery_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete delivery."""
    deliveries = CommitLog(spark, path).live()
    if not deliveries:
        raise FileNotFoundError(f"No complete delivery has been written to {path}.")
    return deliveries[-1].path


def list_superseded_deliveries(spark: SparkSession, path: str) -> list[str]:
    """List the directories of all deliveries older than the current one, complete or not."""
    commit_log = CommitLog(spark, path)
    return [
        commit.path
        for commit in [*commit_log.newest_first()][1:] + commit_log.abandoned()
    ]


def read_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType,
    position_column: str | None = None,
) -> DataFrame:
    """Read all files of the current delivery. A malformed record or header fails the read.

    If `position_column` is given, add it with each record's 1-based position, in file name order.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    df = reader.csv(get_current_delivery_path(spark, path))
    if position_column is None:
        return df
    return number_chunked_rows(
        materialize_positions(df, col("_metadata.file_name")), position_column
    )


def _rename_part_files(fs_client: FileSystemClient, directory: str) -> None:
    """Rename part files with sequence numbers zero-padded to the width of the largest row count.

    Spark's task and file numbers have too little padding for its file names to sort correctly.
    """

    def rename_part(part_number: int, name: str) -> None:
        fs_client.rename(
            f"{directory}/{name}", f"{directory}/part-{part_number:019d}.csv.gz"
        )

    names = fs_client.names_in(directory, "part-*")
    names.sort(
        key=lambda name: tuple(map(int, _PART_FILE_PATTERN.fullmatch(name).groups()))
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part, range(len(names)), names))
