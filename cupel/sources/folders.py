"""Distributed listing and reading of a directory of small files.

Spark's file sources skip names that begin with `_` or `.`, and collect the whole listing on the
driver. Here each directory is listed in a task, and the files are repartitioned evenly for reading.
Listing a mounted directory returns only names, so each file needs a stat call for its size and
timestamps. Those calls dominate the cost, so they are distributed too, even within one directory.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.schemas import BOOLEAN, BYTES, LONG, schema_of
from cupel.sources.files import FileSystemClient
from cupel.sources.frames import create_small_df
from cupel.sources.in_tasks import resolve_arrow_file_system, distribute_library
from cupel.sources.scratch import materialize

# Names are bytes because file names may not be valid UTF-8. Where the file system supports it,
# `changed_ns` also advances when a file is rewritten with its modification time preserved.
FILE_METADATA_SCHEMA = schema_of(
    name=BYTES, size=LONG, modified_ns=LONG, changed_ns=LONG
)
# An entry is a directory, a file with metadata, or a batch of file names (`members`) in directory `name`.
_ENTRIES_SCHEMA = StructType(
    FILE_METADATA_SCHEMA.fields + schema_of(is_folder=BOOLEAN, members=BYTES).fields
)
_SEPARATOR = b"/"
_MEMBERS_PER_ENTRY = 1_000
_ENTRIES_PER_BATCH = 100
_FILES_PER_BATCH = 200

_Batches = Iterator[pa.RecordBatch]


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under `folder` with its relative name, size, modified_ns and changed_ns."""
    distribute_library(spark)
    folder = FileSystemClient(spark, folder).qualified(folder)
    entries_df = _list_entries_recursively(spark, folder)
    metadata_df = entries_df.where(col("members").isNull()).select(
        *FILE_METADATA_SCHEMA.names
    )
    needs_stat_df = _repartition_for_io(
        entries_df.where(col("members").isNotNull()), "members"
    )
    return materialize(
        needs_stat_df.mapInArrow(
            partial(_stat_member_files, folder), FILE_METADATA_SCHEMA
        )
    ).union(metadata_df)


def with_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's `content`, read no earlier than `read_ns`, to the output of `list_folder`.

    Files that no longer exist are dropped.
    """
    read_files = partial(
        _read_files, FileSystemClient(files.sparkSession, folder).qualified(folder)
    )
    schema = StructType(
        files.schema.fields + schema_of(content=BYTES, read_ns=LONG).fields
    )
    return (
        _repartition_for_io(files)
        .mapInArrow(read_files, schema)
        .where(col("content").isNotNull())
    )


def _list_entries_recursively(spark: SparkSession, folder: str) -> DataFrame:
    """Traverse `folder` breadth-first and return all non-directory entries."""
    list_level = partial(_list_directories, folder)
    directories_df = create_small_df(spark, [{"name": b""}], schema_of(name=BYTES))
    level_dfs = []
    while True:
        observation = Observation()
        entries_df = directories_df.mapInArrow(list_level, _ENTRIES_SCHEMA)
        level_dfs.append(
            materialize(
                entries_df.observe(observation, count_if("is_folder").alias("folders"))
            )
        )
        if not observation.get["folders"]:
            return (
                reduce(DataFrame.union, level_dfs)
                .where(~col("is_folder"))
                .drop("is_folder")
            )
        directories_df = _repartition_for_io(
            level_dfs[-1].where("is_folder").select("name")
        )


def _repartition_for_io(df: DataFrame, partition_column: str = "name") -> DataFrame:
    """Repartition to a fixed partition count, since row size understates the I/O cost of each path."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, partition_column
    )


def _list_directories(folder: str, batches: _Batches) -> _Batches:
    system, root = resolve_arrow_file_system(folder)
    schema = to_arrow_schema(_ENTRIES_SCHEMA)
    is_local = isinstance(system, fs.LocalFileSystem)
    list_entries = (
        _list_mounted_entries if is_local else partial(_list_remote_entries, system)
    )
    for directory in (name for batch in batches for name in batch["name"].to_pylist()):
        path = f"{root}/{os.fsdecode(directory)}".rstrip("/")
        for entry_batch in batched(list_entries(path, directory), _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(entry_batch, schema)


def _list_remote_entries(
    system: fs.FileSystem, path: str, directory: bytes
) -> Iterator[dict]:
    for info in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        name = os.path.join(directory, os.fsencode(info.base_name))
        timestamps = {"modified_ns": info.mtime_ns, "changed_ns": info.mtime_ns}
        yield {
            "name": name,
            "is_folder": not info.is_file,
            "size": info.size,
            **timestamps,
        }


def _list_mounted_entries(path: str, directory: bytes) -> Iterator[dict]:
    with suppress(FileNotFoundError), os.scandir(os.fsencode(path)) as entries:
        for entry_batch in batched(entries, _MEMBERS_PER_ENTRY):
            subdirectories = {
                entry.name for entry in filter(os.DirEntry.is_dir, entry_batch)
            }
            for name in subdirectories:
                yield {"name": os.path.join(directory, name), "is_folder": True}
            if file_names := [
                entry.name for entry in entry_batch if entry.name not in subdirectories
            ]:
                yield {
                    "name": directory,
                    "is_folder": False,
                    "members": _SEPARATOR.join(file_names),
                }


def _stat_member_files(folder: str, batches: _Batches) -> _Batches:
    root = os.fsencode(f"{resolve_arrow_file_system(folder)[1]}/")
    schema = to_arrow_schema(FILE_METADATA_SCHEMA)
    for entry in (entry for batch in batches for entry in batch.to_struct_array()):
        directory = os.path.join(entry["name"].as_py(), b"")
        metadata_rows = []
        for file_name in entry["members"].as_py().split(_SEPARATOR):
            relative_path = directory + file_name
            try:
                info = os.stat(root + relative_path)
            except FileNotFoundError:
                continue
            metadata_rows.append(
                (relative_path, info.st_size, info.st_mtime_ns, info.st_ctime_ns)
            )
        if metadata_rows:
            yield pa.record_batch(list(zip(*metadata_rows)), schema=schema)


def _read_files(folder: str, batches: _Batches) -> _Batches:
    system, root = resolve_arrow_file_system(folder)
    is_local = isinstance(system, fs.LocalFileSystem)
    open_file = (
        partial(open, mode="rb", buffering=0) if is_local else system.open_input_file
    )

    def read_content(name: bytes) -> bytes | None:
        with suppress(FileNotFoundError), open_file(
            f"{root}/{os.fsdecode(name)}"
        ) as file:
            return file.read()
        return None

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            read_start_ns = pa.repeat(time.time_ns(), len(files))
            contents = pa.array(
                map(read_content, files["name"].to_pylist()), pa.binary()
            )
            yield files.append_column("content", contents).append_column(
                "read_ns", read_start_ns
            )
