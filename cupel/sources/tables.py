"""Parquet tables with atomic appends, overwrites and compactions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import dropwhile
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, regexp_extract, when
from pyspark.sql.types import DataType, StructField, StructType

from cupel.schemas import schema_of
from cupel.sources.commits import Commit, CommitLog, Kind, format_version_range
from cupel.sources.files import StorageUsage
from cupel.sources.frames import create_empty_df

_OUTPUT = "output"
_ROWS = "rows"
_ADDED_COLUMNS = "_ADDED_COLUMNS"
# Stream a backlog in batches of this size to limit the work lost on an interruption.
_BYTES_PER_BATCH = 2**40
_SMALL_FILE_BYTES = 32 * 2**20
_COMPACTED_FILE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class Written:
    """The number of rows written to the table and to its side output."""

    rows: int = 0
    set_aside: int = 0

    def __add__(self, other: Written) -> Written:
        return Written(self.rows + other.rows, self.set_aside + other.set_aside)


@dataclass(frozen=True)
class SideOutput:
    """Routes rows matching `condition` to the output `name` instead of the table.

    Both outputs are written in one pass and committed atomically, so an interruption can neither
    lose nor duplicate a quarantined or archived row.
    """

    name: str | Column
    condition: Column


class Table:
    """A table backed by `commits`, seeded from the read-only Parquet files or folders in `seed`.

    Every write must include the columns of `schema`. The optional `added` columns follow them and
    are null in rows written without them.
    """

    def __init__(
        self,
        spark: SparkSession,
        commits: CommitLog,
        schema: StructType,
        seed: Sequence[str] = (),
        added: Sequence[StructField] = (),
    ):
        self.spark = spark
        self.path = commits.path
        self.commits = commits
        self._required = schema
        self._seed = list(seed)
        self._declared = list(added)

    def __repr__(self) -> str:
        return f"Table({self.path!r})"

    @property
    def schema(self) -> StructType:
        return StructType(self._required.fields + self.added_columns())

    def added_columns(self) -> list[StructField]:
        stored_fields, latest_commit = [], next(self.commits.newest_first(), None)
        if latest_commit and _ADDED_COLUMNS in self.commits.contents(latest_commit):
            schema_json = self.commits.files.read_text(
                f"{latest_commit.path}/{_ADDED_COLUMNS}"
            )
            stored_fields = StructType.fromJson(json.loads(schema_json)).fields
        return list(
            {field.name: field for field in stored_fields + self._declared}.values()
        )

    def with_columns(self, **column_types: DataType) -> Table:
        """Return this table with additional columns; its next write persists the schema change."""
        added_fields = self._declared + schema_of(**column_types).fields
        return Table(self.spark, self.commits, self._required, self._seed, added_fields)

    def exists(self) -> bool:
        return bool(self._seed or self.version())

    def version(self) -> int:
        """Return the version of the latest write that changed the data; the seed is version 0."""
        return next((commit.covers[-1] for commit in self.commits.newest_first()), 0)

    def find_write(self, label: str) -> Commit | None:
        return next((c for c in self.commits.labelled(label) if c.label == label), None)

    def has_write(self, label: str) -> bool:
        return self.find_write(label) is not None

    def layout(self, after: int = -1) -> dict[range, list[str]]:
        """Map version ranges to their live data paths, for versions later than `after`."""
        live_commits = self.commits.live(after)
        include_seed = after < 0 and not (live_commits and 0 in live_commits[0].covers)
        seed = {range(1): self._seed} if include_seed else {}
        return seed | {
            commit.covers: self._output_paths([commit], _ROWS)
            for commit in live_commits
        }

    def data_paths(self, after: int = -1) -> list[str]:
        return [path for paths in self.layout(after).values() for path in paths]

    def footprint(self) -> StorageUsage:
        """Return the count and total size of the live data files."""
        return self.commits.files.footprint(self.data_paths())

    def superseded_paths(self) -> list[str]:
        """Return the paths that are no longer read, which a retention policy may delete."""
        commits_since_reset = set(self.commits.since_reset())
        candidates = self._seed + [commit.path for commit in self.commits.abandoned()]
        for commit in sorted(self.commits.newest_first()):
            candidates += self._output_paths(
                [commit], _ROWS if commit in commits_since_reset else None
            )
        live_paths = set(self.data_paths())
        return [path for path in candidates if path not in live_paths]

    def read(self, after: int = -1) -> DataFrame:
        """Read all current rows, or those since version `after` plus any compacted with them.

        The returned DataFrame is a snapshot and is unaffected by later writes.
        """
        return self._scan(self.data_paths(after), self.schema)

    def read_writes(
        self, commits: Iterable[Commit], schema: StructType | None = None
    ) -> DataFrame:
        """Read all rows written by `commits`, including their side outputs."""
        return self._scan(self._output_paths(commits), schema or self.schema)

    def read_side_output(
        self, name: str, schema: StructType, version: str = ""
    ) -> DataFrame:
        """Read side output `name`; `version` optionally names a column for the commit version."""
        paths = self._output_paths(self.commits.since_reset(), name)
        df = self._scan(paths, schema)
        if not version:
            return df
        file_path = col("_metadata.file_path") if paths else lit(None)
        commit_version = regexp_extract(
            file_path, rf"/v(\d+)-[^/]*/{_OUTPUT}=[^/]*/[^/]*$", 1
        )
        return df.withColumn(version, commit_version.cast("long"))

    def writes_with_output(self, name: str) -> list[Commit]:
        return [c for c in self.commits.since_reset() if self._output_paths([c], name)]

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the current snapshot; a resumed query receives only unprocessed rows.

        Rows rewritten by an overwrite or a compaction are delivered again.
        """
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        live_paths = set(self.data_paths())
        # A query's source count cannot change, so a superseded seed remains as an empty source.
        patterns = [
            _build_glob_pattern(dirname(seed), {seed} & live_paths)
            for seed in self._seed or [self.path]
        ]
        commit_paths = [commit.path for commit in self.commits.live()]
        patterns.append(
            f"{_build_glob_pattern(self.path, commit_paths)}/{_OUTPUT}={_ROWS}"
        )
        return reduce(DataFrame.unionByName, map(reader.parquet, patterns))

    def create(self) -> None:
        """Create the table if it does not exist; an existing table is left unchanged."""
        if not self.exists():
            self.truncate()

    def append(
        self,
        rows: DataFrame,
        label: str = "",
        aside: SideOutput | None = None,
        **side_outputs: DataFrame,
    ) -> Written:
        """Append `rows` and `side_outputs`, unless a write with this `label` is already committed."""
        return self._write(Kind.APPEND, rows, label, aside, side_outputs)

    def replace(
        self, rows: DataFrame, label: str = "", aside: SideOutput | None = None
    ) -> Written:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        return self._write(Kind.REPLACE, rows, label, aside, {})

    def reset(self, rows: DataFrame, label: str, **side_outputs: DataFrame) -> Written:
        """Overwrite both the table and its side outputs, so that no earlier file stays in use."""
        return self._write(Kind.RESET, rows, label, None, side_outputs)

    def truncate(self) -> None:
        self.replace(create_empty_df(self.spark, self.schema))

    def compact(self) -> Written:
        """Compact the data files, starting from the first write that has small files.

        The table's version and labels are preserved, so loads do not treat rewritten rows as new.
        """
        fs = self.commits.files

        def has_large_files(segment: tuple[range, list[str]]) -> bool:
            usage = fs.footprint(segment[1])
            return usage.bytes >= usage.files * _SMALL_FILE_BYTES

        segments = list(dropwhile(has_large_files, self.layout().items()))
        paths = [path for _, paths in segments for path in paths]
        usage = fs.footprint(paths)
        target_file_count = math.ceil(usage.bytes / _COMPACTED_FILE_BYTES)
        if usage.files <= target_file_count:
            return Written()
        label = format_version_range(range(segments[0][0].start, segments[-1][0].stop))
        df = self._scan(paths, self.schema).coalesce(target_file_count)
        return self._write(Kind.COMPACT, df, label, None, {})

    def _write(
        self,
        kind: Kind,
        rows: DataFrame,
        label: str,
        aside: SideOutput | None,
        side_outputs: dict[str, DataFrame],
    ) -> Written:
        if label and self.has_write(label):
            return Written()
        added_fields = self.added_columns()
        self._check_columns(rows, added_fields)
        observation = Observation()
        is_side_output = aside.condition if aside else lit(False)
        rows = rows.observe(
            observation,
            count("*").alias("all"),
            count_if(is_side_output).alias("aside"),
        )
        with self.commits.commit(kind, label) as commit_dir:
            if aside:
                output_name = when(is_side_output, aside.name).otherwise(_ROWS)
                rows.withColumn(_OUTPUT, output_name).write.partitionBy(
                    _OUTPUT
                ).parquet(commit_dir)
            else:
                rows.write.parquet(f"{commit_dir}/{_OUTPUT}={_ROWS}")
            for name, output_df in side_outputs.items():
                output_df.write.parquet(f"{commit_dir}/{_OUTPUT}={name}")
            if added_fields:
                self.commits.files.create(
                    f"{commit_dir}/{_ADDED_COLUMNS}", StructType(added_fields).json()
                )
        counts = observation.get
        return Written(counts["all"] - counts["aside"], counts["aside"])

    def _check_columns(self, rows: DataFrame, added: list[StructField]) -> None:
        """Validate the schema: required columns come first; extras are allowed for side outputs."""
        required, optional = (
            [(field.name, field.dataType.simpleString()) for field in fields]
            for fields in (self._required, added)
        )
        actual_types = dict(rows.dtypes)
        has_type_mismatch = any(
            actual_types.get(name, dtype) != dtype for name, dtype in optional
        )
        if has_type_mismatch or rows.dtypes[: len(required)] != required:
            raise TypeError(
                f"{self.path} holds {required + optional}, but was given {rows.dtypes}"
            )

    def _output_paths(
        self, commits: Iterable[Commit], name: str | None = None
    ) -> list[str]:
        """Return the directories of output `name` in `commits`, or of all outputs if omitted."""
        return [
            f"{commit.path}/{entry}"
            for commit in commits
            for entry in self.commits.contents(commit)
            if (
                entry == f"{_OUTPUT}={name}"
                if name
                else entry.startswith(f"{_OUTPUT}=")
            )
        ]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _build_glob_pattern(base_dir: str, paths: Iterable[str]) -> str:
    """Build a glob matching only `paths` in `base_dir`; file streams need one to select files."""

    def escape_glob(text: str) -> str:
        return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", text)

    return f"{escape_glob(base_dir)}/{{{','.join(escape_glob(basename(path)) for path in paths)}}}"
