"""Atomic writes on plain directories.

Each write goes into a new versioned subdirectory and is committed by creating a marker file next
to its data. An interrupted write leaves no marker and is never read. No directory is renamed or
deleted, so this is also safe on object stores. Assumes one writer per directory at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import SparkSession

from cupel.sources.files import FileSystemClient


class Kind(StrEnum):
    """How a commit affects earlier commits."""

    APPEND = auto()
    # Supersedes a range of earlier commits with the same rows in fewer files.
    COMPACT = auto()
    # Hides the rows and labels of all earlier commits.
    REPLACE = auto()
    # Like REPLACE, but also hides side outputs, so no earlier data is read again.
    RESET = auto()


_COMMIT_MARKER = "_COMMITTED"
_COMMIT_NAME_PATTERN = re.compile(rf"v(\d+)-({'|'.join(Kind)})-?(.*)")
_VERSION_RANGE_PATTERN = re.compile(r"(\d+)-to-(\d+)\Z")


@dataclass(frozen=True, order=True)
class Commit:
    """A single versioned write. Its `label` identifies the input it came from."""

    version: int
    kind: Kind
    label: str
    path: str

    @property
    def replaces(self) -> bool:
        return self.kind in (Kind.REPLACE, Kind.RESET)

    @property
    def covers(self) -> range:
        """The range of versions whose rows this commit contains or supersedes."""
        if self.kind == Kind.COMPACT:
            return parse_version_range(self.label)
        return range(0 if self.replaces else self.version, self.version + 1)


def format_version_range(versions: range) -> str:
    return f"{versions[0]}-to-{versions[-1]}"


def parse_version_range(label: str) -> range:
    """Parse a label's `format_version_range` suffix, or return an empty range if it has none."""
    match = _VERSION_RANGE_PATTERN.search(label)
    return range(int(match[1]), int(match[2]) + 1) if match else range(0)


class CommitLog:
    """The ordered log of commits under one path.

    Commits are filtered by directory name, so only the relevant ones are listed. Completed
    commits are immutable, so their listings are cached.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.files = FileSystemClient(spark, path)
        self._completed: dict[Commit, list[str]] = {}

    def contents(self, commit: Commit) -> list[str]:
        """List a commit's partition directories and metadata files; empty if it is incomplete."""
        if commit not in self._completed:
            if _COMMIT_MARKER in (
                names := self.files.names_in(commit.path, "{*=*,_*}")
            ):
                self._completed[commit] = names
        return self._completed.get(commit, [])

    def newest_first(
        self, predicate: Callable[[Commit], bool] = bool
    ) -> Iterator[Commit]:
        """Iterate over the completed commits that match `predicate`, newest first."""
        return filter(self.contents, filter(predicate, reversed(self._started())))

    def live(self, after: int = -1) -> list[Commit]:
        """Return the commits holding the current rows of versions above `after`, oldest first."""
        commits, upper_bound = [], math.inf
        for commit in self.newest_first(
            lambda commit: after < commit.covers[-1] < upper_bound
        ):
            commits.append(commit)
            upper_bound = commit.covers[0]
        return commits[::-1]

    def labelled(self, prefix: str, *, ever: bool = False) -> Iterator[Commit]:
        """Yield commits with this label prefix, newest first, back to the last replacement unless `ever`."""
        for commit in self.newest_first(
            lambda c: c.replaces or c.label.startswith(prefix)
        ):
            if commit.label.startswith(prefix):
                yield commit
            if commit.replaces and not ever:
                break

    def since_reset(self) -> list[Commit]:
        """Return the commits with visible side outputs, from the last reset onward, oldest first."""
        resets = self.newest_first(lambda commit: commit.kind == Kind.RESET)
        reset_version = next((commit.version for commit in resets), 0)
        return sorted(self.newest_first(lambda commit: commit.version >= reset_version))

    def abandoned(self) -> list[Commit]:
        """Return the incomplete commits that are older than the latest completed one."""
        latest_version = next((commit.version for commit in self.newest_first()), 0)
        return [
            c
            for c in self._started()
            if c.version < latest_version and not self.contents(c)
        ]

    @contextmanager
    def commit(self, kind: Kind, label: str = "") -> Iterator[str]:
        """Yield the directory to write into, and mark it committed if the block succeeds."""
        version = max((c.version for c in self._started()), default=0) + 1
        commit_dir = f"{self.path}/v{version:08d}-{kind}-{label}".removesuffix("-")
        yield commit_dir
        self.files.create(f"{commit_dir}/{_COMMIT_MARKER}")

    def _started(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self.files.names_in(self.path))
        )
        return sorted(
            Commit(int(m[1]), Kind(m[2]), m[3], f"{self.path}/{m[0]}") for m in matches
        )
