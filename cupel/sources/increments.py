"""Incremental loading: read only the source rows added since the last load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cupel.sources.commits import parse_version_range, format_version_range
from cupel.sources.tables import Table


@dataclass(frozen=True)
class Increment:
    """Unprocessed source rows and the commit label to write their result under."""

    rows: DataFrame
    label: str


def get_next_increment(
    source: Table, target: Table, step: str, *, only_once: bool = False
) -> Increment | None:
    """Return the source rows that `step` has not yet processed for `target`, or None if up to date.

    Each commit label records the source versions read, so progress is committed atomically with
    the data. As long as the target is only appended to, a row it excluded once would be excluded
    again, so such rows are safe to skip. Replacing the target hides its labels, so the next load
    reprocesses the whole source unless `only_once` is set. Compacting either table has no effect.
    """
    last_commit = next(target.commits.labelled(f"{step}-", ever=only_once), None)
    high_water_mark = (
        parse_version_range(last_commit.label).stop - 1 if last_commit else -1
    )
    version_ranges = list(source.layout(after=high_water_mark))
    if not version_ranges:
        return None
    label = f"{step}-{format_version_range(range(version_ranges[0].start, version_ranges[-1].stop))}"
    return Increment(source.read(after=high_water_mark), label)
