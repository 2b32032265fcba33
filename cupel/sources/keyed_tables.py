"""Tables that support upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cupel.operators.joins import semi_join
from cupel.operators.latest import latest_per_key
from cupel.schemas import LONG
from cupel.sources.tables import Table, Written

_REVISION_COLUMN = "revision"


class KeyedTable:
    """A merge-on-read table: upserts append the changed rows, and reads keep the latest per key.

    Write cost therefore scales with the size of the change rather than the table, and upserts
    are idempotent.
    """

    def __init__(self, table: Table, keys: Sequence[str]):
        self._columns = [
            name for name in table.schema.names if name != _REVISION_COLUMN
        ]
        self._changes = table.with_columns(**{_REVISION_COLUMN: LONG})
        self._keys = keys

    def upsert(self, df: DataFrame, label: str = "") -> Written:
        """Upsert `df`, which must have at most one row per key, unless `label` is already committed."""
        return self._changes.append(self._stamped(df), label)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in `only`."""
        changes_df = self._changes.read()
        if only is not None:
            changes_df = semi_join(changes_df, only, self._keys, nulls_match=True)
        if len(self._changes.data_paths()) > 1:
            changes_df = latest_per_key(changes_df, self._keys, [_REVISION_COLUMN])
        return changes_df.select(*self._columns)

    def compact(self) -> Written:
        """Rewrite the table without its superseded rows."""
        return self._changes.replace(self._stamped(self.read()))

    def _stamped(self, df: DataFrame) -> DataFrame:
        revision = lit(self._changes.version() + 1).cast("long")
        return df.select(*self._columns, revision.alias(_REVISION_COLUMN))
