"""Silver to gold: assign surrogate keys (trackers) to profiles with new ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from cupel.operators.joins import filter_not_in
from cupel.operators.numbering import max_or_zero, number_rows
from cupel.schemas import PROFILE_FIELDS, TRACKER_COLUMN
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.tables import Written

# Ids are not unique, so all other columns break ties to keep tracker assignment deterministic.
_LEADING_SORT_COLUMNS = ("id", "username", "email")
TRACKER_ORDER = (
    *_LEADING_SORT_COLUMNS,
    *(name for name in PROFILE_FIELDS if name not in _LEADING_SORT_COLUMNS),
)


def last_tracker(gold: DataFrame) -> int:
    """Return the highest tracker in gold, or 0 if the table is empty."""
    return max_or_zero(gold, TRACKER_COLUMN)


def assign_trackers(
    profiles_df: DataFrame, offset: int = 0, order_by: Sequence[str] = TRACKER_ORDER
) -> DataFrame:
    """Prepend a tracker column of consecutive values starting at `offset` + 1."""
    numbered_df = number_rows(
        profiles_df, [asc_nulls_last(name) for name in order_by], TRACKER_COLUMN, offset
    )
    return numbered_df.select(TRACKER_COLUMN, *profiles_df.columns)


def new_gold_rows(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the silver rows whose id is not in gold, continuing gold's tracker sequence."""
    return assign_trackers(filter_not_in(silver, gold, "id"), last_tracker(gold))


def load_gold(lake: Lake) -> Written:
    """Append every silver row whose id is not in gold. Existing rows are never renumbered."""
    gold = lake.gold
    increment = get_next_increment(lake.silver, gold, "load")
    if increment is None:
        return Written()
    return gold.append(new_gold_rows(increment.rows, gold.read()), increment.label)


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gold load and return the appended rows: new silver profiles with their trackers."""
    lake = create_scratch_lake(spark, data_dir, "silver_profiles", "gold_profiles")
    load_gold(lake)
    return lake.gold.read(after=0)


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending gold rows, numbered from 1, without writing them."""
    silver = read_table(spark, data_dir, "silver_profiles")
    return assign_trackers(
        filter_not_in(silver, read_table(spark, data_dir, "gold_profiles"), "id")
    )
