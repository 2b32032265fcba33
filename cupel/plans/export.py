"""CSV exports of gold: write a full export, read it back, and export only the changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from cupel.functions.csv_records import NULL_MARKER, with_csv_columns
from cupel.functions.reuse import eval_once
from cupel.operators.latest import earliest_per_key
from cupel.schemas import (
    EXPORT_RECORDS_SCHEMA,
    GOLD_SCHEMA,
    LONG,
    SILVER_SCHEMA,
    TEXT,
    TRACKER_COLUMN,
    schema_of,
)
from cupel.sources.deliveries import read_delivery, write_delivery
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.quarantine import filter_accepted, rejection, quarantine_side_output
from cupel.sources.scratch import materialize
from cupel.sources.tables import Table, Written

IMPORTED_RECORDS_SCHEMA = StructType(
    schema_of(file_name=TEXT, record_no=LONG).fields + GOLD_SCHEMA.fields
)

_HEADER_RECORD = 1


def export_gold(lake: Lake, max_records: int = 0) -> Written:
    """Overwrite the lake's export with a full snapshot of gold, sorted by tracker."""
    gold = lake.gold.read().select(*GOLD_SCHEMA.names)
    return write_delivery(gold, lake.path("export"), TRACKER_COLUMN, max_records)


def read_export(lake: Lake, position: str | None = None) -> DataFrame:
    """Read the current export as gold rows. Strings equal to the null marker are read as null."""
    return read_delivery(lake.spark, lake.path("export"), GOLD_SCHEMA, position)


def export_and_read_back(lake: Lake) -> Written:
    """Export gold, then read the export back and count its records."""
    export_gold(lake)
    return Written(read_export(lake).count())


def parse_export_records(records: DataFrame) -> DataFrame:
    """Parse exported CSV records into gold rows, skipping headers and flagging invalid records."""
    data_df = records.where(col("record_no") != _HEADER_RECORD)
    parsed_df = with_csv_columns(data_df, "csv_text", GOLD_SCHEMA)
    error = coalesce(
        "fault", when(col(TRACKER_COLUMN).isNull(), f"null {TRACKER_COLUMN}")
    )
    return parsed_df.select(
        *IMPORTED_RECORDS_SCHEMA.names,
        rejection("import", error, EXPORT_RECORDS_SCHEMA.names),
    )


def import_export_records(lake: Lake, records: DataFrame) -> Table:
    """Store the valid records of a delivered export and quarantine the invalid ones."""
    target = lake.table("imported_export", IMPORTED_RECORDS_SCHEMA)
    target.replace(parse_export_records(records), aside=quarantine_side_output())
    return target


def changes_since_export(gold: DataFrame, records: DataFrame) -> DataFrame:
    """Return the customers added, changed or removed in gold since the export in `records`."""
    valid_df = filter_accepted(parse_export_records(records))
    exported_df = earliest_per_key(
        valid_df, [TRACKER_COLUMN], ["file_name", "record_no"]
    )
    profile = struct(*SILVER_SCHEMA.names)
    joined_df = gold.select(TRACKER_COLUMN, profile.alias("now")).join(
        exported_df.select(TRACKER_COLUMN, profile.alias("then")),
        TRACKER_COLUMN,
        "full",
    )
    changed_columns = array_compact(array(*map(_name_if_changed, SILVER_SCHEMA)))
    change_type = (
        when(col("then").isNull(), "added")
        .when(col("now").isNull(), "removed")
        .otherwise("changed")
    )
    diff_df = joined_df.where(~col("now").eqNullSafe(col("then"))).select(
        TRACKER_COLUMN,
        coalesce("now", "then").alias("profile"),
        change_type.alias("change_kind"),
        eval_once(
            when(change_type == "changed", array_join(changed_columns, ","))
        ).alias("changed_columns"),
    )
    return diff_df.where(~col("changed_columns").eqNullSafe("")).select(
        TRACKER_COLUMN, "profile.*", "change_kind", "changed_columns"
    )


def _name_if_changed(field: StructField) -> Column:
    current_value = col(f"now.{field.name}")
    normalized_value = (
        nullif(current_value, lit(NULL_MARKER))
        if field.dataType == TEXT
        else current_value
    )
    return when(~normalized_value.eqNullSafe(col(f"then.{field.name}")), field.name)


def export_changes(lake: Lake, records: DataFrame) -> DataFrame:
    """Write and return the changes since the export in `records`."""
    changes_df = materialize(changes_since_export(lake.gold.read(), records))
    write_delivery(changes_df, lake.path("export_delta"), TRACKER_COLUMN)
    return changes_df


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold as sorted, gzipped CSV and read it back with each record's position."""
    lake = create_scratch_lake(spark, data_dir, "gold_profiles")
    export_gold(lake)
    return read_export(lake, position="export_position")


def export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of a delivered export as typed gold rows."""
    records = read_table(spark, data_dir, "export_records")
    return import_export_records(create_scratch_lake(spark, data_dir), records).read()


def export_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, changed or removed since the last delivered export."""
    lake = create_scratch_lake(spark, data_dir, "gold_profiles")
    return export_changes(lake, read_table(spark, data_dir, "export_records"))
