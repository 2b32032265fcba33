"""Bronze to silver: clean and load profiles with new short ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions import cleaning
from cupel.functions.cleaning import NO_DOCUMENT, SHORT_ID_LENGTH
from cupel.operators.joins import filter_not_in
from cupel.schemas import PROFILE_FIELDS
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.quarantine import (
    REJECTION_COLUMN,
    filter_accepted,
    append_with_quarantine,
    rejection,
)
from cupel.sources.tables import Written


def clean_profiles(
    bronze_df: DataFrame,
    no_document: str | None = NO_DOCUMENT,
    id_length: int = SHORT_ID_LENGTH,
) -> DataFrame:
    """Apply the silver cleaning rules and flag rows with an unparseable date or coordinate."""
    rejection_col = rejection("silver", cleaning.conversion_error(), PROFILE_FIELDS)
    column_exprs = {
        **cleaning.silver_values(no_document, id_length),
        REJECTION_COLUMN: rejection_col,
    }
    return (
        cleaning.with_conversions(bronze_df)
        .withColumns(column_exprs)
        .select(*bronze_df.columns, REJECTION_COLUMN)
    )


def get_pending_bronze_rows(
    bronze_df: DataFrame, silver_df: DataFrame, id_length: int = SHORT_ID_LENGTH
) -> DataFrame:
    """Return the bronze rows whose short id is not in silver. Only these need to be cleaned."""
    keyed_df = bronze_df.withColumn("short_id", cleaning.short_id(col("id"), id_length))
    existing_ids_df = silver_df.select(col("id").alias("short_id"))
    return filter_not_in(keyed_df, existing_ids_df, "short_id").drop("short_id")


def load_silver(
    lake: Lake, id_length: int = SHORT_ID_LENGTH, strict: bool = False
) -> Written:
    """Clean and append the bronze rows whose short id is not yet in silver.

    Short ids can collide: colliding profiles all load if they arrive in the same batch, but any in a
    later batch are dropped. `cupel.audits.keys` measures this data loss for each `id_length`.
    A `strict` load fails instead of appending if any rows are quarantined.
    """
    silver = lake.silver
    increment = get_next_increment(lake.bronze, silver, "load")
    if increment is None:
        return Written()
    pending_df = get_pending_bronze_rows(increment.rows, silver.read(), id_length)
    cleaned_df = clean_profiles(pending_df, id_length=id_length)
    return append_with_quarantine(silver, cleaned_df, increment.label, strict)


def preview_silver(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return the rows that a load would append, but with null for missing identity documents."""
    return filter_accepted(
        clean_profiles(get_pending_bronze_rows(bronze_df, silver_df), no_document=None)
    )


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a silver load appends: cleaned bronze profiles with new short ids."""
    lake = create_scratch_lake(spark, data_dir, "bronze_profiles", "silver_profiles")
    load_silver(lake)
    return lake.silver.read(after=0)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending silver rows without writing them."""
    return preview_silver(
        read_table(spark, data_dir, "bronze_profiles"),
        read_table(spark, data_dir, "silver_profiles"),
    )
