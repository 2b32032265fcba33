"""Stage to bronze: extract the typed fields of staged documents and load the new profiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cupel.functions import cleaning, documents
from cupel.operators.joins import filter_not_in, union_by_name
from cupel.operators.latest import earliest_per_key
from cupel.operators.numbering import max_or_zero
from cupel.schemas import PROFILE_FIELDS, STAGE_SCHEMA, TEXT, schema_of
from cupel.sources.commits import parse_version_range
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.quarantine import (
    QUARANTINE,
    REJECTION_COLUMN,
    append_with_quarantine,
    is_rejected,
    rejection,
)
from cupel.sources.stage import STAGE_ORDER, staged_fields
from cupel.sources.tables import Written


def extract_profiles(stage: DataFrame) -> DataFrame:
    """Add the bronze columns to the stage rows, plus a `bad_age` flag for unparseable ages."""
    is_number = (
        documents.json_type(documents.get_variant_field(col("raw"), "age")) == "number"
    )
    return (
        staged_fields(stage, PROFILE_FIELDS)
        .withColumnRenamed("age", "age_text")
        .withColumn("age", cleaning.parse_age(col("age_text"), is_number))
        .withColumn("bad_age", col("age_text").isNotNull() & col("age").isNull())
        .select(*stage.columns, *PROFILE_FIELDS, "bad_age")
    )


def validate_stage(
    stage: DataFrame, step: str, required: Sequence[str] = (), cleanable: bool = False
) -> DataFrame:
    """Extract the profiles and flag those that `step` must quarantine.

    A row is rejected if its age cannot be parsed or a `required` field is null. With `cleanable`,
    it is also rejected if any value would fail the silver conversions.
    """
    profiles_df = extract_profiles(stage)
    errors = [when(col(name).isNull(), f"null {name}") for name in required]
    errors.append(when(col("bad_age"), "unreadable age"))
    if cleanable:
        profiles_df = cleaning.with_conversions(profiles_df)
        errors.append(cleaning.conversion_error())
    return profiles_df.select(
        "*", rejection(step, coalesce(*errors), STAGE_SCHEMA.names)
    )


def nullify_rejected_ids(validated_df: DataFrame) -> DataFrame:
    """Set the ids of rejected rows to null, so that they match no key and are all quarantined."""
    return validated_df.withColumn("id", when(~is_rejected(), col("id")))


def count_pending(stage: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return one row with the total and pending stage row counts and a `proceed` flag."""
    id_counts_df = staged_fields(stage, ["id"]).groupBy("id").count()
    pending_df = filter_not_in(id_counts_df, bronze, "id").agg(
        F.sum("count").alias("rows")
    )
    pending_count = coalesce("rows", lit(0))
    return pending_df.select(
        stage.agg(count("*")).scalar().alias("stage_rows"),
        pending_count.alias("pending_rows"),
        (pending_count > 0).alias("proceed"),
    )


def has_pending_rows(lake: Lake) -> bool:
    """Check whether the daily run has rows to load, without reparsing processed documents."""
    bronze = lake.bronze.read()
    return any(
        not filter_not_in(ids_df, bronze, "id").isEmpty()
        for ids_df in _possibly_pending_ids(lake)
    )


def _possibly_pending_ids(lake: Lake) -> Iterator[DataFrame]:
    """Yield the ids of unprocessed stage rows, latest batch first, then those of quarantined rows."""
    stage, bronze = lake.stage, lake.bronze
    if increment := get_next_increment(stage, bronze, "load"):
        is_latest_batch = col("batch_id") == max_or_zero(increment.rows, "batch_id")
        for batch_filter in (is_latest_batch, ~is_latest_batch):
            yield staged_fields(increment.rows.where(batch_filter), ["id"]).select("id")
    # A row rejected before the last stage overwrite may no longer be in the stage.
    overwrite_version = next(
        (c.version for c in stage.commits.newest_first(lambda c: c.replaces)), 0
    )
    loads = bronze.writes_with_output(QUARANTINE)
    versions = [
        load.version
        for load in loads
        if parse_version_range(load.label).stop > overwrite_version
    ]
    rejected_df = bronze.read_side_output(
        QUARANTINE, schema_of(id=TEXT), version="version"
    )
    yield rejected_df.where(col("version").isin(versions)).select("id")


def new_bronze_rows(stage: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return staged rows whose id is not in bronze, keeping duplicates and flagging rejected rows."""
    return filter_not_in(
        validate_stage(stage, "bronze").select(*PROFILE_FIELDS, REJECTION_COLUMN),
        bronze,
        "id",
    )


def first_new_versions(stage: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the earliest valid version of each id not in bronze, plus the rows flagged as rejected."""
    candidates_df = nullify_rejected_ids(
        validate_stage(stage, "bronze", required=["id"])
    )
    loaded_ids_df = bronze.where(col("id").isNotNull()).select(
        "id", lit(True).alias("loaded")
    )
    # Ids already in bronze get null timestamps in the union, so they sort before the candidates.
    combined_df = union_by_name(
        candidates_df.select(*STAGE_ORDER, *PROFILE_FIELDS, REJECTION_COLUMN),
        loaded_ids_df,
    )
    earliest_df = earliest_per_key(combined_df, ["id", REJECTION_COLUMN], STAGE_ORDER)
    return earliest_df.where(col("loaded").isNull()).select(
        *PROFILE_FIELDS, REJECTION_COLUMN
    )


def load_bronze(lake: Lake, guarded: bool = False, strict: bool = False) -> Written:
    """Append the pending stage rows to bronze.

    The default load checks only against existing bronze rows, so duplicate ids in the stage carry
    over to bronze, and a single null id loaded into an empty bronze blocks all later loads. A
    `guarded` load quarantines null ids and deduplicates by id. A `strict` load fails instead of
    appending if any row would be quarantined.
    """
    bronze = lake.bronze
    increment = get_next_increment(lake.stage, bronze, "guarded" if guarded else "load")
    if increment is None:
        return Written()
    select_new_rows = first_new_versions if guarded else new_bronze_rows
    return append_with_quarantine(
        bronze, select_new_rows(increment.rows, bronze.read()), increment.label, strict
    )


def load_bronze_guarded(lake: Lake) -> Written:
    """Load the first version of each new id into bronze, and quarantine null ids."""
    return lake.start_run("guarded").step(
        "bronze", partial(load_bronze, guarded=True), lake
    )


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every staged document into typed bronze columns, without loading anything."""
    profiles_df = extract_profiles(read_table(spark, data_dir, "stage_records"))
    return profiles_df.select("version_id", "batch_id", *PROFILE_FIELDS, "bad_age")


def pending_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stage rows are not yet in bronze and whether the daily run should proceed."""
    return count_pending(
        read_table(spark, data_dir, "stage_records"),
        read_table(spark, data_dir, "bronze_profiles"),
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a bronze load and return the appended rows: typed profiles with new ids."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", "bronze_profiles")
    load_bronze(lake)
    return lake.bronze.read(after=0)


def bronze_load_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a guarded bronze load and return the appended rows: the first version of each new id."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", "bronze_profiles")
    load_bronze_guarded(lake)
    return lake.bronze.read(after=0)
