"""Schema and distribution drift detection for staged documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    count_if,
    first,
    greatest,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    sha2,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from cupel.functions import documents
from cupel.functions.text import texts
from cupel.operators.joins import lookup_join
from cupel.schemas import PROFILE_FIELDS
from cupel.sources.lake import read_table
from cupel.sources.stage import staged_fields

MISSING = "missing"
DISTRIBUTION_FIELDS = ("nationality", "gender", "id_name")


def count_field_types(stage: DataFrame) -> DataFrame:
    """Count documents by field and JSON type, including missing profile fields.

    There are few distinct schemas, so group by schema first and expand one example per group.
    """
    schema_hash = sha2(schema_of_variant(documents.parse(col("raw"), "variant")), 256)
    schema_counts = stage.groupBy(schema_hash, "batch_id").agg(
        count("*").alias("count"), first("raw").alias("example")
    )
    fields = documents.parse(col("example"), "map<string, variant>")
    field_types = map_entries(
        transform_values(fields, lambda _, value: documents.json_type(value))
    )
    missing_fields = array_except(texts(PROFILE_FIELDS), col("types.key"))
    missing_entries = transform(
        missing_fields,
        lambda name: struct(name.alias("key"), lit(MISSING).alias("value")),
    )
    entries = inline(concat("types", missing_entries)).alias("member_name", "json_type")
    return (
        schema_counts.withColumn("types", field_types)
        .select(entries, "batch_id", "count")
        .groupBy("member_name", "json_type")
        .agg(
            F.sum("count").alias("documents"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .withColumn("expected", col("member_name").isin(*PROFILE_FIELDS))
    )


def measure_distribution_drift(stage: DataFrame) -> DataFrame:
    """Compute the total variation distance per field between each batch and all prior batches.

    The distance equals the sum of the increases in relative frequency, so only values present in
    the batch contribute. Windows run over aggregates, with one row per batch in each partition.
    """
    unpivoted = staged_fields(stage, DISTRIBUTION_FIELDS).unpivot(
        "batch_id", DISTRIBUTION_FIELDS, "field_name", "value"
    )
    value_counts = unpivoted.groupBy("batch_id", "field_name", "value").count()
    join_keys = ["batch_id", "field_name"]
    batch_totals = value_counts.groupBy(*join_keys).agg(
        F.sum("count").alias("batch_rows")
    )
    joined = lookup_join(
        _with_prior_total(value_counts, ["field_name", "value"], "count", "earlier"),
        _with_prior_total(batch_totals, ["field_name"], "batch_rows", "earlier_rows"),
        join_keys,
    )
    excess_count = col("count") - try_divide("earlier", "earlier_rows") * col(
        "batch_rows"
    )
    distance = F.sum(greatest(excess_count, lit(0.0))) / col("batch_rows")
    return joined.groupBy(*join_keys, "batch_rows", "earlier_rows").agg(
        when(col("earlier_rows") > 0, distance).alias("distance"),
        count_if(col("earlier") == 0).alias("new_values"),
    )


def _with_prior_total(
    df: DataFrame, partition_keys: list[str], count_column: str, output_column: str
) -> DataFrame:
    running_total = F.sum(count_column).over(
        Window.partitionBy(*partition_keys).orderBy("batch_id")
    )
    return df.withColumn(output_column, running_total - col(count_column))


def stage_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in staged documents against the fields bronze expects."""
    return count_field_types(read_table(spark, data_dir, "stage_records"))


def batch_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in nationality, gender and ID document type per staged batch."""
    return measure_distribution_drift(read_table(spark, data_dir, "stage_records"))
