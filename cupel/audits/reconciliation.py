"""Reconciliation of each layer against its upstream sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from cupel.audits.keys import with_short_id
from cupel.functions.fingerprints import row_fingerprint
from cupel.operators.joins import flag_known_keys, union_by_name, without_known_keys
from cupel.plans.silver import clean_profiles
from cupel.schemas import SILVER_SCHEMA
from cupel.sources.lake import LAYER_TABLES, read_table
from cupel.sources.landing import (
    get_profile_files_with_id,
    filter_stage_attempts,
    was_loaded,
)
from cupel.sources.quarantine import filter_accepted
from cupel.sources.scratch import materialize
from cupel.sources.stage import staged_fields
from cupel.sources.topic import extract_profile_messages


def reconcile_loads(history: DataFrame, stage: DataFrame) -> DataFrame:
    """Find file versions loaded more than once or whose staged and reported row counts differ."""
    loads = (
        filter_stage_attempts(history)
        .where(was_loaded())
        .select("version_id", "row_count")
    )
    versions = union_by_name(loads, stage.select("version_id", lit(1).alias("staged")))
    counts = versions.groupBy("version_id").agg(
        coalesce(F.sum("row_count"), lit(0)).alias("reported_rows"),
        F.count("staged").alias("staged_rows"),
    )
    reported = col("reported_rows")
    staged = col("staged_rows")
    finding = (
        when(staged < reported, "rows_missing")
        .when(staged > reported, "rows_unrecorded")
        .when(staged > 1, "loaded_again")
    )
    return counts.withColumn("finding", finding).where(col("finding").isNotNull())


def find_silver_drift(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find silver rows that do not match any cleaned bronze row.

    `drift_kind` indicates whether a cleaned bronze row with the same id and username exists.
    """
    fingerprint = row_fingerprint(SILVER_SCHEMA).alias("fingerprint")
    cleaned = materialize(
        filter_accepted(clean_profiles(bronze)).select("id", "username", fingerprint)
    )
    drifted = without_known_keys(
        silver.select("*", fingerprint), cleaned, ["fingerprint"]
    )
    flagged = flag_known_keys(
        drifted, cleaned, ["id", "username"], "has_source", nulls_match=True
    )
    drift_kind = when(col("has_source"), "differs").otherwise("no_source")
    return flagged.select(*silver.columns, drift_kind.alias("drift_kind"))


def diff_silver_and_gold(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the ids whose rows differ between silver and gold, counting duplicates."""
    compare_columns = ("id", row_fingerprint(SILVER_SCHEMA).alias("fingerprint"))
    combined = union_by_name(
        silver.select(*compare_columns, lit(1).alias("silver")),
        gold.select(*compare_columns, lit(1).alias("gold")),
    )
    fingerprint_counts = combined.groupBy("id", "fingerprint").agg(
        F.count("silver").alias("silver"), F.count("gold").alias("gold")
    )
    count_diff = col("silver") - col("gold")
    id_counts = fingerprint_counts.groupBy("id").agg(
        F.sum("silver").alias("silver_rows"),
        F.sum("gold").alias("gold_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("only_in_silver"),
        F.sum(greatest(-count_diff, lit(0))).alias("only_in_gold"),
    )
    diff_kind = (
        when(col("gold_rows") == 0, "not_in_gold")
        .when(col("silver_rows") == 0, "not_in_silver")
        .otherwise("mismatch")
    )
    return id_counts.where("only_in_silver + only_in_gold > 0").withColumn(
        "diff_kind", diff_kind
    )


def trace_profile_lineage(
    messages: DataFrame,
    versions: DataFrame,
    stage: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
) -> DataFrame:
    """Report each full id's occurrences per layer and the furthest layer it reached.

    Silver and gold store only short ids, so they are matched to bronze on short id and username.
    """
    accounts = with_short_id(
        bronze.groupBy("id", "username").agg(F.count("*").alias("bronze"))
    )
    for layer, df in (("silver", silver), ("gold", gold)):
        keys_df = df.select(col("id").alias("short_id"), "username")
        accounts = flag_known_keys(
            accounts, keys_df, keys_df.columns, layer, nulls_match=True
        )

    one = lit(1)
    occurrences = union_by_name(
        accounts,
        extract_profile_messages(messages).distinct().select("id", one.alias("topic")),
        get_profile_files_with_id(versions).select("id", one.alias("landing")),
        staged_fields(stage, ["id"]).select("id", one.alias("stage")),
    )
    counts = {
        c: coalesce(F.sum(c), lit(0)) for c in ("topic", "landing", "stage", "bronze")
    }
    flags = {layer: count_if(layer) > 0 for layer in ("silver", "gold")}
    reached = {**{layer: count > 0 for layer, count in counts.items()}, **flags}
    furthest = coalesce(
        *(when(present, layer) for layer, present in reversed(reached.items()))
    )
    return (
        occurrences.where(col("id").isNotNull())
        .groupBy("id")
        .agg(
            *(count.alias(f"{layer}_count") for layer, count in counts.items()),
            *(flag.alias(f"in_{layer}") for layer, flag in flags.items()),
            furthest.alias("furthest"),
        )
    )


def stage_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file versions whose staged rows are missing, duplicated or not in the load history."""
    return reconcile_loads(
        read_table(spark, data_dir, "load_history"),
        read_table(spark, data_dir, "stage_records"),
    )


def silver_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver rows that cannot be reproduced from bronze, such as manual edits and orphans."""
    return find_silver_drift(
        read_table(spark, data_dir, "bronze_profiles"),
        read_table(spark, data_dir, "silver_profiles"),
    )


def silver_gold_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose rows differ between silver and gold."""
    return diff_silver_and_gold(
        read_table(spark, data_dir, "silver_profiles"),
        read_table(spark, data_dir, "gold_profiles"),
    )


def profile_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of each profile id from the topic to gold."""
    table_names = ("topic_messages", "landing_files", "stage_records", *LAYER_TABLES)
    return trace_profile_lineage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
