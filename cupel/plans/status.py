"""Row counts and key quality metrics for the stage and the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from cupel.schemas import TRACKER_COLUMN
from cupel.sources.lake import read_table
from cupel.sources.stage import staged_fields


def describe_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per layer, even if empty. `last_tracker` is null without a tracker column."""
    return reduce(
        DataFrame.unionByName,
        (_describe_layer(name, df) for name, df in layers.items()),
    )


def _describe_layer(layer: str, df: DataFrame) -> DataFrame:
    has_tracker = TRACKER_COLUMN in df.columns
    id_stats_df = df.groupBy("id").agg(
        count("*").alias("rows"),
        F.max(TRACKER_COLUMN if has_tracker else lit(0)).alias("tracker"),
    )
    zero = lit(0)
    non_null_id_rows = when(col("id").isNotNull(), col("rows"))
    last_tracker = coalesce(F.max("tracker"), zero) if has_tracker else lit(None)
    return id_stats_df.agg(
        lit(layer).alias("layer"),
        coalesce(F.sum("rows"), zero).alias("row_count"),
        coalesce(F.sum(when(col("id").isNull(), col("rows"))), zero).alias("null_ids"),
        count("id").alias("distinct_ids"),
        count_if(non_null_id_rows > 1).alias("repeated_ids"),
        coalesce(F.max(non_null_id_rows), zero).alias("largest_id_rows"),
        last_tracker.cast("long").alias("last_tracker"),
    )


def layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null id and duplicate id counts for the stage and each layer, plus gold's last tracker."""
    return describe_layers(
        {
            "stage": staged_fields(
                read_table(spark, data_dir, "stage_records"), ["id"]
            ),
            "bronze": read_table(spark, data_dir, "bronze_profiles"),
            "silver": read_table(spark, data_dir, "silver_profiles"),
            "gold": read_table(spark, data_dir, "gold_profiles"),
        }
    )
