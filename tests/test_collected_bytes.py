"""Tests that loads do not collect input rows or previously loaded IDs to the driver."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, format_string, lit, md5, when

from cupel.plans.backfill import replay_stage
from cupel.plans.gold import assign_trackers
from cupel.schemas import TABLE_SCHEMAS, TRACKER_COLUMN
from tests.support import to_multiset, make_clean_profile, profile, staged


@pytest.fixture(autouse=True)
def small_results(spark):
    """Fail any job that returns over 1 MB to the driver, including for broadcasts and sampling."""
    conf = spark.sparkContext._conf
    key = "spark.driver.maxResultSize"
    original_limit = conf.get(key, "1g")
    conf.set(key, "1m")
    yield
    conf.set(key, original_limit)


def copies(spark, num_rows: int, table_name: str, row: dict):
    columns = (
        lit(row[f.name]).cast(f.dataType).alias(f.name)
        for f in TABLE_SCHEMAS[table_name]
    )
    return spark.range(num_rows, numPartitions=4).select(*columns)


def test_replay_does_not_collect_existing_ids_to_driver(spark, new_lake):
    lake = new_lake(
        stage_records=[staged(1, profile(id="new")), staged(2, profile(id="held"))]
    )
    id_col = when(col("id") == 0, "held").otherwise(md5(col("id").cast("string")))
    lake.bronze.append(copies(spark, 100_000, "bronze_profiles", profile(id=id_col)))
    replay_stage(lake)
    assert to_multiset(lake.bronze.read(after=1).select("id")) == {("new",): 1}


def test_assign_trackers_collects_only_a_small_sample(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    id_col = format_string("%05d", 20_000 - col("id"))
    numbered_df = assign_trackers(
        copies(spark, 20_000, "silver_profiles", make_clean_profile(id=id_col))
    )
    assert (
        numbered_df.where(col(TRACKER_COLUMN) == col("id").cast("long")).count()
        == 20_000
    )
