"""Test physical plans for scalable operators, predicate pushdown and column pruning."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrameWriter

from cupel.audits import landing, quality
from cupel.catalog import all_queries
from cupel.operators.joins import filter_to_key_range
from cupel.plans import bronze, silver
from cupel.sources.lake import read_table
from tests.support import get_physical_plan


def test_queries_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, odd_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def capture_query_plan(query):
        plans.append(get_physical_plan(query(spark, odd_dir)))

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(capture_query_plan, all_queries().values()))
    plan_text = "\n".join(plans)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|InMemoryTable", plan_text
    )
    # Only the per-task offsets are broadcast regardless of the size threshold.
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan_text)) == {"_chunk"}


def test_filters_are_pushed_down_to_scan(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "EqualTo(pipe_name," in get_physical_plan(
        landing.load_history_for_pipe(spark, odd_dir)
    )
    assert "StringStartsWith(file_path," in get_physical_plan(
        landing.landing_listing(spark, odd_dir)
    )


def test_batch_key_range_is_pushed_down_to_history_scan(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    history_df = read_table(spark, odd_dir, "load_history")
    batch_df = spark.range(5, 9).toDF("load_id")
    plan = get_physical_plan(filter_to_key_range(history_df, batch_df, "load_id"))
    assert "GreaterThanOrEqual(load_id,5), LessThanOrEqual(load_id,8)" in plan


def test_scans_prune_unused_columns(spark, odd_dir):
    def get_read_schemas(query) -> set[str]:
        return set(
            re.findall(
                r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, odd_dir))
            )
        )

    assert get_read_schemas(quality.distinct_id_values) == {"id_value:string"}
    assert get_read_schemas(bronze.pending_gate) == {"raw:string", "id:string", ""}
    assert "id:string" in get_read_schemas(silver.silver_preview)
