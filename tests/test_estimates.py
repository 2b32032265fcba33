"""Tests that approximate audits match exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import concat, expr, lit, struct, to_json

from cupel.audits import estimates
from cupel.functions.plain_sql import MESSAGES, PROFILE_FILES, STAGED
from tests.support import append, profile, records, run_sql


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_first_column(rows: list[dict]) -> dict:
    rows_by_key = {row.pop(next(iter(row))): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_query_and_reference_sql(spark, data_dir, query, reference_sql):
    exact = run_sql(data_dir, reference_sql).to_pylist()
    return index_by_first_column(
        records(query(spark, data_dir))
    ), index_by_first_column(exact)


def test_daily_distinct_counts(spark, data_dir):
    reference_sql = f"""
    WITH dated AS (SELECT CAST(published_at AS DATE) AS publish_day, * FROM ({MESSAGES}))
    SELECT publish_day, count(DISTINCT id) AS distinct_ids,
        count(DISTINCT username) AS distinct_usernames,
        (SELECT count(DISTINCT id) FROM dated WHERE publish_day <= d.publish_day) AS ids_so_far
    FROM dated d GROUP BY publish_day
    """
    approx, exact = run_query_and_reference_sql(
        spark, data_dir, estimates.approx_daily_distinct, reference_sql
    )
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        assert approx[day] == pytest.approx(row, rel=0.03)


def test_distinct_counts_when_cardinality_exceeds_sketch_size(spark):
    messages_df = spark.range(150_000).select(
        expr("timestamp_ntz'2025-06-01' + make_dt_interval(int(id % 2))").alias(
            "published_at"
        ),
        to_json(struct(concat(lit("p"), "id").alias("id")))
        .cast("binary")
        .alias("payload"),
    )
    daily_counts = (
        estimates.estimate_daily_distinct(messages_df).orderBy("publish_day").toPandas()
    )
    assert list(daily_counts.distinct_ids) == pytest.approx([75_000, 75_000], rel=0.03)
    assert list(daily_counts.ids_so_far) == pytest.approx([75_000, 150_000], rel=0.03)
    assert list(daily_counts.distinct_usernames) == [0, 0]


def test_latency_quantiles(spark, data_dir):
    reference_sql = """
    SELECT pipe_name,
        list_sort(list(epoch_us(last_load_time) - epoch_us(file_modification_time))) AS delays
    FROM load_history WHERE load_status = 'Loaded' GROUP BY ALL
    """
    approx, exact = run_query_and_reference_sql(
        spark, data_dir, estimates.approx_load_latency, reference_sql
    )
    assert approx.keys() == exact.keys()
    for pipe, row in approx.items():
        delays = exact[pipe]["delays"]
        assert row["loads"] == len(delays)
        tolerance = 0.001 * len(delays) + 1
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_us"]
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile * len(delays) / 100
                <= max_rank + tolerance
            )


def test_heavy_hitter_usernames(spark, data_dir):
    reference_sql = f"""
    SELECT file_path, count(*) AS estimated_writes, sum(count(*)) OVER () AS total_writes
    FROM ({PROFILE_FILES}) GROUP BY file_path QUALIFY estimated_writes * 200 >= total_writes
    """
    approx, exact = run_query_and_reference_sql(
        spark, data_dir, estimates.approx_heavy_usernames, reference_sql
    )
    assert approx == exact


def test_pending_ids(spark, data_dir):
    reference_sql = f"""
    SELECT id, count(*) AS stage_rows, EXISTS (FROM bronze_profiles WHERE id = s.id) AS loaded
    FROM ({STAGED}) s WHERE id IS NOT NULL GROUP BY id
    """
    approx, exact = run_query_and_reference_sql(
        spark, data_dir, estimates.approx_pending_ids, reference_sql
    )
    assert approx.keys() == exact.keys()
    assert all(
        approx[key]["stage_rows"] == row["stage_rows"] for key, row in exact.items()
    )
    assert all(
        approx[key]["maybe_loaded"] for key, row in exact.items() if row["loaded"]
    )
    false_positive_flags = [
        approx[key]["maybe_loaded"] for key, row in exact.items() if not row["loaded"]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_id_bloom_filter_is_reused_until_bronze_changes(new_lake):
    lake = new_lake(bronze_profiles=[profile()])
    assert [
        estimates.build_loaded_id_bloom_filter(lake).version() for _ in range(2)
    ] == [1, 1]
    append(lake.bronze, [profile(id="new")])
    assert estimates.build_loaded_id_bloom_filter(lake).version() == 2
