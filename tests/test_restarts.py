"""Test that a job restarted after failing at any write matches an uninterrupted run."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark import TaskContext

from cupel.plans import (
    backfill,
    daily,
    export,
    maintenance,
    medallion,
    merges,
    plain_sql,
    staging,
)
from cupel.plans.gold import assign_trackers
from cupel.schemas import SILVER_SCHEMA
from cupel.sources.lake import LAYER_TABLES, read_table, create_scratch_lake
from cupel.sources.tables import Written
from cupel.streaming import drain, loads, registers
from cupel.streaming import plain_sql as stream_sql
from tests.support import (
    append,
    to_multiset,
    make_clean_profile,
    make_customer,
    frame,
    make_landing_file,
    profile,
    records,
    run_sql,
    staged,
)


def contents(lake):
    tables = [lake.topic, lake.stage, *lake.layers.values()]
    return [to_multiset(table.read()) for table in tables] + [
        to_multiset(lake.quarantine())
    ]


def test_daily_pipeline_is_restartable_and_idempotent(spark, odd_dir, run_with_stops):
    lake = create_scratch_lake(
        spark, odd_dir, "api_responses", "stage_records", *LAYER_TABLES
    )
    failed_writes = run_with_stops(lambda: daily.run_daily_chain(lake))
    assert {
        "topic_messages",
        "stage_records",
        "load_history",
        *LAYER_TABLES,
        "export",
    } < set(failed_writes)
    expected = to_multiset(run_sql(odd_dir, plain_sql.API_TO_EXPORT))
    assert to_multiset(export.read_export(lake)) == expected
    assert lake.load_history.read().count() == lake.stage.read(after=0).count()
    assert lake.run_log().where("status = 'failed'").count() == len(failed_writes)

    snapshot = contents(lake)
    daily.run_daily_chain(lake)
    assert (
        contents(lake) == snapshot and to_multiset(export.read_export(lake)) == expected
    )


def test_task_retries_do_not_drop_or_duplicate_trackers(spark, new_lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    silver_df = frame(
        spark, [make_clean_profile(id=f"{n % 7}") for n in range(300)], SILVER_SCHEMA
    )
    gold_table = new_lake().gold
    assert gold_table.append(
        inject_task_failure(assign_trackers(inject_task_failure(silver_df)))
    ) == Written(300)
    expected = enumerate(sorted(f"{n % 7}" for n in range(300)), 1)
    assert to_multiset(gold_table.read().select("customer_tracker", "id")) == Counter(
        expected
    )


def test_failed_load_blocks_downstream_loads_until_resumed(new_lake, run_with_stops):
    lake = new_lake(stage_records=[staged(1, profile())])
    assert run_with_stops(lambda: medallion.run_medallion(lake)) == list(
        LAYER_TABLES[:2]
    )
    log_df = lake.run_log().orderBy("finished_at").select("step", "status", "rows")
    assert [tuple(entry.values()) for entry in records(log_df)] == [
        *[("gate", "open", 0), ("bronze", "failed", 0)],
        *[("gate", "open", 0), ("bronze", "succeeded", 1), ("silver", "failed", 0)],
        ("gate", "closed", 0),
    ]
    assert lake.silver.read().isEmpty() and lake.gold.read().isEmpty()

    run_with_stops(lambda: medallion.resume_medallion(lake))
    assert (
        records(lake.gold.read())
        == records(export.read_export(lake))
        == [make_customer(1)]
    )


def test_gate_opens_for_pending_rows_in_older_batch(new_lake):
    stage_rows = [
        staged(1, profile(id="old"), batch_id=1),
        staged(2, profile(), batch_id=2),
    ]
    lake = new_lake(stage_records=stage_rows, bronze_profiles=[profile()])
    assert medallion.run_medallion(lake)["bronze"] == Written(1)
    assert medallion.run_medallion(lake) == {}


def test_null_id_blocks_layer_loads_until_repaired(new_lake, run_with_stops):
    lake = new_lake(
        stage_records=[staged(1, profile(id="first")), staged(2, profile(id=None))]
    )
    assert all(layer["blocked"] for layer in records(medallion.bootstrap_layers(lake)))
    append(lake.stage, [staged(3, profile(id="later"))])
    assert medallion.run_medallion(lake) == {}

    run_with_stops(lambda: maintenance.repair_null_ids(lake))
    customers_df = lake.gold.read().select("customer_tracker", "id")
    assert to_multiset(customers_df) == {(1, "first"): 1, (2, "later"): 1}
    assert to_multiset(lake.quarantine().select("reason")) == {("null id",): 3}


def test_topic_drain_is_restartable_and_idempotent(spark, odd_dir, run_with_stops):
    lake = create_scratch_lake(spark, odd_dir, "topic_messages", "offset_commits")
    run_with_stops(lambda: drain.drain_topic(lake, lake.topic.stream()))
    expected = run_sql(odd_dir, stream_sql.TOPIC_DRAIN)
    assert to_multiset(
        drain.read_landed_documents(lake).select(expected.column_names)
    ) == to_multiset(expected)
    assert set(to_multiset(lake.table("dead_letters").read()).values()) == {1}
    assert drain.drain_topic(lake, lake.topic.stream()) == Written()

    commits_df = (
        lake.table("offset_commits")
        .read(after=0)
        .select("topic_partition", "next_offset")
    )
    end_offsets_sql = (
        "SELECT topic_partition, max(topic_offset) + 1 FROM topic_messages GROUP BY ALL"
    )
    assert to_multiset(commits_df) == to_multiset(run_sql(odd_dir, end_offsets_sql))


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (registers.track_profiles, 3, stream_sql.STREAM_DISTINCT_PROFILES),
        (registers.track_nationalities, 2, stream_sql.STREAM_CURRENT_BY_NATIONALITY),
    ],
    ids=["totals with a ledger", "counts from stream state"],
)
def test_streaming_aggregates_do_not_double_count_after_restart(
    spark, odd_dir, run_with_stops, job, tables, statement
):
    lake = create_scratch_lake(spark, odd_dir, "topic_messages")
    assert len(run_with_stops(lambda: job(lake, lake.topic.stream()))) == tables
    assert to_multiset(job(lake, lake.topic.stream())) == to_multiset(
        run_sql(odd_dir, statement)
    )


def test_streaming_loads_are_restartable(spark, odd_dir, run_with_stops):
    lake = create_scratch_lake(spark, odd_dir, "stage_records", *LAYER_TABLES)
    run_with_stops(lambda: loads.load_stream(lake, lake.stage.stream()))
    expected = Counter(
        (row["id"], row["first_tracker"] + n)
        for row in run_sql(odd_dir, stream_sql.STREAM_MEDALLION).to_pylist()
        for n in range(row["gold_rows"])
    )
    assert (
        to_multiset(lake.gold.read(after=0).select("id", "customer_tracker"))
        == expected
    )


def test_backfill_resumes_after_any_batch(spark, odd_dir, run_with_stops):
    lake = create_scratch_lake(spark, odd_dir, "stage_records")
    backfill.replay_stage(lake, through_batch=1)
    run_with_stops(lambda: backfill.replay_stage(lake))
    assert to_multiset(lake.gold.read()) == to_multiset(
        run_sql(odd_dir, plain_sql.MEDALLION_BACKFILL)
    )


def test_stage_purge_does_not_lose_or_duplicate_rows(spark, odd_dir, run_with_stops):
    lake = create_scratch_lake(spark, odd_dir, "stage_records", "bronze_profiles")
    run_with_stops(lambda: maintenance.purge_stage(lake))
    assert maintenance.purge_stage(lake).set_aside == 0
    stage_and_archive_rows = to_multiset(lake.stage.read()) + to_multiset(
        maintenance.read_stage_archive(lake)
    )
    assert stage_and_archive_rows == to_multiset(
        read_table(spark, odd_dir, "stage_records")
    )


@pytest.mark.parametrize(
    ("job", "layer"),
    [
        (merges.merge_into_bronze, "bronze"),
        (merges.merge_into_gold, "gold"),
        (maintenance.purge_gold_copies, "gold"),
        (medallion.rebuild_silver_and_gold, "gold"),
    ],
)
def test_table_rewrites_are_idempotent(spark, odd_dir, run_with_stops, job, layer):
    lake = create_scratch_lake(spark, odd_dir, "stage_records", *LAYER_TABLES)
    run_with_stops(lambda: job(lake))
    first_run_rows = to_multiset(lake.layers[layer].read())
    job(lake)
    assert to_multiset(lake.layers[layer].read()) == first_run_rows


def test_files_are_staged_once_across_copy_refresh_and_reload(new_lake, run_with_stops):
    payload = json.dumps(profile())
    next_day_version = 5000
    files = [make_landing_file(1, "a", payload), make_landing_file(2, "b", "{")]
    lake = new_lake(
        landing_files=[*files, make_landing_file(next_day_version, "c", payload)]
    )
    versions_df = lake.table("landing_files").read()

    def get_staged_version_ids():
        return sorted(row["version_id"] for row in records(lake.stage.read()))

    run_with_stops(lambda: staging.bulk_copy(lake, versions_df))
    staging.bulk_copy(lake, versions_df)
    assert get_staged_version_ids() == [next_day_version]
    assert [staging.refresh_stage(lake, versions_df).rows for _ in range(2)] == [1, 0]
    assert staging.reload_stage(lake, versions_df) == Written(rows=2, set_aside=1)
    assert get_staged_version_ids() == [1, next_day_version]
    assert to_multiset(lake.quarantine().select("reason")) == {("not valid JSON",): 1}
