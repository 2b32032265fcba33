"""Test that streaming results are independent of arrival order, batching, redelivery and restarts."""

from __future__ import annotations

import json
from datetime import timezone
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from cupel.plans.daily import ingest_profiles
from cupel.plans.publish import publish_responses
from cupel.sources import landing, topic
from cupel.sources.commits import Kind
from cupel.sources.lake import LAYER_TABLES, create_scratch_lake
from cupel.sources.stage import staged_fields
from cupel.sources.tables import Written
from cupel.streaming import (
    drain,
    forward,
    landing_delay,
    ledger,
    loads,
    monitors,
    plain_sql,
    registers,
)
from cupel.streaming.auto_ingest import auto_ingest
from cupel.streaming.runner import run_stream
from tests.support import (
    make_api_record,
    append,
    timestamp_at,
    to_multiset,
    frame,
    message,
    profile,
    records,
    response,
    run_sql,
    read_stored_rows,
)


def feed(lake, data_dir, table_names, job):
    """Append each table's rows in three shuffled batches, running `job` after the first and last."""
    rng = Random(6)
    rows_by_table = {name: read_stored_rows(data_dir, name) for name in table_names}
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    for batch_index in range(3):
        for name, rows in rows_by_table.items():
            table = lake.table(name)
            table.append(
                frame(lake.spark, rows[batch_index::3], table.schema).coalesce(1)
            )
        if batch_index != 1:
            result = job(
                lake,
                *(lake.table(name).stream(files_per_batch=1) for name in table_names),
            )
    return result


def drained(lake, messages):
    drain.drain_topic(lake, messages)
    return drain.read_landed_documents(lake)


TOPIC_INPUTS = ["topic_messages"]
STREAM_CASES = [
    (drained, TOPIC_INPUTS, plain_sql.TOPIC_DRAIN),
    (registers.track_profiles, TOPIC_INPUTS, plain_sql.STREAM_DISTINCT_PROFILES),
    (
        registers.track_nationalities,
        TOPIC_INPUTS,
        plain_sql.STREAM_CURRENT_BY_NATIONALITY,
    ),
    (
        registers.announce_unseen_profiles,
        TOPIC_INPUTS,
        plain_sql.STREAM_UNSEEN_PROFILES,
    ),
    (monitors.track_hourly_intake, TOPIC_INPUTS, plain_sql.STREAM_HOURLY_INTAKE),
    (monitors.track_bursts, TOPIC_INPUTS, plain_sql.STREAM_PRODUCER_BURSTS),
    (monitors.track_load_alerts, ["load_history"], plain_sql.STREAM_LOAD_ALERTS),
    (
        landing_delay.track_landing_delays,
        [*TOPIC_INPUTS, "landing_files"],
        plain_sql.STREAM_LANDING_DELAY,
    ),
]


@pytest.mark.parametrize(
    ("job", "names", "statement"),
    STREAM_CASES,
    ids=[job.__name__ for job, _, _ in STREAM_CASES],
)
def test_incremental_stream_matches_reference_sql(
    spark, odd_dir, job, names, statement
):
    lake = create_scratch_lake(spark, odd_dir, "offset_commits", *LAYER_TABLES)
    expected = run_sql(odd_dir, statement)
    assert to_multiset(
        feed(lake, odd_dir, names, job).select(expected.column_names)
    ) == to_multiset(expected)


def test_auto_ingest_attempts_each_file_version_once(spark, odd_dir):
    lake = create_scratch_lake(spark, odd_dir, "load_history")
    feed(lake, odd_dir, ["landing_files"], auto_ingest)
    status_columns = ["version_id", "load_status"]
    attempts_df = lake.load_history.read(after=0)
    expected = run_sql(odd_dir, plain_sql.LANDING_AUTO_INGEST)
    assert to_multiset(attempts_df.select(status_columns)) == to_multiset(
        expected.select(status_columns)
    )
    loaded_df = attempts_df.where(landing.was_loaded()).select("version_id", "batch_id")
    assert to_multiset(lake.stage.read().select(loaded_df.columns)) == to_multiset(
        loaded_df
    )
    assert set(to_multiset(lake.load_history.read().select("load_id")).values()) == {1}


def test_streaming_loads_match_batch_ids_with_consecutive_trackers(spark, odd_dir):
    lake = create_scratch_lake(spark, odd_dir, *LAYER_TABLES)
    feed(lake, odd_dir, ["stage_records"], loads.load_stream)
    expected = run_sql(odd_dir, plain_sql.STREAM_MEDALLION).to_pydict()
    new_rows = lake.gold.read(after=0).orderBy("customer_tracker").toPandas()
    first_tracker = min(expected["first_tracker"])
    assert list(new_rows.customer_tracker) == list(
        range(first_tracker, first_tracker + len(new_rows))
    )
    assert sorted(new_rows.id[new_rows.id != new_rows.id.shift()]) == sorted(
        expected["id"]
    )


def test_late_message_merges_bursts_and_zero_count_nationality_is_removed(new_lake):
    lake = new_lake(topic_messages=[message(0, profile()), message(120, profile())])
    assert monitors.track_bursts(lake, lake.topic.stream()).count() == 2
    assert to_multiset(registers.track_nationalities(lake, lake.topic.stream())) == {
        ("NO", 1): 1
    }

    late_message = message(60, profile(nationality="SE"))
    newer_message = message(121, profile(nationality="DK"))
    append(lake.topic, [late_message, newer_message])
    assert to_multiset(monitors.track_bursts(lake, lake.topic.stream())) == {
        (0, timestamp_at(0), timestamp_at(121), 4): 1
    }
    assert to_multiset(registers.track_nationalities(lake, lake.topic.stream())) == {
        ("DK", 1): 1
    }


def test_ingestion_stages_only_latest_document_per_path(new_lake):
    def make_response(response_id, username, seconds):
        record = make_api_record(id=f"p{response_id}", username=username)
        return response(response_id, record, fetched_at=timestamp_at(seconds))

    lake = new_lake(
        api_responses=[
            make_response(1, "a", 10),
            make_response(2, "a", 20),
            make_response(3, "b", 20),
        ]
    )
    ingest_profiles(lake)
    append(
        lake.table("api_responses"),
        [
            make_response(4, "a", 15),
            make_response(5, "b", 30),
            make_response(6, "c", 0),
        ],
    )
    step_results = ingest_profiles(lake)
    assert step_results == {
        "publish": Written(3),
        "drain": Written(3),
        "stage": Written(2),
    }
    stage_df = staged_fields(lake.stage.read(), ["id"]).select("id", "batch_id")
    assert sorted(to_multiset(stage_df).elements()) == [
        ("p2", 1),
        ("p3", 1),
        ("p5", 2),
        ("p6", 2),
    ]


def test_stream_ignores_uncommitted_and_superseded_writes(spark, new_lake):
    lake = new_lake(topic_messages=[message(0, profile())])
    lake.topic.truncate()
    append(lake.topic, [message(1, profile())])
    with pytest.raises(InterruptedError), lake.topic.commits.commit(
        Kind.APPEND
    ) as commit_dir:
        lake.topic.read().write.parquet(f"{commit_dir}/output=rows")
        raise InterruptedError
    result = run_stream(
        lake,
        "count",
        lake.topic.stream(),
        lambda batch_df, _: Written(batch_df.count()),
    )
    assert result == Written(1)


def test_deduplication_reads_only_overlapping_earlier_batches(new_lake, monkeypatch):
    comparisons = []
    original_deduplicate = ledger.without_known_keys

    def record_and_deduplicate(incoming_df, seen_df, keys):
        comparisons.append((seen_df.count(), len(seen_df.inputFiles()) > 0))
        return original_deduplicate(incoming_df, seen_df, keys)

    monkeypatch.setattr(ledger, "without_known_keys", record_and_deduplicate)
    lake = new_lake()
    for offsets in ([0, 1], [2, 4, 5], [7], [3, 4, 6]):
        high_offset_messages = [
            message(10**9 + n, {}, topic_partition=1, published_at=timestamp_at(0))
            for n in offsets
        ]
        append(
            lake.topic, [message(n, profile()) for n in offsets] + high_offset_messages
        )
        intake_df = monitors.track_hourly_intake(lake, lake.topic.stream())
    assert comparisons == [(0, False), (0, False), (0, False), (6, True)]
    assert to_multiset(intake_df.select("messages", "unusable")) == {(16, 8): 1}


def test_micro_batch_is_computed_once_across_multiple_actions(spark, new_lake):
    lake = new_lake(topic_messages=[message(n, profile()) for n in range(5)])
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def count_three_times(new_df, _label):
        return Written(sum(new_df.count() for _ in range(3)))

    def attach_row_counter(batch_df):
        return batch_df.mapInArrow(count_rows, batch_df.schema)

    result = ledger.consume_exactly_once(
        lake, "uses", lake.topic.stream(), attach_row_counter, count_three_times
    )
    assert (result, row_counter.value) == (Written(15), 5)


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    kafka_df = spark.range(1).select(
        lit(b"{}").alias("value"),
        lit(0).alias("partition"),
        col("id").alias("offset"),
        lit(timestamp_at(0).replace(tzinfo=timezone.utc)).alias("timestamp"),
    )
    assert records(topic.from_kafka_records(kafka_df)) == [message(0, {})]


def test_only_newly_published_messages_are_forwarded(new_lake, monkeypatch):
    sent_messages = []
    monkeypatch.setattr(
        forward,
        "write_kafka",
        lambda batch_df, _servers: sent_messages.extend(records(batch_df)),
    )
    lake = new_lake()
    for response_id in (1, 2):
        append(lake.table("api_responses"), [response(response_id, make_api_record())])
        publish_responses(lake)
        assert forward.forward_messages(lake, "broker.test:9092") == Written(1)
    assert [json.loads(row["payload"]) for row in sent_messages] == [
        profile(),
        profile(),
    ]
