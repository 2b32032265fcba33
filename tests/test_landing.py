"""Tests for staging topic messages and files on disk, which always go through the landing store."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql.functions import col, input_file_name, lit

from cupel.audits.landing import landing_listing, list_current_files
from cupel.audits.reconciliation import profile_lineage
from cupel.plans import landing_store
from cupel.plans.daily import drain_and_stage, topic_to_stage
from cupel.plans.staging import refresh_stage, reload_stage
from cupel.sources.folders import list_folder
from cupel.sources.lake import LAYER_TABLES, create_scratch_lake
from cupel.sources.landing import LANDING_PREFIX
from cupel.sources.stage import staged_fields
from cupel.sources.tables import Written
from cupel.streaming import plain_sql
from cupel.streaming.auto_ingest import auto_ingest, stage_changed_files
from cupel.streaming.drain import drain_topic, read_landed_documents
from tests.support import (
    timestamp_at,
    to_multiset,
    make_landing_file,
    message,
    profile,
    records,
    run_sql,
    staged,
    read_stored_rows,
)


def read_staged_texts(lake) -> list[tuple[str, str]]:
    rows = records(lake.stage.read())
    return sorted(
        (row["file_path"].removeprefix(LANDING_PREFIX), row["raw"]) for row in rows
    )


def test_message_is_staged_when_offset_collides_with_loaded_version_id(new_lake):
    future_time = datetime(2999, 1, 1)
    lake = new_lake(
        landing_files=[
            make_landing_file(7, "quietheron", "{}", file_modification_time=future_time)
        ],
        topic_messages=[message(7, profile(id="sent"))],
        stage_records=[staged(50, profile(id="old"), batch_id=14)],
    )
    auto_ingest(lake, lake.landing.stream())
    assert drain_and_stage(lake, lake.topic.stream()) == {
        "drain": Written(1),
        "stage": Written(1),
    }
    *_, latest_row = records(
        staged_fields(lake.stage.read(), ["id"]).orderBy("batch_id")
    )
    assert (latest_row["id"], latest_row["batch_id"]) == ("sent", 16) and latest_row[
        "version_id"
    ] > 50
    assert latest_row["file_modification_time"] > future_time


def test_all_landed_documents_are_staged_regardless_of_load_history(spark, large_dir):
    lake = create_scratch_lake(spark, large_dir, "topic_messages", "load_history")
    step_results = drain_and_stage(lake, lake.topic.stream())
    landed_df = read_landed_documents(lake).select("file_path", "file_text")
    assert step_results["stage"] == Written(landed_df.count())
    assert to_multiset(lake.stage.read().select("file_path", "raw")) == to_multiset(
        landed_df
    )


def test_drained_and_pending_versions_are_processed_together(spark, odd_dir):
    result_df = topic_to_stage(spark, odd_dir)
    drained_df = result_df.where(
        "stored_version_id IS NULL AND is_current AND load_status = 'Loaded'"
    )
    drain_columns = ["file_path", "topic_partition", "topic_offset", "id"]
    expected_drained = run_sql(odd_dir, plain_sql.TOPIC_DRAIN).select(drain_columns)
    assert to_multiset(drained_df.select(drain_columns)) == to_multiset(
        expected_drained
    )
    expected_pending = run_sql(odd_dir, plain_sql.LANDING_AUTO_INGEST)
    assert to_multiset(
        result_df.where("stored_version_id = version_id").select(
            expected_pending.column_names
        )
    ) == to_multiset(expected_pending)
    assert (
        result_df.count()
        == drained_df.count() + len(expected_pending)
        == len(to_multiset(result_df.select("version_id")))
    )
    assert set(
        to_multiset(result_df.where("is_current").select("file_path")).values()
    ) == {1}
    existing_rows = read_stored_rows(odd_dir, "stage_records") + read_stored_rows(
        odd_dir, "load_history"
    )
    assert min(to_multiset(result_df.select("batch_id"))) > (
        max(row["batch_id"] for row in existing_rows),
    )


def test_drain_and_stage_resumes_after_interruptions_without_duplicates(
    spark, odd_dir, run_with_stops
):
    table_names = ("topic_messages", "offset_commits", "landing_files", "load_history")
    baseline_lake, interrupted_lake = (
        create_scratch_lake(spark, odd_dir, *table_names) for _ in range(2)
    )
    drain_and_stage(baseline_lake, baseline_lake.topic.stream())
    failure_points = run_with_stops(
        lambda: drain_and_stage(interrupted_lake, interrupted_lake.topic.stream())
    )
    assert {"drain_ledger", "landing_files", "stage_records", "load_history"} < set(
        failure_points
    )
    assert (
        drain_and_stage(interrupted_lake, interrupted_lake.topic.stream())["stage"]
        == Written()
    )
    assert read_staged_texts(interrupted_lake) == read_staged_texts(baseline_lake)
    for name in ("landing_files", "load_history", "dead_letters"):
        assert (
            interrupted_lake.table(name).read().count()
            == baseline_lake.table(name).read().count()
        )


def test_drained_document_is_visible_to_listing_lineage_refresh_and_reload(
    spark, new_lake
):
    empty_tables = dict.fromkeys(("stage_records", *LAYER_TABLES), [])
    lake = new_lake(topic_messages=[message(0, profile())], **empty_tables)
    drain_topic(lake, lake.topic.stream())
    [listing_row] = records(landing_listing(spark, lake.root))
    assert listing_row["file_path"] == "customer_details/quietheron.json"
    assert to_multiset(profile_lineage(spark, lake.root).select("furthest")) == {
        ("landing",): 1
    }
    assert refresh_stage(lake, lake.landing.read()) == Written(1)
    assert reload_stage(lake, lake.landing.read()) == Written(1)
    assert auto_ingest(lake, lake.landing.stream()) == Written()


def test_files_with_special_names_are_listed_and_staged(new_lake, tmp_path):
    lake = new_lake()
    folder = tmp_path / LANDING_PREFIX
    assert stage_changed_files(lake, str(tmp_path)) == Written()
    (folder / "_a").mkdir(parents=True)
    valid_files = {"one é%.json": json.dumps(profile(), indent=2), "_a/b.json": "{}"}
    valid_files |= {"_a.json": "1", ".b.json": "2", "c:[*].json.gz": "3"}
    # These two files are intentionally corrupt.
    contents = {"cut.json": b"{", "bytes.json": b'"\xff"'}
    contents |= {name: text.encode() for name, text in valid_files.items()}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
        os.utime(
            folder / name, (0, timestamp_at(0).replace(tzinfo=timezone.utc).timestamp())
        )

    assert stage_changed_files(lake, str(tmp_path)) == Written(5, 2)
    assert read_staged_texts(lake) == sorted(valid_files.items())
    listing_df = list_current_files(lake.landing.read()).select(
        "file_path", "last_modified"
    )
    assert set(to_multiset(listing_df)) == {
        (LANDING_PREFIX + name, timestamp_at(0)) for name in contents
    }


def test_file_is_reprocessed_only_when_content_changes(
    new_lake, tmp_path, run_with_stops
):
    lake = new_lake()
    file = tmp_path / LANDING_PREFIX / "a.json"
    file.parent.mkdir()
    file.write_text("[1]")
    run_with_stops(lambda: stage_changed_files(lake, str(tmp_path)))
    results = []
    for text in ("[1]", "[2]", "[2,", "[2,", "[1]"):
        file.write_text(text)
        os.utime(file, (0, 0))
        results.append(stage_changed_files(lake, str(tmp_path)))
    assert results == [Written(), Written(1), Written(0, 1), Written(), Written(1)]
    assert [text for _, text in read_staged_texts(lake)] == ["[1]", "[1]", "[2]"]
    assert lake.load_history.read().count() == 4


def test_unchanged_file_is_not_reread(new_lake, tmp_path, monkeypatch):
    files_read = []
    original_with_contents = landing_store.with_contents

    def spy_with_contents(files_df, folder):
        files_read.append([row.name for row in files_df.collect()])
        return original_with_contents(files_df, folder)

    monkeypatch.setattr(landing_store, "with_contents", spy_with_contents)
    monkeypatch.setattr(landing_store, "_UNSETTLED_NS", 0)
    lake = new_lake()
    folder = tmp_path / LANDING_PREFIX
    folder.mkdir()
    for name in ("a.json", "b.json"):
        (folder / name).write_text("{}")
        landing_store.take_in_folder(lake, str(tmp_path))
    assert files_read == [[b"a.json"], [b"b.json"]]


def test_large_directory_listing_is_distributed_across_tasks(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "dangling").symlink_to(tmp_path / "absent")
    expected = {}
    for name in (b"inner/\xff.json", *(b"%d.json" % n for n in range(12_000))):
        file = tmp_path / os.fsdecode(name)
        file.write_bytes(name)
        expected[name, len(name), file.stat().st_mtime_ns, file.stat().st_ctime_ns] = 1
    listing_df = list_folder(spark, str(tmp_path))
    assert to_multiset(listing_df) == expected
    # Each task writes its results to a separate file, so the file count gives the task count.
    top_level_df = listing_df.where(col("name") < lit(b"inner"))
    num_tasks = top_level_df.select(input_file_name()).distinct().count()
    assert num_tasks >= min(2, spark.sparkContext.defaultParallelism)


def test_file_is_compared_with_latest_version_regardless_of_source(new_lake, tmp_path):
    lake = new_lake(
        landing_files=[
            make_landing_file(1, "a", "[1]"),
            make_landing_file(2, "a", "[2]"),
        ]
    )
    file = tmp_path / LANDING_PREFIX / "a.json"
    file.parent.mkdir()
    landed_counts = []
    for text in ("[2]", "[1]", "[1]", "[2]"):
        file.write_text(text)
        landed_counts.append(landing_store.take_in_folder(lake, str(tmp_path)).rows)
    assert landed_counts == [0, 1, 0, 1]
