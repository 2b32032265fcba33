"""Tests that rewrites preserve added columns, load progress, quarantined rows and redirects."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from cupel.plans import backfill, erasure, maintenance, medallion, merges, replay
from cupel.plans.daily import drain_and_stage
from cupel.plans.export import export_gold, read_export
from cupel.plans.gold import load_gold
from cupel.plans.silver import load_silver
from cupel.sources import tables
from cupel.sources.files import FileSystemClient
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import Lake, create_scratch_lake
from cupel.sources.tables import Written
from tests.support import (
    append,
    to_multiset,
    make_clean_profile,
    make_customer,
    make_landing_file,
    message,
    profile,
    records,
    staged,
)


def test_added_columns_are_queryable_and_preserved_by_rewrites(spark, new_lake):
    stage_rows = [staged(n, profile(id="aaaaa-1"), batch_id=3) for n in (1, 2)]
    lake = new_lake(
        stage_records=[*stage_rows, staged(3, profile(id="bbbbb-1"), batch_id=4)]
    )
    backfill.replay_stage(lake)
    for _ in range(2):
        maintenance.migrate_to_full_ids(lake)
    append(lake.gold, [make_customer(9, id=None)])
    append(lake.silver, [make_clean_profile(id="ccccc")])
    append(
        lake.stage, [staged(4, profile(id="bbbbb-1", first_name="Renamed"), batch_id=5)]
    )

    rewrites = (
        maintenance.purge_gold_copies,
        merges.merge_into_gold,
        merges.merge_into_bronze,
    )
    for rewrite in (*rewrites, maintenance.repair_null_ids, maintenance.compact_lake):
        rewrite(Lake(spark, lake.root))
    Lake(spark, lake.root).create_views()
    assert to_multiset(
        spark.sql("SELECT first_name, batch_id, full_id FROM gold_profiles")
    ) == {
        ("Ilka", 3, "aaaaa-1"): 1,
        ("Renamed", 4, "bbbbb-1"): 1,
        ("Ilka", None, None): 1,
    }
    assert to_multiset(spark.sql("SELECT batch_id FROM bronze_profiles")) == {
        (3,): 1,
        (4,): 1,
    }
    assert (
        "full_id"
        in create_scratch_lake(spark, lake.root, "gold_profiles").gold.read().columns
    )
    assert export_gold(lake) == Written(3) and len(records(read_export(lake))) == 3


def test_load_after_compaction_skips_processed_rows(new_lake, run_with_stops):
    lake = new_lake(bronze_profiles=[profile(id="seeded")])
    for profile_id in ("first", "second"):
        append(lake.bronze, [profile(id=profile_id)] * 2)
        load_silver(lake)
    rows_before = [to_multiset(table.read()) for table in (lake.bronze, lake.silver)]

    run_with_stops(lambda: maintenance.compact_lake(lake))
    assert [
        to_multiset(table.read()) for table in (lake.bronze, lake.silver)
    ] == rows_before
    assert (lake.bronze.footprint().files, lake.silver.footprint().files) == (1, 1)
    assert get_next_increment(lake.bronze, lake.silver, "load") is None
    append(lake.bronze, [profile(id="third")])
    assert records(get_next_increment(lake.bronze, lake.silver, "load").rows) == [
        profile(id="third")
    ]


def test_unprocessed_rows_are_loaded_after_compaction(new_lake):
    lake = new_lake(
        bronze_profiles=[profile(id="first"), profile(id="bad", dob="never")]
    )
    load_silver(lake)
    append(lake.bronze, [profile(id="second")])
    lake.bronze.compact()
    assert load_silver(lake).rows == 1 and lake.quarantine().count() == 1


def test_compaction_skips_large_files(new_lake, monkeypatch):
    lake = new_lake(
        bronze_profiles=[profile(id=f"{n:x}", picture=f"{n**9}") for n in range(3000)]
    )
    [seed_path] = lake.bronze.data_paths()
    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", lake.bronze.footprint().bytes)
    for _ in range(3):
        append(lake.bronze, [profile()])
    assert [lake.bronze.compact(), lake.bronze.compact()] == [Written(3), Written()]
    assert seed_path in lake.bronze.data_paths() and lake.bronze.footprint().files == 2
    assert lake.bronze.read().count() == 3003


def test_reads_list_each_commit_once_and_skip_compacted_commits(
    spark, new_lake, monkeypatch
):
    writer_lake = new_lake()
    for n in range(4):
        append(writer_lake.bronze, [profile()])
        if n == 2:
            writer_lake.bronze.compact()
    listed_folders = []
    original_names_in = FileSystemClient.names_in
    monkeypatch.setattr(
        FileSystemClient,
        "names_in",
        lambda *args: listed_folders.append(args[1]) or original_names_in(*args),
    )
    lake = Lake(spark, writer_lake.root)
    assert [lake.bronze.read().count() for _ in range(3)] == [4] * 3
    assert len([folder for folder in listed_folders if folder != lake.bronze.path]) == 2


def test_quarantine_keeps_source_duplicates_and_deduplicates_replays(new_lake):
    invalid_profile = profile(id="bad", dob="never")
    lake = new_lake(bronze_profiles=[invalid_profile, invalid_profile, profile()])
    load_silver(lake)
    append(lake.bronze, [invalid_profile])
    load_silver(lake)
    assert lake.quarantine().count() == 3
    medallion.rebuild_silver_and_gold(lake)
    assert lake.quarantine().count() == 3


def test_quarantine_counts_match_job_reports(spark, large_dir):
    lake = create_scratch_lake(spark, large_dir, "stage_records")
    reported_counts = dict(
        medallion.bootstrap_layers(lake).select("layer", "quarantined").collect()
    )
    reported_counts["unblock bronze"] = maintenance.repair_null_ids(lake)[
        "bronze"
    ].removed_rows
    actual_counts = dict(lake.quarantine().groupBy("step").count().collect())
    assert all(
        actual_counts[step] == reported_counts[step]
        for step in ("bronze", "silver", "unblock bronze")
    )


def test_redirects_exclude_reused_trackers(new_lake):
    lake = new_lake(
        gold_profiles=[make_customer(1), make_customer(2), make_customer(3)]
    )
    maintenance.purge_gold_copies(lake)
    append(lake.silver, [make_clean_profile(id="other")] * 2)
    load_gold(lake)
    assert maintenance.read_redirects(lake).isEmpty()
    maintenance.purge_gold_copies(lake)
    assert to_multiset(maintenance.read_redirects(lake)) == {(3, 2, "other"): 1}


def test_repaired_rows_are_loaded_logged_and_released_from_quarantine(
    new_lake, run_with_stops
):
    repairable = profile(id="mend-1", latitude="58,2 ", dob="1984-03-09T07: 15: 59Z")
    unparseable = profile(id="hopeless", longitude="")
    id_collision = profile(id="a1b2c-late", dob="never")
    lake = new_lake(
        bronze_profiles=[profile(), repairable, repairable, unparseable, id_collision]
    )
    run_with_stops(lambda: replay.replay_quarantine(lake))
    assert records(lake.gold.read().orderBy("customer_tracker")) == [
        make_customer(1),
        make_customer(2, id="hopel", longitude=None),
        *(make_customer(tracker, id="mend-", latitude=58.2) for tracker in (3, 4)),
    ]
    assert replay.replay_quarantine(lake) == {"silver": Written(), "gold": Written()}
    assert [json.loads(row["record"]) for row in records(lake.quarantine())] == [
        id_collision
    ]
    assert to_multiset(replay.read_repairs(lake)) == {
        ("mend-1", "latitude", "58,2 ", "58.2", True): 1,
        ("mend-1", "dob", repairable["dob"], "1984-03-09T07:15:59Z", True): 1,
        ("hopeless", "longitude", "", None, True): 1,
        ("a1b2c-late", "dob", "never", None, False): 1,
    }


def test_erasure_removes_profile_from_all_active_files(spark, new_lake, run_with_stops):
    erased = profile(id="aaaaa-1", first_name="Erasmina")
    id_collision = profile(id="aaaaa-2")
    versions = [
        erased,
        erased | {"age": "old"},
        erased | {"dob": "never"},
        id_collision,
        id_collision,
    ]
    versions.append(profile(id="other", dob="never"))
    lake = new_lake(
        landing_files=[
            make_landing_file(n, "x", json.dumps(version))
            for n, version in enumerate(versions)
        ],
        topic_messages=[message(0, erased)],
    )
    drain_and_stage(lake, lake.topic.stream())
    medallion.run_medallion(lake)
    maintenance.purge_gold_copies(lake)
    maintenance.purge_stage(lake)
    append(lake.stage, [staged(99, erased)])

    ids_df = spark.createDataFrame(
        [("aaaaa-1",), ("aaaaa-1",), ("unknown",)], "id string"
    )
    run_with_stops(lambda: erasure.erase_profiles(lake, ids_df))
    assert set(to_multiset(erasure.erase_profiles(lake, ids_df).drop("id"))) == {
        (0, 0, 0, 0, 0)
    }
    assert ("aaaaa-1", 4, 1, 3, 2, 1) in to_multiset(
        lake.table("erasures", erasure.ERASURES_SCHEMA).read()
    )
    assert drain_and_stage(lake, lake.topic.stream())["stage"] == Written()

    stale_paths = tuple(erasure.files_to_destroy(lake))
    lake_tables = (lake.landing, lake.stage, *lake.layers.values())
    files = [
        file for table in lake_tables for file in Path(table.path).rglob("*.parquet")
    ]
    files_with_profile = [
        str(file)
        for file in files
        if "Erasmina" in str(pq.read_table(file).to_pylist())
    ]
    assert files_with_profile and all(
        file.startswith(stale_paths) for file in files_with_profile
    )
    assert records(read_export(lake)) == [make_customer(3, id="aaaaa")]
    assert to_multiset(maintenance.read_redirects(lake)) == {(4, 3, "aaaaa"): 1}
    assert (
        lake.quarantine().count(),
        maintenance.read_stage_archive(lake).count(),
    ) == (1, 3)
    assert not any(
        path.startswith(stale_paths)
        for table in lake_tables
        for path in table.data_paths()
    )
