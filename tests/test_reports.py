"""Test reports, merges and exports against hand-computed expected rows."""

from __future__ import annotations

import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from cupel.analytics.identity import PERSON_MAP_SCHEMA, rebuild_persons
from cupel.audits import landing, reconciliation, topic
from cupel.plans import (
    bronze,
    export,
    maintenance,
    medallion,
    merges,
    plain_sql,
    recovery,
)
from cupel.plans.staging import refresh_stage
from cupel.sources.deliveries import get_current_delivery_path
from cupel.sources.tables import Written
from tests.support import (
    append,
    assert_same_table,
    timestamp_at,
    to_multiset,
    make_clean_profile,
    make_customer,
    make_landing_file,
    message,
    profile,
    records,
    run_sql,
    staged,
)

SECONDS_PER_DAY = 86_400


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by the first two."""
    df = df.select(*columns or "*")
    return [tuple(row.values()) for row in records(df.orderBy(*df.columns[:2]))]


def test_run_report_lists_steps_in_order(spark, odd_dir):
    report = medallion.medallion_run_report(spark, odd_dir).toArrow()
    assert_same_table(
        report.drop(["finished_at"]), run_sql(odd_dir, plain_sql.DAILY_RUN_STEPS)
    )
    assert report["step"].to_pylist() == ["gate", "bronze", "silver", "gold", "export"]
    assert report["finished_at"].to_pylist() == sorted(
        report["finished_at"].to_pylist()
    )


@pytest.mark.parametrize(
    ("damaged", "steps"),
    [
        ("stage_records", [(1, "gate", "failed")]),
        (
            "silver_profiles",
            [(1, "gate", "open"), (2, "bronze", "succeeded"), (3, "silver", "failed")],
        ),
    ],
)
def test_run_report_includes_failed_step_and_error(new_lake, damaged, steps):
    lake = new_lake(stage_records=[staged(1, profile())])
    Path(lake.path(f"{damaged}.parquet")).write_text("damaged on purpose")
    report = records(medallion.run_and_report(lake))
    assert [(row["step_no"], row["step"], row["status"]) for row in report] == steps
    assert [bool(row["error"]) for row in report] == [
        row["status"] == "failed" for row in report
    ]


def test_strict_run_fails_on_invalid_rows_and_resumes_from_failed_step(new_lake):
    bad_age = profile(id="age", age="old")
    bad_date = profile(id="date", dob="never")
    documents = (profile(), bad_age, bad_age, bad_date)
    lake = new_lake(stage_records=[staged(1, document) for document in documents])
    with pytest.raises(ValueError, match="2 pending rows"):
        recovery.attempt_strict_run(lake)
    assert lake.bronze.read().isEmpty()

    recovery.recover_strict_run(lake)
    columns = ("attempt_no", "step_no", "step_status", "row_count", "bad_rows")
    assert collect_sorted_rows(recovery.report_attempts(lake), *columns) == [
        *[(1, 1, "succeeded", 4, 0), (1, 2, "failed", 0, 2)],
        *[(1, step, "skipped", 0, 0) for step in (3, 4, 5)],
        *[(2, 2, "succeeded", 2, 0), (2, 3, "failed", 0, 1)],
        *[(2, step, "skipped", 0, 0) for step in (4, 5)],
        *[(3, step, "succeeded", 1, 0) for step in (3, 4, 5)],
    ]
    assert to_multiset(lake.quarantine().select("step")) == {
        ("bronze",): 2,
        ("silver",): 1,
    }
    assert records(export.read_export(lake)) == [make_customer(1)]


def test_gate_opens_for_rejected_rows_without_reparsing_documents(
    new_lake, monkeypatch
):
    lake = new_lake(
        stage_records=[staged(1, profile()), staged(2, profile(id="new", age="old"))]
    )
    assert bronze.load_bronze(lake) == Written(1, 1)
    monkeypatch.delattr(bronze, "staged_fields")
    assert bronze.has_pending_rows(lake)
    append(lake.bronze, [profile(id="new")])
    assert not bronze.has_pending_rows(lake)


def test_upsert_reports_merge_action_per_row(spark, new_lake):
    versions = [profile(id=profile_id) for profile_id in ("same", "new", "moved")]
    versions.append(profile(id="moved", age=42))
    lake = new_lake(
        stage_records=[staged(n, version) for n, version in enumerate(versions)],
        bronze_profiles=[
            profile(id=profile_id) for profile_id in ("same", "moved", "moved", "idle")
        ],
        gold_profiles=[
            make_customer(1, id="same"),
            make_customer(4, id="moved"),
            make_customer(6, id="idle"),
        ],
    )
    assert collect_sorted_rows(
        merges.bronze_upsert(spark, lake.root), "id", "age", "merge_action"
    ) == [
        ("idle", 41, "untouched"),
        ("moved", 42, "updated"),
        ("new", 41, "inserted"),
        ("same", 41, "unchanged"),
    ]
    gold_df = merges.gold_upsert(spark, lake.root)
    assert collect_sorted_rows(
        gold_df, "customer_tracker", "id", "age", "merge_action"
    ) == [
        (1, "same", 41, "unchanged"),
        (4, "moved", 42, "updated"),
        (6, "idle", 41, "untouched"),
        (7, "new", 41, "inserted"),
    ]


def test_full_id_migration_resolves_only_unique_matches(spark, new_lake):
    full_ids = ("aaaaa-1", "aaaaa-1", "bbbbb-1", "bbbbb-2")
    gold_rows = [
        make_customer(1, id="aaaaa"),
        make_customer(2, id="bbbbb"),
        make_customer(3, id="aaaaa", username="x"),
    ]
    lake = new_lake(
        bronze_profiles=[profile(id=full_id) for full_id in full_ids],
        gold_profiles=gold_rows,
    )
    assert collect_sorted_rows(
        maintenance.gold_full_id_migration(spark, lake.root)
    ) == [
        (1, "aaaaa", "aaaaa-1", 1, "resolved"),
        (2, "bbbbb", None, 2, "ambiguous"),
        (3, "aaaaa", None, 0, "orphan"),
    ]


def test_incremental_export_contains_only_changes(spark, new_lake):
    def make_export_record(record_no: int, row: dict) -> dict:
        csv_text = ",".join(f'"{value}"' for value in row.values())
        return {"file_name": "old.csv", "record_no": record_no, "csv_text": csv_text}

    lake = new_lake(
        export_records=[
            make_export_record(tracker + 1, make_customer(tracker))
            for tracker in (1, 2, 3)
        ],
        gold_profiles=[
            make_customer(1),
            make_customer(2, first_name="Ada", age=42),
            make_customer(4),
        ],
    )
    export.export_changes(lake, lake.table("export_records").read())
    changes = []
    for path in sorted(
        Path(get_current_delivery_path(spark, lake.path("export_delta"))).glob(
            "*.csv.gz"
        )
    ):
        with gzip.open(path, "rt", newline="") as csv_file:
            columns = (
                "customer_tracker",
                "first_name",
                "change_kind",
                "changed_columns",
            )
            changes += [
                tuple(map(row.get, columns)) for row in csv.DictReader(csv_file)
            ]
    assert changes == [
        ("2", "Ada", "changed", "first_name,age"),
        ("3", "Ilka", "removed", "\\N"),
        ("4", "Ilka", "added", "\\N"),
    ]


def test_consumer_lag_counts_distinct_offsets_from_latest_commit_per_group(
    spark, new_lake
):
    offsets = [3, 5, 5, 6, 40_000, 90_000]
    commits = [
        ("a", 0, 90_001),
        ("a", 0, 5),
        ("b", 0, 40_001),
        ("b", 2, 7),
        ("c", 1, 10),
    ]
    commit_columns = ("consumer_group", "topic_partition", "next_offset")
    lake = new_lake(
        topic_messages=[
            *(message(n, {}) for n in offsets),
            message(9, {}, topic_partition=1),
        ],
        offset_commits=[
            {
                "commit_id": n,
                "committed_at": timestamp_at(0),
                **dict(zip(commit_columns, commit)),
            }
            for n, commit in enumerate(commits)
        ],
    )
    assert collect_sorted_rows(topic.consumer_lag(spark, lake.root)) == [
        ("a", 0, 5, 90_001, 4, timestamp_at(5)),
        ("a", 1, None, 10, 1, timestamp_at(9)),
        ("a", 2, None, None, 0, None),
        ("b", 0, 40_001, 90_001, 1, timestamp_at(90_000)),
        ("b", 1, None, 10, 1, timestamp_at(9)),
        ("b", 2, 7, None, 0, None),
        ("c", 0, None, 90_001, 5, timestamp_at(3)),
        ("c", 1, 10, 10, 0, None),
        ("c", 2, None, None, 0, None),
    ]


def test_lineage_reports_last_layer_reached_per_profile(spark, new_lake):
    def make_profiles(*ids: str) -> list[dict]:
        return [profile(id=full_id, username=full_id) for full_id in ids]

    lake = new_lake(
        topic_messages=[
            message(n, document)
            for n, document in enumerate(make_profiles("sent", "whole-1"))
        ]
        * 2,
        landing_files=[
            make_landing_file(n, "x", json.dumps(make_profiles("landed")[0]))
            for n in (1, 2)
        ],
        stage_records=[
            staged(n, document)
            for n, document in enumerate(make_profiles("staged", "whole-1"))
        ],
        bronze_profiles=make_profiles("whole-1", "whole-2"),
        silver_profiles=[make_clean_profile(id="whole", username="whole-1")],
        gold_profiles=[make_customer(1, id="whole", username="whole-1")],
    )
    assert collect_sorted_rows(reconciliation.profile_lineage(spark, lake.root)) == [
        ("landed", 0, 2, 0, 0, False, False, "landing"),
        ("sent", 1, 0, 0, 0, False, False, "topic"),
        ("staged", 0, 0, 1, 0, False, False, "stage"),
        ("whole-1", 1, 0, 1, 1, True, True, "gold"),
        ("whole-2", 0, 0, 0, 1, False, False, "bronze"),
    ]


def test_repeated_drain_log_upserts_keep_one_record_per_day(new_lake):
    later_message = message(3, [], published_at=timestamp_at(2 * SECONDS_PER_DAY))
    lake = new_lake(
        topic_messages=[*(message(n, profile()) for n in (0, 1, 1)), later_message]
    )
    topic.upsert_drain_runs(lake, lake.topic.read())
    append(lake.topic, [message(2, profile(username="other"))])
    assert collect_sorted_rows(topic.upsert_drain_runs(lake, lake.topic.read())) == [
        (date(2025, 6, 2), 3, 0, 2, "clean"),
        (date(2025, 6, 3), 0, 0, 0, "empty"),
        (date(2025, 6, 4), 0, 1, 0, "with_rejects"),
    ]


def test_pipe_status_reports_backlog_and_last_load(spark, new_lake):
    lake = new_lake(
        landing_files=[
            make_landing_file(1, "loaded", "{}"),
            make_landing_file(2, "failed", "{"),
        ]
    )
    refresh_stage(lake, lake.landing.read())
    append(lake.landing, [make_landing_file(n, "waiting", "{}") for n in (3, 4)])
    columns = ("pending_files", "oldest_pending_at", "last_loaded_path")
    assert collect_sorted_rows(landing.pipe_status(spark, lake.root), *columns) == [
        (2, timestamp_at(3), "customer_details/loaded.json")
    ]


def test_person_map_links_accounts_of_same_person_but_not_relatives(new_lake):
    unrelated_fields = {
        "email": "new@mail.test",
        "phone": "5550100000",
        "id_value": "9",
    }
    gold_rows = [
        make_customer(2),
        make_customer(3, dob="2001-01-01 00:00"),
        make_customer(5, **unrelated_fields),
        make_customer(8),
    ]
    lake = new_lake(gold_profiles=gold_rows)
    persons_df = rebuild_persons(lake).read()
    assert collect_sorted_rows(lake.table("person_map", PERSON_MAP_SCHEMA).read()) == [
        (2, 2),
        (3, 3),
        (5, 5),
        (8, 2),
    ]
    assert collect_sorted_rows(persons_df, "person_tracker", "accounts") == [
        (2, 2),
        (3, 1),
        (5, 1),
    ]
