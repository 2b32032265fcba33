"""Tests for the CLI, run against an isolated lake."""

from __future__ import annotations

import pytest

from cupel.catalog import all_queries
from cupel.cli import JOBS_WITH_INPUT, LAKE_JOBS, main
from cupel.plans.export import read_export
from tests.support import (
    make_api_record,
    to_multiset,
    make_customer,
    profile,
    records,
    response,
    staged,
)


def test_daily_job_builds_export_from_api_responses(spark, new_lake, tmp_path):
    lake = new_lake(api_responses=[response(1, make_api_record())])
    main(["run", "daily", lake.root])
    assert records(read_export(lake)) == [make_customer(1)]

    output_path = str(tmp_path / "status")
    main(["query", "layer_status", lake.root, "--output", output_path])
    assert to_multiset(spark.read.parquet(output_path).select("row_count")) == {(1,): 4}


def test_saved_responses_are_captured_once_in_order(new_lake, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    lake = new_lake(api_responses=[response(7)])
    for file_name, response_ids in (("first", range(8, 60)), ("second", range(60, 62))):
        (tmp_path / file_name).write_text("".join(f"{n}\n" for n in response_ids))
        main(["run", "capture", lake.root, "--responses", str(tmp_path)])
    captured_df = (
        lake.table("api_responses").read(after=0).select("response_id", "body")
    )
    assert to_multiset(captured_df) == {(n, str(n)): 1 for n in range(8, 62)}


def test_sql_command_queries_tables_and_staged_json(spark, new_lake, tmp_path):
    stage_rows = [staged(1, profile()), staged(2, profile(id="new", age=7))]
    lake = new_lake(stage_records=stage_rows, bronze_profiles=[profile()])
    statement = """
    SELECT raw:age::int AS age FROM stage_records
    WHERE raw:id::string NOT IN (SELECT id FROM bronze_profiles)
    """
    main(["sql", statement, lake.root, "--output", str(tmp_path / "ages")])
    assert records(spark.read.parquet(str(tmp_path / "ages"))) == [{"age": 7}]


def test_auto_ingest_reads_from_landing_directory(new_lake, tmp_path, capsys):
    (tmp_path / "customer_details").mkdir()
    (tmp_path / "customer_details" / "a.json").write_text("{}")
    main(["run", "auto-ingest", new_lake().root, "--landing", str(tmp_path)])
    assert "rows=1" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "names"),
    [("run", LAKE_JOBS | JOBS_WITH_INPUT), ("query", all_queries())],
)
def test_help_lists_all_jobs_and_queries(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())


def test_maintenance_jobs_modify_lake_in_place(new_lake, tmp_path, capsys):
    stage_rows = [
        staged(1, profile()),
        staged(2, profile()),
        staged(3, profile(id="leaving")),
    ]
    lake = new_lake(stage_records=stage_rows, export_records=[])
    for job in ("load-guarded", "backfill", "migrate-ids", "compact", "export-delta"):
        main(["run", job, lake.root])
    assert capsys.readouterr().out.count("added") == 2

    (tmp_path / "ids").write_text("leaving\n")
    main(["run", "erase", lake.root, "--ids", str(tmp_path / "ids")])
    assert to_multiset(lake.gold.read().select("full_id")) == {(profile()["id"],): 1}
    main(["run", "stale-files", lake.root])
    assert lake.path("stage_records.parquet") in capsys.readouterr().out.splitlines()
