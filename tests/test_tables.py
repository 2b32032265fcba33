"""Tests for table writes, quarantine, exports and intermediate result storage."""

from __future__ import annotations

import csv
import gzip
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cupel.plans.bronze import load_bronze
from cupel.plans.export import export_gold, import_export_records, read_export
from cupel.plans.silver import load_silver, silver_load
from cupel.schemas import EXPORT_RECORDS_SCHEMA, GOLD_SCHEMA, LONG, TEXT, schema_of
from cupel.sources.deliveries import get_current_delivery_path
from cupel.sources.keyed_tables import KeyedTable
from cupel.sources.lake import read_table
from cupel.sources.quarantine import read_quarantine
from cupel.sources.scratch import materialize, temporary_results
from cupel.sources.tables import Written
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    append,
    to_multiset,
    make_customer,
    frame,
    profile,
    records,
    staged,
)

KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=LONG)


@pytest.fixture
def table(new_lake):
    return new_lake().table("pairs", KEY_VALUE_SCHEMA)


def test_appends_accumulate_and_overwrites_supersede_them(table):
    append(table, [("a", 1)])
    snapshot_df = table.read()
    append(table, [("a", 1), ("b", 2)])
    table.create()
    assert to_multiset(table.read()) == {("a", 1): 2, ("b", 2): 1}

    table.compact()
    assert to_multiset(table.read()) == {("a", 1): 2, ("b", 2): 1}
    assert (len(table.data_paths()), len(table.superseded_paths())) == (1, 2)

    table.truncate()
    assert table.read().isEmpty() and table.read().schema == KEY_VALUE_SCHEMA
    assert to_multiset(snapshot_df) == {("a", 1): 1}


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    append(table, [("a", 1)])
    failing_col = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("task lost"))
    )
    df = spark.range(100).select(lit("b").alias("key"), failing_col.alias("value"))
    with pytest.raises(Exception, match="task lost"):
        getattr(table, write)(df)
    append(table, [("c", 3)])
    assert to_multiset(table.read()) == Counter([("a", 1), ("c", 3)])


def test_append_with_same_label_is_idempotent(spark, table):
    df = frame(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    assert [table.append(df, "batch-1"), table.append(df, "batch-1")] == [
        Written(1),
        Written(),
    ]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(TypeError):
        table.append(frame(spark, [(1, "a")], "value long, key string"))


def test_upsert_keeps_latest_row_per_key(spark, table):
    keyed_table = KeyedTable(table, ["key"])
    keyed_table.upsert(frame(spark, [("a", 5), ("b", 2), (None, 3)], KEY_VALUE_SCHEMA))
    keyed_table.upsert(frame(spark, [("a", 1), (None, None)], KEY_VALUE_SCHEMA))
    expected = Counter([("a", 1), ("b", 2), (None, None)])
    assert to_multiset(keyed_table.read()) == expected
    keyed_table.compact()
    assert to_multiset(keyed_table.read()) == expected


def test_incremental_load_reads_only_new_source_rows(new_lake):
    lake = new_lake(
        bronze_profiles=[profile(id="aaaaa-1"), profile(id="bbbbb-1", dob="never")]
    )
    assert load_silver(lake) == Written(rows=1, set_aside=1)
    append(
        lake.bronze,
        [profile(id="aaaaa-2"), profile(id="ccccc-1"), profile(id="ccccc-2")],
    )
    assert load_silver(lake) == Written(rows=2, set_aside=0)
    lake.silver.truncate()
    assert load_silver(lake) == Written(rows=4, set_aside=1)


def test_quarantine_stores_record_step_and_reason(new_lake):
    rows = [
        staged(1, profile(age="forty")),
        staged(2, profile(id=None)),
        staged(3, profile()),
    ]
    lake = new_lake(stage_records=rows)
    assert load_bronze(lake, guarded=True) == Written(rows=1, set_aside=2)
    quarantined_rows = records(lake.quarantine())
    assert {
        (r["step"], r["reason"], json.loads(r["record"])["raw"])
        for r in quarantined_rows
    } == {
        ("bronze", "unreadable age", rows[0]["raw"]),
        ("bronze", "null id", rows[1]["raw"]),
    }


def test_query_does_not_modify_input_directory(spark, new_lake):
    root = Path(new_lake(bronze_profiles=[profile()], silver_profiles=[]).root)
    paths_before = sorted(root.rglob("*"))
    assert silver_load(spark, str(root)).count() == 1
    assert sorted(root.rglob("*")) == paths_before


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "gold_profiles")
    with pytest.raises(FileNotFoundError):
        silver_load(spark, str(tmp_path / "nowhere"))


def test_intermediate_results_are_written_to_checkpoint_directory(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)

    paths_before = set(tmp_path.rglob("*"))
    with temporary_results(spark):
        assert materialize(spark.range(5)).count() == 5
    assert set(tmp_path.rglob("*")) == paths_before


def test_export_writes_sorted_gzip_csv_readable_by_standard_parser(spark, new_lake):
    addresses = [text for text in EDGE_CASE_TEXTS if text not in (None, "\\N")] + [
        " pad ",
        "x\ry",
        "#",
        '"',
    ]
    addresses += ['a\x00"b', "\x00\x00"]
    gold_rows = [
        make_customer(n, address=text) for n, text in enumerate([*addresses, None], 1)
    ]
    lake = new_lake(gold_profiles=gold_rows[::-1])
    export_gold(lake, max_records=4)

    files = sorted(
        Path(get_current_delivery_path(spark, lake.path("export"))).glob("*.csv.gz")
    )
    exported_rows = []
    for file in files:
        with gzip.open(file, "rt", encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == GOLD_SCHEMA.names
        exported_rows += [(int(row[0]), row[header.index("address")]) for row in rows]
    assert len(files) > 1 and exported_rows == list(enumerate([*addresses, "\\N"], 1))
    round_trip_rows = records(read_export(lake, position="place").orderBy("place"))
    assert round_trip_rows == [
        row | {"place": row["customer_tracker"]} for row in gold_rows
    ]


def test_export_file_names_preserve_order_beyond_1000_files_per_task(
    new_lake, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    lake = new_lake(gold_profiles=[make_customer(n) for n in range(1100, 0, -1)])
    export_gold(lake, max_records=1)
    export_df = read_export(lake, position="place").select("customer_tracker", "place")
    assert to_multiset(export_df) == {(n, n): 1 for n in range(1, 1101)}
    assert len({len(file) for file in read_export(lake).inputFiles()}) == 1


def test_missing_export_raises_and_new_export_replaces_previous(new_lake):
    lake = new_lake(gold_profiles=[make_customer(n) for n in range(1, 9)])
    with pytest.raises(FileNotFoundError):
        read_export(lake)
    export_gold(lake, max_records=2)
    lake.gold.replace(lake.gold.read().where("customer_tracker = 3"))
    export_gold(lake)
    assert records(read_export(lake)) == [make_customer(3)]


def test_invalid_export_records_are_quarantined_with_record_number(spark, new_lake):
    valid_line = (
        '"7","a ""b"", c\\",\\N,"\\N",,"",x,y,1e1,-2' + ",z" * 6 + ",41" + ",z" * 4
    )
    lines = [
        "header",
        valid_line,
        valid_line + ",z",
        valid_line[:-1] + '"z',
        valid_line.replace("41", "old"),
        valid_line[3:],
    ]
    export_df = frame(
        spark, (("f", *record) for record in enumerate(lines, 1)), EXPORT_RECORDS_SCHEMA
    )
    imported_table = import_export_records(new_lake(), export_df)

    [row] = records(imported_table.read())
    expected_prefix = ["f", 2, 7, 'a "b", c\\', None, None, None, "", "x", "y", 10, -2]
    assert list(row.values()) == [*expected_prefix, *"zzzzzz", 41, *"zzzz"]
    quarantined_rows = records(read_quarantine([imported_table]))
    assert {
        json.loads(r["record"])["record_no"]: r["reason"] for r in quarantined_rows
    } == {
        3: "malformed record",
        4: "malformed record",
        5: "unreadable age",
        6: "null customer_tracker",
    }
