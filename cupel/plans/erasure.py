"""Erase profiles by full id from the landing store, the stage, the layers and the export.

Silver and gold store only short ids, which can collide, so their rows are matched on the short id
plus a username and name looked up in bronze. Bronze is therefore erased last, which lets an
interrupted job repeat the lookup and resume.

Every store is fully rewritten, including its quarantine and archive, so no old file stays in use.
This library never deletes stored files itself: `files_to_destroy` lists those that must be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    from_json,
    lit,
    regexp_extract,
    xxhash64,
)

from cupel.functions.cleaning import short_id
from cupel.functions.documents import with_json_fields
from cupel.operators.joins import (
    lookup_join,
    union_by_name,
    semi_join,
    without_known_keys,
)
from cupel.plans.export import export_gold
from cupel.plans.maintenance import (
    ARCHIVE,
    REDIRECTS,
    read_redirects,
    read_stage_archive,
)
from cupel.plans.replay import REPAIRS_COLUMN, read_repairs
from cupel.plans.staging import record_attempts
from cupel.schemas import LONG, TEXT, TRACKER_COLUMN, schema_of
from cupel.sources.deliveries import list_superseded_deliveries
from cupel.sources.lake import LAYER_TABLES, Lake, create_scratch_lake
from cupel.sources.quarantine import QUARANTINE, REJECTION_COLUMN, quarantined
from cupel.sources.scratch import materialize, temporary_results
from cupel.sources.tables import Table, Written

RETENTION_START_YEAR = 2010

_STORES = ("landing", "stage", "bronze", "silver", "gold")
_DOCUMENT_COLUMNS = {"landing": "file_text", "stage": "raw"}
_ACCOUNT_FIELDS = ("id", "username", "first_name", "last_name")
_ERASED_ID_COLUMN = "erased_id"
ERASURES_SCHEMA = schema_of(id=TEXT, **{f"{store}_rows": LONG for store in _STORES})


def erase_profiles(lake: Lake, ids: DataFrame) -> DataFrame:
    """Erase the profiles whose full ids are in the `id` column, and return row counts per id.

    The counts are written to the `erasures` table before anything is deleted. A row that matches
    multiple ids is counted under the smallest one.
    """
    run = lake.start_run("erasure")
    audit_log = lake.table("erasures", ERASURES_SCHEMA)
    last_finished_version = next(
        (commit.version for commit in audit_log.commits.labelled("finished-")), 0
    )
    record_attempts(lake)
    with temporary_results(lake.spark):
        request = _ErasureRequest(ids, lake.bronze.read())
        label = f"erasure-{request.fingerprint()}-after-{last_finished_version}"
        run.step("count", audit_log.append, request.count_rows(_tables(lake)), label)
        for store in ("landing", "stage", "silver", "gold"):
            run.step(store, _erase, lake, store, request, label)
        run.step("export", export_gold, lake)
        run.step("bronze", _erase, lake, "bronze", request, label)
    audit_log.append(audit_log.read().limit(0), f"finished-{label}")
    return audit_log.read_writes([audit_log.find_write(label)])


def files_to_destroy(lake: Lake) -> list[str]:
    """List the files and directories in the erasable stores that are no longer referenced.

    Within these stores, erased rows remain only in the listed paths. The captured responses, the
    topic and its consumer ledgers need their own retention policy, and derived tables must be rebuilt.
    """
    stale_paths = [
        path for table in _tables(lake).values() for path in table.superseded_paths()
    ]
    return stale_paths + list_superseded_deliveries(lake.spark, lake.path("export"))


def find_ids_registered_before(bronze: DataFrame, year: int) -> DataFrame:
    """Return the ids of rows whose `registered_date` starts with a year earlier than `year`."""
    registration_year = regexp_extract("registered_date", r"\A[0-9]{4}", 0).try_cast(
        "int"
    )
    return bronze.where(registration_year < year).select("id")


class _ErasureRequest:
    """Matches the rows of any store to the ids requested for erasure."""

    def __init__(self, ids: DataFrame, bronze: DataFrame):
        self.ids = materialize(ids.select("id").dropna().distinct())
        grouped_accounts = semi_join(bronze, self.ids, ["id"]).groupBy(
            short_id(col("id")).alias("id"), *_ACCOUNT_FIELDS[1:]
        )
        self._accounts = materialize(
            grouped_accounts.agg(F.min("id").alias(_ERASED_ID_COLUMN))
        )

    def fingerprint(self) -> str:
        return self.ids.agg(F.hex(coalesce(bit_xor(xxhash64("id")), lit(0)))).first()[0]

    def count_rows(self, tables: dict[str, Table]) -> DataFrame:
        erased_id = col(_ERASED_ID_COLUMN).alias("id")
        match_dfs = (
            self._mark(store, table.read()).select(erased_id, lit(1).alias(store))
            for store, table in tables.items()
        )
        count_exprs = (count(store).alias(f"{store}_rows") for store in tables)
        return (
            union_by_name(self.ids, *match_dfs)
            .dropna(subset="id")
            .groupBy("id")
            .agg(*count_exprs)
        )

    def spared(self, store: str, df: DataFrame) -> DataFrame:
        return (
            self._mark(store, df)
            .where(col(_ERASED_ID_COLUMN).isNull())
            .select(*df.columns)
        )

    def spared_rejects(self, table: Table) -> DataFrame:
        """Return the quarantined records to retain. Each is a profile or a stage row containing one."""
        quarantined_df = quarantined(table)
        record = col(f"{REJECTION_COLUMN}.record")
        document = coalesce(from_json(record, "raw string")["raw"], record)
        return self.spared("stage", quarantined_df.withColumn("raw", document)).drop(
            "raw"
        )

    def _mark(self, store: str, df: DataFrame) -> DataFrame:
        if store in ("silver", "gold"):
            return lookup_join(df, self._accounts, _ACCOUNT_FIELDS, nulls_match=True)
        if store in _DOCUMENT_COLUMNS:
            df = with_json_fields(df, _DOCUMENT_COLUMNS[store], ["id"])
        return lookup_join(
            df, self.ids.withColumn(_ERASED_ID_COLUMN, col("id")), ["id"]
        )


def _tables(lake: Lake) -> dict[str, Table]:
    return {"landing": lake.landing, "stage": lake.stage, **lake.layers}


def _erase(lake: Lake, store: str, request: _ErasureRequest, label: str) -> Written:
    table = _tables(lake)[store]
    retained_df = request.spared(store, table.read())

    def get_retained_redirects() -> DataFrame:
        retained_trackers_df = retained_df.select(
            col(TRACKER_COLUMN).alias("kept_tracker")
        )
        redirects_df = semi_join(
            read_redirects(lake), retained_trackers_df, ["kept_tracker"]
        )
        return redirects_df.withColumnRenamed("removed_tracker", TRACKER_COLUMN)

    side_output_builders = {
        QUARANTINE: lambda: request.spared_rejects(table),
        ARCHIVE: lambda: request.spared("stage", read_stage_archive(lake)),
        REPAIRS_COLUMN: lambda: without_known_keys(
            read_repairs(lake), request.ids, ["id"]
        ),
        REDIRECTS: get_retained_redirects,
    }
    side_outputs = {
        name: build()
        for name, build in side_output_builders.items()
        if table.writes_with_output(name)
    }
    return table.reset(retained_df, label, **side_outputs)


def profile_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the profiles registered before 2010 and return their deleted row counts per store."""
    lake = create_scratch_lake(
        spark, data_dir, "landing_files", "stage_records", *LAYER_TABLES
    )
    return erase_profiles(
        lake, find_ids_registered_before(lake.bronze.read(), RETENTION_START_YEAR)
    )
