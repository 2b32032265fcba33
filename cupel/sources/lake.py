"""The data lake directory that holds all tables, deliveries, stream checkpoints and the run log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cupel.functions.documents import parse
from cupel.schemas import TABLE_SCHEMAS
from cupel.sources.commits import CommitLog
from cupel.sources.files import FileSystemClient
from cupel.sources.quarantine import read_quarantine
from cupel.sources.run_log import JobRun, read_run_log
from cupel.sources.scratch import new_scratch_path
from cupel.sources.tables import Table

LAYER_TABLES = ("bronze_profiles", "silver_profiles", "gold_profiles")


class Lake:
    """Provides access to the tables under `root`.

    A table is seeded from the Parquet file or directory `<root>/<name>.parquet`, if it exists, and
    its commits go to `<root>/<name>/`. A directory of table dumps is therefore already a valid lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_tables: Mapping[str, Table] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._seeds = {
            name: (table.data_paths(), table.added_columns())
            for name, table in (seed_tables or {}).items()
        }
        self._files = FileSystemClient(spark, self.root)
        self._commits = cache(lambda name: CommitLog(spark, self.path(name)))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a standard table, or a job-specific table with the given schema."""
        dump_path = self.path(f"{name}.parquet")
        seed_paths, added_columns = self._seeds.get(name) or (
            [dump_path] if self._files.exists(dump_path) else [],
            [],
        )
        return Table(
            self.spark,
            self._commits(name),
            schema or TABLE_SCHEMAS[name],
            seed_paths,
            added_columns,
        )

    @property
    def topic(self) -> Table:
        return self.table("topic_messages")

    @property
    def landing(self) -> Table:
        return self.table("landing_files")

    @property
    def load_history(self) -> Table:
        return self.table("load_history")

    @property
    def stage(self) -> Table:
        return self.table("stage_records")

    @property
    def bronze(self) -> Table:
        return self.table("bronze_profiles")

    @property
    def silver(self) -> Table:
        return self.table("silver_profiles")

    @property
    def gold(self) -> Table:
        return self.table("gold_profiles")

    @property
    def layers(self) -> dict[str, Table]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def quarantine(self) -> DataFrame:
        """Return the step, reason and JSON record of each row rejected between the API and gold."""
        return read_quarantine([self.topic, self.stage, *self.layers.values()])

    def create_views(self) -> None:
        """Register snapshots of the standard tables, `quarantine` and `run_log` as temporary views.

        In the stage view, `raw` is a variant, so fields can be read with e.g. `raw:id::string`.
        """
        views = {name: self.table(name).read() for name in TABLE_SCHEMAS}
        views["stage_records"] = self.stage.read().withColumn(
            "raw", parse(col("raw"), "variant")
        )
        views |= {"quarantine": self.quarantine(), "run_log": self.run_log()}
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def start_run(self, job: str, attempt_no: int = 1, step_no: int = 1) -> JobRun:
        return JobRun(self.spark, self.path("run_log"), job, attempt_no, step_no)

    def run_log(self) -> DataFrame:
        return read_run_log(self.spark, self.path("run_log"))


def require_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the table or raise if it is missing, so a mistyped path is not read as an empty table."""
    table = Lake(spark, data_dir).table(name)
    if not table.exists():
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return require_table(spark, data_dir, name).read()


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return require_table(spark, data_dir, name).stream()


def create_scratch_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a scratch lake with the named tables seeded from `data_dir`.

    No data is copied and `data_dir` is never written to. No other tables exist initially.
    """
    source = Lake(spark, data_dir)
    if not FileSystemClient(spark, source.root).exists(source.root):
        raise FileNotFoundError(f"There is no folder {data_dir}.")
    return Lake(
        spark,
        new_scratch_path(spark),
        {name: source.table(name) for name in table_names},
    )
