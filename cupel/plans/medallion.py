"""Medallion pipeline orchestration: daily run, resume, bootstrap and rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cupel.plans.bronze import has_pending_rows, load_bronze
from cupel.plans.export import export_gold
from cupel.plans.gold import load_gold
from cupel.plans.silver import load_silver
from cupel.plans.status import describe_layers
from cupel.sources.increments import get_next_increment
from cupel.sources.lake import LAYER_TABLES, Lake, create_scratch_lake
from cupel.sources.run_log import JobRun
from cupel.sources.tables import Written

_LAYER_LOADERS = {"bronze": load_bronze, "silver": load_silver, "gold": load_gold}
DOWNSTREAM_LAYERS = ("silver", "gold")


def load_layers(
    lake: Lake, run: JobRun, layers: Sequence[str] = tuple(_LAYER_LOADERS)
) -> dict[str, Written]:
    """Load the layers in order, stopping at the first failure."""
    return {layer: run.step(layer, _LAYER_LOADERS[layer], lake) for layer in layers}


def check_pending_rows(lake: Lake, run: JobRun) -> bool:
    """Return whether any staged rows are pending, and record the result in the run log."""
    return run.gate(has_pending_rows, lake)


def has_unfinished_run(lake: Lake) -> bool:
    """Return whether a run loaded bronze but stopped before silver and gold were up to date."""
    layer_pairs = ((lake.bronze, lake.silver), (lake.silver, lake.gold))
    return lake.bronze.version() > 0 and any(
        get_next_increment(*pair, "load") for pair in layer_pairs
    )


def run_medallion(lake: Lake, run: JobRun | None = None) -> dict[str, Written]:
    """Run the daily pipeline: if staged rows are pending, load bronze, silver and gold, then export."""
    run = run or lake.start_run("medallion")
    if not check_pending_rows(lake, run):
        return {}
    return {**load_layers(lake, run), "export": run.step("export", export_gold, lake)}


def run_and_report(lake: Lake) -> DataFrame:
    """Run the daily pipeline and return its steps in order. Step failures are reported, not raised."""
    run = lake.start_run("medallion")
    try:
        run_medallion(lake, run)
    except Exception:
        if not run.has_failed:
            raise
    steps_df = lake.run_log().where(col("run_id") == run.run_id).orderBy("step_no")
    return steps_df.select(
        "step_no", "step", "status", "rows", "rejected", "error", "finished_at"
    )


def resume_medallion(lake: Lake) -> dict[str, Written]:
    """Resume a run that stopped after bronze, skipping the pending-rows check it would no longer pass."""
    run = lake.start_run("resume")
    return {
        **load_layers(lake, run, DOWNSTREAM_LAYERS),
        "export": run.step("export", export_gold, lake),
    }


def create_layers(lake: Lake) -> None:
    """Create any missing layer tables, leaving existing ones unchanged."""
    for table in lake.layers.values():
        table.create()


def bootstrap_layers(lake: Lake) -> DataFrame:
    """Run the initial load and return summary statistics for each layer.

    Empty layers accept null ids. A layer that contains one is `blocked`: it accepts no more rows
    until `cupel.plans.maintenance.repair_null_ids` has run.
    """
    create_layers(lake)
    results = load_layers(lake, lake.start_run("bootstrap"))
    rejected_counts = (
        when(col("layer") == layer, result.set_aside)
        for layer, result in results.items()
    )
    return describe_layers(
        {layer: table.read() for layer, table in lake.layers.items()}
    ).select(
        "layer",
        "row_count",
        "distinct_ids",
        "null_ids",
        coalesce(*rejected_counts).cast("long").alias("quarantined"),
        (col("null_ids") > 0).alias("blocked"),
        "last_tracker",
    )


def rebuild_silver_and_gold(lake: Lake) -> dict[str, Written]:
    """Truncate silver and gold and fully reload them from bronze. Customers get new trackers."""
    lake.gold.truncate()
    lake.silver.truncate()
    return load_layers(lake, lake.start_run("rebuild"), DOWNSTREAM_LAYERS)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that one daily run appends to gold."""
    lake = create_scratch_lake(spark, data_dir, "stage_records", *LAYER_TABLES)
    run_medallion(lake)
    return lake.gold.read(after=0)


def medallion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, row and reject counts, error and finish time of each step in a daily run."""
    return run_and_report(
        create_scratch_lake(spark, data_dir, "stage_records", *LAYER_TABLES)
    )


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended to gold by resuming a run that stopped after bronze."""
    lake = create_scratch_lake(spark, data_dir, *LAYER_TABLES)
    resume_medallion(lake)
    return lake.gold.read(after=0)


def layers_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's status after loading the full staging table into empty layers."""
    return bootstrap_layers(create_scratch_lake(spark, data_dir, "stage_records"))


def silver_gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after a full rebuild of silver and gold from bronze."""
    lake = create_scratch_lake(spark, data_dir, *LAYER_TABLES)
    rebuild_silver_and_gold(lake)
    return lake.gold.read()
