"""Repair and replay profiles that silver quarantined for an unparseable date or coordinate.

Repairs remove spaces and replace decimal commas with points. Values that still fail to parse are
set to null, never imputed. The loaded rows, their release from quarantine and the repair log are
committed in a single write to silver, so an interruption cannot lose or duplicate any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    from_json,
    inline,
    lit,
    struct,
    translate,
    when,
)

from cupel.functions import cleaning
from cupel.plans.gold import load_gold
from cupel.plans.medallion import DOWNSTREAM_LAYERS, load_layers
from cupel.plans.silver import clean_profiles, get_pending_bronze_rows
from cupel.schemas import BOOLEAN, BRONZE_SCHEMA, TEXT, schema_of
from cupel.sources.lake import LAYER_TABLES, Lake, create_scratch_lake
from cupel.sources.quarantine import (
    REJECTION_COLUMN,
    RELEASED,
    filter_accepted,
    quarantined,
)
from cupel.sources.scratch import materialize
from cupel.sources.tables import Written

REPAIRS_COLUMN = "repairs"
REPAIR_RECORDS_SCHEMA = schema_of(
    id=TEXT, column=TEXT, old_value=TEXT, new_value=TEXT, loaded=BOOLEAN
)

_COORDINATES = ("latitude", "longitude")


def repair_profiles(bronze_df: DataFrame) -> DataFrame:
    """Repair unparseable values and list each row's changes in a `repairs` array column."""
    repaired_columns = {name: _repair_column(name) for name in cleaning.CONVERSIONS}
    changes = (
        struct(
            lit(name).alias("column"),
            col(name).alias("old_value"),
            new_value.alias("new_value"),
        )
        for name, new_value in repaired_columns.items()
    )
    repairs = F.filter(
        array(*changes), lambda change: ~change.old_value.eqNullSafe(change.new_value)
    )
    return bronze_df.withColumns({**repaired_columns, "repairs": repairs})


def replay_quarantine(lake: Lake) -> dict[str, Written]:
    """Repair the rows that silver rejected, and load them into silver and gold.

    Both layers are brought up to date first. Rows whose short id is in silver by then stay quarantined.
    """
    run = lake.start_run("replay")
    load_layers(lake, run, DOWNSTREAM_LAYERS)
    return {
        "silver": run.step("repaired silver", _load_repaired, lake),
        "gold": run.step("repaired gold", load_gold, lake),
    }


def read_repairs(lake: Lake) -> DataFrame:
    """Return each repair with the profile's full id and whether any affected row was `loaded`."""
    repairs_df = lake.silver.read_side_output(REPAIRS_COLUMN, REPAIR_RECORDS_SCHEMA)
    return repairs_df.groupBy(*REPAIR_RECORDS_SCHEMA.names[:-1]).agg(
        bool_or("loaded").alias("loaded")
    )


def _repair_column(name: str) -> Column:
    value = col(name)
    convert = cleaning.CONVERSIONS[name]
    repaired = (
        translate(value, ", ", ".")
        if name in _COORDINATES
        else translate(value, " ", "")
    )
    return when(convert(value).isNotNull(), value).when(
        convert(repaired).isNotNull(), repaired
    )


def _load_repaired(lake: Lake) -> Written:
    silver = lake.silver
    rejected_df = quarantined(silver).where(col(f"{REJECTION_COLUMN}.step") == "silver")
    record = inline(array(from_json(f"{REJECTION_COLUMN}.record", BRONZE_SCHEMA)))
    repaired_df = materialize(
        repair_profiles(rejected_df.select(record, REJECTION_COLUMN))
    )
    pending_df = materialize(get_pending_bronze_rows(repaired_df, silver.read()))
    repair_logs = (
        df.select("id", inline("repairs"), lit(df is pending_df).alias("loaded"))
        for df in (repaired_df, pending_df)
    )
    side_outputs = {
        RELEASED: pending_df.select(REJECTION_COLUMN),
        REPAIRS_COLUMN: DataFrame.union(*repair_logs),
    }
    return silver.append(
        filter_accepted(clean_profiles(pending_df.select(*BRONZE_SCHEMA.names))),
        **side_outputs,
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended to gold by repairing and replaying the profiles that silver rejected."""
    lake = create_scratch_lake(spark, data_dir, *LAYER_TABLES)
    replay_quarantine(lake)
    return lake.gold.read(after=lake.gold.version() - 1)
