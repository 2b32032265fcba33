"""Train/holdout splitting and model accuracy reporting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import avg, col, count, when

from cupel.schemas import DOUBLE, LONG, TEXT, schema_of
from cupel.sources.frames import create_small_df
from cupel.sources.lake import Lake

HELD_OUT = "held_out"
TRAINING = "training"
MODEL_REPORTS_SCHEMA = schema_of(model=TEXT, held_out_rows=LONG, accuracy=DOUBLE)

_HOLDOUT_MODULUS = 5

_logger = logging.getLogger(__name__)


def row_role(label: Column, tracker: Column, without_label: str) -> Column:
    """Assign labelled rows to the training or holdout split, and the rest to `without_label`.

    The split is derived from the tracker, so it stays stable as the gold table grows.
    """
    return (
        when(label.isNull(), without_label)
        .when(tracker % _HOLDOUT_MODULUS == 0, HELD_OUT)
        .otherwise(TRAINING)
    )


def publish_predictions(
    lake: Lake, model_name: str, predictions: DataFrame, prediction_column: str
) -> DataFrame:
    """Write the predictions, report holdout accuracy against `label` and return the stored rows.

    The report is logged and appended to the `model_reports` table.
    """
    matches_label = col(prediction_column).eqNullSafe(col("label"))
    is_correct = when(col("row_role") == HELD_OUT, matches_label.cast("int"))
    observation = Observation()
    metrics = count(is_correct).alias("held_out_rows"), avg(is_correct).alias(
        "accuracy"
    )
    observed_df = predictions.observe(observation, *metrics).drop("label")
    table = lake.table(f"{model_name}_predictions", observed_df.schema)
    table.replace(observed_df)

    report = {"model": model_name, **observation.get}
    _logger.info(
        "%(model)s: accuracy %(accuracy)s on %(held_out_rows)d held-out rows", report
    )
    reports_table = lake.table("model_reports", MODEL_REPORTS_SCHEMA)
    reports_table.append(create_small_df(lake.spark, [report], MODEL_REPORTS_SCHEMA))
    return table.read()
