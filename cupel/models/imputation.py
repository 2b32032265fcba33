"""Predict missing gender and nationality values for gold profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right, substring_index, when

from cupel.functions.cleaning import GENDERS
from cupel.functions.text import digits, normalize_text, shape
from cupel.models.evaluation import TRAINING, publish_predictions, row_role
from cupel.operators.naive_bayes import Feature, NaiveBayes
from cupel.schemas import TRACKER_COLUMN
from cupel.sources.lake import read_table, create_scratch_lake


def suggest_genders(gold: DataFrame) -> DataFrame:
    """Predict gender for non-training rows from the first name, or its suffixes if it is unseen."""
    name = normalize_text(col("first_name"))
    features = [
        Feature(col("first_name"), weight=4.0),
        Feature(name),
        *(Feature(right(name, lit(n)), weight=0.3, doubt=4.0) for n in (1, 2, 3)),
    ]
    return _predict_column(
        gold, "gender", col("gender").isin(*GENDERS.values()), features
    )


def suggest_nationalities(gold: DataFrame) -> DataFrame:
    """Predict nationality for non-training rows.

    Post code and phone get low weights because they are redundant with country of residence.
    Identity document type and names are the main signals for customers who live abroad.
    """
    first_name = normalize_text(col("first_name"))
    last_name = normalize_text(col("last_name"))
    features = [
        Feature(substring_index("country", ",", 1)),
        Feature(col("id_name"), doubt=0.2),
        Feature(shape(col("post_code")), weight=0.1),
        Feature(shape(digits(col("phone"))), weight=0.1),
        *(Feature(name, weight=0.3, doubt=4.0) for name in (first_name, last_name)),
        *(
            Feature(right(name, lit(3)), weight=0.2, doubt=4.0)
            for name in (first_name, last_name)
        ),
    ]
    return _predict_column(
        gold, "nationality", col("nationality").rlike(r"\A[A-Z]{2}\z"), features
    )


def _predict_column(
    gold: DataFrame, column: str, is_valid: Column, features: Sequence[Feature]
) -> DataFrame:
    label = when(is_valid, col(column))
    role = row_role(label, col(TRACKER_COLUMN), without_label="unlabelled")
    df = gold.withColumns({"label": label, "row_role": role})
    is_training = col("row_role") == TRAINING
    model = NaiveBayes(df.where(is_training), "label", features)
    return model.predict(
        df.where(~is_training),
        [TRACKER_COLUMN, "row_role", "label"],
        f"predicted_{column}",
    )


def gender_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gender predictions, based on first names, for unlabelled and holdout customers."""
    predictions = suggest_genders(read_table(spark, data_dir, "gold_profiles"))
    lake = create_scratch_lake(spark, data_dir)
    return publish_predictions(lake, "gender", predictions, "predicted_gender")


def nationality_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish nationality predictions for unlabelled and holdout customers.

    Predictions are based on names, location and identity document type.
    """
    predictions = suggest_nationalities(read_table(spark, data_dir, "gold_profiles"))
    lake = create_scratch_lake(spark, data_dir)
    return publish_predictions(
        lake, "nationality", predictions, "predicted_nationality"
    )
