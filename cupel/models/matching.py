"""Predict whether two accounts belong to the same person, using manually labelled pairs.

Each pair is represented by a fixed-length binary comparison vector. Training pairs are aggregated
into a bounded table of pattern counts, so logistic regression never iterates over the raw pairs.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    exp,
    least,
    levenshtein,
    lit,
    struct,
    substring,
    when,
)

from cupel.functions.identifiers import birth_date, identifiers
from cupel.functions.text import normalize_text, is_not_blank
from cupel.models.evaluation import TRAINING, publish_predictions, row_role
from cupel.operators.joins import lookup_join
from cupel.schemas import TRACKER_COLUMN
from cupel.sources.lake import read_table, create_scratch_lake
from cupel.sources.scratch import materialize

_NORMALIZED_FIELDS = ("first_name", "last_name", "address", "gender")
_EXACT_MATCH_FIELDS = (
    *_NORMALIZED_FIELDS,
    "email",
    "phone",
    "document",
    "birth_date",
    "dob",
)
# Maximum edit distance for fields that are fuzzy-matched to tolerate typos.
_FUZZY_MATCH_MAX_EDITS = {"first_name": 2, "last_name": 2, "dob": 2}


def compare_pairs(pairs: DataFrame, gold: DataFrame) -> DataFrame:
    """Return `row_role`, `label` and `agreements` for each pair with both trackers in gold."""
    normalized = {
        n: when(is_not_blank(col(n)), normalize_text(col(n)))
        for n in _NORMALIZED_FIELDS
    }
    fields = {
        **normalized,
        **identifiers(),
        "birth_date": birth_date(),
        "dob": col("dob"),
    }
    accounts = gold.select(
        TRACKER_COLUMN, struct(*(v.alias(name) for name, v in fields.items()))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, accounts.toDF(f"tracker_{side}", side), [f"tracker_{side}"], "inner"
        )
    label = col("same_person")
    return pairs.select(
        "pair_id",
        row_role(label, least("tracker_a", "tracker_b"), without_label="open").alias(
            "row_role"
        ),
        label.alias("label"),
        _comparison_vector(col("a"), col("b")).alias("agreements"),
    )


def _comparison_vector(a: Column, b: Column) -> Column:
    """Return an array with a 0/1 flag per comparison. All comparisons are symmetric."""
    comparisons = [
        *(a[name] == b[name] for name in _EXACT_MATCH_FIELDS),
        *(
            levenshtein(a[name], b[name], max_edits) >= 0
            for name, max_edits in _FUZZY_MATCH_MAX_EDITS.items()
        ),
        substring(a["first_name"], 1, 1) == substring(b["first_name"], 1, 1),
        (a["first_name"] == b["last_name"]) & (a["last_name"] == b["first_name"]),
    ]
    return array(*(is_match.eqNullSafe(True).cast("byte") for is_match in comparisons))


def fit_match_score(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return the match probability as an expression on `agreements`.

    Returns a constant 0.5 unless the training data contains both classes.
    """
    counts = training_df.groupBy("agreements", "label").count()
    # There are at most 2^15 rows. A single sorted partition makes the fit deterministic.
    patterns = materialize(
        counts.repartition(1).sortWithinPartitions("agreements", "label")
    )
    if patterns.select("label").distinct().count() < 2:
        return lit(0.5)
    examples = patterns.select(
        array_to_vector("agreements").alias("features"),
        col("label").cast("double"),
        "count",
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-3)
    model = estimator.fit(examples)
    terms = (
        col("agreements")[i] * float(w)
        for i, w in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_pairs(pairs: DataFrame, gold: DataFrame) -> DataFrame:
    """Fit on the training split, then score the holdout and unlabelled pairs."""
    comparisons = materialize(compare_pairs(pairs, gold))
    is_training = col("row_role") == TRAINING
    score = fit_match_score(comparisons.where(is_training))
    scored_df = (
        comparisons.where(~is_training)
        .withColumn("match_score", score)
        .drop("agreements")
    )
    return scored_df.withColumn("predicted_same", col("match_score") > 0.5)


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the match probability for each unlabelled or holdout pair of accounts."""
    scores = score_pairs(
        read_table(spark, data_dir, "match_labels"),
        read_table(spark, data_dir, "gold_profiles"),
    )
    return publish_predictions(
        create_scratch_lake(spark, data_dir), "match", scores, "predicted_same"
    )
