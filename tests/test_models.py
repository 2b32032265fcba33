"""Tests for model accuracy against baselines on held-out rows, label leakage and determinism."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, concat, greatest, lit, md5, when

from cupel.models import anomalies, imputation, matching
from cupel.models.evaluation import HELD_OUT, MODEL_REPORTS_SCHEMA, publish_predictions
from cupel.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, TRACKER_COLUMN
from cupel.sources.lake import read_table
from tests.support import (
    to_multiset,
    make_customer,
    frame,
    profile,
    records,
    read_stored_rows,
)

IMPUTATION_CASES = {
    "gender": (imputation.gender_fill, "Male|Female", lambda row: row["first_name"]),
    "nationality": (
        imputation.nationality_fill,
        "[A-Z]{2}",
        lambda row: (row["country"] or "").split(",")[0],
    ),
}


@pytest.mark.parametrize("column", IMPUTATION_CASES)
def test_imputation_is_as_accurate_as_single_feature_baseline(spark, large_dir, column):
    query, label_pattern, get_feature = IMPUTATION_CASES[column]
    gold_rows = read_stored_rows(large_dir, "gold_profiles")
    labelled = [
        row for row in gold_rows if re.fullmatch(label_pattern, row[column] or "")
    ]
    training = [row for row in labelled if row[TRACKER_COLUMN] % 5]
    held_out = [row for row in labelled if not row[TRACKER_COLUMN] % 5]
    label_counts = Counter(row[column] for row in training)
    counts_by_feature = defaultdict(Counter)
    for row in training:
        counts_by_feature[get_feature(row)][row[column]] += 1

    predictions = {
        row[TRACKER_COLUMN]: row[f"predicted_{column}"]
        for row in records(query(spark, large_dir))
    }
    assert len(predictions) == len(gold_rows) - len(training) and set(
        predictions.values()
    ) <= set(label_counts)
    baseline_predictions = [
        counts_by_feature.get(get_feature(row), label_counts).most_common(1)[0][0]
        for row in held_out
    ]
    baseline_accuracy = mean(
        predicted == row[column]
        for predicted, row in zip(baseline_predictions, held_out)
    )
    assert (
        mean(predictions[row[TRACKER_COLUMN]] == row[column] for row in held_out)
        >= baseline_accuracy - 0.01
    )


@pytest.mark.parametrize(
    ("suggest", "column", "label"),
    [
        (imputation.suggest_genders, "gender", "Male"),
        (imputation.suggest_nationalities, "nationality", "ZZ"),
    ],
)
def test_predictions_are_invariant_to_held_out_labels_and_row_order(
    spark, odd_dir, suggest, column, label
):
    gold_df = read_table(spark, odd_dir, "gold_profiles")
    relabelled_col = when(col(TRACKER_COLUMN) % 5 == 0, label).otherwise(col(column))
    original, perturbed = (
        to_multiset(suggest(df).select(TRACKER_COLUMN, f"predicted_{column}"))
        for df in (gold_df, gold_df.withColumn(column, relabelled_col).repartition(5))
    )
    assert original == perturbed and all(predicted for _, predicted in original)


def test_predictions_are_null_without_training_rows(spark):
    gold_df = frame(
        spark, [make_customer(5), make_customer(6, gender=None)], GOLD_SCHEMA
    )
    predictions_df = imputation.suggest_genders(gold_df).select(
        "row_role", "predicted_gender"
    )
    assert to_multiset(predictions_df) == {(HELD_OUT, None): 1, ("unlabelled", None): 1}


def test_held_out_accuracy_is_reported(spark, new_lake):
    lake = new_lake(
        gold_profiles=[
            make_customer(1),
            make_customer(5),
            make_customer(10, gender="Male"),
        ]
    )
    predictions_df = imputation.suggest_genders(lake.gold.read())
    publish_predictions(lake, "gender", predictions_df, "predicted_gender")
    assert to_multiset(lake.table("model_reports", MODEL_REPORTS_SCHEMA).read()) == {
        ("gender", 2, 0.5): 1
    }


def test_match_model_outperforms_birth_date_baseline(spark, large_dir):
    dob_by_tracker = {
        row[TRACKER_COLUMN]: row["dob"]
        for row in read_stored_rows(large_dir, "gold_profiles")
    }
    pairs = {
        pair["pair_id"]: (a, b, pair["same_person"])
        for pair in read_stored_rows(large_dir, "match_labels")
        if (a := pair["tracker_a"]) in dob_by_tracker
        and (b := pair["tracker_b"]) in dob_by_tracker
    }
    scored_rows = records(matching.duplicate_match_model(spark, large_dir))
    predictions = {row["pair_id"]: row for row in scored_rows}
    labelled = {pair_id: pair for pair_id, pair in pairs.items() if pair[2] is not None}
    held_out = {
        pair_id: pair for pair_id, pair in labelled.items() if min(pair[:2]) % 5 == 0
    }
    assert predictions.keys() == held_out.keys() | (pairs.keys() - labelled.keys())
    assert all(0 <= row["match_score"] <= 1 for row in predictions.values())
    baseline_accuracy = mean(
        bool(dob_by_tracker[a] and dob_by_tracker[a] == dob_by_tracker[b]) == is_match
        for a, b, is_match in held_out.values()
    )
    assert (
        mean(
            predictions[pair_id]["predicted_same"] == pair[2]
            for pair_id, pair in held_out.items()
        )
        > baseline_accuracy
    )


def test_match_scores_are_invariant_to_tracker_order_and_held_out_labels(
    spark, odd_dir
):
    pairs_df, gold_df = (
        read_table(spark, odd_dir, name) for name in ("match_labels", "gold_profiles")
    )
    perturbed_df = pairs_df.selectExpr(
        "pair_id",
        "tracker_b AS tracker_a",
        "tracker_a AS tracker_b",
        "same_person != (least(tracker_a, tracker_b) % 5 = 0) AS same_person",
    )
    original, perturbed = (
        to_multiset(matching.score_pairs(df, gold_df).select("pair_id", "match_score"))
        for df in (pairs_df, perturbed_df.repartition(5))
    )
    assert original == perturbed


def test_single_class_labels_give_neutral_match_scores(spark, odd_dir):
    pairs_df = read_table(spark, odd_dir, "match_labels").where(
        "same_person IS NOT FALSE"
    )
    scored_df = matching.score_pairs(
        pairs_df, read_table(spark, odd_dir, "gold_profiles")
    )
    assert set(to_multiset(scored_df.select("match_score", "predicted_same"))) == {
        (0.5, False)
    }


def test_injected_anomalies_rank_near_the_top(spark, given_dir):
    bronze_rows = read_stored_rows(given_dir, "bronze_profiles")
    # Synthetic anomalies: a placeholder account, shifted columns and garbled text.
    placeholder = dict.fromkeys(
        ("first_name", "last_name", "address", "email", "phone"), "test1"
    )
    shifted = {
        "phone": bronze_rows[1]["email"],
        "email": bronze_rows[1]["phone"],
        "post_code": "female",
    }
    garbled = {"first_name": "Ã©?Ã", "last_name": "��", "address": "###", "age": 480}
    injected_rows = [
        bronze_rows[n] | overrides | {"username": f"planted{n}"}
        for n, overrides in enumerate((placeholder, shifted, garbled))
    ]
    ranked = records(
        anomalies.score_profiles(
            frame(spark, bronze_rows + injected_rows * 30, BRONZE_SCHEMA)
        )
    )
    ranked.sort(key=lambda row: row["anomaly_rank"])
    assert [row["anomaly_rank"] for row in ranked] == list(range(1, len(ranked) + 1))
    assert sum(row["bronze_rows"] for row in ranked) == len(bronze_rows) + 30 * len(
        injected_rows
    )
    top_anomalies = {
        row["username"]: row["reasons"] for row in ranked[: len(ranked) // 33]
    }
    assert {row["username"] for row in injected_rows} <= top_anomalies.keys()
    assert "email format" in top_anomalies["planted1"]


@pytest.mark.parametrize("rows", [10_000, 500_000])
def test_shared_email_score_is_independent_of_table_size(spark, rows):
    id_col = md5(col("id").cast("string"))
    overrides = {
        "id": id_col,
        "email": concat(greatest("id", lit(19)), lit("@example.com")),
    }
    columns = (
        overrides.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
        for f in BRONZE_SCHEMA
    )
    anomalies_df = anomalies.score_profiles(spark.range(rows).select(*columns)).where(
        "anomaly_score > 0"
    )
    expected = (round(math.log2(20) - 3, 9), "shared email")
    assert to_multiset(anomalies_df.select("anomaly_score", "reasons")) == {
        expected: 20
    }


def test_single_profile_and_all_null_profile_score_zero(spark):
    bronze_df = frame(
        spark,
        [profile(age=2**31 - 1), dict.fromkeys(BRONZE_SCHEMA.names)],
        BRONZE_SCHEMA,
    )
    assert to_multiset(anomalies.score_profiles(bronze_df).select("anomaly_score")) == {
        (0.0,): 2
    }


@pytest.mark.parametrize(
    "query",
    [
        imputation.gender_fill,
        imputation.nationality_fill,
        matching.duplicate_match_model,
        anomalies.profile_anomaly_scores,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
