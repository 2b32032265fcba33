"""Tests for the k-NN quality classifier: held-out accuracy, brute-force parity and edge cases."""

from __future__ import annotations

from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from cupel.llm.quality_votes import (
    fit_quality_model,
    latent_vectors,
    score_quality,
    term_counts,
)
from cupel.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, read_stored_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_recall_is_high_for_both_classes(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(large_dir, "labels")
    }
    scored_rows = quality_scores(spark, large_dir).collect()
    assert len(scored_rows) == read_table(spark, large_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) > 0.95


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, given_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, given_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, given_dir, "documents").repartition(5)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    baseline_scores, perturbed_scores = (
        [row.score for row in collect_sorted(quality_scores(spark, data_dir))]
        for data_dir in (given_dir, str(tmp_path))
    )
    assert baseline_scores == perturbed_scores


def test_score_is_weighted_vote_of_nearest_neighbours(spark):
    texts = [generate_prose(n, 20 + 3 * n) for n in range(400)]
    labels_df = frame(spark, [(n, n % 3 // 2) for n in range(100)], LABELS_SCHEMA)
    model = fit_quality_model(
        documents(spark, texts), labels_df, max_voters=80, dimensions=16
    )
    assert model.vectors.shape == (80, 16)

    expected = []
    for vector in latent_vectors(np.stack(list(term_counts(pa.array(texts)))), model):
        neighbours = sorted(zip(model.vectors @ vector, model.labels))[-5:]
        weights = [np.exp(similarity / 0.1) for similarity, _ in neighbours]
        expected.append(np.average([label for _, label in neighbours], weights=weights))
    results = collect_sorted(
        score_quality(documents(spark, texts), model, neighbours=5, softness=0.1)
    )
    assert [row.score for row in results] == pytest.approx(expected, abs=1e-4)


def test_duplicates_share_one_vote_and_edge_cases_are_scored(spark):
    texts = [generate_prose(1)] * 4 + EDGE_CASE_TEXTS + [generate_prose(2, 100_000)]
    docs_df = with_conflicting_columns(documents(spark, texts), "score", "quality")
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (7, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_quality_model(docs_df, frame(spark, label_rows, LABELS_SCHEMA))
    assert model.labels.tolist() == [0.25]
    expected = [0.25 if (text or "").strip() else 0 for text in texts]
    assert [
        row.score for row in collect_sorted(score_quality(docs_df, model))
    ] == expected


def test_empty_training_set_yields_neutral_scores(spark):
    model = fit_quality_model(documents(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert score_quality(documents(spark, []), model).isEmpty()
    scored_df = score_quality(
        documents(spark, [generate_prose(1), generate_prose(1), None], [1, 1, None]),
        model,
    )
    assert to_multiset(scored_df.select("doc_id", "score")) == {
        (1, 0.5): 2,
        (None, 0): 1,
    }
