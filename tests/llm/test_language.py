"""Test language identification: held-out accuracy, rejection and determinism."""

from __future__ import annotations

from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from cupel.llm.language import fit_languages, identify_languages
from cupel.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, read_stored_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"
# Synthetic languages. "east" is written in both Latin and Cyrillic scripts.
SYLLABLES = {
    "north": "sk tr ø ld ing ve en".split(),
    "east": "č pr je ov ić na za".split(),
    "east, Cyrillic": "ч пр је ов ић на за".split(),
    "unlearned": "xo tl hu ac que ya".split(),
}


def generate_language_text(language: str, seed: int, words: int = 60) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
    )


def make_training_rows() -> list[tuple]:
    training_languages = ("north", "east", "east, Cyrillic")
    return [
        (generate_language_text(name, n), name.split(",")[0])
        for name in training_languages
        for n in range(30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "north"),
        ("123", "digits"),
        (generate_language_text("unlearned", 0), None),
    ]
    return fit_languages(
        frame(spark, make_training_rows() + invalid_rows, LABELLED_TEXT_SCHEMA)
    )


def test_predicts_language_of_held_out_documents(spark, given_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(given_dir, "documents")
    }
    predictions = document_languages(spark, given_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and mean(r.rejected for r in predictions) < 0.05
    )
    assert (
        mean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.98
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, given_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs_df = read_table(spark, given_dir, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    expected_df, actual_df = (
        document_languages(spark, data_dir) for data_dir in (given_dir, str(tmp_path))
    )
    assert to_multiset(expected_df) == to_multiset(actual_df)


def test_fits_separate_centroids_per_script(spark, model):
    texts = [
        generate_language_text(name, 99) for name in ("north", "east", "east, Cyrillic")
    ]
    predictions = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in predictions] == ["north", "east", "east"]
    assert all(row.score > 0.9 and not row.rejected for row in predictions)
    assert set(model.languages) == {"north", "east"}


def test_rejects_unknown_languages_but_accepts_short_text(spark, model):
    texts = [
        generate_language_text("unlearned", 1),
        "東京は大きい",
        generate_language_text("north", 1, words=3).upper(),
    ]
    predictions = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [row.rejected for row in predictions] == [True, True, False]
    assert {row.lang_pred for row in predictions} <= {"north", "east"}


def test_long_text_is_not_truncated(spark, model):
    text = generate_language_text("north", 1, words=5_000) + generate_language_text(
        "east", 1, words=100_000
    )
    assert (
        identify_languages(documents(spark, [text]), model).first().lang_pred == "east"
    )


def test_training_sample_ignores_duplicates_and_row_order(spark):
    rows = make_training_rows()
    baseline_model, reordered_model = (
        fit_languages(
            frame(spark, training_rows, LABELLED_TEXT_SCHEMA), texts_per_language=20
        )
        for training_rows in (rows, rows[::-1] + rows[:5] * 50)
    )
    assert np.array_equal(baseline_model.centroids, reordered_model.centroids)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = EDGE_CASE_TEXTS * 2
    docs_df = with_conflicting_columns(documents(spark, texts), "SCORE")
    for text, row in zip(
        texts, collect_sorted(identify_languages(docs_df, model)), strict=True
    ):
        has_letter = any(character.isalpha() for character in text or "")
        assert (row.lang_pred != "und") == has_letter and (has_letter or row.score == 0)
        assert row["a.b"] == "a.b" and "SCORE" not in row


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_languages(frame(spark, [], LABELLED_TEXT_SCHEMA))
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
    assert (
        identify_languages(documents(spark, [generate_prose(1)]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
