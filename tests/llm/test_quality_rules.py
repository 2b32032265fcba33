"""Tests for the quality rules, using reference implementations and synthetic low-quality text."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from cupel.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    keep_good_quality,
    build_language_references,
)
from cupel.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, get_physical_plan, read_stored_rows

LABELLED_TEXT_SCHEMA = "text string, lang string"
CLEAN_ROWS = [(generate_prose(seed), "xx") for seed in range(40)]
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(frame(spark, CLEAN_ROWS, LABELLED_TEXT_SCHEMA))


def compute_reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark, references):
    rng = Random(3)
    fragments = ["a ", "a ", "b ", "b\n", "A\r\n", "<é>\t", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 150_000) + generate_prose(1, 50),
        "a " * 5,
        "a " * 6,
        "a b " * 250_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)]
    texts += [
        "a b c d e 0 a b c d e " + " ".join(map(str, range(1, n))) for n in (39, 40)
    ]
    results = collect_sorted(evaluate_quality(documents(spark, texts), references))
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in results] == [
        compute_reference_metrics(text or "") for text in texts
    ]
    assert [row.base_failed for row in results[-2:]] == [True, False]
    assert not any(row.kept and row.base_failed for row in results)


def test_jensen_shannon_distance_matches_known_values(spark):
    rows = [([2, 2], [0.5, 0.5]), ([3, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])]
    distance = jensen_shannon_distance(col("counts"), col("shares"))
    result_df = frame(spark, rows, "counts array<int>, shares array<double>").select(
        distance
    )
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    assert [value for (value,) in result_df.collect()] == pytest.approx(expected)


def test_histogram_checks_reject_low_quality_text(spark, references):
    words = generate_prose(100, 300).split()
    expected_by_text = {
        " ".join(words): True,
        " ".join(words[:12]) + " call +1 (555) 010-0199": True,
        " ".join(word for word in words[:30] if len(word) > 4): True,
        " ".join(word for word in words if len(word) > 4): False,
        " ".join(words).upper(): False,
        " ".join(word if len(word) < 5 else f"{word}###" for word in words): False,
        " ".join(str(n * 37) for n in range(300)): False,
    }
    results = collect_sorted(
        evaluate_quality(documents(spark, list(expected_by_text)), references)
    )
    assert [row.kept for row in results] == list(expected_by_text.values())
    assert (
        not any(row.base_failed for row in results) and results[2].word_distance is None
    )


def test_language_references_ignore_noise_and_duplicated_spam(spark, references):
    spam = [("cheap pills and cheaper pills " * 40, "xx")] * 2_000
    noise = [(f"#{n}# $$$ " * 100, "xx") for n in range(40)] + [
        (generate_prose(1), None),
        (None, "yy"),
    ]
    assert (
        build_language_references(
            frame(spark, CLEAN_ROWS + spam + noise, LABELLED_TEXT_SCHEMA)
        )
        == references
    )


def test_null_languages_yield_one_reference_and_empty_input_yields_none(spark):
    unlabelled_df = with_conflicting_columns(
        frame(spark, [(generate_prose(1), None)] * 2, LABELLED_TEXT_SCHEMA)
    )
    assert [
        reference.language for reference in build_language_references(unlabelled_df)
    ] == [None]
    assert build_language_references(unlabelled_df.limit(0)) == []
    results = collect_sorted(
        evaluate_quality(documents(spark, [generate_prose(1).upper(), "too short"]), [])
    )
    assert [(row.kept, row.class_distance) for row in results] == [
        (True, None),
        (False, None),
    ]


def test_filter_preserves_columns_without_python_udfs_or_shuffle(spark, references):
    rows = [(generate_prose(7), None), (generate_prose(7), None), (None, "xx")]
    docs_df = with_conflicting_columns(
        frame(spark, rows, LABELLED_TEXT_SCHEMA).coalesce(1), "kept"
    )
    filtered_df = keep_good_quality(docs_df, references)
    assert to_multiset(filtered_df) == to_multiset(docs_df.where("text IS NOT NULL"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))


def test_quality_verdicts_agree_with_sample_labels(spark, given_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(given_dir, "labels")
    }
    base_passed_rows = [
        row
        for row in quality_verdicts(spark, given_dir).collect()
        if not row.base_failed
    ]
    assert (
        mean(row.kept for row in base_passed_rows if labels.get(row.doc_id) == 1) > 0.99
    )
    assert (
        mean(row.kept for row in base_passed_rows if labels.get(row.doc_id) == 0) < 0.15
    )
