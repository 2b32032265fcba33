"""Test benchmark contamination detection on synthetic texts, and SimHash against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from cupel.llm import decontamination, simhash
from cupel.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from cupel.llm.queries import benchmark_overlaps
from cupel.llm.simhash import HammingIndex, WindowHasher
from cupel.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame, get_physical_plan, read_stored_rows

BENCHMARK_ITEMS = [
    generate_prose(1000 + num_words, num_words)
    for num_words in (5, 6, 13, 30, 59, 80, 700)
]


def benchmark(spark, texts):
    return frame(spark, enumerate(texts), "item_id long, text string")


def find_matching_items(spark, texts, items, config=MatchConfig()) -> list[list[int]]:
    rows = collect_sorted(
        find_benchmark_items(documents(spark, texts), benchmark(spark, items), config)
    )
    assert all(row.contaminated == bool(row.matches) for row in rows)
    return [[match.item_id for match in row.matches] for row in rows]


def find_matching_items_brute_force(texts, items, threshold=0.8) -> list[list[int]]:
    """Match by shingle containment. Assumes items share no shingles, so all weights are equal."""

    def get_shingles(text: str) -> set:
        words = text.lower().replace(".", "").split()
        return set(zip(*(words[offset:] for offset in range(5))))

    shingled_items = list(enumerate(map(get_shingles, items)))
    return [
        [
            item_id
            for item_id, item_shingles in shingled_items
            if len(item_shingles & text_shingles) / len(item_shingles) >= threshold
        ]
        for text_shingles in map(get_shingles, texts)
    ]


@pytest.mark.parametrize("size", [1, 13, 255])
def test_fingerprint_is_bitwise_majority_of_window(size):
    features = np.random.default_rng(size).integers(0, 2**64, 900, np.uint64)
    features[300:600] = 2**64 - 1
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    window_bit_counts = (
        bits[start:][:size].sum(axis=0) for start in range(900 - size + 1)
    )
    expected = [
        sum(1 << bit for bit in range(64) if 2 * counts[bit] > size)
        for counts in window_bit_counts
    ]
    assert WindowHasher(features).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_radius_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 150, np.uint64).repeat(2)
    noise = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 15]) for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(noise, np.uint64)
    batches = HammingIndex(fingerprints, radius).within_radius(queries)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert {pair for batch in batches for pair in zip(*batch)} == set(zip(*expected))


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(shard_words=300)], ids=["one", "shards"]
)
def test_matches_items_of_any_length_at_any_position(spark, matching):
    texts = [
        *BENCHMARK_ITEMS,
        *(
            f"{generate_prose(1)}\n{item} {generate_prose(2)}"
            for item in BENCHMARK_ITEMS
        ),
    ]
    texts += [
        f"{BENCHMARK_ITEMS[0]} {generate_prose(3, 100_000)} {BENCHMARK_ITEMS[3]}",
        generate_prose(4),
        *EDGE_CASE_TEXTS,
    ]
    expected = (
        [[n] for n in range(len(BENCHMARK_ITEMS))] * 2
        + [[0, 3]]
        + [[]] * (1 + len(EDGE_CASE_TEXTS))
    )
    assert find_matching_items(spark, texts, BENCHMARK_ITEMS, matching) == expected


def test_matches_reformatted_and_lightly_edited_items_but_not_fragments(spark):
    words = BENCHMARK_ITEMS[5].split()
    expected_matches = {
        "!!\n".join(words).upper(): [5],
        " ".join([*words[:30], "changed", *words[31:]]): [5],
        " ".join([*words[:20], "two", "more", *words[20:50], *words[51:]]): [5],
        "答えは東京都の人口より多いですか。はい": [7],
        "DIE GROSSE STRASSE HEISST ΟΔΟΣ": [8],
        " ".join(words[:50]): [],
        " ".join(words[50:]): [],
        " ".join(reversed(words)): [],
        " ".join([*words[:40], generate_prose(1), *words[40:]]): [],
    }
    items = [
        *BENCHMARK_ITEMS,
        "東京都の人口より多いですか",
        "Die große Straße heißt οδος.",
    ]
    assert find_matching_items(spark, list(expected_matches), items) == list(
        expected_matches.values()
    )


def test_shared_prompt_alone_is_not_contamination(spark):
    prompt = generate_prose(1, 90)
    items = [f"{prompt} {generate_prose(n, 10)}" for n in range(2, 30)]
    assert find_matching_items(
        spark, [f"{prompt} {generate_prose(99, 10)}", items[4]], items
    ) == [[], [4]]


def test_matches_question_without_shared_prompt(spark):
    questions = [generate_prose(n, 40) for n in range(2, 200)]
    items = [f"{generate_prose(1, 90)} {question}" for question in questions]
    texts = [
        questions[7],
        f"{generate_prose(500)} {questions[9]} {generate_prose(501)}",
        generate_prose(1, 90),
    ]
    assert find_matching_items(spark, texts, items) == [[7], [9], []]


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_matches_all_excerpts_meeting_threshold_even_at_zero_radius(spark, threshold):
    items = BENCHMARK_ITEMS[:6]
    texts = [
        " ".join(words[start:end])
        for words in map(str.split, items)
        for start, end in combinations(range(len(words) + 1), 2)
    ]
    actual = find_matching_items(
        spark, texts, items, MatchConfig(threshold=threshold, radius=0)
    )
    assert actual == find_matching_items_brute_force(texts, items, threshold)


def test_edited_items_have_high_recall_against_brute_force(spark):
    rng = Random(1)
    items = [generate_prose(n, 30 + n) for n in range(60)]
    texts = [
        replace_random_words(rng, item.split(), num_edits)
        for item in items * 5
        for num_edits in (1, 2, 3)
    ]
    actual = find_matching_items(spark, texts, items)
    expected = find_matching_items_brute_force(texts, items)
    assert all(
        actual_ids in ([], expected_ids)
        for actual_ids, expected_ids in zip(actual, expected, strict=True)
    )
    assert sum(map(len, actual)) >= 0.98 * sum(map(len, expected)) > 400


def test_match_reports_position_and_score(spark):
    item = BENCHMARK_ITEMS[3]
    docs_df = documents(
        spark,
        [f"{generate_prose(1, 24)} {item} {generate_prose(2)} {item}"] * 2,
        [None, None],
    )
    items_df = benchmark(spark, [None, "", "too few words", item, item])
    rows = find_benchmark_items(with_conflicting_columns(docs_df), items_df).collect()
    assert [row.matches for row in rows] == [[(3, 1.0, 24, 30)]] * 2
    assert set(rows[0].asDict()) == {
        *with_conflicting_columns(docs_df).columns,
        "contaminated",
    }


def test_drop_contaminated_preserves_columns_and_handles_empty_inputs(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [generate_prose(1), None, BENCHMARK_ITEMS[2]]), "contaminated"
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    ) == to_multiset(docs_df.where("doc_id < 2"))
    assert to_multiset(drop_contaminated(docs_df, benchmark(spark, []))) == to_multiset(
        docs_df
    )
    assert drop_contaminated(
        docs_df.limit(0), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_sharded_search_does_not_materialize_text_column(spark, monkeypatch):
    materialized_columns = []

    def record_and_materialize(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", record_and_materialize)
    texts = [
        generate_prose(1),
        generate_prose(1),
        None,
        *BENCHMARK_ITEMS,
        *BENCHMARK_ITEMS,
    ]
    ids = [0, 0, 1, *[None] * 2 * len(BENCHMARK_ITEMS)]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, BENCHMARK_ITEMS), MatchConfig(shard_words=500)
    )
    assert (
        to_multiset(clean_df) == to_multiset(docs_df.where("doc_id < 2"))
        and "text" not in materialized_columns
    )


def test_single_shard_evaluates_udf_once_without_shuffle(spark):
    docs_df = frame(spark, [(1, generate_prose(1))], "doc_id long, text string")
    plan = get_physical_plan(
        drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_flags_sample_documents_containing_benchmark_items(spark, given_dir):
    items = {
        row["item_id"]: row["text"] for row in read_stored_rows(given_dir, "benchmark")
    }
    rows = collect_sorted(benchmark_overlaps(spark, given_dir))
    assert any(row.contaminated for row in rows)
    for doc, row in zip(read_stored_rows(given_dir, "documents"), rows, strict=True):
        matched_ids = {match.item_id for match in row.matches}
        assert {
            item_id for item_id, text in items.items() if text in doc["text"]
        } <= matched_ids
        for words in (items[item_id].split() for item_id in matched_ids):
            assert sum(word in doc["text"] for word in words) >= 0.8 * len(words)
