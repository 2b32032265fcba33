"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from cupel.llm import link_search
from cupel.llm.minmax_hashing import SimilarityConfig
from cupel.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from cupel.llm.queries import NEAR_DUPLICATE_CONFIG
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    replace_random_words,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame


def compute_groups_brute_force(
    texts, config: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the lowest text index in its connected component."""
    shingle_size = config.shingle_words
    threshold = Fraction(str(config.threshold))
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group_ids[a] != group_ids[b] and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if overlap >= threshold * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                target_id, source_id = sorted((group_ids[a], group_ids[b]))
                group_ids = [
                    target_id if group_id == source_id else group_id
                    for group_id in group_ids
                ]
    return list(zip(map(len, shingle_sets), group_ids))


def compute_groups_with_spark(
    spark, texts, config: SimilarityConfig
) -> list[tuple[int, int]]:
    rows = collect_sorted(find_near_duplicate_groups(documents(spark, texts), config))
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return [(row.n_shingles, row.component_id) for row in rows]


def make_adversarial_corpus() -> list[str | None]:
    """Mix near-threshold clusters, shared edits, a transitive chain, boilerplate and edge cases."""
    rng = Random(4)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "two words", "Émile", "émile"]
    for base_words in (generate_words(rng, 150) for _ in range(2)):
        texts += [
            replace_random_words(rng, base_words, rng.randint(0, 5)) for _ in range(120)
        ]
    for edit_indices in (
        rng.sample(range(0, 150, 10), rng.randint(3, 6)) for _ in range(120)
    ):
        texts.append(
            " ".join(
                "same" if n in edit_indices else word
                for n, word in enumerate(base_words)
            )
        )
    chain_words = generate_words(rng, 500)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 6)]
    shared_passage = generate_prose(0, 80)
    texts += [
        f"{shared_passage} {generate_prose(n, rng.randint(3, 30))}"
        for n in range(1, 100)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("likeness", "part_nodes", "few_parts"),
    [
        (SimilarityConfig(), 256, 16),
        (NEAR_DUPLICATE_CONFIG, 8, 1_000),
        (SimilarityConfig(), 4, 1),
    ],
    ids=["large parts", "part against part", "by rarest shingles"],
)
def test_groups_match_brute_force(spark, monkeypatch, likeness, part_nodes, few_parts):
    monkeypatch.setattr(link_search, "_PART_NODES", part_nodes)
    monkeypatch.setattr(link_search, "_FEW_PARTS", few_parts)
    texts = make_adversarial_corpus()
    assert compute_groups_with_spark(
        spark, texts, likeness
    ) == compute_groups_brute_force(texts, likeness)


def test_merges_groups_when_anchors_are_connected_in_only_one_tile(spark, monkeypatch):
    """Check every ordering of a four-text chain, including (anchor, bridge, anchor, other)."""
    monkeypatch.setattr(link_search, "_PART_NODES", 2)
    monkeypatch.setattr(link_search, "_ANCHORS", 2)
    texts, buckets = [], []
    for chain_id, starts in enumerate([*permutations((0, 8, 16, 24))] * 10):
        for start in starts:
            texts.append(
                " ".join(f"c{chain_id}w{n}" for n in range(start, start + 100))
            )
        # Use one synthetic bucket per pair so that a third node cannot reconnect the pair.
        chain_nodes = range(4 * chain_id, 4 * chain_id + 4)
        buckets += [
            [4 * min(node, node ^ band) + band for band in (1, 2, 3)]
            for node in chain_nodes
        ]
    shingle_counts, expected_groups = zip(
        *compute_groups_brute_force(texts, SimilarityConfig())
    )
    rows = zip(range(len(texts)), shingle_counts, buckets, texts)
    nodes_df = frame(
        spark, rows, "node long, size long, buckets array<long>, text string"
    )
    nodes_df = nodes_df.withColumn("key", nodes_df.node)

    texts_df = nodes_df.select("key", "text")
    labels_df = link_search.label_linked_nodes(
        nodes_df.drop("text"), texts_df, SimilarityConfig()
    )
    labels = [row.label for row in collect_sorted(labels_df, "node")]
    assert len(set(labels)) == len(set(expected_groups)) == 240
    assert tuple(map(labels.index, labels)) == expected_groups


def test_applies_exact_threshold_to_full_text(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    shared_prefix = make_text("c", 60_000)
    texts = [make_text("a", 22), make_text("a", 19), make_text("b", 1002)]
    texts += [
        make_text("b", 851),
        shared_prefix,
        f"{shared_prefix} {make_text('d', 30_000)}",
    ]
    actual = compute_groups_with_spark(spark, texts, NEAR_DUPLICATE_CONFIG)
    assert actual == [(20, 0), (17, 0), (1000, 2), (849, 3), (59_998, 4), (89_998, 5)]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Lower `_PART_NODES` and record the number of nodes in each comparison tile."""
    original_compare, sizes = link_search._compare, []

    def count_and_compare(tiles_df, config):
        sizes.extend(size for _, size in tiles_df.groupBy("tile").count().collect())
        return original_compare(tiles_df, config)

    monkeypatch.setattr(link_search, "_PART_NODES", 32)
    monkeypatch.setattr(link_search, "_compare", count_and_compare)
    return sizes


def test_cost_is_linear_for_large_near_duplicate_cluster(spark, tile_sizes):
    rng = Random(2)
    base_words = generate_words(rng, 200)
    texts = [replace_random_words(rng, base_words, 1) for _ in range(2_000)] + [
        " ".join(base_words)
    ] * 1_000
    assert {
        group_id
        for _, group_id in compute_groups_with_spark(spark, texts, SimilarityConfig())
    } == {0}
    assert sum(tile_sizes) < 3_000 and max(tile_sizes) < 80


def test_cost_is_linear_for_non_duplicates_with_shared_passage(spark, tile_sizes):
    rng = Random(3)
    shared_passage = generate_prose(0, 100)
    texts = [
        f"{shared_passage} {replace_random_words(rng, [''] * n, n)}"
        for n in [14, 30] * 1_000
    ]
    assert [
        group_id
        for _, group_id in compute_groups_with_spark(spark, texts, SimilarityConfig())
    ] == list(range(2_000))
    assert sum(tile_sizes) < 3_000 and max(tile_sizes) < 80


def test_keeps_exactly_one_row_per_group(spark):
    text_a = generate_prose(1)
    text_b = generate_prose(2)
    text_c = generate_prose(3)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (7, f"{text_a} more"),
        (None, text_a),
        (9, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (1, None), (1, None), (2, "")]
    docs_df = with_conflicting_columns(
        frame(spark, rows, "doc_id long, text string"), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text", "key")) == {
        **{
            (*row, "key"): 1
            for row in [(5, text_a), (5, text_b), (None, text_c), (2, "")]
        },
        (1, None, "key"): 2,
    }
    groups_df = find_near_duplicate_groups(docs_df).select(
        "doc_id", "component_id", "component_size", "kept"
    )
    assert to_multiset(groups_df.where("doc_id IS NULL")) == {
        (None, 5, 4, False): 1,
        (None, None, 2, True): 2,
    }


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_minmax_hashing_gives_unbiased_jaccard_estimate():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    estimates = []
    for _ in range(3_000):
        shingles = rng.integers(0, 2**64, 5, np.uint64)
        signature_matches = config.signature(shingles[:4]) == config.signature(
            shingles[1:]
        )
        estimates.append(signature_matches.mean())
    assert len(signature_matches) == 2 * len(config.permutations)
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.003)
    assert np.var(estimates) < 0.9 * 0.6 * 0.4 / len(signature_matches)
