"""Tests that token counts and IDs match the `tokenizers` library applied to whole texts."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    document_token_counts,
)
from cupel.llm.token_counts import TokenCounter, count_after_merging, count_tokens
from cupel.llm.tokenizing import text_encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\v\x1c\x1f\x85\xa0  　'sé1.Σ́",
    "  ",
    "\n\n",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


class TokenizerHarness:
    """Pairs a reference `tokenizers` tokenizer with the counter and encoder under test."""

    def __init__(self, name: str):
        self.path = resolve_tokenizer_path(name)
        tokenizer_json = Path(self.path).read_text("utf-8")
        self.own_counter = TokenCounter(tokenizer_json)
        self.own_encoder = text_encoder(tokenizer_json)
        self._tokenizer = Tokenizer.from_file(self.path)

    def encode(self, text: str | None) -> list[int]:
        return self._tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def tokenizer(request):
    return TokenizerHarness(request.param)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_after_merging(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2})
        == 3
    )
    assert count_after_merging(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_after_merging([], {}) == 0


@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS_STRATEGY)
def test_ids_and_counts_match_reference_for_arbitrary_text(tokenizer, texts):
    expected = [tokenizer.encode(text) for text in texts]
    assert [tokenizer.own_encoder(text).tolist() for text in texts] == expected
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert tokenizer.own_counter.count(sliced).tolist() == list(map(len, expected))


def test_ids_and_counts_match_reference_for_unicode_and_long_runs(tokenizer):
    code_points = (*range(0xD800), *range(0xE000, 0x20000))
    unicode_text = " ".join(f"{chr(code_point)}'s" for code_point in code_points)
    for text in (unicode_text, " " * 1_500_000 + "a", "ab" * 200_000):
        expected = tokenizer.encode(text)
        assert tokenizer.own_encoder(text).tolist() == expected
        assert tokenizer.own_counter.count(pa.array([text])) == len(expected)


def test_edge_case_and_long_texts_are_counted_without_truncation(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_tokens")
    results = collect_sorted(count_tokens(docs_df, tokenizer.path))
    assert [(row.n_bytes, row.n_tokens, row.size) for row in results] == [
        (len((text or "").encode()), len(tokenizer.encode(text)), "size")
        for text in texts
    ]
    assert count_tokens(docs_df.limit(0), tokenizer.path).isEmpty()


def test_sample_document_token_counts_match_reference(spark, given_dir):
    texts = [row["text"] for row in read_stored_rows(given_dir, "documents")]
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    expected_counts = map(
        len, reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    )
    results = collect_sorted(document_token_counts(spark, given_dir))
    assert [(row.n_tokens, row.over_limit) for row in results] == [
        (n, n > 2048) for n in expected_counts
    ]


def test_rejects_tokenizer_that_depends_on_cross_word_context(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(TRAINING_TOKENIZER)).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="more than one word"):
        count_tokens(documents(spark, []), str(tmp_path / "spaced.json"))
