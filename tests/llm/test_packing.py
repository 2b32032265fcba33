"""Tests for sequence packing: lossless round trips and parity with a sequential reference packer."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm.packing import (
    PackingLayout,
    assemble_sequences,
    pack_best_two_fit,
    pack_documents,
)
from cupel.llm.queries import TRAINING_TOKENIZER, packed_pieces
from cupel.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_stored_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))

    def encode_with_eos(text: str | None) -> bytes:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*token_ids, 2], "<u4").tobytes()

    return encode_with_eos


def pack(docs_df, capacity: int):
    return pack_documents(
        docs_df, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=2, capacity=capacity
    )


def pack_sequentially(lengths: list[int], capacity: int) -> Counter:
    unpacked = sorted(lengths, reverse=True)
    bins = Counter()
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            unpacked.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                unpacked.remove(length)
            unpacked.sort(reverse=True)
        bins[tuple(current_bin)] += 1
    return bins


def test_swapping_one_piece_for_two_reduces_sequence_count():
    layouts = pack_best_two_fit({4: 10**12, 3: 2 * 10**12}, 10)
    assert list(layouts) == [
        PackingLayout((4, 3, 3), 10**12 - 1),
        PackingLayout((4, 3, 3), 1),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_layouts_match_sequential_packing(length_counts):
    layouts = Counter()
    for lengths, repeats in pack_best_two_fit(length_counts, 30):
        layouts[lengths] += repeats
    assert layouts == pack_sequentially(list(Counter(length_counts).elements()), 30)


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, n) for n in range(1, 80)),
        *["same"] * 300,
    ]
    texts += [" a" * count for count in (62, 63, 64, 127, 128)]
    pieces_df = pack(
        with_conflicting_columns(documents(spark, texts), "piece"), capacity=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }

    restored = defaultdict(bytes)
    for piece in pieces_df.orderBy("piece").collect():
        assert 4 * piece.start == len(restored[piece.doc_id])
        assert piece.length == 64 or (piece.piece == 0 and 0 < piece.length < 64)
        sequence = sequences[piece.sequence_id]
        assert (
            piece.offset in sequence.piece_offsets and len(sequence.token_ids) <= 4 * 64
        )
        restored[piece.doc_id] += sequence.token_ids[4 * piece.offset :][
            : 4 * piece.length
        ]
    assert restored == dict(enumerate(map(encode, texts)))
    assert sum(len(row.token_ids) for row in sequences.values()) == sum(
        map(len, restored.values())
    )


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces_df = pack(documents(spark, [None, None, ""], [7, 7, None]), capacity=8)
    assert to_multiset(pieces_df.select("doc_id", "length")) == {
        (7, 1): 2,
        (None, 1): 1,
    }
    assert set(to_multiset(pieces_df.select("sequence_id", "offset"))) == {
        (0, 0),
        (0, 1),
        (0, 2),
    }
    assert pack(documents(spark, []), capacity=8).isEmpty()


def test_sample_documents_are_packed_with_high_utilization(spark, given_dir, encode):
    tokens_by_doc = {
        row["doc_id"]: encode(row["text"])
        for row in read_stored_rows(given_dir, "documents")
    }
    sequence_lengths = Counter()
    for piece in packed_pieces(spark, given_dir).orderBy("offset").collect():
        piece_tokens = tokens_by_doc[piece.doc_id][4 * piece.start :][
            : 4 * piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_tokens)
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        4 * sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
        and max(sequence_lengths.values()) == 1024
    )
    assert sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)
