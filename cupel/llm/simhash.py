"""Sliding-window SimHash fingerprints and exact search by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from cupel.llm.words import running_total

# The count for each bit position must fit in one byte.
MAX_WINDOW_SIZE = 255

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


class WindowHasher:
    """Computes the 64-bit SimHash (bitwise majority) of each sliding window of feature hashes."""

    def __init__(self, features: np.ndarray):
        # Eight one-byte counters are packed into each uint64. The prefix sums carry into adjacent
        # counters, but their differences are exact as long as no count within a window overflows.
        bit_counts = (
            np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        )
        self._totals = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(bit_counts, axis=0, out=self._totals[1:])

    def fingerprints(self, size: int) -> np.ndarray:
        counts = (self._totals[size:] - self._totals[:-size]).view(np.uint8)
        return np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within `radius` bits of a query, by multi-index hashing.

    A match differs from the query by at most `radius // 4` bits in at least one of its four blocks.
    Each block is therefore indexed under every value within that distance, so a query needs only
    four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self._tables.append(
                (counts > 0, running_total(counts).astype(np.int32), entries)
            )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching positions in `queries` and in the index. Pairs may repeat."""
        for block, (is_occupied, bucket_offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            # Most buckets are empty, so one lookup filters out the queries with no candidates.
            active_queries = np.flatnonzero(is_occupied.take(block))
            block = block.take(active_queries).astype(np.intp)
            bucket_starts = bucket_offsets.take(block)
            counts = bucket_offsets[1:].take(block) - bucket_starts
            pair_offsets = running_total(counts)
            entry_shifts = bucket_starts - pair_offsets[:-1]
            split_points = np.searchsorted(
                pair_offsets,
                np.arange(_PAIRS_AT_ONCE, pair_offsets[-1], _PAIRS_AT_ONCE),
            )
            for start, end in pairwise([0, *split_points, len(active_queries)]):
                active_indices = np.repeat(np.arange(start, end), counts[start:end])
                query_ids = active_queries.take(active_indices)
                candidate_ids = entries.take(
                    np.arange(pair_offsets[start], pair_offsets[end])
                    + entry_shifts.take(active_indices)
                )
                differing_bits = queries.take(query_ids) ^ self._fingerprints.take(
                    candidate_ids
                )
                is_match = np.bitwise_count(differing_bits) <= self._radius
                if is_match.any():
                    yield query_ids[is_match], candidate_ids[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
