"""Min-max hashing of shingle sets, with exact Jaccard verification of candidate pairs.

Under a random permutation, two sets have the same minimum with a probability equal to their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased observations
per permutation. They are negatively correlated, so the variance is lower than with two minima (Ji,
Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity", 2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.words import shingle_hashes, sorted_unique, split_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. The number of bands, each with `band_rows` values, is chosen so that a pair
    exactly at the threshold shares no band with a probability below `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1).")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def permutations(self) -> np.ndarray:
        """Odd multipliers that permute 32-bit values. Each group of `band_rows` gives two bands."""
        miss_per_band = max(1 - self.threshold**self.band_rows, self.miss_rate)
        num_band_pairs = math.ceil(math.log(self.miss_rate, miss_per_band) / 2)
        seeds = np.arange(1, num_band_pairs * self.band_rows + 1, dtype=np.uint64)
        return shingle_hashes(seeds, 1).astype(np.uint32) | 1

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than `shingle_words` has one shingle, and a text without words has none.
        """
        words = split_words(pc.ascii_lower(texts))
        for hashes in words.per_text(words.hashes()):
            yield sorted_unique(
                shingle_hashes(hashes, min(self.shingle_words, len(hashes) or 1))
            )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum under each permutation, followed by the maximum under each."""
        values = shingles.astype(np.uint32)
        minima = []
        maxima = []
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                self.permutations[:, None] * values[start : start + _SHINGLE_BATCH_SIZE]
            )
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key for each signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        values = self.signature(shingles).astype(np.uint64)
        return shingle_hashes(values, self.band_rows)[:: self.band_rows].astype(
            np.int64
        )

    def merge_linked(
        self, labels: np.ndarray, sets: list[np.ndarray], buckets: np.ndarray
    ) -> np.ndarray:
        """Return new labels, giving each connected component the label of its first set.

        Sets with the same label are already known to be connected, so one match skips the remaining
        comparisons between two groups. Only sets that share a bucket are compared.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        bitsets = _shared_shingle_bitsets(sets)
        _, first_indices, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        groups = first_indices[inverse]
        for idx in range(len(sets) - 1):
            candidates = idx + 1 + np.flatnonzero(groups[idx + 1 :] != groups[idx])
            candidates = candidates[(buckets[candidates] == buckets[idx]).any(axis=1)]
            if not len(candidates):
                continue
            nonzero_columns = np.flatnonzero(bitsets[idx])
            shared = (
                bitsets[np.ix_(candidates, nonzero_columns)]
                & bitsets[idx, nonzero_columns]
            )
            overlap = np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
            union = sizes[idx] + sizes[candidates] - overlap
            matches = candidates[
                overlap * self.ratio.denominator >= union * self.ratio.numerator
            ]
            if len(matches):
                merged = np.append(groups[matches], groups[idx])
                groups[np.isin(groups, merged)] = merged.min()
        return labels[groups]


def _shared_shingle_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per shingle that occurs in two or more sets."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    bitsets = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (columns % 64).astype(np.uint64)
    np.bitwise_or.at(bitsets, (set_indices[is_shared], columns // 64), masks)
    return bitsets
