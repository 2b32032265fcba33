"""Vectorized word splitting and shingling for batches of texts, using flat arrays.

Words are dictionary-encoded, so expensive results are computed once per distinct word and then
looked up by index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word in every text."""
        return hash_strings(self.vocabulary)[self.codes]

    def per_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Split a flat array of per-word values into one array per text."""
        return (values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word code `w` with `values[offsets[w]:offsets[w + 1]]`.

        Returns the flattened values and the offsets of each text within them.
        """
        expanded = pa.LargeListArray.from_arrays(offsets, values).take(self.codes)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[self.bounds]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into non-empty words on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    bounds = running_total(is_word)[word_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, codes[is_word], bounds)


def running_total(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def hash_strings(values: pa.Array) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash per shingle, or an empty array if there are too few words."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    combined = word_hashes[:num_shingles].copy()
    for shift in range(1, shingle_size):
        combined *= _GOLDEN_RATIO
        combined += word_hashes[shift : shift + num_shingles]
    for shift, multiplier in _MIX_STEPS:
        combined ^= combined >> shift
        combined *= multiplier
    return combined ^ (combined >> 31)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
