"""BPE token counting using a min-heap and a linked list.

A word starts as one symbol per byte. The lowest-ranked adjacent pair is merged until no merge
applies. The token count is the initial symbol count minus the merges, so no id lookup is needed.

Tokens never span a word and the space before the next word. Texts are therefore split into chunks
of one word plus its leading space, and each worker caches the token count per chunk.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from cupel.llm.columns import sanitize_text, with_struct_fields
from cupel.llm.tasks import Fields, to_python_strings, make_text_udf
from cupel.llm.tokenizing import load_tokenizer, get_bpe_merges, broadcast_tokenizer
from cupel.llm.words import EncodedWords, running_total

_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_LENGTH = 48

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Possible lead bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"

_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
_PROBE_TEXT = "It's 42 words,  or\n\n\tcafés  in (東京)?\n End \n"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `n_bytes` (UTF-8) and `n_tokens` columns of `docs`.

    Counts use the byte-level tokenizer in the JSON file, without truncation or BOS/EOS tokens.
    A special token appearing in the text counts as one token. Null or empty text counts as 0.
    Rows are counted independently, so duplicates are kept and no shuffle is needed.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    # Fail fast on the driver if the tokenizer is unsupported.
    _get_token_counter(definition.value)
    count_batch = partial(_count_tokens_batch, definition)
    count_udf = make_text_udf(
        docs.sparkSession, count_batch, "n_bytes long, n_tokens long"
    )
    return with_struct_fields(docs, count_udf(sanitize_text(text_column)))


def count_after_merging(
    symbols: list[str], ranks: Mapping[tuple[str, ...], int]
) -> int:
    """Return the number of symbols left after all BPE merges. Mutates `symbols`.

    Rank ties go to the leftmost pair. Merges leave stale entries in the heap, which are skipped
    when the pair's current rank differs from the stored rank.
    """
    size, get_rank = len(symbols), ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, index) for index, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The empty string is a sentinel for both ends of the list, at index `size` and index -1.
    symbols.append("")
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        num_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return size - num_merges


class TokenCounter:
    """BPE token counter that uses `tokenizers` only for normalization and pre-tokenization."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        _validate_bpe_config(config)
        self._ranks = {
            pair: rank for rank, pair in enumerate(get_bpe_merges(config["model"]))
        }
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._known: dict[str, int] = {}

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        non_word_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        ]
        self._begins_word = ~np.isin(np.arange(256), non_word_bytes)
        expected_tokens = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        if self.count(pa.array([_PROBE_TEXT])) != len(expected_tokens):
            raise ValueError(
                "The tokenizer's tokens depend on more than one word at a time."
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks = self._split_chunks(texts)
        get_cached = self._known.get
        counts = [
            get_cached(chunk) or self._count_chunk(chunk)
            for chunk in to_python_strings(chunks.vocabulary)
        ]
        return np.diff(
            running_total(np.array(counts, np.int64)[chunks.codes])[chunks.bounds]
        )

    def _count_chunk(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        count = len(segments) - 1
        for segment in segments:
            for word, _ in self._find_words(self._normalize(segment)):
                symbols = list(word)
                symbols[-1] += self._word_end
                count += count_after_merging(symbols, self._ranks)
        if len(self._known) >= _MAX_CACHED_CHUNKS:
            self._known.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self._known[chunk] = count
        return count

    def _split_chunks(self, texts: pa.Array) -> EncodedWords:
        """Split texts before each ASCII whitespace character that precedes a word."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]

        is_split = np.zeros(len(content) + 1, bool)
        candidates = np.flatnonzero(content[:-1] <= ord(" "))
        is_split[candidates] = (
            _IS_ASCII_SPACE[content[candidates]]
            & self._begins_word[content[candidates + 1]]
        )
        # Ignore the lookahead at each text's last byte, since it reads into the next text.
        is_split[bounds[bounds > 0] - 1] = False
        is_split[bounds] = True

        splits = np.flatnonzero(is_split)
        chunks = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
        ).dictionary_encode()
        return EncodedWords(
            chunks.dictionary,
            chunks.indices.to_numpy(),
            np.searchsorted(splits, bounds),
        )


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    unsupported_options = map(
        model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if model["type"] != "BPE" or any(unsupported_options):
        raise ValueError(
            "The tokenizer must build its tokens by byte-pair merges alone."
        )
    suffixes = ("", model.get("end_of_word_suffix") or "")
    symbols = {byte + suffix for byte in ByteLevel.alphabet() for suffix in suffixes}
    if (
        "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or symbols - model["vocab"].keys()
    ):
        raise ValueError("The tokenizer must have a token for every byte.")
    for token in config["added_tokens"]:
        if token["content"].split() != [token["content"]] or any(
            map(token.get, _UNSUPPORTED_TOKEN_FLAGS)
        ):
            raise ValueError(
                "Added tokens must be single words that are matched literally."
            )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _count_tokens_batch(definition: Broadcast[str], texts: pa.Array) -> Fields:
    n_bytes = pc.binary_length(texts).cast(pa.int64())
    return {
        "n_bytes": n_bytes,
        "n_tokens": _get_token_counter(definition.value).count(texts),
    }
