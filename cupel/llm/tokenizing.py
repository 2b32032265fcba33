"""Load tokenizers in the `tokenizers` JSON format and encode text as token ids."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's split regex, and the bytes it maps to themselves.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# `tiktoken` starts to slow down on words or whitespace runs of this length.
_LONG_RUN_CHARS = 512


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the tokenizer definition so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_bpe_merges(model: dict) -> list[tuple[str, ...]]:
    """Return a BPE model's merges in rank order."""
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a full text as token ids, without adding BOS/EOS tokens.

    Uses `tiktoken` when it produces the same ids, since it is several times faster.
    """
    tokenizer = load_tokenizer(definition)
    fast_encoding = _to_tiktoken_encoding(json.loads(definition), tokenizer)

    def encode(text: str) -> np.ndarray:
        if fast_encoding and not _has_long_run(text):
            return fast_encoding.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _has_long_run(text: str) -> bool:
    window_ends = range(_LONG_RUN_CHARS, len(text), _LONG_RUN_CHARS)
    return any(
        len(text[end - _LONG_RUN_CHARS : end].split(maxsplit=1)) < 2
        for end in window_ends
    )


def _to_tiktoken_encoding(
    config: dict, tokenizer: Tokenizer
) -> tiktoken.Encoding | None:
    """Build an equivalent `tiktoken` encoding, or return None if the tokenizer is incompatible.

    `tiktoken` ranks merges by the resulting token id, while `tokenizers` ranks them by pair.
    The two agree if ids follow merge order and every token encodes to itself.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model["type"] != "BPE"
        or not pre_tokenizer.get("use_regex")
        or any(unsupported_options)
    ):
        return None
    merged = ["".join(pair) for pair in get_bpe_merges(model)]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged
    ):
        return None

    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code): byte for code, byte in enumerate(non_printable_bytes, 256)
    }
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
