"""Detect benchmark items in a corpus to keep evaluation data out of the training set.

Each sliding window of roughly an item's length gets a 64-bit SimHash of its word bigrams. Item
fingerprints are indexed by four 16-bit blocks. Two fingerprints within the Hamming radius differ by
at most a quarter of it in at least one block, so the index finds them all (Norouzi, Punjani and
Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each candidate is then
verified against the item's exact weighted shingles.

The index is broadcast to avoid shuffling the corpus. A large benchmark is split into shards of
bounded size. The corpus is scanned once per shard, and only the matches are materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from cupel.functions.reuse import eval_once
from cupel.llm.columns import (
    named,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from cupel.llm.simhash import MAX_WINDOW_SIZE, HammingIndex, WindowHasher
from cupel.llm.tasks import Fields, make_text_udf
from cupel.llm.words import shingle_hashes, sorted_unique, split_words
from cupel.operators.joins import lookup_join, union_by_name
from cupel.sources.scratch import materialize

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# These scripts do not separate words with spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
_WORDS_PER_FEATURE = 2
# Item lengths are rounded down to powers of this factor to limit the number of passes over a text.
_WINDOW_GROWTH_FACTOR = 1.3
_WINDOW_BATCH_SIZE = 1 << 14
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against a text.

    Words are runs of letters and digits, compared case-insensitively. A window of the item's
    length, plus or minus `shingle_words`, must contain at least the fraction `threshold` of the
    item's shingles by weight. Each shingle is weighted by the inverse of the number of items that
    contain it, so a prompt shared by many items does not determine a match.

    Windows within a Hamming distance of `radius` are candidates. Any radius finds verbatim items
    and all verbatim excerpts that meet the threshold; a larger radius improves recall on edited
    ones. Search time is linear in the number of items: for tens of thousands of items, a radius of
    7 is 8 times as fast as a radius of 11, and a radius of 3 is 137 times as fast.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    shard_words: int = 250_000


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add `contaminated` and `matches` to `docs`, replacing any columns with those names.

    `matches` lists the best window for each item found in the text, with ties going to the first:
    item_id, similarity, first_word (zero-based) and n_words. Null and empty texts have no matches.
    Items shorter than one shingle never match, and items with identical text are deduplicated to
    the smallest id. Rows are searched independently, so duplicate rows are preserved.
    """
    matches_column = unique_column_name(docs, "matches")
    items = _weighted_items(
        benchmark, config.shingle_words, item_id_column, item_text_column
    )
    docs = _with_matches(
        docs, sanitize_text(text_column), items, config, matches_column
    )
    result_struct = struct(
        (F.size(matches_column) > 0).alias("contaminated"),
        sort_array(matches_column).alias("matches"),
    )
    return with_struct_fields(docs, result_struct).drop(*{matches_column} - {"matches"})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return the rows where `find_benchmark_items` finds no match, keeping the input schema."""
    matches_column = unique_column_name(docs, "matches")
    items = _weighted_items(
        benchmark, config.shingle_words, item_id_column, item_text_column
    )
    docs = _with_matches(
        docs, sanitize_text(text_column), items, config, matches_column
    )
    return docs.where(F.size(matches_column) == 0).drop(matches_column)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of normalized word hashes and the offsets that delimit each text."""
    words = split_words(texts)
    normalized = _fold_case(pc.utf8_normalize(words.vocabulary, "NFKD"))
    normalized = pc.replace_substring_regex(normalized, _NON_WORD_PATTERN, " ")
    tokens = split_words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )
    return words.expand(tokens.hashes(), tokens.bounds)


def _fold_case(words: pa.Array) -> pa.Array:
    """Case-fold words. Lowercasing alone mishandles the German sharp s and Greek final sigma."""
    return pc.replace_substring(pc.utf8_lower(pc.utf8_upper(words)), "ß", "ss")


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: object
    n_words: int
    shingles: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _WindowIndex:
    """Fingerprint index where entry `e` is the window at word `offsets[e]` of item `items[e]`."""

    fingerprints: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


class _Shard:
    """A subset of the benchmark items, with one fingerprint index per window size."""

    def __init__(self, table: pa.Table, config: MatchConfig):
        self._matching = config
        self._items: list[_BenchmarkItem] = []
        entries_by_size: dict[int, list[tuple[np.uint64, int, int]]] = {}
        for item_id, *list_fields in zip(
            *table.select(["id", "words", "shingles", "weights"]).columns
        ):
            words, shingles, weights = (
                field.values.to_numpy() for field in list_fields
            )
            words = words.view(np.uint64)
            item = _BenchmarkItem(item_id.as_py(), len(words), shingles, weights)
            features = shingle_hashes(words, _WORDS_PER_FEATURE)
            windows = _covering_windows(len(features)) | _inner_windows(
                words, item, config
            )
            for size, offset in windows:
                [fingerprint] = WindowHasher(
                    features[offset : offset + size]
                ).fingerprints(size)
                entries_by_size.setdefault(size, []).append(
                    (fingerprint, len(self._items), offset)
                )
            self._items.append(item)
        self._by_size = {}
        for size, entries in entries_by_size.items():
            fingerprints, item_indices, offsets = map(np.array, zip(*entries))
            index = HammingIndex(fingerprints, config.radius)
            self._by_size[size] = _WindowIndex(index, item_indices, offsets)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        words, bounds = hash_normalized_words(texts)
        best_matches: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for row, item_index, start in sorted(set(self._candidates(words, bounds))):
            best_similarity = (
                best_matches[row][item_index]["similarity"]
                if item_index in best_matches[row]
                else 0
            )
            if best_similarity == 1:
                continue
            match = self._verify(
                words[bounds[row] : bounds[row + 1]], self._items[item_index], start
            )
            if match and match["similarity"] > best_similarity:
                best_matches[row][item_index] = match
        return [list(matches.values()) for matches in best_matches]

    def _candidates(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidates as (text index, item index, word offset where the item would start)."""
        features = shingle_hashes(words, _WORDS_PER_FEATURE)
        for batch_start in range(0, len(features), _WINDOW_BATCH_SIZE):
            hasher = WindowHasher(
                features[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + MAX_WINDOW_SIZE
                ]
            )
            for size, index in self._by_size.items():
                fingerprints = hasher.fingerprints(size)[:_WINDOW_BATCH_SIZE]
                for positions, entries in index.fingerprints.within_radius(
                    fingerprints
                ):
                    positions = positions + batch_start
                    rows = np.searchsorted(bounds, positions, "right") - 1
                    starts = positions - bounds[rows] - index.offsets[entries]
                    candidates = np.column_stack([rows, index.items[entries], starts])
                    in_bounds = (
                        positions + size + _WORDS_PER_FEATURE - 1 <= bounds[rows + 1]
                    )
                    yield from map(tuple, candidates[in_bounds].tolist())

    def _verify(
        self, words: np.ndarray, item: _BenchmarkItem, start: int
    ) -> dict | None:
        width = self._matching.shingle_words
        window_start = max(start - width, 0)
        shingles = shingle_hashes(
            words[window_start : start + item.n_words + width], width
        ).view(np.int64)
        positions = np.searchsorted(item.shingles, shingles) % len(item.shingles)
        hits = np.flatnonzero(item.shingles[positions] == shingles)
        if not len(hits):
            return None
        similarity = math.fsum(
            item.weights[sorted_unique(positions[hits])]
        ) / math.fsum(item.weights)
        if similarity < self._matching.threshold:
            return None
        span = {
            "first_word": window_start + hits[0],
            "n_words": hits[-1] - hits[0] + width,
        }
        return {"item_id": item.item_id, "similarity": similarity, **span}


def _covering_windows(features: int) -> set[tuple[int, int]]:
    """Return overlapping (size, offset) windows, so that an edit affects only some of them."""
    size = _window_size(features)
    offsets = (*range(0, features - size, size // 4 + 1), features - size)
    return {(size, offset) for offset in offsets}


def _inner_windows(
    words: np.ndarray, item: _BenchmarkItem, config: MatchConfig
) -> set[tuple[int, int]]:
    """Return (size, offset) windows such that every matching excerpt fully contains one."""
    shingles = shingle_hashes(words, config.shingle_words).view(np.int64)
    cumulative_weights = np.append(
        0, np.cumsum(item.weights[np.searchsorted(item.shingles, shingles)])
    )
    min_weight = config.threshold * item.weights.sum() - _EPSILON
    ends = np.searchsorted(cumulative_weights, cumulative_weights[:-1] + min_weight)
    ends = (
        ends[ends < len(cumulative_weights)] + config.shingle_words - _WORDS_PER_FEATURE
    )
    excerpts = [(start, end) for start, end in enumerate(ends.tolist()) if start < end]
    if not excerpts:
        return set()
    overlap = excerpts[0][1] - excerpts[-1][0]
    min_length = min(end - start for start, end in excerpts)
    size = _window_size(max(overlap, math.ceil(min_length / 2)))
    offsets = []
    for start, end in excerpts:
        if not offsets or offsets[-1] < start:
            offsets.append(end - size)
    return {(size, offset) for offset in offsets}


def _window_size(features: int) -> int:
    """Return the largest supported window size that fits. Sizes are odd to avoid SimHash ties."""
    size = min(
        int(
            _WINDOW_GROWTH_FACTOR
            ** math.floor(math.log(features, _WINDOW_GROWTH_FACTOR))
        ),
        MAX_WINDOW_SIZE,
    )
    return size - 1 + size % 2


def _with_matches(
    docs: DataFrame, text: Column, items: DataFrame, config: MatchConfig, name: str
) -> DataFrame:
    """Add a column `name` to `docs` with each text's matches against all `items`."""
    total_words = items.agg(F.sum(F.size("words"))).first()[0] or 1
    num_shards = math.ceil(total_words / config.shard_words)
    if num_shards == 1:
        return docs.withColumn(name, _match_shard(text, items, config))

    join_key = unique_column_name(docs, "digest")
    keyed_docs = docs.withColumn(join_key, unhex(sha2(text, 256)))

    def find_shard_matches(shard: int) -> DataFrame:
        shard_items = items.where(pmod("print", lit(num_shards)) == shard)
        results = keyed_docs.select(
            join_key, eval_once(_match_shard(text, shard_items, config)).alias(name)
        )
        return materialize(results.where(F.size(name) > 0).distinct())

    matches = union_by_name(*map(find_shard_matches, range(num_shards))).groupBy(
        join_key
    )
    matches = materialize(matches.agg(flatten(collect_list(name)).alias(name)))
    return (
        lookup_join(keyed_docs, matches, [join_key])
        .withColumn(name, coalesce(name, array()))
        .drop(join_key)
    )


def _match_shard(text: Column, shard: DataFrame, config: MatchConfig) -> Column:
    """Return the text's matches against one shard of at most roughly `shard_words` words."""
    spark = shard.sparkSession
    match_schema = (
        f"item_id: {shard.schema['id'].dataType.simpleString()}, "
        "similarity: double, first_word: long, n_words: long"
    )
    search = partial(
        _search_shard, spark.sparkContext.broadcast(_Shard(shard.toArrow(), config))
    )
    return make_text_udf(spark, search, f"matches array<struct<{match_schema}>>")(text)[
        "matches"
    ]


def _weighted_items(
    benchmark: DataFrame, width: int, id_column: str, text: str
) -> DataFrame:
    """Return each item's id, text fingerprint (`print`), words, sorted shingles and weights."""
    items = benchmark.select(
        named(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    items = items.groupBy("text").agg(F.min("id").alias("id"))
    schema = "words array<long>, shingles array<long>"
    shingle_udf = make_text_udf(
        benchmark.sparkSession, partial(_shingle_items, width), schema
    )
    items = with_struct_fields(items, shingle_udf(col("text"))).withColumn(
        "print", xxhash64("text")
    )
    items = materialize(
        items.drop("text").where(F.size("words") >= max(width, _WORDS_PER_FEATURE))
    )

    item_shingles = items.select("print", explode("shingles").alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    sorted_shingles = sort_array(collect_list(struct("shingle", "weight"))).alias(
        "weighted"
    )
    weighted = (
        lookup_join(item_shingles, weights, ["shingle"])
        .groupBy("print")
        .agg(sorted_shingles)
    )
    return materialize(
        items.join(weighted, "print").selectExpr(
            "id",
            "print",
            "words",
            "weighted.shingle AS shingles",
            "weighted.weight AS weights",
        )
    )


def _shingle_items(width: int, texts: pa.Array) -> Fields:
    words, bounds = hash_normalized_words(texts)
    items = [words[start:end] for start, end in pairwise(bounds)]
    return {
        "words": [item.view(np.int64) for item in items],
        "shingles": [
            sorted_unique(shingle_hashes(item, width)).view(np.int64) for item in items
        ],
    }


def _search_shard(shard: Broadcast[_Shard], texts: pa.Array) -> Fields:
    return {"matches": shard.value.search(texts)}
