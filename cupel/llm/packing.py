"""Pack tokenized documents into training sequences using best-two-fit bin packing.

A sequence is filled greedily, longest piece first. Its shortest piece is then swapped for the two
unpacked pieces that best fill the resulting space (Friesen and Langston, "Analysis of a compound
bin packing algorithm", 1991).

Pieces of the same length are interchangeable, so packing depends only on the length histogram,
which has at most `capacity` entries regardless of corpus size. The plan is computed once for the
whole corpus, as layouts with repeat counts, and each piece is assigned a slot by its rank among
pieces of that length. This avoids the space wasted by packing each partition separately.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cupel.llm.columns import named, sanitize_text
from cupel.llm.tasks import Fields, to_python_strings, make_text_udf
from cupel.llm.tokenizing import broadcast_tokenizer, text_encoder
from cupel.sources.frames import create_small_df
from cupel.sources.scratch import materialize

_ID_TYPE = np.dtype("<u4")
_MIN_GAIN_CANDIDATES = (1, 4, 16, 64)
_SLOT_RANGES_SCHEMA = (
    "length long, first_rank long, end_rank long, "
    "first_sequence long, per_sequence long, first_offset long"
)


class PackingLayout(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    repeats: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: the id, piece, start, length, token_ids, sequence_id and offset.

    `end_id` is appended to every document, so a null or empty text produces just that token. Only
    documents longer than `capacity` are split, and only their first piece may be shorter than that.
    `token_ids` holds little-endian unsigned 32-bit integers. Sequence ids are not consecutive.

    Every row is packed, including duplicates and rows with a null id. Slot assignment among pieces
    of the same length is arbitrary. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    split = partial(
        _tokenize_and_split,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        capacity,
    )
    split_udf = make_text_udf(spark, split, "pieces array<binary>")
    split_docs = docs.select(
        named(id_column).alias("id"),
        inline(array(split_udf(sanitize_text(text_column)))),
    )
    packed = _place(materialize(_explode_pieces(split_docs, capacity)), capacity)
    output_columns = ["piece", "start", "length", "token_ids", "sequence_id", "offset"]
    return packed.select(col("id").alias(id_column), *output_columns)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into sequences.

    Returns one row per sequence: sequence_id, token_ids and piece_offsets.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select("sequence_id", token_ids.alias("token_ids"), offsets)


def pack_best_two_fit(
    counts: Mapping[int, int], capacity: int, min_gain: int = 1
) -> Iterator[PackingLayout]:
    """Yield layouts that pack `counts[length]` pieces of each length.

    A swap is made only if it adds at least `min_gain` tokens. A layout repeats as long as its
    pieces and the swapped-out piece are available, since the same choices would be made again.
    """
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(counts)] = list(counts.values())
    while unpacked.any():
        remaining = unpacked.copy()
        lengths = _fill_greedily(remaining, capacity)
        free_space, swapped = capacity - sum(lengths), None
        if free_space >= min_gain and len(lengths) > 1:
            pair = _find_best_fit_pair(remaining, lengths[-1] + free_space)
            if sum(pair) >= lengths[-1] + min_gain:
                swapped, lengths[-1:] = lengths[-1], pair
        used = Counter(lengths)
        repeats = int(
            min((unpacked[n] - (n == swapped)) // count for n, count in used.items())
        )
        unpacked[list(used)] -= repeats * np.array(list(used.values()))
        yield PackingLayout(tuple(lengths), repeats)


def find_best_layouts(counts: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return the plan with the fewest sequences across several runs of `pack_best_two_fit`.

    A low-gain swap uses up two small pieces that may be more useful later. The best minimum gain
    depends on the length distribution, and each run is cheap, so several values are tried.
    """
    plans = (
        list(pack_best_two_fit(counts, capacity, gain)) for gain in _MIN_GAIN_CANDIDATES
    )
    return min(plans, key=lambda layouts: sum(layout.repeats for layout in layouts))


def _fill_greedily(remaining: np.ndarray, free_space: int) -> list[int]:
    """Repeatedly take the longest piece that fits, updating `remaining` in place."""
    lengths = []
    available = np.flatnonzero(remaining).tolist()
    idx = len(available)
    while idx := bisect_right(available, free_space, hi=idx):
        idx -= 1
        length = available[idx]
        count = min(int(remaining[length]), free_space // length)
        lengths += [length] * count
        remaining[length] -= count
        free_space -= length * count
    return lengths


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two remaining lengths that best fill `free_space`, or [] if no pair fits."""
    available = np.flatnonzero(remaining)
    smaller = available[available <= free_space // 2]
    larger = available[np.searchsorted(available, free_space - smaller, "right") - 1]
    pair_sums = np.where(
        (larger > smaller) | (remaining[smaller] > 1), smaller + larger, 0
    )
    if not pair_sums.any():
        return []
    # Break ties with the most balanced pair, saving the smallest pieces for later gaps.
    best = np.flatnonzero(pair_sums == pair_sums.max())[-1]
    return [int(larger[best]), int(smaller[best])]


def _tokenize_and_split(
    definition: Broadcast[str], end_id: int, capacity: int, texts: pa.Array
) -> Fields:
    encode = text_encoder(definition.value)
    end_token = np.array(end_id, _ID_TYPE).tobytes()
    max_bytes = capacity * _ID_TYPE.itemsize

    def encode_pieces(text: str) -> list[bytes]:
        ids = encode(text).astype(_ID_TYPE, copy=False).tobytes() + end_token
        return [
            ids[max(end - max_bytes, 0) : end]
            for end in reversed(range(len(ids), 0, -max_bytes))
        ]

    return {"pieces": list(map(encode_pieces, to_python_strings(texts)))}


def _explode_pieces(split_docs: DataFrame, capacity: int) -> DataFrame:
    first_length = (F.length(col("pieces")[0]) / _ID_TYPE.itemsize).cast("long")
    exploded = split_docs.withColumn("first_length", first_length).select(
        "id", "first_length", posexplode("pieces").alias("piece", "token_ids")
    )
    piece_start = col("first_length") + (col("piece").cast("long") - 1) * capacity
    return exploded.select(
        "id",
        "piece",
        greatest(piece_start, lit(0)).alias("start"),
        (F.length("token_ids") / _ID_TYPE.itemsize).cast("long").alias("length"),
        "token_ids",
        monotonically_increasing_id().alias("row"),
    )


def _place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset. Full-length pieces get their own sequence without a shuffle."""
    short = pieces.where(col("length") < capacity)
    counts = dict(short.groupBy("length").count().collect())
    layouts = find_best_layouts(counts, capacity)
    schema = StructType.fromDDL(_SLOT_RANGES_SCHEMA)
    # Safe to broadcast: the number of slot ranges depends on the capacity, not the corpus size.
    ranges = broadcast(
        create_small_df(pieces.sparkSession, list(_iter_slot_ranges(layouts)), schema)
    )
    in_range = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    slot = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        "offset": expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    packed = (
        _rank_within_length(short)
        .join(ranges, "length")
        .where(in_range)
        .withColumns(slot)
    )
    next_sequence_id = sum(layout.repeats for layout in layouts)
    full_slot = {
        "sequence_id": col("row") + next_sequence_id,
        "offset": lit(0).cast("long"),
    }
    full = pieces.where(col("length") == capacity).withColumns(full_slot)
    return packed.select(*full.columns).union(full)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, salting the window partitions to avoid skew."""
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", pmod(xxhash64("row"), lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = salted.groupBy("length", "salt").count()
    offsets = offsets.select(
        "length", "salt", (running_count - col("count")).alias("earlier")
    )
    row_num = row_number().over(Window.partitionBy("length", "salt").orderBy("row"))
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + row_num - 1
    )


def _iter_slot_ranges(layouts: Iterable[PackingLayout]) -> Iterator[dict[str, int]]:
    """Yield the rank range and first slot for each piece length in each layout."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in layouts:
        offset = 0
        for length, count in Counter(lengths).items():
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + count * repeats,
                "first_sequence": sequence_id,
                "per_sequence": count,
                "first_offset": offset,
            }
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
