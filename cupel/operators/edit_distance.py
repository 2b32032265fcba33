"""Exact edit-distance search for the closest earlier text, without comparing all pairs in a block.

If a text is split into three segments, two edits leave at least one segment intact and near its
original offset (Li, Deng, Wang and Feng, "Pass-Join", 2011), so only texts that share a segment are
compared. When many texts share one, such as a common first name, that segment is removed and the
remainder is segmented again until no bucket is oversized.

An oversized bucket contributes only its earliest text as a candidate. This covers the one case that
segment matching misses: none of the few remaining characters match, so all texts in the bucket are
equally close.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.operators.latest import earliest_per_key
from cupel.sources.scratch import materialize

MAX_EDITS = 2

_NUM_SEGMENTS = MAX_EDITS + 1
_BUCKET_KEYS = ("block", "bucket")
_OFFSET_RANGE = range(-MAX_EDITS, MAX_EDITS + 1)
# Segments to extract, as (text length minus target length, segment index, shift).
_INDEX_SEGMENTS = [(0, segment, 0) for segment in range(_NUM_SEGMENTS)]
_PROBE_SEGMENTS = [
    (length_diff, segment, shift)
    for length_diff, segment, shift in product(
        _OFFSET_RANGE, range(_NUM_SEGMENTS), _OFFSET_RANGE
    )
    if abs(shift) + abs(length_diff - shift) <= MAX_EDITS
]


def find_closest_earlier_texts(df: DataFrame, max_bucket_size: int = 32) -> DataFrame:
    """Return rank, match and distance for rows of (block, text, rank). Ranks must be unique.

    `match` is the rank of the closest lower-ranked text in the same block within `MAX_EDITS` edits.
    Ties go to the lowest rank, and unmatched rows are omitted. `max_bucket_size` is the threshold
    above which a bucket is split, and affects only performance.
    """
    texts = materialize(df.groupBy("block", "text").agg(F.min("rank").alias("rank")))
    exact_duplicates = (
        lookup_join(
            df, texts.withColumnRenamed("rank", "match"), ["block", "text"], "inner"
        )
        .where(col("match") < col("rank"))
        .select("rank", "match", lit(0).alias("distance"))
    )
    candidates = reduce(DataFrame.unionByName, _find_candidates(texts, max_bucket_size))
    best_matches = candidates.groupBy("rank").agg(
        F.min(struct("distance", "match")).alias("best")
    )
    return exact_duplicates.unionByName(best_matches.select("rank", "best.*"))


def _find_candidates(texts: DataFrame, max_bucket_size: int) -> list[DataFrame]:
    initial_cols = {
        "bucket": lit(0),
        "rest": col("text"),
        "longer": lit(None).cast("int"),
    }
    entries = probes = texts.withColumns(initial_cols)
    earliest = col("earliest")
    candidate_dfs = [_short_text_candidates(texts)]
    while True:
        entries = _explode_segments(entries, _INDEX_SEGMENTS)
        probes = _explode_segments(probes, _PROBE_SEGMENTS)
        oversized_buckets = _find_oversized_buckets(entries, max_bucket_size)
        if oversized_buckets.isEmpty():
            return [*candidate_dfs, _compare(probes, entries)]
        entries = materialize(lookup_join(entries, oversized_buckets, _BUCKET_KEYS))
        candidate_entries = entries.where(earliest.isNull() | (col("rank") == earliest))
        candidate_dfs.append(_compare(probes, candidate_entries))
        entries = entries.where(col("rank") > earliest).drop("earliest")
        next_probes = lookup_join(
            probes, oversized_buckets, _BUCKET_KEYS, "inner"
        ).where(col("rank") > earliest)
        probes = materialize(next_probes.drop("earliest").distinct())


def _short_text_candidates(texts: DataFrame) -> DataFrame:
    """Compare short texts with the earliest of each length; they can match with no shared character."""
    short_texts = texts.where(F.length("text") <= MAX_EDITS).withColumn(
        "bucket", lit(0)
    )
    with_length_df = short_texts.withColumn("size", F.length("text"))
    return _compare(
        short_texts, earliest_per_key(with_length_df, ["block", "size"], ["rank"])
    )


def _explode_segments(
    df: DataFrame, segment_specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit one row per valid segment, hashing it into `bucket` and removing it from `rest`."""
    spec_array = expr(f"array({', '.join(f'struct{spec}' for spec in segment_specs)})")
    spec = explode(
        spec_array.cast("array<struct<longer: int, segment: int, shift: int>>")
    )
    length_diff, segment, shift = (
        col(f"cut.{name}") for name in ("longer", "segment", "shift")
    )
    length = F.length("rest")
    target_length = length - length_diff
    start, end = (
        floor(target_length * (segment + n) / _NUM_SEGMENTS).cast("int") + shift
        for n in (0, 1)
    )
    # At least one intact segment has no more edits on either side than segments on that side.
    is_needed = (F.abs(shift) <= segment) & (
        F.abs(length_diff - shift) <= MAX_EDITS - segment
    )
    valid_segments = (
        df.withColumn("cut", spec)
        .where(length_diff == coalesce("longer", length_diff))
        .where(is_needed | (target_length < _NUM_SEGMENTS))
        .withColumns({"start": start, "end": end})
        .where("0 <= start AND start < end AND end <= length(rest)")
    )
    segment_text = expr("substring(rest, start + 1, end - start)")
    return valid_segments.select(
        "block",
        "text",
        "rank",
        xxhash64("bucket", target_length, segment, segment_text).alias("bucket"),
        expr("concat(left(rest, start), substring(rest, end + 1))").alias("rest"),
        length_diff.alias("longer"),
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets to split. Long texts yield many segments, so their threshold is higher."""
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        F.min("rank").alias("earliest"),
        (count("*") > greatest(lit(max_bucket_size), F.max(F.length("rest")))).alias(
            "crowded"
        ),
    )
    return materialize(buckets.where("crowded").drop("crowded"))


def _compare(probes: DataFrame, entries: DataFrame) -> DataFrame:
    candidates = entries.select(
        *_BUCKET_KEYS, col("rank").alias("match"), col("text").alias("other")
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode and could trigger a broadcast.
    pairs = probes.join(candidates.hint("merge"), list(_BUCKET_KEYS)).where(
        col("match") < col("rank")
    )
    distance = levenshtein("text", "other", MAX_EDITS).alias("distance")
    return pairs.select("rank", "match", distance).where(col("distance") >= 0)
