"""Test relational operators against brute-force results, with skewed keys, nulls and duplicates."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby, product
from random import Random

import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    least,
    lit,
    md5,
    nullif,
    spark_partition_id,
)

from cupel.operators import sequences
from cupel.operators.bloom import build_bloom_filter, flag_possible_members
from cupel.operators.joins import lookup_join, filter_not_in
from cupel.operators.latest import earliest_per_key, latest_per_key
from cupel.operators.numbering import CHUNK, number_rows, sort_into_chunks
from cupel.operators.shares import exact_quantiles
from tests.support import to_multiset, frame, get_physical_plan, records

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("target", "expected"),
    [(["a", "a"], ["z", "z"]), (["a", None], []), ([], ["a", "z", "z", None])],
    ids=["ordinary target", "null in the target", "empty target"],
)
def test_filter_not_in_follows_sql_null_semantics(spark, target, expected):
    df = frame(spark, zip(["a", "z", "z", None]), "id string")
    result_df = filter_not_in(df, frame(spark, zip(target), "id string"), "id")
    assert to_multiset(result_df) == Counter(zip(expected))


def test_filter_not_in_does_not_broadcast_large_target(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    ids_df = spark.range(100).select(nullif("id", lit(-1)).alias("id"))
    assert "Broadcast" not in get_physical_plan(
        filter_not_in(ids_df, ids_df.where("id > 5"), "id")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_join_uses_skew_join_against_aggregate(spark, configure, how):
    configure(
        NO_BROADCAST_SETTINGS
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], how)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_latest_and_earliest_per_key_preserve_full_rows_and_nulls(spark):
    versions = [("a", 1, "x"), ("a", 2, None), (None, 1, "y")]
    df = frame(spark, versions, "k string, t int, v string")
    latest_df = latest_per_key(df, ["k"], ["t"], n=count("*"))
    assert to_multiset(latest_df) == Counter([("a", 2, None, 2), (None, 1, "y", 1)])
    assert to_multiset(earliest_per_key(df, ["k"], ["t"])) == Counter(
        [("a", 1, "x"), (None, 1, "y")]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, configure, partitions
):
    configure(NO_COALESCE_SETTINGS)
    values = Random(0).choices(
        ["hot"] * 10 + [None, "", "é", "😀", "ｚ", *"abcdefgh"], k=500
    )
    df = frame(spark, zip(values), "value string").repartition(partitions)
    numbered_df = number_rows(df, [asc_nulls_last("value")], "number", after=2**40)
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert to_multiset(numbered_df) == Counter(
        (v, n) for n, v in enumerate(sorted_values, 2**40 + 1)
    )


def test_numbering_distributes_duplicate_rows_across_tasks(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    df = spark.range(0, 4000, 1, 8).select(least("id", lit(0)).alias("value"))
    chunk_counts = records(sort_into_chunks(df, ["value"]).groupBy(CHUNK).count())
    assert max(row["count"] for row in chunk_counts) <= 1500


@pytest.fixture(scope="module")
def events():
    rng = Random(2)
    keys = rng.choices(["hot"] * 20 + [None] * 10 + list("abcdefghijklmnopqrst"), k=600)
    return [(key, position, rng.randrange(50)) for position, key in enumerate(keys)]


@pytest.mark.parametrize("hot_key_rows", [1, 60, 10_000])
def test_window_measures_are_independent_of_hot_key_threshold(
    spark, configure, events, hot_key_rows
):
    configure({sequences.HOT_KEY_SETTING: str(hot_key_rows)})
    measure_names = ("previous", "following", "sum_before", "max_before", "min_before")
    measures = {name: getattr(sequences, name)(col("value")) for name in measure_names}
    df = frame(spark, events, "key string, place int, value int").repartition(3)

    expected = Counter()
    for key, position, value in events:
        preceding = [v for k, p, v in events if k == key and p < position]
        following = [v for k, p, v in events if k == key and p > position]
        lag_lead = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        max_min = (max(preceding, default=None), min(preceding, default=None))
        expected[key, position, value, *lag_lead, sum(preceding), *max_min] += 1
    assert (
        to_multiset(sequences.with_window_measures(df, ["key"], ["place"], **measures))
        == expected
    )


def test_chained_window_measures_use_only_filtered_rows(spark):
    values = [0] * 200 + [1, 0, 0, 2] + [3] * 200 + [0]
    df = frame(
        spark, ((1, *row) for row in enumerate(values)), "key int, place int, value int"
    )
    runs = (
        sequences.KeyedSequences.of(df, ["key"], ["place"])
        .add(before=sequences.previous(col("value")))
        .where(~col("value").eqNullSafe(col("before")))
        .add(number=sequences.sum_before(lit(1)), end=sequences.following(col("place")))
    )
    run_starts = [0, *accumulate(len(list(run)) for _, run in groupby(values))][:-1]
    expected = zip(run_starts, range(len(run_starts)), [*run_starts[1:], None])
    assert to_multiset(runs.frame().select("place", "number", "end")) == Counter(
        expected
    )


def test_window_measures_distribute_duplicate_rows_across_tasks(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    df = spark.range(8000).selectExpr("'hot' AS key", "0 AS place")
    counted_df = sequences.with_window_measures(
        df, ["key"], ["place"], n=sequences.sum_before(lit(1))
    )
    actual = records(counted_df.select("n", spark_partition_id().alias("task")))
    assert sorted(row["n"] for row in actual) == list(range(8000))
    assert max(Counter(row["task"] for row in actual).values()) < 5000


def test_quantiles_are_exact(spark, events):
    rng = Random(7)
    group_sizes = (999, 1000, 1001, 30_000)
    events = events + [
        (f"{n}", 0, rng.randrange(-n, n)) for n in group_sizes for _ in range(n)
    ]
    df = frame(spark, events, "key string, place int, value int").repartition(9)
    quantiles = {"half": Fraction(1, 2), "most": Fraction(19, 20), "all": Fraction(1)}
    actual = records(exact_quantiles(df, ["key"], "value", **quantiles))
    assert len(actual) == len({key for key, _, _ in events})
    for row, (name, probability) in product(actual, quantiles.items()):
        values = sorted(value for key, _, value in events if key == row["key"])
        assert row[name] == values[math.ceil(probability * len(values)) - 1]


@pytest.mark.parametrize("members", [0, 3, 20_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, members):
    keys_df = spark.range(40_000).select(
        "id", md5(col("id").cast("string")).alias("key")
    )
    is_member = col("id") < members
    bloom_filter = build_bloom_filter(keys_df.where(is_member), "key")
    flagged_df = flag_possible_members(keys_df, "key", bloom_filter, "maybe")
    assert flagged_df.where(is_member & col("maybe")).count() == members
    assert flagged_df.where(~is_member & col("maybe")).count() <= (
        400 if members else 0
    )
