"""A distributed Bloom filter, stored as a table of 64-bit words to scale beyond one machine.

All bits for a key fall in one word, so building the filter is an aggregation and probing is a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cupel.operators.joins import lookup_join
from cupel.schemas import LONG, schema_of

BLOOM_FILTER_SCHEMA = schema_of(word=LONG, bits=LONG, words=LONG)

# These settings give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 6


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from the non-null values of `key`, sized by their distinct count."""
    non_null_df = df.where(col(key).isNotNull())
    num_words = (
        non_null_df.agg(approx_count_distinct(key)).first()[0] // _KEYS_PER_WORD + 1
    )
    bloom_df = non_null_df.groupBy(_word_index(key, num_words)).agg(
        bit_or(_bit_mask(key)).alias("bits")
    )
    return bloom_df.withColumn("words", lit(num_words).cast("long"))


def flag_possible_members(
    df: DataFrame, key: str, bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if `key` is definitely not in the filter."""
    first_row = bloom_df.select("words").first()
    indexed_df = df.select("*", _word_index(key, first_row.words if first_row else 1))
    joined_df = lookup_join(indexed_df, bloom_df.select("word", "bits"), ["word"])
    all_bits_set = col("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    return joined_df.select(*df.columns, all_bits_set.alias(flag_col))


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words)).alias("word")


def _bit_mask(key: str) -> Column:
    key_hash = xxhash64(lit("bits"), key)
    positions = (
        pmod(shiftright(key_hash, 6 * n), lit(64)) for n in range(_BITS_SET_PER_KEY)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
