"""A fixed-size Bloom filter that drops most unmatched rows before a join's shuffle.

There are no false negatives. The false positive rate grows with the number of keys; once the filter is
saturated, the downstream join shuffles every row, as it would without the filter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, which bounds the broadcast size.
BLOOM_FILTER_WORDS = 1 << 19


def _word_index(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 12).bitwiseAND(BLOOM_FILTER_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    first_bit, second_bit = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6)
    )
    one = F.lit(1).cast("long")
    return F.call_function("shiftleft", one, first_bit).bitwiseOR(
        F.call_function("shiftleft", one, second_bit)
    )


def _aggregate_filter_words(df: DataFrame, key_hash: Column) -> DataFrame:
    return df.groupBy(_word_index(key_hash).alias("sieve_word")).agg(
        F.bit_or(_bit_mask(key_hash)).alias("sieve_bits")
    )


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, key_cols: list[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row whose key is in ``keys_df`` and for a few false positives."""
    key_hash = F.xxhash64(*key_cols)
    joined_df = df.join(
        F.broadcast(_aggregate_filter_words(keys_df, key_hash)),
        _word_index(key_hash) == F.col("sieve_word"),
        "left",
    )
    might_match = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(
        _bit_mask(key_hash)
    ) == _bit_mask(key_hash)
    return joined_df.select(*df.columns, might_match.alias(flag_col))


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return every row whose key is in ``keys_df``, plus a few false positives."""
    return (
        with_bloom_flag(df, keys_df, key_cols, "sieve_passed")
        .filter("sieve_passed")
        .drop("sieve_passed")
    )


def build_bloom_filter(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes, for ``might_contain`` to probe inside tasks."""
    nonzero_words = _aggregate_filter_words(df, F.col(hash_col)).toArrow()
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.uint64)
    bloom_filter[nonzero_words["sieve_word"].to_numpy()] = (
        nonzero_words["sieve_bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that may be in the filter."""
    words = bloom_filter[
        (hashes >> np.uint64(12)).view(np.int64) & (BLOOM_FILTER_WORDS - 1)
    ]
    offset_mask = np.uint64(63)
    return (words >> (hashes & offset_mask)) & (
        words >> (hashes >> np.uint64(6) & offset_mask)
    ) & np.uint64(1) == 1
