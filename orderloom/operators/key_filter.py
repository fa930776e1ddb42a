"""Bloom filter prefiltering for joins whose key set is too large to broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.runtime.sizing import broadcast_threshold

# The filter is a table of 64-bit words. These loads give false positive rates of about 1% and 30% respectively.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 24


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Matching is null-safe and uses all columns of ``keys``. The bit array stays within the broadcast
    threshold. If that is too small to be selective, all rows are returned in the first DataFrame.
    """
    max_words = broadcast_threshold(df.sparkSession) // 8
    key_types_match = df.select(*keys.columns).dtypes == keys.dtypes
    if (
        max_words < 1
        or not key_types_match
        or (key_count := keys.count()) > MAX_KEYS_PER_WORD * max_words
    ):
        return df, df.limit(0)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 18) % min(
        key_count // KEYS_PER_WORD + 1, max_words
    )
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ],
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )
