"""Bloom-filtered anti join that avoids shuffling most retained rows, for tables with large text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Maximum number of 64-bit words in the filter table. At ten million keys, the false positive rate is 1 in 16.
BLOOM_FILTER_WORDS = 1 << 20
BITS_PER_KEY = 4


def bloom_anti_join(df: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Anti join `df` with the materialized `excluded_keys`, joining only the rows that pass a Bloom filter.

    The filter is broadcast. Its size is bounded, so more keys only make it less selective. `df` is scanned twice.
    """
    if excluded_keys.isEmpty():
        return df
    word_index = expr(f"xxhash64({key}) & {BLOOM_FILTER_WORDS - 1}")
    bitmask = " | ".join(
        f"shiftleft(1L, hash({seed}, {key}) & 63)" for seed in range(BITS_PER_KEY)
    )
    bloom_filter = excluded_keys.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = expr(f"((_bits | {bitmask}) = _bits) IS TRUE")
    false_positives = probed.filter(might_contain).join(excluded_keys, key, "left_anti")
    return (
        probed.filter(~might_contain)
        .unionByName(false_positives)
        .drop("_word", "_bits")
    )
