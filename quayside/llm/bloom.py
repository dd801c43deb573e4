"""A Bloom filter, built with Spark and probed with NumPy in tasks, that prunes non-matching keys before a join."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

NUM_HASHES = 6
BITS_PER_KEY = 64
# Cap the filter at 32 MB. Beyond four million keys, the false positive rate rises instead.
MAX_BITS = 1 << 28


class BloomFilter(NamedTuple):
    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter from the 64-bit hashes in the `key` column."""
        n_bits = min(BITS_PER_KEY << keys_df.count().bit_length(), MAX_BITS)
        low = "(key & 4294967295)"
        high = "(shiftrightunsigned(key, 32) | 1)"
        bit_indices = array(
            *[
                expr(f"({low} + {probe} * {high}) & {n_bits - 1}")
                for probe in range(NUM_HASHES)
            ]
        )
        nonzero_words = (
            keys_df.select(explode(bit_indices).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter. There are no false negatives."""
        keys = keys.view(np.int64)
        candidates = np.flatnonzero(self._is_set(keys))
        for probe in range(1, NUM_HASHES):
            candidate_keys = keys[candidates]
            candidates = candidates[
                self._is_set(candidate_keys + probe * (candidate_keys >> 32 | 1))
            ]
        return candidates

    def _is_set(self, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self.words[bit_indices >> 6 & len(self.words) - 1] >> (bit_indices & 63) & 1
            == 1
        )
