"""Link 64-bit fingerprints within a small Hamming distance using a hierarchical index in Gray code order.

Adjacent fingerprints in Gray order share many bits. Each small group of them gets a parent node that stores
their common masked bit pattern, and so on up the tree; a node keeps only the bits not covered by its parent.
A search accumulates the Hamming distance as it descends and prunes a subtree once the limit is exceeded.
This is the HA-index of Tang et al. (2015).

Spark distributes the fingerprints into buckets, each with its own index. Two fingerprints that differ in
at most `k` bits must match on at least one of any `k + 1` disjoint bands of bits, so the band values serve
as bucket keys. Oversized buckets are split recursively in the same way on the remaining unmasked bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    shiftrightunsigned,
)

from quayside.llm.batches import (
    Batches,
    chunk_lists,
    list_indices_and_positions,
    rebatch_by_group,
)
from quayside.llm.components import EDGE_SCHEMA, build_star_edges, union_pairs
from quayside.llm.frames import broadcast_if_small
from quayside.storage.scratch import materialize

BUCKET_KEYS = ["mask", "pattern"]
MAX_BUCKET_SIZE = 1 << 16
FANOUT = 4
SEARCH_BATCH_SIZE = 1 << 16


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return a reduced edge set with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be a materialized table with distinct values in its `fingerprint` column.
    """
    # This ensures an oversized bucket has more than `max_distance` unmasked bits, so it can always be split.
    if max_distance < 0 or max_bucket < 1 << max_distance:
        raise ValueError(
            "the distance can't be negative, and a bucket must hold two to its power"
        )
    entries = _assign_buckets(fingerprints, max_distance + 1, max_bucket).repartition(
        *BUCKET_KEYS
    )
    sorted_entries = entries.sortWithinPartitions(
        *BUCKET_KEYS, gray_rank(col("fingerprint"))
    )
    return sorted_entries.mapInArrow(
        partial(_link_within_buckets, max_distance), EDGE_SCHEMA
    )


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit value in reflected Gray code order, starting from the minimum long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(1 << 63)))


def _refine_mask(mask: int, n_bands: int) -> Column:
    """Split the unmasked bits into `n_bands` bands and return an array of `mask` extended with each band."""
    unmasked_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    return array(
        *[
            lit(mask + sum(unmasked_bits[band::n_bands])).cast("long")
            for band in range(n_bands)
        ]
    )


def _assign_buckets(
    fingerprints: DataFrame, n_bands: int, max_bucket: int
) -> DataFrame:
    """Return (mask, pattern, fingerprint) rows where every close pair shares a bucket and no bucket exceeds `max_bucket`."""

    def explode_into_buckets(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded.selectExpr(
            "mask", "fingerprint & mask AS pattern", "fingerprint"
        )

    finalized = []
    entries = explode_into_buckets(fingerprints, _refine_mask(0, n_bands))
    while True:
        oversized_buckets = materialize(
            entries.groupBy(*BUCKET_KEYS).count().filter(f"count > {max_bucket}"),
            "crowded",
        )
        masks = oversized_buckets.agg(collect_set("mask")).first()[0]
        if not masks:
            return reduce(DataFrame.unionByName, finalized, entries)
        oversized_buckets = broadcast_if_small(oversized_buckets)
        finalized.append(entries.join(oversized_buckets, BUCKET_KEYS, "left_anti"))
        refined_masks = map_from_arrays(
            lit(masks), array(*[_refine_mask(mask, n_bands) for mask in masks])
        )
        entries = explode_into_buckets(
            entries.join(oversized_buckets, BUCKET_KEYS, "left_semi"),
            refined_masks[col("mask")],
        )
        entries = materialize(entries.distinct(), "buckets")


class _Level(NamedTuple):
    """The nodes of one tree level, with the child range of each parent node in the level above."""

    own_mask: np.ndarray
    pattern: np.ndarray
    last_entry: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _build_tree_levels(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray
) -> list[_Level]:
    """Build the tree levels bottom-up from the fingerprints, excluding the roots (one per bucket)."""
    levels, sizes = [], bucket_sizes
    and_bits = fingerprints
    or_bits = fingerprints
    last_entry = np.arange(len(fingerprints))
    while sizes.max() > 1:
        starts, stops, sizes = chunk_lists(sizes, FANOUT)
        parent_and_bits = np.bitwise_and.reduceat(and_bits, starts)
        parent_or_bits = np.bitwise_or.reduceat(or_bits, starts)
        own_mask = ~(and_bits ^ or_bits) & np.repeat(
            parent_and_bits ^ parent_or_bits, stops - starts
        )
        levels.append(_Level(own_mask, and_bits, last_entry, starts, stops - starts))
        and_bits = parent_and_bits
        or_bits = parent_or_bits
        last_entry = last_entry[stops - 1]
    return levels


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within `max_distance` bits in each contiguous bucket, in bounded batches."""
    levels = _build_tree_levels(fingerprints, bucket_sizes)
    all_indices = np.arange(len(fingerprints))
    roots = list_indices_and_positions(bucket_sizes)[0]
    stack = (
        [(len(levels) - 1, all_indices, roots, np.zeros(len(all_indices), np.uint8))]
        if levels
        else []
    )
    while stack:
        height, queries, parents, distances = stack.pop()
        level = levels[height]
        search_indices, child_offsets = list_indices_and_positions(
            level.counts[parents]
        )
        queries = queries[search_indices]
        nodes = level.starts[parents][search_indices] + child_offsets
        differing_bits = (
            fingerprints[queries] ^ level.pattern[nodes]
        ) & level.own_mask[nodes]
        distances = distances[search_indices] + np.bitwise_count(differing_bits)
        # Match each fingerprint only against later ones, so that each pair is found once.
        candidates = np.flatnonzero(
            (distances <= max_distance) & (level.last_entry[nodes] > queries)
        )
        for start in range(0, len(candidates), SEARCH_BATCH_SIZE):
            batch = candidates[start : start + SEARCH_BATCH_SIZE]
            if height:
                stack.append(
                    (height - 1, queries[batch], nodes[batch], distances[batch])
                )
            else:
                yield queries[batch], nodes[batch]


def _link_within_buckets(max_distance: int, batches: Batches) -> Batches:
    for entries, bucket_sizes in rebatch_by_group(
        batches, BUCKET_KEYS, SEARCH_BATCH_SIZE
    ):
        fingerprints = entries["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), bucket_sizes, max_distance
        ):
            roots = union_pairs(roots, left, right)
        yield build_star_edges(fingerprints, roots)
