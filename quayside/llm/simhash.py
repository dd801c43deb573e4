"""Group near-duplicate documents using SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so exact duplicates add nothing to its cost.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lower, lpad

from quayside.llm.batches import map_text_column
from quayside.llm.components import connected_components
from quayside.llm.frames import first_key, filter_and_deduplicate, row_key
from quayside.llm.gray_index import link_fingerprints
from quayside.operators.skew import repartition_if_small
from quayside.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
HASH_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, the hex fingerprint and component_id for each document (doc_id, text).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the
    XXH64 hashes of more than half the shingles, including duplicates. Documents are linked if the Hamming
    distance between their fingerprints is at most `max_distance`, and component_id is the smallest doc_id
    in the connected component. The search misses no links.

    A text with fewer than `shingle_words` words forms a single shingle. Null and blank texts have a zero
    fingerprint and are linked as usual; long texts are not truncated. Rows with duplicate ids are each grouped
    by their own text, and duplicate rows are preserved. component_id is null only if every id in the group
    is null. Other columns are ignored, and empty input returns no rows.
    """
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        col("key.id").alias("doc_id"),
        hex_fingerprint,
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `group_near_duplicates` group, preserving all columns."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    dedup_decisions = grouped.groupBy("key", expr("key = first").alias("stays")).agg(
        count("*").alias("repeats")
    )
    return filter_and_deduplicate(
        docs, row_key("doc_id", "text"), materialize(dedup_decisions, "duplicates")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and key, along with the smallest key in its near-duplicate group."""
    if shingle_words < 1:
        raise ValueError("shingles need a word at least")
    texts = repartition_if_small(docs, "doc_id").select(
        row_key("doc_id", "text").alias("key"), "text"
    )
    fingerprints = map_text_column(
        texts, "text", partial(_compute_simhash, shingle_words), "fingerprint long"
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_key("key").alias("first")),
        "distinct",
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )

    # Only linked fingerprints are joined on root. A very large group skews these joins, but adaptive
    # query execution can split the skewed partitions because both sides are materialized.
    members = components.union(
        components.selectExpr("root AS node", "root").distinct()
    ).withColumnRenamed("node", "fingerprint")
    canonical_keys = (
        members.join(distinct_fingerprints, "fingerprint")
        .groupBy("root")
        .agg(first_key("first").alias("group_first"))
    )
    linked_fingerprints = members.join(materialize(canonical_keys, "groups"), "root")
    canonical_key = coalesce("group_first", "first").alias("first")
    labels = distinct_fingerprints.join(
        linked_fingerprints, "fingerprint", "left"
    ).select("fingerprint", canonical_key)
    return fingerprints.join(materialize(labels, "labels"), "fingerprint")


def _compute_simhash(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item(),)
