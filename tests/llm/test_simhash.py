import random

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayside.llm.batches import rebatch_by_group
from quayside.llm.components import EDGE_SCHEMA, connected_components
from quayside.llm.gray_index import find_close_pairs, gray_rank, link_fingerprints
from quayside.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.helpers import to_multiset, create_df, session_settings
from tests.llm.corpus import create_documents_df, generate_prose


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_near_duplicate_groups_match_brute_force(spark, as_if_huge):
    texts = [
        f"{generate_prose(seed, 400)} {generate_prose(-seed, suffix_len)}"
        for seed in range(1, 5)
        for suffix_len in range(20)
    ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "two words",
        "É a b",
        "é a b",
        "a\xa0b c d",
        generate_prose(9, 40_000),
    ]
    docs = [
        *enumerate(texts, -5),
        (None, texts[0]),
        (None, "no id"),
        (7, "a second text"),
        (-5, texts[0]),
    ]
    fingerprints = [reference_simhash(text) for _, text in docs]
    components = reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        ids = [
            doc_id
            for (doc_id, _), other in zip(docs, fingerprints)
            if other in components[fingerprint] and doc_id is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    ]
    assert to_multiset(
        group_near_duplicates(create_documents_df(spark, docs))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_prose(seed, 100) for seed in range(3))
    retained_rows = [(1, first), (1, second), (None, third), (4, None)]
    docs_df = create_documents_df(
        spark,
        [
            *retained_rows,
            (1, first),
            (2, first.replace(" ", "\t")),
            (None, second),
            (None, third),
            (5, ""),
        ],
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(retained_rows)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(0)
    values = list(
        {
            sum(1 << bit for bit in rng.sample(range(0, 64, 3), 6)) - 2**63
            for _ in range(500)
        }
    )
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in values]
    )
    edges = link_fingerprints(fingerprints_df, max_distance=2, max_bucket=60).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, brute_force_hamming_pairs(values, 2))


@given(
    st.lists(
        st.lists(st.integers(0, 255), min_size=1, max_size=70), min_size=1, max_size=4
    ),
    st.integers(0, 4),
)
def test_close_pairs_match_brute_force_within_each_bucket(buckets, max_distance):
    entries = [
        (bucket_id, value << 56)
        for bucket_id, bucket in enumerate(buckets)
        for value in bucket
    ]
    values = np.array([value for _, value in entries], np.uint64)
    sizes = np.array(list(map(len, buckets)))
    pairs = [
        pair
        for left, right in find_close_pairs(values, sizes, max_distance)
        for pair in zip(left, right)
    ]
    assert sorted(pairs) == [
        (left, right)
        for left, (left_bucket, a) in enumerate(entries)
        for right, (right_bucket, b) in enumerate(entries)
        if left < right
        and left_bucket == right_bucket
        and (a ^ b).bit_count() <= max_distance
    ]


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes = (
        spark.range(64)
        .selectExpr("shiftleft(id, 58) AS code")
        .orderBy(gray_rank(col("code")))
        .collect()
    )
    assert [row.code % 2**64 >> 58 for row in codes] == [
        rank ^ rank >> 1 for rank in range(64)
    ]


def test_connected_components_merges_chain_across_partitions(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges_df = create_df(
        spark, EDGE_SCHEMA, [*zip(chain, chain[1:]), (200, 201), (201, 200), (300, 300)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_multiset(connected_components(edges_df)) == to_multiset(
            [*[(node, 0) for node in range(1, 100)], (201, 200)]
        )


def test_rebatching_does_not_split_groups():
    keys = [key for key in range(12) for _ in range(key)]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=4)
    rebatched = list(rebatch_by_group(iter(batches), ["key"], size=6))
    assert len(rebatched) > 5
    assert [size for _, sizes in rebatched for size in sizes] == list(range(1, 12))
    assert [key for batch, _ in rebatched for key in batch["key"].to_pylist()] == keys
