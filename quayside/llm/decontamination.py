"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item and a long document have low Jaccard similarity even if one contains the other, so plain
MinHash would miss the pair. Items are therefore partitioned by shingle count at powers of two, and for
each partition a document is sketched in windows as long as the partition's upper bound. An item then
has at least half as many shingles as a window. If the document contains a fraction `t` of them, at any
positions, each MinHash value of the item matches that of some window with probability greater than
`t / 3`. This determines the number of permutations needed for a given false negative rate.

The corpus is read once and never shuffled: the scan emits only values and shingles that pass a Bloom
filter built from the benchmark. Documents with the same remaining shingles are deduplicated, so a million
copies of a contaminated document or template are searched once. An equi-join on MinHash values generates
candidate pairs, and a second one on shingle text computes exact containment. Values shared by many items,
such as those from a common template, are excluded from the MinHash join, where they would pair each
contaminated document with all of those items.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    count,
    explode,
    row_number,
    sha2,
    size,
    sort_array,
    unhex,
)

from quayside.llm.batches import (
    Batches,
    chunk_lists,
    map_text_column,
    list_indices_and_positions,
    slice_batches,
    to_utf8_bytes,
)
from quayside.llm.bloom import BloomFilter
from quayside.llm.frames import row_key, anti_join_keys
from quayside.operators.skew import repartition_if_small
from quayside.storage.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_RATE = 1e-6

WORD_PATTERN = re.compile(r"\w+")
# Longer windows are sketched by merging the minima of shorter ones.
MAX_DIRECT_WINDOW = 16
# A MinHash value shared by more items than this is treated as a hot key.
MAX_ITEMS_PER_VALUE = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Match documents (doc_id, text) to the benchmark items (item_id, text) they largely contain.

    Returns doc_id, item_id and containment: the fraction of the item's distinct shingles that occur in
    the document, at least `threshold`. There are no false positives, and each pair is missed with
    probability below `miss_rate`. Words are runs of letters and digits; case and punctuation are ignored.

    An item with fewer than `shingle_words` words forms a single shingle, so exclude items that are too
    short to be meaningful. Null texts and texts without words never match, and long texts are not
    truncated. Each row is evaluated independently; rows with the same id, including null, produce one pair
    with their maximum containment. Other columns are ignored, and empty input returns no pairs.
    """
    matches = _find_contaminated_pairs(
        docs, benchmark, shingle_words, threshold, miss_rate
    )
    id_columns = [col("doc.id").alias("doc_id"), col("item.id").alias("item_id")]
    return matches.groupBy(*id_columns).agg(F.max("containment").alias("containment"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return the rows that `find_contamination` does not match, preserving all columns and duplicates."""
    matches = _find_contaminated_pairs(
        docs, benchmark, shingle_words, threshold, miss_rate
    )
    return anti_join_keys(
        docs,
        row_key("doc_id", "text"),
        materialize(matches.selectExpr("doc AS key"), "leaks"),
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
) -> DataFrame:
    if not (shingle_words >= 1 and 0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "shingles need a word at least, and threshold and miss rate must lie between 0 and 1"
        )
    n_permutations = math.ceil(math.log(miss_rate) / math.log(1 - threshold / 3))
    permutations = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(n_permutations)],
        np.uint64,
    )

    items = benchmark.select(
        row_key("item_id", "text").alias("item"), "text"
    ).distinct()
    sketch = partial(_sketch_item, shingle_words, permutations)
    schema = "width int, window long, minhashes array<long>, hashes array<long>, shingles array<string>"
    items = materialize(
        map_text_column(items, "text", sketch, schema).filter("width > 0"), "items"
    )
    candidate_docs = materialize(
        _find_candidate_docs(docs, items, permutations), "suspects"
    )

    doc_shingles = candidate_docs.select(
        "evidence", explode("shingles").alias("shingle")
    ).distinct()
    verified_pairs = (
        candidate_pairs(candidate_docs, items, threshold)
        .join(_explode_items(items, "shingles", "shingle"), "item")
        .join(doc_shingles, ["evidence", "shingle"], "left_semi")
        .groupBy("evidence", "item")
        .agg((count("*") / F.max("n_shingles")).alias("containment"))
        .filter(col("containment") >= threshold)
    )
    return candidate_docs.select("doc", "evidence").join(
        materialize(verified_pairs, "verified"), "evidence"
    )


def candidate_pairs(
    candidate_docs: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return (evidence, item) pairs that share a MinHash value and have enough shingles to reach `threshold`.

    Items with a hot MinHash value are joined on their rarest shingles instead, which has no false negatives.
    """

    def join_on_values(column: str, item_values: DataFrame) -> DataFrame:
        doc_values = candidate_docs.select(
            "evidence", size("shingles").alias("n_held"), explode(column).alias("value")
        )
        # Both sides are materialized, so adaptive query execution can split skewed join partitions.
        pairs = materialize(doc_values.distinct(), "values").join(item_values, "value")
        return pairs.filter(col("n_held") / col("n_shingles") >= threshold).select(
            "evidence", "item"
        )

    item_minhashes = _explode_items(items, "minhashes")
    hot_values = (
        item_minhashes.groupBy("value")
        .count()
        .filter(col("count") > MAX_ITEMS_PER_VALUE)
    )
    if hot_values.isEmpty():
        return join_on_values("minhashes", item_minhashes).distinct()
    skewed_items = (
        item_minhashes.join(materialize(hot_values, "crowded"), "value", "left_semi")
        .select("item")
        .distinct()
    )
    skewed_items = materialize(skewed_items, "templated")
    unskewed_minhashes = _explode_items(
        items.join(skewed_items, "item", "left_anti"), "minhashes"
    )
    rarest_shingles = _select_rarest_shingles(
        items.join(skewed_items, "item", "left_semi"), threshold
    )
    return (
        join_on_values("minhashes", unskewed_minhashes)
        .union(join_on_values("shingles", rarest_shingles))
        .distinct()
    )


def _explode_items(items: DataFrame, column: str, alias: str = "value") -> DataFrame:
    return items.select(
        "item", size("shingles").alias("n_shingles"), explode(column).alias(alias)
    )


def _select_rarest_shingles(items: DataFrame, threshold: float) -> DataFrame:
    """Prefix-filter each item to just enough of its rarest shingles that any match at `threshold` must contain one."""
    shingles = _explode_items(items, "shingles")
    with_counts = shingles.join(
        materialize(shingles.groupBy("value").count(), "frequencies"), "value"
    )
    rarest_first = Window.partitionBy("item").orderBy("count", "value")
    ranked = with_counts.withColumn("n_rarer", row_number().over(rarest_first) - 1)
    return ranked.filter(
        (col("n_shingles") - col("n_rarer")) / col("n_shingles") >= threshold
    )


def _find_candidate_docs(
    docs: DataFrame, items: DataFrame, permutations: np.ndarray
) -> DataFrame:
    """Return documents that may share a MinHash value with an item, along with their candidate values and shingles.

    `evidence` is a digest of those shingles. Documents with the same digest have equal containment for every item.
    """
    # There is at most one partition per shingle width and power of two.
    partitions = dict(
        items.groupBy("width").agg(sort_array(collect_set("window"))).collect()
    )
    bloom_filter = BloomFilter.of(
        items.select(explode(concat("minhashes", "hashes")).alias("key"))
    )
    scan = partial(
        _scan,
        partitions,
        permutations,
        docs.sparkSession.sparkContext.broadcast(bloom_filter.words),
    )
    texts = repartition_if_small(docs, "doc_id").select(
        row_key("doc_id", "text").alias("doc"), to_utf8_bytes("text")
    )
    candidate_docs = texts.mapInArrow(
        scan,
        "doc struct<id: long, content: long>, minhashes array<long>, shingles array<string>",
    )
    return candidate_docs.withColumn(
        "evidence", unhex(sha2(array_join(sort_array("shingles"), ","), 256))
    )


def _words(text: bytes) -> list[str]:
    return WORD_PATTERN.findall(
        text.replace(b"_", b" ").decode(errors="replace").casefold()
    )


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes
    for shift in range(1, width):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
    return hashes


def _sketch_item(shingle_words: int, permutations: np.ndarray, text: bytes) -> tuple:
    words = _words(text)
    if not words:
        return 0, 0, [], [], []
    width = min(shingle_words, len(words))
    shingles = sorted(
        {
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        }
    )
    hashes = np.unique(_hash_shingles(_hash_words(words), width))
    window_size = 1 << len(shingles).bit_length()
    # Offset by the window size so that values from different partitions don't collide.
    minhashes = np.array(
        [(hashes * permutation).min() for permutation in permutations]
    ) + np.uint64(window_size)
    return width, window_size, minhashes.view(np.int64), hashes.view(np.int64), shingles


def _window_minhashes(
    hashes: Sequence[np.ndarray], window_sizes: Sequence[int], permutations: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the MinHash value and document index of every window, for each permutation and window size."""
    window_size = min(window_sizes[0], MAX_DIRECT_WINDOW)
    starts, stops, counts = chunk_lists(
        np.array([len(doc_hashes) for doc_hashes in hashes]), window_size
    )
    # Pad each document's last window with its last shingle.
    window_hashes = np.concatenate(hashes)[
        np.minimum(starts + np.arange(window_size)[:, None], stops - 1)
    ]
    levels = []
    while window_size <= window_sizes[-1]:
        doc_indices = list_indices_and_positions(counts)[0]
        starts, stops, counts = chunk_lists(counts, 2)
        levels.append((window_size, doc_indices, starts, stops - 1))
        window_size *= 2
    for permutation in permutations:
        minima = (window_hashes * permutation).min(axis=0)
        for window_size, doc_indices, left, right in levels:
            if window_size in window_sizes:
                yield minima + np.uint64(window_size), doc_indices
            minima = np.minimum(minima[left], minima[right])


def _scan(
    partitions: Mapping[int, Sequence[int]],
    permutations: np.ndarray,
    filter_words: Broadcast,
    batches: Batches,
) -> Batches:
    bloom_filter = BloomFilter(filter_words.value)
    for batch in slice_batches(batches, "text"):
        words = [_words(text) for text in batch["text"].to_pylist()]
        word_hashes = [_hash_words(doc_words) for doc_words in words]
        minhashes, shingles = defaultdict(set), defaultdict(set)
        for width, window_sizes in partitions.items():
            hashes = [
                _hash_shingles(doc_word_hashes, width)
                for doc_word_hashes in word_hashes
            ]
            for values, doc_indices in _window_minhashes(
                hashes, window_sizes, permutations
            ):
                hits = bloom_filter.find(values)
                for row, value in zip(
                    doc_indices[hits].tolist(), values[hits].view(np.int64).tolist()
                ):
                    minhashes[row].add(value)
            for row in minhashes:
                shingles[row].update(
                    " ".join(words[row][start : start + width])
                    for start in bloom_filter.find(hashes[row])
                )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(pa.array(list(minhashes), pa.int64())),
                "minhashes": pa.array(list(minhashes.values()), pa.list_(pa.int64())),
                "shingles": pa.array(
                    [shingles[row] for row in minhashes], pa.list_(pa.string())
                ),
            }
        )
