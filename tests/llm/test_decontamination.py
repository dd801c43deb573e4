import re

import numpy as np
import pytest

from quayside.llm import decontamination
from quayside.llm.bloom import BloomFilter
from quayside.llm.decontamination import (
    candidate_pairs,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import create_documents_df, generate_prose, table

BENCHMARK_SCHEMA = "item_id long, text string"


def containment(doc, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").casefold()) for text in (doc, item)
    )
    shingle_size = min(5, len(item_words))
    doc_shingles, item_shingles = (
        set(zip(*[words[offset:] for offset in range(shingle_size)]))
        for words in (doc_words, item_words)
    )
    return (
        len(doc_shingles & item_shingles) / len(item_shingles) if item_shingles else 0
    )


def test_contamination_matches_brute_force_comparison(spark, as_if_huge):
    items = [
        (n, generate_prose(f"item {n}", n)) for n in (3, 5, 6, 12, 19, 20, 36, 70, 300)
    ]
    docs = []
    for n, item in items:
        words = item.split()
        variants = [
            item,
            f"{generate_prose(n, 9000)} ({item.upper()}), {generate_prose(-n, 50)}",
            " ".join([*words[: n // 2], "changed", *words[n // 2 + 1 :]]),
            " ".join([*words[n // 2 :], generate_prose(n, 400), *words[: n // 2 + 4]]),
            " ".join([generate_prose(n, 30), *words[: -(-n * 5 // 6)]]),
            " ".join(words[: n // 2]),
        ]
        docs += [(100 * n + i, text) for i, text in enumerate(variants)]
    docs += [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, items[4][1]),
        docs[0],
        (docs[0][0], "another text"),
    ]
    items += [(1, None), (2, " "), (None, items[5][1]), items[3]]

    pairs = {
        (doc_id, item_id, containment(doc, item))
        for doc_id, doc in docs
        for item_id, item in items
    }
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    assert any(0.8 <= score < 1 for *_, score in expected)
    assert to_multiset(
        find_contamination(
            create_documents_df(spark, docs), table(spark, BENCHMARK_SCHEMA, items)
        )
    ) == to_multiset(expected)


@pytest.fixture
def n_candidates(monkeypatch):
    """Return a list that records the number of pairs produced by each `candidate_pairs` call."""
    counts = []

    def candidate_pairs_spy(*args):
        pairs_df = candidate_pairs(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(decontamination, "candidate_pairs", candidate_pairs_spy)
    return counts


def test_shared_template_matches_only_the_leaked_item(spark, n_candidates):
    template = generate_prose("template", 20)
    items = [(i, f"{template} {generate_prose(f'item {i}', 20)}") for i in range(100)]
    clean_docs = [(i, f"{generate_prose(i, 10 + i)} {template}") for i in range(200)]
    contaminated_docs = [
        (i, f"{generate_prose(i, i)} {items[7][1]}") for i in range(200, 400)
    ]

    matches_df = find_contamination(
        create_documents_df(spark, clean_docs + contaminated_docs),
        table(spark, BENCHMARK_SCHEMA, items),
    )
    assert to_multiset(matches_df) == to_multiset(
        [(doc_id, 7, 1.0) for doc_id, _ in contaminated_docs]
    )
    assert 0 < n_candidates[0] <= len(items)


def test_avoids_cartesian_product_when_all_templated_items_leak(
    spark, as_if_huge, n_candidates
):
    template = generate_prose("template", 24)
    items = [
        (i, f"{template} q{i} {generate_prose(f'item {i}', 19)}") for i in range(90)
    ] + [(90, generate_prose("plain", 44))]
    # Each item has 40 shingles: dropping eight words puts containment exactly at the threshold, nine below it.
    docs = [
        (i, " ".join([generate_prose(i, 30), *item.split()[: 44 - (0, 8, 9)[i % 3]]]))
        for i, item in items
    ]

    pairs = [
        (doc_id, item_id, containment(doc, item))
        for doc_id, doc in docs
        for item_id, item in items
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    assert {score for *_, score in expected} == {0.8, 1.0}
    assert to_multiset(
        find_contamination(
            create_documents_df(spark, docs), table(spark, BENCHMARK_SCHEMA, items)
        )
    ) == to_multiset(expected)
    assert n_candidates[0] <= len(docs)


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    item = generate_prose("item", 30)
    clean_text = generate_prose("clean", 100)
    clean_docs = [
        (1, clean_text),
        (2, clean_text),
        (2, clean_text),
        (None, clean_text),
        (3, None),
    ]
    docs_df = create_documents_df(
        spark, [*clean_docs, (1, f"{clean_text} {item}"), (None, item)]
    )
    result_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(clean_docs)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "some item")]), ([(1, "some text")], [])]
)
def test_empty_input_returns_no_matches(spark, docs, items):
    assert find_contamination(
        create_documents_df(spark, docs), create_df(spark, BENCHMARK_SCHEMA, items)
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    bloom_filter = BloomFilter.of(
        create_df(spark, "key long", [(key,) for key in keys[:2000].tolist()])
    )
    hit_indices = bloom_filter.find(keys)
    assert list(hit_indices[:2000]) == list(range(2000))
    assert len(hit_indices) < 2005
