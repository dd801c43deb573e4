import random
import re
from collections import Counter

import numpy as np
import pytest

from quayside.llm import sketches
from quayside.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
)
from quayside.queries.inputs import read_tables
from tests.helpers import to_multiset, create_df, get_query_plan
from tests.llm.corpus import create_documents_df, generate_prose


def counts(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def with_symbols(text):
    return text.replace(" ", "# ")


def test_metrics_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\r\n",
        "\N{GRINNING FACE}#\t",
        " \n",
        "\x0b",
        "c\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    texts += [
        None,
        " ",
        "x " * 8,
        "x " * 9,
        generate_prose(1, 19),
        generate_prose(1, 20),
        generate_prose(2, 60_000) + " " + generate_prose(2, 9000),
    ]
    texts += [
        f"{generate_prose(3, 15)} {generate_prose(4, n_filler)} {generate_prose(3, 15)}"
        for n_filler in (69, 70)
    ]
    metrics_df = compute_quality_metrics(
        create_documents_df(spark, list(enumerate(texts)))
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert to_multiset(metrics_df.select(*columns)) == to_multiset(
        [(doc_id, *counts(text)) for doc_id, text in enumerate(texts)]
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(metrics_df))


def test_per_source_thresholds_fall_back_to_language_then_corpus(spark, as_if_huge):
    inliers = [(i, generate_prose(i, 80), "en", None) for i in range(500)]
    inliers += [
        (i, with_symbols(generate_prose(i, 80)), "en", "code") for i in range(500, 600)
    ]
    inliers += [
        (i, with_symbols(generate_prose(i, 80)), None, f"small {i % 9}")
        for i in range(600, 700)
    ]
    inliers += [(i, generate_prose(i, 80), "de", None) for i in range(700, 1000)]
    outliers = [
        (1000, with_symbols(generate_prose(0, 80)), "en", None),
        (1001, with_symbols(generate_prose(0, 80)), "en", "tiny"),
        (1002, with_symbols(generate_prose(0, 80)), "rare", "tiny"),
        (1003, generate_prose(0, 80).upper(), "en", "code"),
        (1004, generate_prose(1, 20) + "\nagain" * 5, "de", None),
        (1005, " ".join(map(chr, range(0x4E00, 0x4E40))), "de", None),
        (1006, " ".join(sorted(generate_prose(0, 20).split() * 2)), "de", None),
        (1007, None, None, None),
    ]
    rejected_df = evaluate_quality(
        create_documents_df(spark, inliers + outliers)
    ).where("NOT kept")
    expected = [
        "symbols",
        "symbols",
        "symbols",
        "capitals",
        "duplicate_lines",
        "word_length",
        "stutter",
        "",
    ]
    assert to_multiset(rejected_df.select("doc_id", "outliers")) == to_multiset(
        list(enumerate(expected, 1000))
    )


def test_quality_filter_agrees_with_labels(spark, test_data):
    docs_df, labels_df = read_tables(
        spark, str(test_data / "sf0.01"), "documents", "labels"
    )
    evaluated_df = (
        evaluate_quality(docs_df)
        .join(labels_df, "doc_id")
        .selectExpr("quality", "int(kept) AS kept")
    )
    pass_rates = dict(evaluated_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.93
    assert pass_rates[0] < 0.05


def test_drop_low_quality_evaluates_rows_with_same_id_independently(spark):
    valid_rows = [
        (1, generate_prose(1, 50)),
        (1, generate_prose(1, 50)),
        (None, generate_prose(2, 50)),
    ]
    docs_df = create_documents_df(
        spark, [*valid_rows, (1, "too short"), (None, None), (2, "")]
    )
    result_df = drop_low_quality(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(valid_rows)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = [0.0] * 500 + np.random.default_rng(0).lognormal(0, 4, 2500).tolist()
    input_df = create_df(
        spark,
        "name string, batch int, x double",
        [("a", i % 7, x) for i, x in enumerate([*values, None])],
    )
    merged_df = sketches.merge(
        sketches.build_quantile_sketches(input_df, ["name", "batch"], "x"), ["name"]
    )
    estimates = sketches.estimate_quantiles(
        merged_df, ["name"], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert estimates.n == len(values)
    assert estimates[2:] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)
