"""Quality filtering with adaptive thresholds per language and source. Everything runs in the JVM.

Text metrics are computed once. The derived signals are aggregated into mergeable quantile sketches per
language and source, and outliers are detected with each group's interquartile range (IQR). Unlike a fixed
percentile cutoff, this rejects nothing from a clean source and tolerates up to 25% low-quality documents
without widening the thresholds. Sketches can be persisted and merged with those of later batches.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.functions.evaluation import evaluate_once
from quayside.llm import sketches
from quayside.llm.frames import (
    broadcast_if_small,
    let,
    row_key,
    text_hash,
    anti_join_keys,
)
from quayside.operators.skew import repartition_if_small
from quayside.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# Base rules, applied to every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Must be a power of two, because window hashes are built by repeatedly doubling the window length.
WINDOW_WORDS = 8

GROUP_KEYS = ("lang", "source")


class Signal(NamedTuple):
    """A ratio of text metrics as a SQL expression. `margin` is the minimum distance from a quartile to its threshold."""

    ratio: str
    margin: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", margin=2.0, two_sided=True),
    "symbols": Signal("n_symbols / n_words", margin=0.25),
    "capitals": Signal("n_capitals / word_chars", margin=0.25),
    "duplicate_lines": Signal("n_dup_lines / n_lines", margin=0.5),
    "stutter": Signal("n_stutters / n_words", margin=0.25),
}


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings. Thresholds lie `spread` interquartile ranges outside the quartiles.

    A source with fewer than `min_group_docs` documents in a language falls back to the language-level
    thresholds, and a language with too few documents falls back to the corpus-level thresholds.
    """

    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)
    spread: float = 4.0
    min_group_docs: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `compute_quality_metrics` metrics, outliers and kept for each document (doc_id, text, lang, source).

    outliers is a comma-separated list of the signals outside their thresholds. A document is kept if it has
    no outliers and passes the base rules. Documents that fail the base rules are excluded from threshold fitting.

    Null and empty texts have no words and fail the base rules; long texts are not truncated. A null
    language or source forms its own group, and thresholds are inclusive. Rows with null or duplicate
    ids are each evaluated on their own text, and duplicate rows are counted every time. Other
    columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns and duplicate rows."""
    rejected_keys = materialize(
        _apply_quality_rules(docs, rules).filter("NOT kept").select("key"), "rejected"
    )
    return anti_join_keys(docs, row_key("doc_id", "text", *GROUP_KEYS), rejected_keys)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = materialize(compute_quality_metrics(docs), "measures")
    thresholds = materialize(
        fit_thresholds(sketch_signals(metrics, rules), rules), "thresholds"
    )
    return apply_thresholds(metrics, thresholds, rules)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the quality rules, plus the base_failed flag.

    Words are delimited by ASCII whitespace. n_lines counts non-blank lines, and n_dup_lines counts
    those that duplicate an earlier line. n_repeat_words counts the words covered by sliding windows of
    `WINDOW_WORDS` words that occur more than once in the text; windows are compared by 64-bit hash.
    n_stutters counts the words that repeat the preceding word.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = (
        repartition_if_small(docs, "doc_id")
        .select(
            row_key("doc_id", "text", *GROUP_KEYS).alias("key"),
            *[col(name).cast("string").alias(name) for name in GROUP_KEYS],
            coalesce(text.cast("string"), lit("")).alias("text"),
        )
        .withColumn(
            "words", evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0))
        )
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
    )
    metric_exprs = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_words_in_repeated_windows),
        "n_lines": size(lines),
        "n_stutters": size(
            F.filter(words, lambda word, index: word == get(words, index - 1))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    metrics = tokenized.select(
        "key",
        *GROUP_KEYS,
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.selectExpr("key.id AS doc_id", "*", f"{base_failed} AS base_failed")


def _window_hashes(words: Column) -> Column:
    def merge_adjacent_windows(length: int, windows: Column) -> Column:
        n = greatest(size(windows) - length, lit(0))
        return zip_with(
            F.slice(windows, 1, n),
            F.slice(windows, length + 1, n),
            lambda a, b: xxhash64(a, b),
        )

    hashes = words
    for power in range(WINDOW_WORDS.bit_length() - 1):
        hashes = let(hashes, partial(merge_adjacent_windows, 1 << power))
    return hashes


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    def find_repeated_window_starts(windows: Column) -> Column:
        def has_adjacent_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(windows, index - 1)["hash"], get(windows, index + 1)["hash"]
            )

        return sort_array(F.filter(windows, has_adjacent_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(word_counts, lit(0), lambda total, n: total + n)

    windows = sort_array(
        transform(
            hashes,
            lambda value, index: struct(value.alias("hash"), index.alias("start")),
        )
    )
    has_duplicates = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_duplicates,
        let(let(windows, find_repeated_window_starts), count_covered_words),
    ).otherwise(0)


def _signal_value(signal: Signal) -> Column:
    return when(~col("base_failed"), F.expr(signal.ratio))


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build one quantile sketch per language, source and signal."""
    signal_map = create_map(
        *[
            part
            for name, signal in rules.signals.items()
            for part in (lit(name), _signal_value(signal))
        ]
    )
    signals = metrics.select(*GROUP_KEYS, explode(signal_map).alias("signal", "value"))
    return sketches.build_quantile_sketches(signals, [*GROUP_KEYS, "signal"], "value")


def fit_thresholds(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each signal's (low, high) bounds per language and source from the sketches of one or more batches."""
    scope = inline(
        array(
            *[
                struct(
                    lit(depth).alias("depth"),
                    (text_hash(*GROUP_KEYS[:depth]) if depth else lit(0)).alias(
                        "scope"
                    ),
                )
                for depth in range(len(GROUP_KEYS) + 1)
            ]
        )
    )
    keys = ["depth", "scope", "signal"]
    merged = sketches.merge(signal_sketches.select("*", scope), keys)
    quartiles = sketches.estimate_quantiles(merged, keys, q1=0.25, q3=0.75).filter(
        f"depth = 0 OR n >= {rules.min_group_docs}"
    )

    def get_most_specific_bounds(name: str, signal: Signal) -> Column:
        distance = greatest(rules.spread * (col("q3") - col("q1")), lit(signal.margin))
        low = col("q1") - distance if signal.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (col("q3") + distance).alias("high"))
        return max_by(bounds, when(col("signal") == name, col("depth"))).alias(name)

    group_quartiles = (
        signal_sketches.select(*GROUP_KEYS)
        .distinct()
        .select("*", scope)
        .join(quartiles, ["depth", "scope"])
    )
    return group_quartiles.groupBy(*GROUP_KEYS).agg(
        *[
            get_most_specific_bounds(name, signal)
            for name, signal in rules.signals.items()
        ]
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Join stored thresholds and add the outliers and kept columns. Groups without thresholds use only the base rules."""
    ranges = thresholds.select(
        text_hash(*GROUP_KEYS).alias("group"), struct(*rules.signals).alias("ranges")
    )
    outlier_labels = [
        when(
            ~_signal_value(signal).between(
                col("ranges")[name]["low"], col("ranges")[name]["high"]
            ),
            name,
        )
        for name, signal in rules.signals.items()
    ]
    return (
        metrics.join(
            broadcast_if_small(ranges), text_hash(*GROUP_KEYS) == col("group"), "left"
        )
        .select(*metrics.columns, concat_ws(",", *outlier_labels).alias("outliers"))
        .withColumn("kept", F.expr("NOT base_failed AND outliers = ''"))
    )
