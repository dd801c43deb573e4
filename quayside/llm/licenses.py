"""Detect short licence notices in text, using fuzzy matching to tolerate typos and OCR errors.

A phrase that allows `k` edits is split into `k + 1` seeds, at least one of which must then match exactly.
A single Aho-Corasick pass finds the seeds of all phrases, and only the few candidate spans around them
are verified with the `regex` library's fuzzy matching. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)

from quayside.llm.batches import map_text_column
from quayside.operators.skew import repartition_if_small

# Words consist of ASCII letters, digits and any non-ASCII bytes. Lowercase A-Z and map non-word bytes to spaces.
NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)


class LicenseNotice(NamedTuple):
    """A phrase that identifies a licence, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common notice phrases. Edit limits are low enough that no phrase can match that of another licence.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("gfdl", "free documentation license", 2),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "into the public domain", 1),
    LicenseNotice("reserved", "all rights reserved", 2),
)

MATCH_SCHEMA = (
    "label: string, phrase: string, edits: int, word: long, start: long, end: long"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Scan each document (doc_id, text) for licence notices and return doc_id, n_words, matches, labels and score.

    Phrases are matched on word boundaries, ignoring ASCII case, punctuation and whitespace. Each match holds
    the notice's label and phrase, the edit distance, the zero-based index of its first word, and its
    [start, end) span in code points of the original text. Exact matches are always reported; a fuzzy match
    is dropped if it overlaps a better or earlier match of the same phrase. labels is a sorted, deduplicated,
    comma-separated list. score is the highest `1 - edits / phrase length`, or 0 if nothing matches.

    Null and empty texts have no words and no matches; long texts are not truncated. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_if_small(docs, "doc_id").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    scanned = map_text_column(
        texts,
        "text",
        _LicenseScanner(notices).scan,
        f"n_words long, matches array<struct<{MATCH_SCHEMA}>>",
    )
    scores = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    score = coalesce(array_max(scores), lit(0.0))
    return scanned.withColumns(
        {"labels": format_match_labels(col("matches")), "score": score}
    )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct labels in an array of matches as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def _words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        normalized = [
            notice._replace(phrase=b" ".join(_words(notice.phrase.encode())).decode())
            for notice in notices
        ]
        if not normalized or not all(
            0 <= notice.max_edits < len(notice.phrase) for notice in normalized
        ):
            raise ValueError(
                "there must be notices, each with more characters than edits"
            )
        self._patterns = {}
        locations_by_seed = defaultdict(list)
        for notice in dict.fromkeys(normalized):
            n_seeds, escaped_phrase = notice.max_edits + 1, regex.escape(notice.phrase)
            self._patterns[notice] = [
                regex.compile(f"(?:{escaped_phrase}){{e<={edits}}}")
                for edits in range(n_seeds)
            ]
            for start, stop in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                locations_by_seed[notice.phrase[start:stop]].append((notice, stop))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = _words(text)
        normalized_text = f" {b' '.join(words).decode(errors='replace')} "
        verified_matches = sorted(
            (start, end, notice, edits)
            for notice, spans in self._candidates(normalized_text).items()
            for edits, start, end in self._verified(normalized_text, notice, spans)
        )
        if not verified_matches:
            return len(words), []
        # Map match offsets to word indexes via the spaces, then to offsets in the original text via its word boundaries.
        space_offsets = np.flatnonzero(_to_code_points(normalized_text) == ord(" "))
        is_word_char = _to_code_points(
            text.translate(NORMALIZATION_TABLE).decode(errors="replace")
        ) != ord(" ")
        word_starts, word_ends = (
            np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        matches = []
        for start, end, notice, edits in verified_matches:
            start_index, end_index = space_offsets.searchsorted(
                [start - 1, end]
            ).tolist()
            matches.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    start_index,
                    word_starts.item(start_index),
                    word_ends.item(end_index - 1),
                )
            )
        return len(words), matches

    def _candidates(
        self, normalized_text: str
    ) -> dict[LicenseNotice, set[tuple[int, int]]]:
        """Return each notice's word-aligned spans whose ends are within `max_edits` of those implied by a seed match."""
        candidates = defaultdict(set)
        for last_char_pos, locations in self._seeds.iter(normalized_text):
            for notice, seed_stop in locations:
                start, tolerance = last_char_pos + 1 - seed_stop, notice.max_edits
                left_bounds, right_bounds = (
                    [
                        pos
                        for pos in range(
                            max(expected_pos - tolerance, 0),
                            expected_pos + tolerance + 1,
                        )
                        if normalized_text[pos : pos + 1] == " "
                    ]
                    for expected_pos in (start - 1, start + len(notice.phrase))
                )
                candidates[notice].update(
                    (left + 1, right)
                    for left in left_bounds
                    for right in right_bounds
                    if left + 1 < right
                )
        return candidates

    def _verified(
        self, normalized_text: str, notice: LicenseNotice, spans: set[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        matched_offsets: set[int] = set()
        for edits, pattern in enumerate(self._patterns[notice]):
            for start, end in sorted(spans):
                if (
                    edits == 0 or matched_offsets.isdisjoint(range(start, end))
                ) and pattern.fullmatch(normalized_text[start:end]):
                    matched_offsets.update(range(start, end))
                    yield edits, start, end
