import random
import re
from itertools import combinations_with_replacement

import pytest

from quayside.llm.licenses import LicenseNotice, scan_licenses
from tests.helpers import to_multiset
from tests.llm.corpus import create_documents_df, generate_prose

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_matches(text, notice):
    words = list(WORD_PATTERN.finditer(text.encode().lower().decode()))
    candidates = []
    for first, last in combinations_with_replacement(range(len(words)), 2):
        ngram = " ".join(word[0] for word in words[first : last + 1])
        if abs(len(ngram) - len(notice.phrase)) <= notice.max_edits:
            candidates.append((edit_distance(ngram, notice.phrase), first, last))
    matched_positions = set()
    for edits, first, last in sorted(candidates):
        if edits == 0 or (
            edits <= notice.max_edits
            and matched_positions.isdisjoint(range(first, last + 1))
        ):
            matched_positions.update(range(first, last + 1))
            yield notice.label, notice.phrase, edits, first, words[
                first
            ].start(), words[last].end()


def test_fuzzy_matches_agree_with_brute_force(spark):
    notices = [
        LicenseNotice("a", "all rights reserved", 3),
        LicenseNotice("b", "cc by"),
    ]
    notices += [LicenseNotice("c", "ab ab", 1), LicenseNotice("d", "é b", 1)]
    rng = random.Random(0)

    def generate_noisy_notice():
        # Add synthetic OCR errors to a random notice.
        chars = list(rng.choice(notices).phrase)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", " ", "é", "A", "b", "\N{GRINNING FACE}", ",\n"]
            )
        return "".join(chars)

    texts = [
        rng.choice([" ", "-", ". ", ""]).join(generate_noisy_notice() for _ in range(4))
        for _ in range(1500)
    ]
    actual = dict(
        scan_licenses(create_documents_df(spark, list(enumerate(texts))), notices)
        .select("doc_id", "matches")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert to_multiset(actual[doc_id]) == to_multiset(
            [match for notice in notices for match in brute_force_matches(text, notice)]
        ), text


def test_default_notices_produce_expected_labels_and_scores(spark):
    # Synthetic documents with license notices.
    cases = [
        (1, "Licensed under CC BY-NC 4.0.", 7, "cc-by,cc-by-nc", 1.0),
        (2, "Al1 rights reservd", 3, "reserved", 1 - 2 / 19),
        (
            3,
            generate_prose(0, 200_000) + " GNU General Pub1ic\nLicence",
            200_004,
            "gpl",
            1 - 2 / 22,
        ),
        (4, "acc bye, a permit license", 5, "", 0.0),
        (5, "", 0, "", 0.0),
        *[(None, None, 0, "", 0.0)] * 2,
    ]
    result_df = scan_licenses(create_documents_df(spark, [case[:2] for case in cases]))
    assert to_multiset(result_df.drop("matches")) == to_multiset(
        [(case[0], *case[2:]) for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_phrase_must_be_longer_than_max_edits(spark):
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [LicenseNotice("a", "(c)", 1)])
