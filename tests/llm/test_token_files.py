from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.errors import WriteConflictError
from quayside.llm import direct_codes, tokenizing
from quayside.llm.token_files import write_token_files
from tests.helpers import find_files, create_df
from tests.llm.corpus import create_documents_df, generate_prose

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ e\u0301\xa0x \x01 a\x01 <|endoftext|> 12 \N{GRINNING FACE}",
]


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def make_code_reader(encoded, read_sizes=None):
    def read(n_bytes, offset):
        if read_sizes is not None:
            read_sizes.append(n_bytes)
        return encoded[offset : offset + n_bytes]

    return direct_codes.DirectAccessCodes(read)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_in_order(spark, folder, tokenizers, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 250_000 if by_word else 5000),
        *[generate_prose(seed, seed) for seed in range(200)],
    ]
    docs = [(None, "no id"), *enumerate(texts, -3), (900, "twice"), (900, "twice")]
    tokenizer = Tokenizer.from_file(str(tokenizers / name))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in docs
    ]

    options = {
        "by_word": by_word,
        "text_bytes_per_file": sum(len(text or "") for text in texts) // 3,
    }
    reader = write_token_files(
        create_documents_df(spark, docs[::-1]), folder, tokenizers / name, 2, **options
    )
    rows = sorted(reader.read().collect(), key=lambda row: row.start)
    assert len(find_files(folder, "*.dac")) > 2
    assert [(row.doc_id, ids_of(row), row.n_tokens) for row in rows] == [
        (doc_id, token_ids, len(token_ids))
        for (doc_id, _), token_ids in zip(docs, expected)
    ]
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected[:-1]))]

    spans = [
        (1, 4321, 1),
        (1, 700, 900),
        (100, 5, 10**9),
        (100, 10**6, 1),
        (100, -2, 3),
        (777, 0, 1),
        (1, None, 1),
    ]
    span_rows = reader.read_spans(
        create_df(spark, "doc_id long, offset long, length long", spans)
    ).collect()
    long_tokens = expected[5]
    short_tokens = expected[104]
    assert sorted(map(ids_of, span_rows)) == sorted(
        [
            long_tokens[4321:4322],
            long_tokens[700:1600],
            short_tokens[5:],
            short_tokens[:1],
        ]
    )


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(
    spark, folder, tokenizers
):
    args = create_documents_df(spark, []), folder, tokenizers / "word_bpe_49k.json", 2
    assert write_token_files(*args).read().isEmpty()
    with pytest.raises(WriteConflictError):
        write_token_files(*args)


def test_by_word_mode_rejects_tokenizer_that_encodes_whitespace(
    spark, folder, tokenizers
):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            create_documents_df(spark, []),
            folder,
            tokenizers / "byte_bpe_50k.json",
            2,
            by_word=True,
        )


def test_word_encoder_matches_text_encoder_under_cache_eviction(
    tokenizers, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 500)
    tokenizer_json = (tokenizers / "word_bpe_49k.json").read_text(encoding="utf-8")
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    word_encoder = tokenizing.WordEncoder(tokenizer_json)

    @given(
        st.lists(
            st.text(
                st.sampled_from(" \t\n\x0b\x1c\x01'sΣa\u0301")
                | st.characters(codec="utf-8")
            )
        )
    )
    def assert_encoders_match(texts):
        utf8_texts = pa.array([text.encode() for text in texts], pa.binary())
        assert word_encoder.encode(utf8_texts) == text_encoder.encode(utf8_texts)

    assert_encoders_match()


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1)),
    st.integers(1, 200),
    st.data(),
)
def test_direct_access_codes_round_trip_any_slice(values, repeats, data):
    values = np.array(values * repeats, np.uint32)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    assert np.array_equal(
        make_code_reader(direct_codes.encode(values)).slice(start, stop),
        values[start:stop],
    )


def test_skewed_ids_compress_and_random_access_reads_few_bytes():
    values = (np.random.default_rng(0).zipf(1.3, 200_000) % 50_000).astype(np.uint32)
    encoded = direct_codes.encode(values)
    read_sizes = []
    reader = make_code_reader(encoded, read_sizes)
    pos = int(values.argmax())
    assert len(encoded) < 1.2 * len(values)
    assert reader.slice(pos, pos + 1) == values[pos]
    assert sum(read_sizes) <= 100 * len(direct_codes.find_optimal_widths(values))
