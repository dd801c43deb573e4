import base64
import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quayside.llm import queries
from tests.helpers import assert_matches_sql, to_multiset


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("job", [queries.benchmark_leaks, queries.url_verdicts])
def test_job_matches_reference_sql(spark, small_tables, job):
    assert_matches_sql(
        job(spark, small_tables), queries.get_expected_sql(job.__name__), small_tables
    )


def test_main_text_matches_article_element(spark, small_tables):
    def extract_article_text(page_html):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.split("</?article>", page_html)[1])
            ).split()
        )

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in read_parquet_rows(small_tables, "pages")
    ]
    assert to_multiset(
        queries.page_main_text(spark, small_tables).select("page_id", "text")
    ) == to_multiset(expected)


def test_token_stream_checksums_match_tokenizer_output(spark, small_tables, tokenizers):
    tokenizer = Tokenizer.from_file(str(tokenizers / queries.TOKENIZER_FILE))
    expected = []
    start = 0
    for doc in sorted(
        read_parquet_rows(small_tables, "documents"), key=lambda doc: doc["doc_id"]
    ):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert to_multiset(queries.token_stream(spark, small_tables)) == to_multiset(
        expected
    )


def test_archived_pages_preserve_payload_digests(spark, small_tables):
    digests = {
        page["page_id"]: hashlib.sha1(page["html"].encode()).digest()
        for page in read_parquet_rows(small_tables, "pages")
    }
    result_df = queries.archived_pages(spark, small_tables).select(
        "page_id", "payload_digest"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (page_id, base64.b32encode(digest).decode())
            for page_id, digest in digests.items()
        ]
    )


def test_license_report_counts_exact_base_phrase_matches(spark, small_tables):
    labels = dict(zip(queries.BASE_PHRASES, ["cc-by", "gpl", "reserved"]))
    expected = []
    for doc in read_parquet_rows(small_tables, "documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        ngrams = {
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        }
        matches = {pos: labels[ngram] for pos, ngram in ngrams if ngram in labels}
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert any(row[2] for row in expected)
    assert to_multiset(
        queries.license_labels(spark, small_tables).drop("labels", "score")
    ) == to_multiset(expected)
