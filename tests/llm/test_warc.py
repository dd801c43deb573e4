import base64
import gzip
import hashlib
import json
from datetime import datetime

import pytest
from pyspark import TaskContext

from quayside.errors import WriteConflictError
from quayside.llm import warc
from tests.helpers import to_multiset, find_files
from tests.llm.corpus import PAGES_SCHEMA, generate_prose, table

FETCHED_AT = datetime(2024, 1, 2)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(pages_df, folder):
    n_written = warc.write_archives(pages_df, folder / "whole", FETCHED_AT)
    report = warc.normalise_archives(folder / "whole", folder / "split").collect()
    assert sum(row.n_records for row in report if row.error is None) == n_written
    return warc.read_records(folder / "split")


def test_pages_round_trip_with_deduplicated_payloads(spark, folder, as_if_huge):
    # A synthetic page whose content mimics a WARC record boundary.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    long_text = generate_prose(0, 400_000)
    responses = [
        (1, "http://a.test/", fake_boundary),
        (4, None, None),
        (6, "http://a.test/x y\r\nz: 1", long_text),
    ]
    responses.append((None, "", "n"))
    revisits = {
        (3, "http://b.test/", fake_boundary): 1,
        responses[0]: 1,
        (None, "u", fake_boundary): 1,
        (5, "u", ""): 4,
    }
    records_df = round_trip(table(spark, PAGES_SCHEMA, [*revisits, *responses]), folder)

    def build_expected_row(page, *extra_fields):
        payload = (page[2] or "").encode()
        return page[0], len(payload), digest(payload), *extra_fields

    expected = [build_expected_row(page, "response", None) for page in responses]
    expected += [
        build_expected_row(page, "revisit", original_id)
        for page, original_id in revisits.items()
    ]
    assert to_multiset(warc.resolve_revisits(records_df).drop("url")) == to_multiset(
        expected
    )

    rows = records_df.collect()
    assert sorted(row.payload for row in rows if row.payload) == sorted(
        text.encode() for text in (fake_boundary, long_text, "n")
    )
    assert {"about:blank", "http://a.test/x%20y%0D%0Az:%201"} < {
        row.fields["warc-target-uri"] for row in rows
    }
    assert len({row.fields["warc-record-id"] for row in rows}) == len(rows)
    assert {row.fields["warc-payload-digest"] for row in rows} == {
        f"sha1:{row[2]}" for row in expected
    }


def test_write_task_retry_does_not_duplicate_records(spark, folder, monkeypatch):
    original_write = warc._write

    def fail_first_attempt(*args):
        for batch in original_write(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch

    monkeypatch.setattr(warc, "_write", fail_first_attempt)
    pages_df = spark.range(0, 50, numPartitions=2).selectExpr(
        "id AS page_id", "'u' AS url", "string(id) AS html"
    )
    assert to_multiset(
        round_trip(pages_df, folder).selectExpr("bigint(string(payload))")
    ) == to_multiset(spark.range(50))
    assert len(find_files(folder, ".draft-*")) == 2


def test_empty_input_returns_no_records(spark, folder):
    assert warc.resolve_revisits(
        round_trip(table(spark, PAGES_SCHEMA, []), folder)
    ).isEmpty()


def test_external_archives_are_split_losslessly_and_corruption_is_reported(
    folder, tmp_path
):
    # Synthetic records, packed into both valid and deliberately corrupted archives.
    template = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n over\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
    records = [template % (n, b"x" * n) for n in (0, 5, 70_000)]
    archives = {
        "deep/whole.warc.gz": gzip.compress(b"".join(records)),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "cut.warc.gz": gzip.compress(b"".join(records))[:-30],
        "junk.warc.gz": gzip.compress(records[0] + b"no record"),
        "plain.warc.gz": records[0],
        "empty.warc.gz": b"",
        "notes.txt": b"no archive",
    }
    (tmp_path / "in" / "deep").mkdir(parents=True)
    for name, content in archives.items():
        (tmp_path / "in" / name).write_bytes(content)

    report_df = warc.normalise_archives(folder / "in", folder / "out").selectExpr(
        "file", "n_records", "error IS NULL"
    )
    expected_outcomes = [
        (3, True),
        (3, True),
        (2, False),
        (1, False),
        (0, False),
        (0, True),
    ]
    assert to_multiset(report_df) == to_multiset(
        [(name, *outcome) for name, outcome in zip(archives, expected_outcomes)]
    )

    rewritten = (tmp_path / "out" / "deep" / "whole.warc.gz").read_bytes()
    index = map(
        json.loads,
        (tmp_path / "out" / "deep" / "whole.warc.gz.idx").read_text().splitlines(),
    )
    assert [
        gzip.decompress(rewritten[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == records

    filtered_index_df = warc.read_index(folder / "out").filter(
        "file = 'deep/whole.warc.gz' AND offset > 0"
    )
    result_df = warc.read_records(folder / "out", filtered_index_df).selectExpr(
        "fields['x-note']", "length(payload)"
    )
    assert to_multiset(result_df) == to_multiset(
        [("folded over", 5), ("folded over", 70_000)]
    )
    with pytest.raises(WriteConflictError):
        warc.normalise_archives(folder / "in", folder / "out")
