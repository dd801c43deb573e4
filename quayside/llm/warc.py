"""Write pages to WARC archives, make the archives splittable, and read them in parallel.

An archive compressed as a single gzip stream is small, but can only be read sequentially.
`normalise_archives` decompresses it once, rewrites each record as a separate gzip member, and stores the
offsets in a sidecar index. Spark can then split and filter the index, and each task reads only its records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.batches import SLICE_BYTES, Batches, slice_batches, to_utf8_bytes
from quayside.llm.files import new_file, open_file, require_empty_folder
from quayside.llm.frames import (
    first_key,
    filter_and_deduplicate,
    row_key,
    with_copy_numbers,
)
from quayside.llm.warc_records import format_record, parse_records
from quayside.operators.skew import repartition_if_small
from quayside.storage.folders import Folder
from quayside.storage.objects import list_files
from quayside.storage.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_SUFFIX, INDEX_SUFFIX = ".warc.gz", ".idx"
MISSING_URL = "about:blank"
UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
REPORT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame, folder: Folder, fetched_at: datetime, level: int = 6
) -> int:
    """Write one record per page (page_id, url, html) to an empty shared folder and return the record count.

    Each task writes one archive as a single gzip stream at compression `level`. Pages are deduplicated
    by html: the one with the smallest page_id becomes a response record, and the rest become revisit
    records that refer to it and have no payload. `fetched_at` is in UTC, and page_id is stored in the
    Page-ID header field.

    Null html is treated as empty, and long html is never truncated. A null url becomes about:blank;
    spaces and control characters in URLs are percent-encoded. Null IDs rank last. When IDs tie, including
    for duplicate rows, only one row becomes the response. Extra columns are ignored, and empty input
    produces no archives.
    """
    require_empty_folder(folder)
    key = row_key("page_id", "url", "html")
    payload = to_utf8_bytes("html")
    # SHA-1 collisions can be crafted, so payloads must also match on a second hash.
    digest = struct(
        unhex(sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
        xxhash64(payload),
    )
    hashed_pages = repartition_if_small(pages, "page_id").select(
        key.alias("key"),
        coalesce(col("url").cast("string"), lit(MISSING_URL))
        .cast("binary")
        .alias("url"),
        payload.alias("payload"),
        digest.alias("digest"),
    )
    digests = materialize(hashed_pages.drop("payload"), "digests")
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(first_key("key").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = digests.join(
        materialize(duplicate_digests, "payloads"), "digest"
    ).withColumn("stays", expr("key = first"))
    duplicates = materialize(duplicates, "copies")
    dedup_decisions = materialize(
        duplicates.groupBy("key", "stays").agg(count("*").alias("repeats")), "verdicts"
    )

    responses = filter_and_deduplicate(
        hashed_pages, col("key"), dedup_decisions
    ).withColumn("record_id", _record_id("key", lit(0)))
    revisits = (
        with_copy_numbers(duplicates, dedup_decisions)
        .where("copy > 0 OR NOT stays")
        .withColumns(
            {
                "record_id": _record_id("key", col("copy")),
                "refers_to": _record_id("first", lit(0)),
            }
        )
        .select(
            "key", "url", lit(b"").alias("payload"), "digest", "record_id", "refers_to"
        )
    )
    write_partition = partial(
        _write, folder.uri, f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}", level
    )
    record_counts = responses.unionByName(
        revisits, allowMissingColumns=True
    ).mapInArrow(write_partition, "n_records long")
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def normalise_archives(source: Folder, target: Folder, level: int = 6) -> DataFrame:
    """Rewrite every *.warc.gz under `source` to the empty `target` folder, with one gzip member per record.

    Record bytes and order are preserved. Each archive gets a NAME.idx sidecar with one JSON line per
    record, in `INDEX_SCHEMA`. Each task streams one archive and holds one record in memory at a time.

    Returns one row per archive (file, n_records, n_bytes, error), also saved to `report` under `target`.
    For a corrupt or truncated archive, records before the failure are kept and error describes the cause.
    """
    require_empty_folder(target)
    files = (
        list_files(source)
        .where(col("object_key").endswith(ARCHIVE_SUFFIX))
        .select("object_key")
    )
    partitioned = files.repartitionByRange(max(files.count(), 1), "object_key")
    report = partitioned.mapInArrow(
        partial(_normalise_batches, source.uri, target.uri, level),
        from_arrow_schema(REPORT_SCHEMA),
    )
    report.write.parquet((target / "report").path)
    return source.spark.read.schema(report.schema).parquet((target / "report").path)


def read_index(folder: Folder) -> DataFrame:
    """Read the sidecar indexes of normalised archives, returning one `INDEX_SCHEMA` row per record."""
    return folder.spark.read.json(
        folder.path,
        INDEX_SCHEMA,
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        recursiveFileLookup=True,
    )


def read_records(folder: Folder, index: DataFrame | None = None) -> DataFrame:
    """Read the records referenced by `index` (rows from `read_index`), or all records by default.

    Returns file, offset, fields (keyed by lowercase name), payload and payload_digest (base32 SHA-1).
    """
    entries = (read_index(folder) if index is None else index).select(
        "file", "offset", "length"
    )
    return entries.mapInArrow(
        partial(_read, folder.uri), from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type, refers_to and url per response or revisit.

    A revisit takes its payload size and digest from the original response, and refers_to holds that
    response's page_id. All three are null if the response is missing.
    """
    metadata = records.selectExpr(
        "try_cast(fields['page-id'] AS bigint) AS page_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-refers-to'] AS original",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
    )
    metadata = materialize(metadata, "records")
    responses = metadata.where(col("record_type") == RESPONSE)
    originals = responses.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = metadata.where(col("record_type") == REVISIT).drop(
        "payload_bytes", "payload_digest"
    )
    resolved = responses.unionByName(
        revisits.join(originals, "original", "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(key: str, copy: Column) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID and task retries are idempotent."""
    digest = md5(concat(to_json(key), copy.cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), page["url"].decode(errors="replace")
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']['sha1']).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["key"]["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['digest']['size']}"
    return format_record(fields, f"{http_header}\r\n\r\n".encode() + page["payload"])


def _write(uri: str, date: str, level: int, batches: Batches) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = f"pages-{TaskContext.get().partitionId():07d}{ARCHIVE_SUFFIX}"
    with (
        new_file(uri, name) as file,
        gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
    ):
        for batch in slice_batches(chain([first_batch], batches), "payload"):
            stream.write(
                b"".join(_format_page_record(page, date) for page in batch.to_pylist())
            )
            yield pa.record_batch({"n_records": [len(batch)]})


def _normalise_batches(
    source: str, target: str, level: int, batches: Batches
) -> Batches:
    for batch in batches:
        reports = [
            _normalise_file(source, target, name, level)
            for name in batch["object_key"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)


def _normalise_file(source: str, target: str, name: str, level: int) -> dict:
    n_records, offset, error = 0, 0, None
    with (
        open_file(source, name) as source_file,
        new_file(target, name + INDEX_SUFFIX) as index_file,
        new_file(target, name) as target_file,
    ):
        try:
            for record in parse_records(gzip.GzipFile("", "rb", fileobj=source_file)):
                length = target_file.write(
                    gzip.compress(record.to_bytes(), level, mtime=0)
                )
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "record_id": record.fields.get("warc-record-id"),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                }
                index_file.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + length
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            error = str(exc)
    return {"file": name, "n_records": n_records, "n_bytes": offset, "error": error}


def _read_gzip_members(uri: str, batches: Batches) -> Iterator[dict]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, file_entries in groupby(entries, itemgetter("file")):
        with open_file(uri, name) as file:
            # Buffering lets a single read serve consecutive gzip members.
            archive = io.BufferedReader(file, SLICE_BYTES)
            for entry in file_entries:
                archive.seek(entry["offset"])
                (record,) = parse_records(
                    io.BytesIO(gzip.decompress(archive.read(entry["length"])))
                )
                payload = record.payload
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                yield {
                    **entry,
                    "fields": record.fields,
                    "payload": payload,
                    "payload_digest": digest,
                }


def _read(uri: str, batches: Batches) -> Batches:
    rows, batch_bytes = [], 0
    for row in _read_gzip_members(uri, batches):
        rows.append(row)
        batch_bytes += row["length"] + len(row["payload"])
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
