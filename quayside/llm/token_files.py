"""Store a corpus as a single stream of token IDs in compressed files with random access by token.

The output folder contains:

    tokens/NUMBER.dac   `MAGIC`, followed by segments of whole documents encoded as directly addressable codes
    documents/          Parquet table with the location of each document
    files/              Parquet table with each file's start offset in the stream (written last)

Each task writes one file, which is identical across retries, and Spark commits the tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, spark_partition_id, struct

from quayside.llm import direct_codes
from quayside.llm.batches import SLICE_BYTES, Batches, slice_batches, to_utf8_bytes
from quayside.llm.files import new_file, open_file, require_empty_folder
from quayside.llm.frames import broadcast_if_small, row_key, with_prefix_sums
from quayside.llm.tokenizing import BLOCK_BYTES, ID, TextEncoder, WordEncoder
from quayside.storage.folders import Folder

MAGIC = b"QUAYDAC1"
TEXT_BYTES_PER_FILE = 128 << 20
TOKENS_PER_SEGMENT = 1 << 19

DOCUMENTS_SCHEMA = (
    "doc_id long, n_tokens long, file int, in_file long, segment long, in_segment long"
)
FILES_SCHEMA = "file int, file_tokens long, file_start long"


class TokenFileReader:
    """Reader for a folder written by `write_token_files`."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet((self.folder / name).path)

    def index(self) -> DataFrame:
        """Return each document's doc_id, start (token offset in the stream), n_tokens and file location."""
        locations = self._table("documents", DOCUMENTS_SCHEMA).join(
            broadcast_if_small(self._table("files", FILES_SCHEMA)), "file"
        )
        return locations.selectExpr(
            "doc_id",
            "file_start + in_file AS start",
            "n_tokens",
            "file",
            "segment",
            "in_segment",
        )

    def read(self) -> DataFrame:
        """Return each document's doc_id, start, n_tokens and ids (packed as little-endian uint32)."""
        return self._fetch(self.index())

    def read_spans(self, spans: DataFrame) -> DataFrame:
        """Like `read`, but decode and return only the tokens in each span (doc_id, offset, length).

        Spans are clipped to document boundaries and dropped if they are empty after clipping.
        """
        requested = spans.selectExpr(
            "doc_id", "greatest(offset, 0L) AS first", "bigint(offset) + length AS stop"
        )
        matched = self.index().join(requested.filter("stop IS NOT NULL"), "doc_id")
        shifted_offsets = {
            name: col(name) + col("first") for name in ("start", "in_segment")
        }
        clipped = matched.withColumns(
            {**shifted_offsets, "n_tokens": least("stop", "n_tokens") - col("first")}
        )
        return self._fetch(clipped.filter("n_tokens > 0").sortWithinPartitions("start"))

    def _fetch(self, spans: DataFrame) -> DataFrame:
        return spans.mapInArrow(
            partial(_read, self.folder.uri),
            "doc_id long, start long, n_tokens long, ids binary",
        )


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str | Path,
    end_id: int,
    order_by: Sequence[Column] = (),
    by_word: bool = False,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> TokenFileReader:
    """Tokenize each document (doc_id, text), append `end_id`, and write the token IDs to an empty shared folder.

    Documents are sorted by `order_by`, then by doc_id. `tokenizer_path` is a `tokenizers` JSON file on
    the submitting machine; no special tokens are added. `by_word` produces the same token IDs several
    times faster, but requires a tokenizer that discards whitespace.

    Null and empty texts produce only `end_id`, and long texts are never truncated. Null doc_ids sort
    first. Ties on doc_id are broken deterministically by text, and duplicate rows are preserved.
    Extra columns are ignored, and empty input produces an empty index.
    """
    require_empty_folder(folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word:
        WordEncoder(definition).require_fitting_tokenizer()
    sc = docs.sparkSession.sparkContext
    # The order of duplicate rows is irrelevant, so the source partition ID is a safe tiebreaker.
    sort_key = struct(*order_by, row_key("doc_id", "text"), spark_partition_id()).alias(
        "place"
    )
    texts = docs.select(
        sort_key, col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes("text")
    )

    # Round the size-based file count up to full task waves, as long as each file gets at least SLICE_BYTES.
    text_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    parallelism = sc.defaultParallelism
    min_files = math.ceil(text_bytes / text_bytes_per_file)
    n_files = max(
        min_files,
        min(
            math.ceil(min_files / parallelism) * parallelism, text_bytes // SLICE_BYTES
        ),
    )

    write_partition = partial(
        _write,
        folder.uri,
        WordEncoder if by_word else TextEncoder,
        sc.broadcast(definition),
        end_id,
    )
    sorted_texts = (
        texts.repartitionByRange(n_files, "place")
        .sortWithinPartitions("place")
        .drop("place")
    )
    sorted_texts.mapInArrow(write_partition, DOCUMENTS_SCHEMA).write.parquet(
        (folder / "documents").path
    )

    documents = docs.sparkSession.read.schema(DOCUMENTS_SCHEMA).parquet(
        (folder / "documents").path
    )
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    with_prefix_sums(files, ["file"], file_start=col("file_tokens")).write.parquet(
        (folder / "files").path
    )
    return TokenFileReader(folder)


def _file_name(file_id: int) -> str:
    return f"tokens/{file_id:07d}.dac"


def _encode_segments(
    encoder: TextEncoder, end_token: bytes, batches: Batches
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Yield the doc_ids and packed token IDs of the documents, one segment at a time."""
    doc_ids, encoded, n_bytes = [], [], 0
    for batch in slice_batches(batches, "text", BLOCK_BYTES):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"].cast(pa.binary()))
        ):
            doc_ids.append(doc_id)
            encoded.append(ids + end_token)
            n_bytes += len(encoded[-1])
            if n_bytes >= TOKENS_PER_SEGMENT * ID.itemsize:
                yield doc_ids, encoded
                doc_ids, encoded, n_bytes = [], [], 0
    if encoded:
        yield doc_ids, encoded


def _write(
    uri: str,
    encoder_type: type[TextEncoder],
    definition: Broadcast,
    end_id: int,
    batches: Batches,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = encoder_type(definition.value)
    file_id = TaskContext.get().partitionId()
    with new_file(uri, _file_name(file_id)) as file:
        byte_offset, token_offset = file.write(MAGIC), 0
        for doc_ids, encoded in _encode_segments(
            encoder, np.array(end_id, ID).tobytes(), chain([first_batch], batches)
        ):
            n_tokens = np.array([len(ids) // ID.itemsize for ids in encoded])
            offsets_in_segment = np.cumsum(n_tokens) - n_tokens
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "n_tokens": n_tokens,
                    "file": np.full(len(doc_ids), file_id, np.int32),
                    "in_file": token_offset + offsets_in_segment,
                    "segment": np.full(len(doc_ids), byte_offset),
                    "in_segment": offsets_in_segment,
                }
            )
            byte_offset += file.write(
                direct_codes.encode(np.frombuffer(b"".join(encoded), ID))
            )
            token_offset += n_tokens.sum()


def _read(uri: str, batches: Batches) -> Batches:
    """Decode spans, coalescing contiguous spans in the same segment into a single read."""
    for batch in batches:
        file_ids, segment_offsets, starts = (
            batch[name].to_numpy() for name in ("file", "segment", "in_segment")
        )
        stops = starts + batch["n_tokens"].to_numpy()
        is_run_boundary = (
            (np.diff(file_ids) != 0)
            | (np.diff(segment_offsets) != 0)
            | (starts[1:] != stops[:-1])
        )
        for run_start, run_end in pairwise(
            [0, *(np.flatnonzero(is_run_boundary) + 1), len(batch)]
        ):
            with open_file(uri, _file_name(file_ids[run_start])) as file:
                if file.read_at(len(MAGIC), 0) != MAGIC:
                    raise ValueError(
                        f"{_file_name(file_ids[run_start])} is no token file"
                    )
                codes = direct_codes.DirectAccessCodes(
                    file.read_at, int(segment_offsets[run_start])
                )
                ids = codes.slice(
                    int(starts[run_start]), int(stops[run_end - 1])
                ).astype(ID, copy=False)
            chunks = np.split(ids, starts[run_start + 1 : run_end] - starts[run_start])
            spans = batch.select(["doc_id", "start", "n_tokens"]).slice(
                run_start, run_end - run_start
            )
            yield spans.append_column(
                "ids", pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
            )
