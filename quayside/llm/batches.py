"""Handling Arrow batches inside tasks, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20


def to_utf8_bytes(column: str) -> Column:
    """A text column as bytes, with null as empty. Unlike Arrow strings, bytes may be malformed."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def slice_batches(batches: Batches, column: str, size: int = SLICE_BYTES) -> Batches:
    """Cut batches into pieces with at most `size` bytes of a binary column, plus one more value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_text_column(
    rows: DataFrame, column: str, compute: Callable[[bytes], tuple], schema: str
) -> DataFrame:
    """Replace a text column by the fields of `schema`, which `compute` derives from its `utf8` bytes."""
    added = StructType.fromDDL(schema)
    passed = rows.drop(column).schema
    added_type = to_arrow_type(added)
    output = StructType([*passed, *added])

    def run(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column):
            results = pa.array(
                [compute(text) for text in batch[column].to_pylist()], added_type
            )
            yield pa.record_batch(
                batch.drop_columns(column).columns + results.flatten(), output.names
            )

    return rows.withColumn(column, to_utf8_bytes(column)).mapInArrow(run, output)


def _find_group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    changed = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.flatnonzero(np.append(True, changed))


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], size: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup rows that are sorted by integer keys into tables of about `size` rows that split no group.

    Each table comes with the sizes of its groups, which the caller must have bounded.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > size:
            rows = pa.Table.from_batches(held)
            starts = _find_group_starts(rows, keys)
            if len(starts) > 1:
                yield rows.slice(0, starts[-1]), np.diff(starts)
                held = rows.slice(starts[-1]).to_batches()
    if any(map(len, held)):
        rows = pa.Table.from_batches(held)
        yield rows, np.diff(_find_group_starts(rows, keys), append=len(rows))


def list_indices_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of `counts` elements laid end to end, each element's list and its place in it."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def chunk_lists(
    counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut lists that are laid end to end into runs of up to `size`: their starts, stops, and number per list."""
    runs = -(-counts // size)
    owners, ranks = list_indices_and_positions(runs)
    ends = np.cumsum(counts)[owners]
    starts = ends - counts[owners] + ranks * size
    return starts, np.minimum(starts + size, ends), runs
