"""Key hashes, and row fingerprints that can be summed to compare two datasets without shuffling their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_sort,
    col,
    isnull,
    lit,
    map_entries,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from quayside.functions.json_text import LOSSLESS_JSON_OPTIONS
from quayside.functions.names import quoted


def key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys as strings, so that equal int and bigint values get the same hash."""
    return f"xxhash64({', '.join(f'string({key})' for key in keys)})"


def row_fingerprint(schema: StructType) -> tuple[Column, Column]:
    """Return a 128-bit fingerprint of the schema's columns as two 64-bit hashes with different seeds.

    Spark's hash functions skip nulls, so (null, 'a') and ('a', null) would collide. To prevent this,
    each value is prefixed with a null flag and nested values are hashed as JSON.
    """
    hash_inputs = []
    for field in schema:
        value = col(quoted(field.name))
        if isinstance(field.dataType, MapType):
            value = array_sort(map_entries(value))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = to_json(value, LOSSLESS_JSON_OPTIONS)
        hash_inputs += [isnull(value), value]
    return xxhash64(lit(1), *hash_inputs), xxhash64(lit(2), *hash_inputs)
