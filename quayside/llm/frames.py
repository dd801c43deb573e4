"""DataFrame helpers shared by the corpus operators.

Operators compute decisions on narrow tables of keys and metrics, and join back to the text only to apply them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from quayside.functions.names import quoted
from quayside.operators.prefilter import BLOOM_FILTER_WORDS, bloom_anti_join
from quayside.operators.windows import RangePartitionedWindow, preceding_sum
from quayside.storage.scratch import materialize

MAX_BROADCAST_ROWS_SETTING = "spark.quayside.maxBroadcastRows"
MAX_BROADCAST_ROWS = 500_000
# With this many keys, the Bloom filter's false positive rate would exceed 50%.
MAX_FILTERED_KEYS = 32 * BLOOM_FILTER_WORDS


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small; otherwise joins shuffle it."""
    return broadcast(table) if table.count() <= _get_broadcast_limit(table) else table


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_hash(*columns: str) -> Column:
    """Compute a 64-bit hash of the columns cast to strings, distinguishing null from every other value."""
    return xxhash64(
        *[part for name in columns for part in (isnull(name), col(name).cast("string"))]
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a fixed-width key that distinguishes rows even with null or duplicate ids. Identical rows share a key."""
    return struct(
        col(id_column).cast("long").alias("id"),
        text_hash(*content_columns).alias("content"),
    )


def first_key(key: str) -> Column:
    """Return an aggregate expression that selects the `row_key` with the smallest id, nulls last."""
    return F.min(struct(isnull(f"{key}.id"), col(key).alias("key")))["key"]


def _to_keyed_rows(rows: DataFrame, key: Column) -> DataFrame:
    return rows.select(
        key.alias("key"), struct(*map(quoted, rows.columns)).alias("row")
    )


def _join_on_keys(rows: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    key_alias = f"key_{uuid.uuid4().hex}"
    return rows.join(
        broadcast_if_small(keys.select(col("key").alias(key_alias))),
        key == col(key_alias),
        how,
    )


def anti_join_keys(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the `key` column of the materialized table `excluded_keys`.

    If there are too many keys to broadcast but they fit a Bloom filter, only rows that pass the filter are shuffled.
    """
    if _get_broadcast_limit(excluded_keys) < excluded_keys.count() <= MAX_FILTERED_KEYS:
        return bloom_anti_join(
            _to_keyed_rows(rows, key), excluded_keys.select("key"), "key"
        ).select("row.*")
    return _join_on_keys(rows, key, excluded_keys, "left_anti")


def filter_and_deduplicate(
    rows: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row per retained key. `decisions` is a materialized table (key, repeats, stays) of all keys."""
    unique_rows = anti_join_keys(
        rows, key, decisions.filter("NOT stays OR repeats > 1")
    )
    duplicate_keys = decisions.filter("stays AND repeats > 1")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = _to_keyed_rows(
        _join_on_keys(rows, key, duplicate_keys, "left_semi"), key
    )
    return unique_rows.union(
        duplicate_rows.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def with_prefix_sums(
    table: DataFrame, order_by: Sequence[str], by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add exclusive prefix sums of `values` to a materialized table, either globally or within each `by` group.

    Large groups are range-partitioned, so the sort is spread evenly across tasks.
    """
    rows = table.withColumns({"_whole": lit(0), "_order": struct(*order_by)})
    window = RangePartitionedWindow(rows, by or ["_whole"], ["_order"])
    with_sums = window.with_earlier(
        rows, **{name: preceding_sum(value) for name, value in values.items()}
    )
    return with_sums.withColumns(
        {name: coalesce(name, lit(0)) for name in values}
    ).drop("_whole", "_order")


def with_copy_numbers(rows: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based row number within each `key`, ordered deterministically by row content.

    `key_counts` is a materialized table (key, repeats) that includes at least the duplicate keys.
    Only their rows are sorted, using range partitioning.
    """
    duplicate_keys = key_counts.filter("repeats > 1").select("key")
    default_numbered = rows.withColumn("copy", lit(0).cast("long"))
    if duplicate_keys.isEmpty():
        return default_numbered
    duplicate_keys = broadcast_if_small(duplicate_keys)
    # The serial number lets a range boundary fall between identical rows. Materializing keeps it stable across retries.
    sort_columns = {
        "_content": xxhash64(to_json(struct("*"))),
        "_serial": monotonically_increasing_id(),
    }
    duplicate_rows = materialize(
        rows.join(duplicate_keys, "key", "left_semi").withColumns(sort_columns),
        "repeats",
    )
    numbered_duplicates = with_prefix_sums(
        duplicate_rows, list(sort_columns), by=["key"], copy=lit(1)
    ).drop(*sort_columns)
    return default_numbered.join(duplicate_keys, "key", "left_anti").unionByName(
        numbered_duplicates
    )
