"""Skew-resistant joins and aggregations.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which excludes joining rows to their own group's aggregate. `HotKeys` detects skewed keys in a
bounded sample and salts only those keys. Sampling affects only partitioning; results are exact
regardless of which rows are sampled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import AtomicType

from quayside.functions.checksums import key_hash_sql
from quayside.functions.names import quoted

# A slice is the portion of a table intended for one task. Smaller slices don't justify the task overhead.
MIN_SLICE_ROWS_SETTING = "spark.quayside.minSliceRows"
MIN_SLICE_ROWS = 2_500
MIN_SLICE_BYTES_SETTING = "spark.quayside.minSliceBytes"
MIN_SLICE_BYTES = 256 * 1024

# Together these cap a sample at about 260,000 rows, regardless of table size.
MAX_SLICES = 8192
SAMPLE_ROWS_PER_SLICE = 32

# At or above this many bytes per core, Spark's own 4 MB file splits keep at least half the cores busy.
SCAN_BYTES_PER_CORE = 2 * 1024 * 1024
# Repartitioning a small input across more cores than this would only produce many small files.
MAX_REPARTITION_CORES = 32


def _estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file scan is the total file size."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_int_setting(table: DataFrame, name: str, default: int) -> int:
    return int(table.sparkSession.conf.get(name, str(default)))


def repartition_if_small(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition an input too small to use the available cores; return a large input unchanged.

    `partition_cols` must be deterministic, so that a retried task sends each row to the same
    partition.
    """
    if df.isStreaming:
        return df
    size_bytes = _estimate_size_bytes(df)
    cores = min(df.sparkSession.sparkContext.defaultParallelism, MAX_REPARTITION_CORES)
    num_tasks = min(
        cores,
        size_bytes // _get_int_setting(df, MIN_SLICE_BYTES_SETTING, MIN_SLICE_BYTES),
    )
    return (
        df.repartition(num_tasks, *partition_cols)
        if num_tasks > 1 and size_bytes < cores * SCAN_BYTES_PER_CORE
        else df
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's maximum row by `order_by`, nulls lowest. Unlike a window, this aggregates before the shuffle."""
    value_cols_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    max_df = df.groupBy(*map(quoted, keys)).agg(
        max_by(expr(f"struct({value_cols_sql})"), struct(*order_by)).alias("_row")
    )
    return max_df.selectExpr(
        *[
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        ]
    )


def sample_for_planning(table: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLE_ROWS_PER_SLICE` rows per slice, or return None if the table fits in one task."""
    if _estimate_size_bytes(table) < 2 * _get_int_setting(
        table, MIN_SLICE_BYTES_SETTING, MIN_SLICE_BYTES
    ):
        return None
    spark = table.sparkSession
    row_count = table.count()
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_slices = min(
        row_count // _get_int_setting(table, MIN_SLICE_ROWS_SETTING, MIN_SLICE_ROWS),
        4 * num_tasks,
        MAX_SLICES,
    )
    if num_slices < 2:
        return None
    return table.sample(
        min(1.0, num_slices * SAMPLE_ROWS_PER_SLICE / row_count), seed=0
    )


class HotKeys:
    """Detects and salts the values of `keys` that account for more than one slice of a table's rows.

    `table` should be cheap to scan. The DataFrames joined later may be derived from it.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._key_hash = key_hash_sql(keys)
        self._salts: dict[int, int] = {}
        sample_df = sample_for_planning(table)
        if sample_df is not None:
            # The collect is bounded: at most about MAX_SLICES keys can each fill a slice of the sample.
            hot_keys = (
                sample_df.groupBy(expr(self._key_hash))
                .count()
                .filter(f"count >= {SAMPLE_ROWS_PER_SLICE}")
                .collect()
            )
            self._salts = {
                key_hash: math.ceil(2 * count / SAMPLE_ROWS_PER_SLICE)
                for key_hash, count in hot_keys
            }

    def salt(
        self, left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot keys in `left_df` and replicate their rows in `right_df` for each salt value.

        Returns both DataFrames and their join keys.
        """
        if not self._salts:
            return left_df, right_df, list(join_keys)
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self._salts)
        salt_counts_sql = f"map_from_arrays(array({hashes_sql}), array({', '.join(map(str, self._salts.values()))}))"
        num_salts = expr(
            f"IF({self._key_hash} IN ({hashes_sql}), {salt_counts_sql}[{self._key_hash}], 1)"
        )
        # Hashing the partition ID spreads exact duplicates; unlike a random number, it is stable across task retries.
        atomic_cols = [
            quoted(field.name)
            for field in left_df.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt_col = f"_salt{len(join_keys)}"
        salted_df = left_df.withColumn(
            salt_col, pmod(F.hash(*atomic_cols, spark_partition_id()), num_salts)
        )
        replicated_df = right_df.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df, replicated_df, [*join_keys, salt_col]

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join. `join_keys` must include this instance's `keys`."""
        salted_df, replicated_df, salted_keys = self.salt(left_df, right_df, join_keys)
        return salted_df.join(replicated_df, salted_keys, how).drop(
            *salted_keys[len(join_keys) :]
        )
