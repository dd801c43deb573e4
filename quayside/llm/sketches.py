"""Mergeable quantile sketches stored as plain tables that count non-negative values in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Quantile estimates are within `RELATIVE_ERROR` of the true
value. Merging sums the counts, so results don't depend on partitioning or order, and a sketch has at most a
few thousand rows regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.005
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to GROWTH ** ZERO_BUCKET (on the order of 1e-9) are treated as zero.
ZERO_BUCKET = -2000


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group, as rows of (keys, bucket, n). Null values are ignored."""
    bucket = greatest(ceil(log(GROWTH, value_col)), lit(ZERO_BUCKET)).alias("bucket")
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's count n and, for each named quantile q, the smallest value with cumulative fraction >= q."""
    window = Window.partitionBy(*keys)
    bucket_value = when(
        col("bucket") > ZERO_BUCKET, 2 * F.pow(lit(GROWTH), "bucket") / (GROWTH + 1)
    ).otherwise(0.0)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    candidates = {
        name: when(col("rank") >= q * col("total"), bucket_value)
        for name, q in quantiles.items()
    }
    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *[F.min(value).alias(name) for name, value in candidates.items()],
    )
