"""Reconcile two copies of a table that has no primary key.

Rows are compared on the columns common to both sides: equality is null-safe, strings are compared exactly,
and duplicates count. Every comparison uses a union and an aggregate rather than a join, so that hot keys
and heavily duplicated rows are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from quayside.functions.checksums import row_fingerprint
from quayside.functions.names import quoted


def _union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union the source and target on their common columns, adding an `_in_source` flag."""
    common_columns = [quoted(name) for name in source.columns if name in target.columns]
    return source.selectExpr(*common_columns, "true AS _in_source").union(
        target.selectExpr(*common_columns, "false AS _in_source")
    )


def _fingerprint_rows(
    source: DataFrame, target: DataFrame, *passthrough_columns: Column
) -> DataFrame:
    """Union both sides and replace each row's values with a 128-bit fingerprint to reduce shuffle size."""
    combined = _union_source_and_target(source, target)
    high, low = row_fingerprint(combined.drop("_in_source").schema)
    return combined.select(
        *passthrough_columns, "_in_source", high.alias("_high"), low.alias("_low")
    )


def _count_rows_per_side(combined: DataFrame) -> DataFrame:
    """Count how often each distinct row from `_union_source_and_target` occurs on each side."""
    return combined.groupBy(
        *[quoted(name) for name in combined.columns if name != "_in_source"]
    ).agg(
        expr("count_if(_in_source) AS source_count"),
        expr("count_if(NOT _in_source) AS target_count"),
    )


def find_mismatched_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct row whose source_count and target_count differ, along with both counts."""
    return _count_rows_per_side(_union_source_and_target(source, target)).filter(
        "source_count != target_count"
    )


def compare_totals(
    source: DataFrame, target: DataFrame, **group_by: Column
) -> DataFrame:
    """Compare row counts and order-independent checksums, per group or for the whole table.

    Checksums are built from exact sums of 128-bit row fingerprints, so only partial sums are shuffled.
    """
    side_filters = {"source": "_in_source", "target": "NOT _in_source"}

    def build_checksum_expr(predicate: str) -> str:
        sums = [
            f"coalesce(sum(CAST({half} AS DECIMAL(28))) FILTER (WHERE {predicate}), 0)"
            for half in ("_high", "_low")
        ]
        return f"md5(concat_ws(':', count_if({predicate}), {', '.join(sums)}))"

    return (
        _fingerprint_rows(
            source, target, *[column.alias(name) for name, column in group_by.items()]
        )
        .groupBy(*group_by)
        .agg(
            *[
                expr(f"count_if({predicate}) AS {side}_rows")
                for side, predicate in side_filters.items()
            ],
            *[
                expr(f"{build_checksum_expr(predicate)} AS {side}_checksum")
                for side, predicate in side_filters.items()
            ],
        )
        .selectExpr(
            *group_by,
            "source_rows",
            "target_rows",
            "source_checksum = target_checksum AS matches",
            "source_checksum",
            "target_checksum",
        )
    )


def compare_id_blocks(
    source: DataFrame, target: DataFrame, key: str, block_size: int = 1000
) -> DataFrame:
    """Run `compare_totals` per `id_block`, defined as floor(key / block_size)."""
    block = expr(
        f"{quoted(key)} DIV {block_size} - IF({quoted(key)} % {block_size} < 0, 1, 0)"
    )
    return compare_totals(source, target, id_block=block)


def find_mismatched_ranges(
    source: DataFrame, target: DataFrame, key: str, fan_out: int = 16, levels: int = 6
) -> DataFrame:
    """Find the id ranges that differ, at widths from `fan_out ** levels` down to `fan_out`. Null ids are ignored.

    A range differs if and only if one of its subranges does, so both tables are read once for the
    narrowest ranges, and each wider level is rolled up from those.
    """
    quoted_key = quoted(key)
    sides = [side.filter(f"{quoted_key} IS NOT NULL") for side in (source, target)]
    widths = ", ".join(f"{fan_out**level}L" for level in range(1, levels + 1))
    return (
        compare_totals(
            *sides, start=expr(f"bigint({quoted_key}) - pmod({quoted_key}, {fan_out})")
        )
        .selectExpr("*", f"explode(array({widths})) AS range_width")
        .groupBy("range_width", expr("start - pmod(start, range_width) AS range_start"))
        .agg(
            expr("sum(source_rows) AS source_rows"),
            expr("sum(target_rows) AS target_rows"),
            expr("bool_and(matches) AS matches"),
        )
        .filter("NOT matches")
        .drop("matches")
    )


def diff_by_key(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the `key` values whose rows differ between two loads, classified as inserted, deleted or changed."""
    count_columns = ["rows_before", "rows_after", "rows_removed", "rows_added"]
    return (
        _count_rows_per_side(_fingerprint_rows(before, after, col(quoted(key))))
        .groupBy(quoted(key))
        .agg(
            expr("sum(source_count) AS rows_before"),
            expr("sum(target_count) AS rows_after"),
            expr("sum(greatest(source_count - target_count, 0)) AS rows_removed"),
            expr("sum(greatest(target_count - source_count, 0)) AS rows_added"),
        )
        .filter("rows_removed + rows_added > 0")
        .selectExpr(
            quoted(key),
            "CASE 0 WHEN rows_before THEN 'inserted' WHEN rows_after THEN 'deleted' ELSE 'changed' END AS change_type",
            *count_columns,
        )
    )


def find_rows_missed_by_bookmark(
    source: DataFrame, target: DataFrame, timestamp_column: str
) -> DataFrame:
    """Find the mismatches the next incremental load would miss, using the target's max timestamp as the bookmark.

    `kind` is `stale` for rows that remain only in the target, and `null_stamp`, `tie` or `late` for
    source rows that the load would skip.
    """
    timestamp = col(quoted(timestamp_column))
    bookmark = target.agg(F.max(timestamp)).scalar()
    count_diff = expr("source_count - target_count")
    mismatch_type = (
        when(count_diff < 0, "stale")
        .when(timestamp.isNull(), "null_stamp")
        .when(timestamp == bookmark, "tie")
    )
    return (
        find_mismatched_rows(
            source.filter(timestamp.isNull() | (timestamp <= bookmark)), target
        )
        .withColumns(
            {"kind": mismatch_type.otherwise("late"), "copies": F.abs(count_diff)}
        )
        .drop("source_count", "target_count")
    )


def estimate_missing_share(
    source: DataFrame, target: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of source rows with no match in the target, using a random sample.

    Only fingerprints are shuffled, so the lookup cost is independent of row width.
    """
    sample_counts = (
        _fingerprint_rows(source.sample(fraction, seed), target)
        .groupBy("_high", "_low")
        .agg(
            expr("count_if(_in_source) AS sampled"),
            expr("bool_and(_in_source) AS missing"),
        )
        .agg(
            expr("coalesce(sum(sampled), 0) AS sample_rows"),
            expr("coalesce(sum(sampled) FILTER (WHERE missing), 0) AS missing_rows"),
        )
    )
    source_rows = source.agg(expr("count(1)")).scalar().alias("source_rows")
    return sample_counts.select(
        source_rows, "*", expr("try_divide(missing_rows, sample_rows) AS missing_share")
    )
