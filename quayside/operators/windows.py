"""Running aggregates and as-of joins over groups that may be too large for one task.

Spark sorts each window partition in a single task, and adaptive query execution never splits one.
This module range-partitions large groups into slices, evaluates the window within each slice, and
combines the result with the totals of the group's preceding slices. Other groups use a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from quayside.functions.checksums import key_hash_sql
from quayside.functions.evaluation import evaluate_once
from quayside.functions.json_text import LOSSLESS_JSON_OPTIONS
from quayside.operators.skew import SAMPLE_ROWS_PER_SLICE, sample_for_planning


class PrecedingAggregate(NamedTuple):
    """An aggregate over the preceding rows of a group, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_max(value: Column) -> PrecedingAggregate:
    """Build a max over preceding rows. For a struct starting with the sort columns, this is the last non-null value."""
    return PrecedingAggregate(value, F.max, greatest)


def preceding_sum(value: Column) -> PrecedingAggregate:
    return PrecedingAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class RangePartitionedWindow:
    """A window partitioned by `keys` and sorted by `order_by` that splits large groups at range boundaries.

    Boundaries come from a sample of `table`, which should be cheap to scan. They are literals in the
    plan, at most one per slice, so partitioning is deterministic across tasks and retries.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._position = f"struct({key_hash_sql(keys)} AS key, {', '.join(order_by)})"
        self._cut_keys: list[int] = []
        self._cuts_json = "[]"
        sample_df = sample_for_planning(table)
        if sample_df is None:
            return
        # Use evenly spaced sampled rows as boundaries, provided their group extends half a slice on both sides.
        half_slice = SAMPLE_ROWS_PER_SLICE // 2
        is_boundary = f"i % {SAMPLE_ROWS_PER_SLICE} = 0 AND get(sampled, i - {half_slice}).key = get(sampled, i + {half_slice}).key"
        self._cut_keys, self._cuts_json = (
            sample_df.selectExpr(
                f"sort_array(collect_list({self._position})) AS sampled"
            )
            .selectExpr(f"filter(sampled, (position, i) -> {is_boundary}) AS cuts")
            .select("cuts.key", to_json("cuts", LOSSLESS_JSON_OPTIONS))
            .first()
        )

    @property
    def has_cuts(self) -> bool:
        return bool(self._cut_keys)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows. If no group is split, this shares the window's shuffle."""
        return (
            rows.distinct()
            if self.has_cuts
            else rows.repartition(*self._keys).distinct()
        )

    def with_earlier(
        self, rows: DataFrame, **aggregates: PrecedingAggregate
    ) -> DataFrame:
        """Add aggregates over the preceding rows in each group; they are null for the group's first row."""

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }

        if not self.has_cuts:
            return rows.withColumns(
                aggregate_over(_preceding_rows_window(self._keys, self._order))
            )

        slice_keys = ["_key", "_slice"]
        combined_cols = {
            name: agg.combine(col(name), col(f"_carried.{name}"))
            for name, agg in aggregates.items()
        }
        return (
            self._sliced(rows)
            .withColumns(
                aggregate_over(_preceding_rows_window(slice_keys, self._order))
            )
            .join(self._carried(rows, aggregates), slice_keys, "left")
            .withColumns(combined_cols)
            .drop(*slice_keys, "_carried")
        )

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, PrecedingAggregate]
    ) -> DataFrame:
        """Return one row per slice of each large group, with the aggregates over the group's preceding slices."""
        hot_hashes_sql = ", ".join(
            f"{key_hash}L" for key_hash in sorted(set(self._cut_keys))
        )
        slice_totals_df = (
            self._sliced(
                rows.filter(f"{key_hash_sql(self._keys)} IN ({hot_hashes_sql})")
            )
            .groupBy("_key", "_slice")
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        window = _preceding_rows_window(["_key"], ["_slice"])
        preceding_totals = [
            agg.aggregate(col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        ]
        return slice_totals_df.select(
            "_key", "_slice", struct(*preceding_totals).alias("_carried")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row, and `_key`, a struct for null-safe joins."""
        rows = rows.selectExpr(
            "*",
            f"struct({', '.join(self._keys)}) _key",
            f"{self._position} _position",
            "0 _slice",
        )
        boundaries = from_json(
            lit(self._cuts_json),
            ArrayType(rows.schema["_position"].dataType),
            LOSSLESS_JSON_OPTIONS,
        )
        # Binary search, unrolled because a lambda would fall back from codegen. Each step references the previous
        # one three times, so inlining them would make the plan grow exponentially.
        for bit in reversed(range(len(self._cut_keys).bit_length())):
            candidate_slice = col("_slice") + (1 << bit)
            boundary_reached = get(boundaries, candidate_slice - 1) <= col("_position")
            rows = rows.withColumn(
                "_slice",
                evaluate_once(
                    when(boundary_reached, candidate_slice).otherwise(col("_slice"))
                ),
            )
        return rows.drop("_position")


def as_of_join(
    rows: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    valid_from_col: str,
    **values: Column,
) -> DataFrame:
    """Add `values` from the key's latest history row where `valid_from_col` <= `as_of_col`, or null if none.

    Timestamp ties are broken by the greatest values. Both sides are unioned into one timeline per
    key, so each row matches at most one history row.
    """
    change = struct(
        col(valid_from_col).alias("_since"),
        *[value.alias(name) for name, value in values.items()],
    )
    changes_df = history_df.filter(f"{valid_from_col} IS NOT NULL").select(
        *keys,
        col(valid_from_col).alias("_time"),
        lit(-1).alias("_turn"),
        change.alias("_change"),
    )
    # Rows sort after changes with the same timestamp. The hash tiebreaker lets a range boundary split them.
    left_df = rows.selectExpr(
        "*", f"{as_of_col} AS _time", f"pmod(hash(*), {1 << 30}) AS _turn"
    )

    window = RangePartitionedWindow(
        left_df.unionByName(changes_df, allowMissingColumns=True),
        keys,
        ["_time", "_turn"],
    )
    # Deduplicate the changes, because a range boundary can't split exact duplicates.
    timeline_df = left_df.unionByName(
        changes_df.distinct() if window.has_cuts else changes_df,
        allowMissingColumns=True,
    )
    joined_df = window.with_earlier(
        timeline_df, _latest=preceding_max(col("_change"))
    ).filter("_turn >= 0")
    return joined_df.select(*rows.columns, *[f"_latest.{name}" for name in values])
