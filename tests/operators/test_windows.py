import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from quayside.operators.skew import MAX_SLICES
from quayside.operators.windows import (
    RangePartitionedWindow,
    as_of_join,
    preceding_max,
    preceding_sum,
)
from tests.helpers import to_multiset, create_df, session_settings

ORDER_VALUE_FACTORIES = {
    "long": lambda n: 2**62 + n,
    "timestamp_ntz": lambda n: datetime(2024, 3, 10, 2) + timedelta(microseconds=n),
    "string": lambda n: ['"', "\\", "\uffff", "\U0001f600"][n % 4] + str(n),
}


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"rare {rng.randrange(30)}"])


@pytest.mark.parametrize("order_type", ORDER_VALUE_FACTORIES)
def test_running_aggregates_match_python_reference(spark, as_if_large, order_type):
    rng = random.Random(0)
    rows = [
        (
            random_skewed_key(rng),
            ORDER_VALUE_FACTORIES[order_type](n),
            rng.choice([*[None] * 20, n, -n]),
        )
        for n in range(600)
    ]
    df = create_df(spark, f"key string, place {order_type}, value long", rows)
    window = RangePartitionedWindow(df, ["key"], ["place"])
    assert window.has_cuts
    result_df = window.with_earlier(
        df, high=preceding_max(col("value")), total=preceding_sum(col("value"))
    )

    def compute_expected(key, order_value):
        preceding_values = [
            v for k, p, v in rows if k == key and p < order_value and v is not None
        ]
        return (
            (max(preceding_values), sum(preceding_values))
            if preceding_values
            else (None, None)
        )

    assert to_multiset(result_df) == to_multiset(
        [(*row, *compute_expected(*row[:2])) for row in rows]
    )


def test_single_group_is_distributed_across_partitions(spark, as_if_large):
    df = spark.range(4000).selectExpr("1 AS key", "id")
    numbered_df = RangePartitionedWindow(df, ["key"], ["id"]).with_earlier(
        df, before=preceding_sum(lit(1))
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count("before").alias("rows")
        )
        assert partition_counts_df.agg(F.max("rows")).first()[0] < 4000 / 3


def test_row_numbers_are_contiguous_across_thousands_of_ranges(spark, as_if_large):
    df = spark.range(300_000).selectExpr("1 AS key", "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": MAX_SLICES}):
        window = RangePartitionedWindow(df, ["key"], ["id"])
    numbered_df = window.with_earlier(df, before=preceding_sum(lit(1)))
    assert numbered_df.filter("coalesce(before, 0) = id").count() == 300_000


def test_small_groups_are_not_split(spark, as_if_large):
    assert not RangePartitionedWindow(
        spark.range(4000).selectExpr("id DIV 4 AS key", "id"), ["key"], ["id"]
    ).has_cuts


def test_as_of_join_matches_python_reference(spark, as_if_large):
    rng = random.Random(0)
    timestamps = [None, *range(40), *[20] * 40]
    rows = [
        (random_skewed_key(rng) or "other", rng.choice(timestamps), n % 250)
        for n in range(300)
    ]
    history = [
        (random_skewed_key(rng) or "other", rng.choice(timestamps), rng.randrange(5))
        for _ in range(300)
    ]
    left_df = create_df(spark, "key string, at int, n int", rows)
    right_df = create_df(spark, "key string, since int, v int", history)

    def compute_expected(key, as_of):
        candidates = [
            (valid_from, v)
            for k, valid_from, v in history
            if k == key and None not in (valid_from, as_of) and valid_from <= as_of
        ]
        return max(candidates)[1] if candidates else None

    result_df = as_of_join(left_df, right_df, ["key"], "at", "since", value=col("v"))
    assert to_multiset(result_df) == to_multiset(
        [(*row, compute_expected(*row[:2])) for row in rows]
    )
