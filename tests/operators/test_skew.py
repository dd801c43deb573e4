import pytest
from pyspark.sql import functions as F

from quayside.operators.skew import (
    MAX_SLICES,
    SAMPLE_ROWS_PER_SLICE,
    HotKeys,
    repartition_if_small,
    get_max_row_per_key,
    sample_for_planning,
)
from tests.helpers import to_multiset, create_df, session_settings


@pytest.fixture
def rows(spark):
    return spark.range(0, 900, numPartitions=3).selectExpr(
        "CASE WHEN id < 300 THEN 7 WHEN id < 500 THEN NULL ELSE id END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, rows, how):
    right_df = create_df(
        spark,
        "key int, note string",
        [(7, "a"), (7, "b"), (600, "c"), (None, "d"), (-1, "e")],
    )
    assert to_multiset(
        HotKeys(rows, ["key"]).join(rows, right_df, ["key"], how)
    ) == to_multiset(rows.join(right_df, "key", how))


def test_salting_splits_hot_keys_without_replicating_other_keys(as_if_large, rows):
    keys_df = rows.select("key").distinct()
    salted_df, replicated_df, join_keys = HotKeys(rows, ["key"]).salt(
        rows, keys_df, ["key"]
    )
    assert (
        salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 900 / 16
    )
    assert replicated_df.filter("key >= 500").count() == 400


def test_salted_join_preserves_row_count_with_thousands_of_hot_keys(spark, as_if_large):
    df = spark.range(250_000).selectExpr("id % 5000 AS key", "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": MAX_SLICES}):
        hot_keys = HotKeys(df, ["key"])
    assert hot_keys.join(df, spark.range(5000).toDF("key"), ["key"]).count() == 250_000


def test_sample_size_is_bounded_with_many_shuffle_partitions(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 100_000}):
        sample = sample_for_planning(spark.range(20_000_000))
    assert sample.count() < 1.05 * MAX_SLICES * SAMPLE_ROWS_PER_SLICE


def test_repartitions_small_input_but_not_tiny_or_large(spark):
    tiny_df, small_df, large_df = (
        spark.range(0, size, numPartitions=1) for size in (100, 200_000, 10**12)
    )
    assert (
        repartition_if_small(tiny_df, "id") is tiny_df
        and repartition_if_small(large_df, "id") is large_df
    )
    assert repartition_if_small(small_df, "id").rdd.getNumPartitions() == min(
        6, spark.sparkContext.defaultParallelism
    )


def test_max_row_per_key_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "a int, `the key` int, b int",
        [(None, 1, 9), (0, 1, None), (0, 1, 1), (None, None, None)],
    )
    assert to_multiset(get_max_row_per_key(df, ["the key"], ["a", "b"])) == to_multiset(
        [(0, 1, 1), (None, None, None)]
    )
