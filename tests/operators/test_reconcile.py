import math

import pytest

from quayside.operators.reconcile import (
    compare_totals,
    find_mismatched_rows,
    estimate_missing_share,
    find_rows_missed_by_bookmark,
)
from quayside.queries import comparisons
from quayside.queries.inputs import read_tables
from tests.helpers import to_multiset, create_df


@pytest.mark.parametrize(
    ("schema", "source", "target"),
    [
        ("a string, b string", [(None, "x")], [("x", None)]),
        ("a string, b string", [("", "x")], [(None, "x")]),
        ("a string, b string", [("ab", "c")], [("a", "bc")]),
        ("a int, b int", [(1, 1), (2, 2)], [(1, 2), (2, 1)]),
        ("a int", [(1,), (1,)], [(2,), (2,)]),
        ("a array<int>", [([1, None],)], [([None, 1],)]),
    ],
    ids=[
        "moved null",
        "empty text",
        "moved letter",
        "swapped values",
        "equal pairs",
        "nested null",
    ],
)
def test_checksums_detect_mismatches_when_row_counts_match(
    spark, schema, source, target
):
    dfs = create_df(spark, schema, source), create_df(spark, schema, target)
    assert not compare_totals(*dfs).first().matches
    assert find_mismatched_rows(*dfs).count() > 0


def test_checksums_ignore_row_and_map_entry_order(spark):
    source = spark.range(1000).selectExpr("id", "map('a', id, 'b', 0) AS m")
    target = spark.range(999, -1, -1, 3).selectExpr("id", "map('b', 0, 'a', id) AS m")
    assert compare_totals(source, target).first().matches


def test_only_null_timestamp_rows_are_missed_without_bookmark(spark):
    source, target = (
        create_df(spark, "id int, at int", rows)
        for rows in ([(2, None), (3, 5)], [(1, None)])
    )
    assert to_multiset(
        find_rows_missed_by_bookmark(source, target, "at")
    ) == to_multiset([(1, None, "stale", 1), (2, None, "null_stamp", 1)])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sampled_missing_share_approximates_exact_share(spark, test_data, scale):
    source, target = read_tables(
        spark, str(test_data / scale), "raw_src_next", "raw_src"
    )
    source_rows = source.drop("dept_code").collect()
    target_rows = set(target.collect())
    result = comparisons.sampled_copy_check(spark, str(test_data / scale)).first()
    assert result.source_rows == len(source_rows)
    assert result.sample_rows == pytest.approx(
        0.1 * len(source_rows), abs=1.5 * math.sqrt(len(source_rows))
    )
    exact_share = sum(row not in target_rows for row in source_rows) / len(source_rows)
    assert result.missing_share == pytest.approx(
        exact_share, abs=2 / math.sqrt(result.sample_rows)
    )


def test_duplicate_rows_are_sampled_independently(spark):
    duplicates_df = spark.range(10_000).selectExpr("1 AS id")
    assert estimate_missing_share(
        duplicates_df, duplicates_df.limit(0)
    ).first().missing_rows == pytest.approx(1000, abs=150)
    assert to_multiset(
        estimate_missing_share(duplicates_df.limit(0), duplicates_df)
    ) == to_multiset([(0, 0, 0, None)])
