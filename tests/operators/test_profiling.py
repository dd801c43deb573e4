"""Check that estimates stay within their documented error bounds, using exact counts computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from quayside.queries import comparisons
from quayside.queries.inputs import read_table


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, test_data, awkward_tables):
    return (
        awkward_tables if request.param == "awkward" else str(test_data / request.param)
    )


@pytest.fixture
def columns(spark, data_dir):
    return read_table(spark, data_dir, "raw_src_next").toArrow().to_pydict()


def test_read_ranges_are_balanced_with_exact_counts(spark, data_dir, columns):
    ids = sorted(empid for empid in columns["empid"] if empid is not None)
    ranges = sorted(comparisons.approx_read_ranges(spark, data_dir).collect())
    assert [row.slice_no for row in ranges] == list(range(1, 17)) and ranges[
        -1
    ].upper_empid == ids[-1]
    cumulative_count = 0
    for slice_no, upper_bound, count in ranges:
        low_rank = bisect_left(ids, upper_bound)
        high_rank = bisect_right(ids, upper_bound)
        assert low_rank < high_rank and count == high_rank - cumulative_count
        assert (
            low_rank / len(ids) - 0.005 <= slice_no / 16 <= high_rank / len(ids) + 0.005
        )
        cumulative_count = high_rank


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir, columns):
    profile = comparisons.approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(columns)
    for name, row_count, null_count, max_length, approx_distinct in profile:
        distinct_values = set(columns[name]) - {None}
        assert (row_count, null_count) == (
            len(columns[name]),
            columns[name].count(None),
        )
        assert max_length == max(
            (len(value) for value in distinct_values if isinstance(value, str)),
            default=None,
        )
        assert approx_distinct == pytest.approx(len(distinct_values), rel=0.03)


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir, columns
):
    column_names = ("empid", "emp_location", "emp_date", "dept_code")
    total_rows = len(columns["empid"])
    exact_counts = Counter(
        (name, None if value is None else str(value))
        for name in column_names
        for value in columns[name]
    )
    hot_keys = {
        (name, value): estimate
        for name, value, estimate in comparisons.approx_hot_keys(
            spark, data_dir
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * total_rows
    } <= set(hot_keys)
    for key, estimate in hot_keys.items():
        assert (
            exact_counts[key] >= 0.016 * total_rows
            and abs(estimate - exact_counts[key]) <= 0.002 * total_rows
        )
