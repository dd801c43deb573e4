from itertools import product

import pytest
from pyspark.sql.functions import array_contains

from quayside.functions.patterns import (
    matches,
    name_join_keys,
    name_matches,
    pattern_join_key,
    pattern_literal_lengths,
)
from tests.helpers import create_df


@pytest.mark.parametrize(
    ("name", "pattern", "expected"),
    [
        ("raw_src", "raw_src", True),
        ("rawxsrc", "raw_src", False),
        ("Raw_src", "raw%", False),
        ("raw", "raw%", True),
        ("a\nb", "a%b", True),
        ("ab\n", "ab", False),
        ("a", "a%a", False),
        ("axb", "a.b", False),
    ],
)
def test_percent_is_the_only_wildcard(name, pattern, expected):
    assert name_matches(name, pattern) is expected


def words(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_spark_agrees_with_python_and_matches_share_a_join_key(spark):
    pairs_df = create_df(
        spark,
        "name string, pattern string",
        product(words("a_\\", 4) + ["a\n_", "%"], words("a_\\%", 4)),
    )
    pairs_df = pairs_df.withColumn("shape", pattern_literal_lengths("pattern"))
    join_condition = array_contains(
        name_join_keys("name", "shape"), pattern_join_key("pattern")
    )
    for name, pattern, _, is_match, shares_key in pairs_df.select(
        "*", matches(pairs_df.name, pairs_df.pattern), join_condition
    ).collect():
        assert is_match == name_matches(name, pattern), (name, pattern)
        assert shares_key or not is_match, (name, pattern)
        assert is_match or not shares_key or pattern.count("%") > 2, (name, pattern)
