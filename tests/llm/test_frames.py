import pytest

from quayside.llm import frames
from quayside.llm.frames import row_key, with_copy_numbers, anti_join_keys
from quayside.storage.scratch import materialize
from tests.helpers import to_multiset, create_df, get_query_plan

SCHEMA = "doc_id long, text string, key int, row int, _word int, `a.b` int"
RETAINED_ROWS = [(1, "one"), (1, "one"), (2, None), (None, ""), (3, "long " * 100_000)]
DROPPED_ROWS = [(1, "other"), (None, None), (4, "four"), (4, "four")]


def with_extra_columns(rows):
    return [(*row, 5, 6, 7, None) for row in rows]


@pytest.mark.parametrize("filtered", [True, False])
def test_anti_join_without_broadcast_drops_only_matching_rows(
    spark, as_if_huge, monkeypatch, filtered
):
    monkeypatch.setattr(
        frames, "MAX_FILTERED_KEYS", len(DROPPED_ROWS) if filtered else 0
    )
    key = row_key("doc_id", "text")
    drop_keys_df = materialize(
        create_df(spark, SCHEMA, with_extra_columns(DROPPED_ROWS)).select(
            key.alias("key")
        ),
        "unwanted",
    )
    input_df = create_df(
        spark, SCHEMA, with_extra_columns(RETAINED_ROWS + DROPPED_ROWS)
    )
    result_df = anti_join_keys(input_df, key, drop_keys_df)
    assert ("bit_or" in get_query_plan(result_df)) == filtered
    assert result_df.dtypes == input_df.dtypes and to_multiset(
        result_df
    ) == to_multiset(with_extra_columns(RETAINED_ROWS))


def test_duplicates_of_hot_key_are_numbered_in_slices(spark, as_if_huge):
    input_df = create_df(
        spark,
        "key long, text string",
        [(1, "hot")] * 400 + [(2, "a"), (2, None), (3, "single")],
    )
    numbered_df = with_copy_numbers(
        input_df, create_df(spark, "key long, repeats long", [(1, 400), (2, 2), (3, 1)])
    )
    assert "_slice" in get_query_plan(numbered_df)
    rows = numbered_df.collect()
    assert to_multiset([(row.key, row.text) for row in rows]) == to_multiset(input_df)
    assert sorted((row.key, row["copy"]) for row in rows) == [
        *[(1, i) for i in range(400)],
        (2, 0),
        (2, 1),
        (3, 0),
    ]
