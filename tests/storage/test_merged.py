import pytest

from quayside.operators.skew import get_max_row_per_key
from quayside.storage import merged
from quayside.storage.merged import MergedTable
from tests.helpers import to_multiset, create_df, get_query_plan


def create_max_value_table(folder, deferred):
    return MergedTable(
        folder,
        ["key"],
        lambda df: get_max_row_per_key(df, ["key"], ["value"]),
        deferred,
    )


@pytest.mark.parametrize("deferred", [0, 2])
def test_upsert_result_is_independent_of_compaction_frequency(spark, folder, deferred):
    table = create_max_value_table(folder, deferred)
    max_by_key = {}
    for batch in ([(1, 5), (1, 6)], [(2, 1)], [(1, 2)], [(2, 3)], [(2, 3)]):
        version = table.upsert(create_df(spark, "key int, value int", batch))
        max_by_key |= {key: max(value, max_by_key.get(key, 0)) for key, value in batch}
        assert to_multiset(table.read()) == to_multiset(list(max_by_key.items()))
        assert len(version.loads) <= deferred + 1


def test_changed_keys_are_broadcast_only_within_row_threshold(
    spark, folder, monkeypatch
):
    table = create_max_value_table(folder, deferred=1)
    table.upsert(
        create_df(
            spark, "key int, value int", [(key, 5) for key in [None, *range(100)]]
        )
    )
    changes = [(None, 6, "newer"), (0, 4, "older"), (100, 1, "new")]
    table.upsert(create_df(spark, "key long, value int, note string", changes))
    expected = to_multiset(
        [(None, 6, "newer"), *[(key, 5, None) for key in range(100)], (100, 1, "new")]
    )
    assert (
        "Broadcast" in get_query_plan(table.read())
        and to_multiset(table.read()) == expected
    )
    monkeypatch.setattr(merged, "FEW_CHANGES_ROWS", 2)
    assert (
        "Broadcast" not in get_query_plan(table.read())
        and to_multiset(table.read()) == expected
    )
