import pytest

from quayside.plans.upserts import UpsertTable
from tests.helpers import to_multiset, create_df


@pytest.mark.parametrize("deferred", [0, 5])
def test_upsert_updates_only_when_incoming_row_is_strictly_newer(
    spark, folder, deferred
):
    table = UpsertTable(folder, "id", "stamp", ["note"], deferred)
    table.merge(
        create_df(
            spark, "id int, stamp int", [(1, 5), (2, 5), (3, None), (4, 5), (None, 1)]
        ),
        1,
    )
    rows = [
        (1, 5, "tie"),
        (2, 6, "a"),
        (2, 6, "b"),
        (3, None, "tie"),
        (5, None, "new"),
        (None, 2, "keyless"),
    ]
    for _ in range(2):
        table.merge(create_df(spark, "id int, stamp int, note string", rows), 2)
    expected = [
        (1, 5, None, 1),
        (2, 6, "b", 2),
        (3, None, None, 1),
        (4, 5, None, 1),
        (5, None, "new", 2),
    ]
    assert to_multiset(
        table.rows().select("id", "stamp", "note", "delivery_no")
    ) == to_multiset(expected)
    assert table.rows_without_key().count() == 2
