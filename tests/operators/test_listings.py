from quayside.operators.listings import build_delete_batches, compute_folder_totals
from tests.helpers import to_multiset, create_df


def test_delete_batches_contain_each_key_once_in_byte_order(spark, as_if_large):
    keys = sorted(
        f"{prefix}{i}"
        for prefix in ("a", "B", "\uffff", "\U0001f600")
        for i in range(70)
    )
    rows = [("large", key, 1) for key in keys * 2] + [("small", "a", 1)]
    objects_df = create_df(
        spark, "bucket_name string, object_key string, size_bytes long", rows
    )
    batches = (
        build_delete_batches(objects_df, batch_size=40)
        .filter("bucket_name = 'large'")
        .orderBy("batch_no")
        .collect()
    )
    assert [batch.object_keys for batch in batches] == [
        keys[start : start + 40] for start in range(0, 280, 40)
    ]
    assert [batch.is_last for batch in batches] == [False] * 6 + [True]


def test_folder_totals_count_each_object_once_in_its_own_folder(spark):
    keys = [
        "landing/",
        "landing/two\nlines/",
        "landing/two\nlines/a",
        "landing/two\nlines/a",
        "landing-old/a",
    ]
    schema = "bucket_name string, object_key string, size_bytes long, modified_at timestamp_ntz"
    totals_df = compute_folder_totals(
        create_df(spark, schema, [("b", key, 1, None) for key in keys])
    )
    assert to_multiset(totals_df.select("folder", "object_count")) == to_multiset(
        [("landing/", 1), ("landing/two\nlines/", 2)]
    )
