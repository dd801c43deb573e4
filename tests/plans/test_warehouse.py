from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, StringType, StructType

from quayside.plans.warehouse import WarehouseTable, compact_files
from quayside.queries.inputs import SCHEMAS
from quayside.storage.tables import StoredTable
from tests.helpers import to_multiset, with_failing_row, find_files, create_df

COLUMNS = StructType().add("id", IntegerType()).add("name", StringType())


def create_landed_files_df(spark, day=1, **file_contents):
    return create_df(
        spark,
        SCHEMAS["landed_files"],
        [
            (f"{name}.csv", datetime(2024, 1, day), content)
            for name, content in file_contents.items()
        ],
    )


def test_invalid_input_is_quarantined_with_location_and_raw_text(spark, folder):
    table = WarehouseTable(folder, COLUMNS)
    # Both malformed files are synthetic test data.
    table.replace(
        create_landed_files_df(spark, a='NAME,id\n"x\ny",1\nz\nz,""\n"",\n', b="id\n1")
    )
    assert to_multiset(table.rows().drop("run_no")) == to_multiset(
        [("a.csv", 1, 1, "x\ny"), ("a.csv", 4, None, "")]
    )
    rejected_rows = [
        ("a.csv", 2, "field_count", None, "z"),
        ("a.csv", 3, "bad_value", "id", 'z,""'),
    ]
    assert to_multiset(table.quarantine()) == to_multiset(
        [*rejected_rows, ("b.csv", 0, "cut", None, "id\n1")]
    )


def test_failed_replace_preserves_existing_data(spark, folder):
    table = WarehouseTable(folder, COLUMNS)
    table.adopt(create_df(spark, COLUMNS, [(9, "old")]))
    with pytest.raises(PySparkException, match="connection lost"):
        table.replace(with_failing_row(create_landed_files_df(spark, a="id\n1\n")))
    assert to_multiset(table.rows().select("id", "name")) == to_multiset([(9, "old")])


def test_appends_each_file_once_and_retries_truncated_file_when_complete(spark, folder):
    def append(files_df):
        return WarehouseTable(folder, COLUMNS).append_new(files_df)

    assert (
        append(create_landed_files_df(spark, day=5, a="id\n1\n", b="id\n2", c="id\n"))
        == 3
    )
    assert (
        append(create_landed_files_df(spark, day=5, a="id\n1\n", b="id\n2", c="id\n"))
        == 0
    )
    assert (
        append(
            create_landed_files_df(spark, day=6, a="id\n1\n", b="id\n2\n").union(
                create_landed_files_df(spark, day=1, late="id\n1\n")
            )
        )
        == 2
    )
    result_df = (
        WarehouseTable(folder, COLUMNS).rows().select("object_key", "id", "run_no")
    )
    assert to_multiset(result_df) == to_multiset(
        [("a.csv", 1, 1), ("b.csv", 2, 3), ("late.csv", 1, 3)]
    )


def test_compaction_reduces_file_count_and_skips_duplicate_files(spark, folder):
    file_contents = {f"f{i}": f"id\n{i % 50}\n{i % 50}\n" for i in range(100)}
    compact_files(
        create_landed_files_df(spark, **file_contents).coalesce(2),
        COLUMNS,
        StoredTable(folder),
    )
    assert to_multiset(StoredTable(folder).read()) == to_multiset(
        [(i % 50, None) for i in range(100)]
    )
    assert len(find_files(folder, "*.parquet")) <= 2
