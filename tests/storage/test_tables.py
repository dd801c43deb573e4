import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from quayside.errors import CopyNotFoundError, WriteConflictError
from quayside.storage.formats import CSV, Csv
from quayside.storage.tables import StoredTable
from tests.helpers import to_multiset, with_failing_row, find_files, create_df


def test_reading_unwritten_table_raises_copy_not_found(folder):
    assert not StoredTable(folder).exists()
    with pytest.raises(CopyNotFoundError):
        StoredTable(folder).read()


def test_replace_removes_old_files(spark, folder):
    table = StoredTable(folder, CSV)
    table.replace(spark.range(5))
    old_files = find_files(folder, "*.csv")
    assert table.replace(table.read().filter("id > 2")).row_count == 2
    assert to_multiset(StoredTable(folder).read()) == to_multiset([(3,), (4,)])
    assert not any(file.exists() for file in old_files)


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(folder)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="connection lost"):
        table.replace(with_failing_row(spark.range(100)))
    assert table.read().count() == 3
    assert not table.leftovers()


def test_retried_task_writes_and_counts_rows_exactly_once(spark, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    table = StoredTable(folder, CSV)
    df = spark.range(0, 50_000, numPartitions=2)
    assert (
        table.replace(df.mapInArrow(fail_on_first_attempt, "id long")).row_count
        == 50_000
    )
    assert tuple(table.read().selectExpr("count(1)", "count(DISTINCT id)").first()) == (
        50_000,
        50_000,
    )


def test_staged_rows_are_not_visible_and_stale_commit_fails(spark, folder):
    table = StoredTable(folder)
    base_version = table.version()
    staged_load = table.stage(base_version, spark.range(3))
    assert not table.exists() and table.has_files()
    StoredTable(folder).replace(spark.range(1))
    with pytest.raises(WriteConflictError):
        table.commit(base_version, [staged_load])
    assert table.read().count() == 1


def test_read_unions_loads_with_different_schemas_formats_and_partitioning(
    spark, folder
):
    StoredTable(folder, CSV).append(create_df(spark, "id int, a string", [(1, "x")]))
    StoredTable(folder).append(create_df(spark, "id int, b int", [(2, 20)]))
    StoredTable(folder, partition_by=["b"]).append(
        create_df(spark, "id int, b int", [(3, 30), (4, None)])
    )
    expected = [(1, "x", None), (2, None, 20), (3, None, 30), (4, None, None)]
    assert to_multiset(StoredTable(folder).read()) == to_multiset(expected)


def test_compaction_preserves_rows_and_commit_metadata(spark, folder):
    table = StoredTable(folder)
    for i in range(3):
        table.append(spark.range(i, i + 1), last=i)
    version = table.compact()
    assert (len(version.loads), version.notes, table.leftovers()) == (
        1,
        {"last": 2},
        [],
    )
    assert to_multiset(table.read()) == to_multiset(spark.range(3))


def test_clear_soft_deletes_files_written_by_another_process(
    spark, folder, restart_process
):
    [old_load] = StoredTable(folder).replace(spark.range(3)).loads
    restart_process()
    StoredTable(folder).clear()
    assert not StoredTable(folder).exists()
    assert [orphan.name for orphan in StoredTable(folder).leftovers()] == [
        old_load.folder
    ]


def test_partition_column_distinguishes_empty_string_from_null(spark, folder):
    rows = list(enumerate([None, "", '"', '""', '"\n', "a"]))
    StoredTable(folder, partition_by=["part"]).replace(
        create_df(spark, "id int, part string", rows)
    )
    assert to_multiset(StoredTable(folder).read()) == to_multiset(rows)


def test_custom_null_token_is_persisted_with_load(spark, folder):
    rows = [(None,), ("",), (Csv.NULL_STAND_IN,)]
    StoredTable(folder, Csv(null_token="NULL")).replace(
        create_df(spark, "a string", rows).coalesce(1)
    )
    assert find_files(folder, "*.csv")[0].read_text().startswith('a\nNULL\n""\n')
    assert to_multiset(StoredTable(folder).read()) == to_multiset(rows)
