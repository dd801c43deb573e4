from dataclasses import replace

from quayside.plans.verification import repair_copies, verify_copies
from quayside.storage.formats import Csv
from tests.helpers import to_multiset, find_files


def test_verification_classifies_each_mismatch_type(spark, task_over):
    df = spark.range(3)
    task_over(same=df, altered=df, widened=df).run()
    updated_task = task_over(
        same=df,
        altered=spark.range(1, 4),
        widened=df.selectExpr("id", "1 AS more"),
        new=df,
    )
    assert to_multiset(verify_copies(updated_task).drop("schema_name")) == to_multiset(
        [
            ("same", 3, 3, "matches"),
            ("altered", 3, 3, "rows_differ"),
            ("widened", 3, 3, "columns_differ"),
            ("new", 3, 0, "no_copy"),
        ]
    )


def test_verification_accounts_for_transform_and_load_timestamp(spark, task_over):
    task = replace(
        task_over(a=spark.range(3)),
        transform=lambda df: df.selectExpr("-id AS n"),
        stamp_column="at",
    )
    task.run()
    assert verify_copies(task).first().verdict == "matches"


def test_repair_reloads_only_corrupted_tables(spark, task_over):
    task = task_over(
        **dict.fromkeys(
            ["sound", "doubled", "garbled"], spark.range(0, 3, numPartitions=1)
        )
    )
    task.run()
    files = {
        file.parents[1].name: file for file in find_files(task.target.folder, "*.csv")
    }
    # Simulate a duplicated file and a malformed file.
    files["doubled"].with_name("again.csv").write_text(files["doubled"].read_text())
    files["garbled"].write_text("id\nno number\n")

    result_df = repair_copies(task).select("table_name", "verdict", "reloaded")
    expected = [
        ("sound", "matches", False),
        ("doubled", "rows_differ", True),
        ("garbled", "unreadable", True),
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert [table for table, file in files.items() if file.exists()] == ["sound"]
    assert (
        repair_copies(task).filter("reloaded").isEmpty()
        and task.target.journal.last_run().run_no == 2
    )


def test_repair_reloads_compressed_tables_and_preserves_compression(spark, task_over):
    tables = dict.fromkeys(
        ["sound", "doubled", "cut_off"], spark.range(0, 1000, numPartitions=1)
    )
    task = replace(task_over(**tables), file_format=Csv(compression="gzip"))
    task.run()
    files = {
        file.parents[1].name: file
        for file in find_files(task.target.folder, "*.csv.gz")
    }
    # Simulate a duplicated file and a truncated file.
    files["doubled"].with_name("again.csv.gz").write_bytes(
        files["doubled"].read_bytes()
    )
    files["cut_off"].with_name("partial.csv.gz").write_bytes(
        files["cut_off"].read_bytes()[:500]
    )

    result_df = repair_copies(task).select("table_name", "verdict", "reloaded")
    expected = [
        ("sound", "matches", False),
        ("doubled", "rows_differ", True),
        ("cut_off", "unreadable", True),
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert [table for table, file in files.items() if file.exists()] == ["sound"]
    assert (
        len(find_files(task.target.folder, "*.csv.gz")) == 3
        and repair_copies(task).filter("reloaded").isEmpty()
    )
