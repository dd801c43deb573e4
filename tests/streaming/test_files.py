import os
from pathlib import Path

import pytest
from pyspark.sql.types import IntegerType, StructType

from quayside.streaming.files import (
    StreamingCopy,
    StreamingWarehouseTable,
    read_object_stream,
)
from tests.awkward_tables import TEXTS
from tests.helpers import to_multiset, create_df


def test_rows_are_copied_exactly_once_after_crash(spark, folder, feed, crash):
    first_batch = [(1, text) for text in TEXTS]
    second_batch = [(None, None), (1, "plain")]
    feed(StreamingCopy(folder), create_df(spark, "id int, text string", first_batch))
    crash()
    feed(StreamingCopy(folder), create_df(spark, "id int, text string", second_batch))
    assert to_multiset(StreamingCopy(folder).read()) == to_multiset(
        first_batch + second_batch
    )


def test_rejects_stream_with_mismatched_schema(spark, folder, feed):
    feed(StreamingCopy(folder), spark.range(1))
    with pytest.raises(ValueError, match="columns differ"):
        feed(StreamingCopy(folder), spark.range(1).toDF("other"))


def test_files_are_ingested_once_regardless_of_modification_time(folder):
    input_folder = folder / "in box"

    def run_ingestion():
        table = StreamingWarehouseTable(
            folder / "table", StructType().add("id", IntegerType())
        )
        table.start(read_object_stream(input_folder)).awaitTermination()
        return table

    # The malformed record and the truncated file are synthetic test data.
    (input_folder / "deep").write_text("a 1.csv", "id\n1\nx\n")
    run_ingestion()
    input_folder.write_text("old.csv", "ID\n2\n")
    os.utime(Path(input_folder.path, "old.csv"), (10**9, 10**9))
    input_folder.write_text("cut.csv", "id\n3")
    table = run_ingestion()
    assert to_multiset(table.rows()) == to_multiset(
        [("deep/a 1.csv", 1, 1), ("old.csv", 1, 2)]
    )
    expected = [("deep/a 1.csv", "bad_value"), ("cut.csv", "cut")]
    assert to_multiset(
        table.quarantine().select("object_key", "reason")
    ) == to_multiset(expected)
