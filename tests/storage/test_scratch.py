from contextlib import ExitStack
from unittest.mock import Mock

import pytest

from quayside.errors import QuaysideError
from quayside.storage import scratch
from quayside.storage.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    release_scratch,
    scratch_database,
    scratch_folder,
)


def test_scratch_data_is_stored_in_checkpoint_dir_until_released(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_scratch", ExitStack())
    materialized_df = materialize(spark.range(10), "numbers")
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    other_folder = scratch_folder(spark, "other")
    release_scratch()
    assert not other_folder.exists()


def test_release_drops_database_only_if_located_in_its_scratch_folder(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(scratch, "_scratch", ExitStack())
    (scratch_db, db_folder), (external_db, _) = scratch_database(
        spark, "trial"
    ), scratch_database(spark, "trial")
    spark.sql(f"CREATE DATABASE {scratch_db} LOCATION '{db_folder.path}/catalog'")
    spark.sql(f"CREATE DATABASE {external_db} LOCATION '{folder.path}'")
    spark.range(3).write.saveAsTable(
        f"{scratch_db}.numbers", path=(folder / "numbers").path
    )
    release_scratch()
    assert not spark.catalog.databaseExists(
        scratch_db
    ) and spark.catalog.databaseExists(external_db)
    assert spark.read.parquet((folder / "numbers").path).count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(QuaysideError, match=CHECKPOINT_DIR_SETTING):
        scratch_folder(mock_spark, "numbers")
