"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import QuaysideError
from quayside.functions.names import quoted
from quayside.storage.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch = ExitStack()


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise QuaysideError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return Folder(spark, sc.getCheckpointDir())


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder inside the one that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    folder = _get_scratch_root(spark).new_folder(f"{purpose}-")
    _scratch.callback(folder.discard)
    return folder


def scratch_database(spark: SparkSession, purpose: str) -> tuple[str, Folder]:
    """Return a unique catalog database name and a scratch folder to create it in. Both are released together."""
    name = f"{purpose}_{uuid.uuid4().hex}"
    folder = scratch_folder(spark, purpose)

    def drop_database() -> None:
        # Dropping a database deletes its location, so only drop it if it is inside the scratch folder.
        if spark.catalog.databaseExists(
            name
        ) and folder.name in spark.catalog.getDatabase(name).locationUri.split("/"):
            spark.sql(f"DROP DATABASE {quoted(name)} CASCADE")

    _scratch.callback(drop_database)
    return name, folder


def release_scratch() -> None:
    """Remove this process's scratch folders and databases. DataFrames that read from them become invalid."""
    _scratch.close()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet in a scratch folder and read it back, so that it is computed only once."""
    path = (scratch_folder(rows.sparkSession, purpose) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
