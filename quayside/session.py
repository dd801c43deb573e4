"""Spark session setup and helpers for running concurrent jobs in one session."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Keep streaming state on executor disks rather than on the JVM heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Prevent small tables in a load from queuing behind a large one.
    "spark.scheduler.mode": "FAIR",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JDBC converts timezone-naive timestamps using the JVM's time zone.
    "spark.executorEnv.TZ": "UTC",
    # Avoid a sort when a task writes to only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The default, INT96, has no min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. The master and resources are left to spark-submit."""
    conf = SparkConf().setAll(list({**SESSION_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def log_to_console() -> None:
    """Log the library's progress to stderr. Used by the command-line entry points."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job metrics. Uses Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def with_scheduler_pool(
    spark: SparkSession, job: Callable[[Item], Result]
) -> Callable[[Item], Result]:
    """Wrap `job` for a worker thread so it inherits the caller's job group but uses a per-thread scheduler pool."""

    def run_in_pool(item: Item) -> Result:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", threading.current_thread().name
        )
        return job(item)

    return inheritable_thread_target(spark)(run_in_pool)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run `job` on each item in a bounded thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers, thread_name_prefix="quayside") as pool:
        futures = [pool.submit(with_scheduler_pool(spark, job), item) for item in items]
        return [future.result() for future in futures]
