"""Read column statistics from Parquet footers in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.functions.names import quoted
from quayside.storage import file_tasks
from quayside.storage.formats import decode_partition_value
from quayside.storage.objects import relative_object_key
from quayside.storage.tables import StoredTable


def get_partition_statistics(table: StoredTable, columns: Sequence[str]) -> DataFrame:
    """Return the row count, file count and column statistics of each partition, reading only Parquet footers.

    Each column `c` produces `null_c`, `min_c` and `max_c`.
    """
    loads = table.version().loads
    types = {field.name: field.dataType for field in table.read_loads(loads).schema}
    stats_type = StructType()
    for name in columns:
        stats_type.add(
            name,
            StructType()
            .add("nulls", LongType())
            .add("min", types[name])
            .add("max", types[name]),
        )
    schema = (
        StructType()
        .add("object_key", StringType())
        .add("row_count", LongType())
        .add("ranges", stats_type)
    )

    # This scan doesn't open any files; it only lists them in parallel and distributes them across tasks.
    reader = table.folder.spark.read.options(
        recursiveFileLookup="true", pathGlobFilter="*.parquet"
    )
    files_df = reader.load(
        [table.location(load).path for load in loads], format="binaryFile"
    )
    read_footers = partial(
        file_tasks.read_footers,
        table.folder.uri,
        list(columns),
        to_arrow_schema(schema),
    )
    row_groups_df = files_df.select(
        relative_object_key(table.folder, "path")
    ).mapInArrow(read_footers, schema)

    aggregations = [
        expr("sum(row_count) AS row_count"),
        expr("count(DISTINCT object_key) AS file_count"),
    ]
    for name in columns:
        stats = col(f"ranges.{quoted(name)}")
        aggregations += [
            F.sum(stats["nulls"]).alias(f"null_{name}"),
            F.min(stats["min"]).alias(f"min_{name}"),
            F.max(stats["max"]).alias(f"max_{name}"),
        ]
    partition_levels = enumerate(loads[0].partition_by, start=1)
    partition_columns = [
        _partition_value(depth).cast(types[name]).alias(name)
        for depth, name in partition_levels
    ]
    return row_groups_df.groupBy(*partition_columns).agg(*aggregations)


def _partition_value(depth: int) -> Column:
    """Extract the partition value from the `name=value` segment at the given depth of `object_key`."""
    escaped = f"substring_index(split(object_key, '/')[{depth}], '=', -1)"
    unescaped = f"url_decode(replace(nullif({escaped}, '__HIVE_DEFAULT_PARTITION__'), '+', '%2B'))"
    return decode_partition_value(expr(unescaped))
