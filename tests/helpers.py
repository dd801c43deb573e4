"""Test helpers for building and comparing small DataFrames."""

import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from quayside.session import create_small_df


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_df(
        spark,
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        struct_type,
    )


def to_multiset(rows):
    """Convert a DataFrame or list of tuples to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


def with_failing_row(df):
    """Append a row that raises an error when evaluated."""
    error_columns = [
        raise_error("connection lost").cast(field.dataType).alias(field.name)
        for field in df.schema
    ]
    return df.union(df.sparkSession.range(1, numPartitions=1).select(*error_columns))


def unique_name(prefix):
    return f"{prefix}_{uuid.uuid4().hex}"


def find_files(folder, pattern):
    return sorted(Path(folder.path).rglob(pattern))


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same schema and rows as the result of running `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        connection.register("expected", connection.sql(sql).to_arrow_table())
        connection.register("actual", df.toArrow())
        assert (
            connection.sql("DESCRIBE actual").fetchall()
            == connection.sql("DESCRIBE expected").fetchall()
        )
        assert connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
        assert connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []
