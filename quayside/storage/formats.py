"""File formats for table loads. Every format round-trips data losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    col,
    from_json,
    regexp_replace,
    to_json,
    unbase64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.json_text import LOSSLESS_JSON_OPTIONS
from quayside.functions.names import normalize_type, quoted

_NESTED_TYPES = (ArrayType, MapType, StructType)
_TEXT_ENCODED_TYPES = (*_NESTED_TYPES, BinaryType)


def _with_string_map_keys(data_type: DataType) -> DataType:
    """Recursively replace map key types with strings, as JSON requires."""
    match data_type:
        case MapType():
            return MapType(StringType(), _with_string_map_keys(data_type.valueType))
        case ArrayType():
            return ArrayType(_with_string_map_keys(data_type.elementType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, _with_string_map_keys(field.dataType))
                    for field in data_type
                ]
            )
    return data_type


def _encode_partition_value(column: Column) -> Column:
    """Prefix empty and quote-only strings with `""`, since Spark writes empty strings to the null partition."""
    return regexp_replace(column, r'^("*)\z', '""$1')


def decode_partition_value(column: Column) -> Column:
    """Restore the original string from an encoded partition value."""
    return regexp_replace(column, r'^""("*)\z', "$1")


def _get_string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> dict[str, Column]:
    return {
        name: col(quoted(name))
        for name in partition_by
        if normalize_type(schema[name].dataType) == StringType()
    }


class FileFormat:
    """A Spark file format with the options and column encodings that make it lossless."""

    name: str
    rows_per_file: int

    def __init__(self, rows_per_file: int | None = None):
        """`rows_per_file` caps the number of rows per output file; lower it for tables with very wide rows."""
        self.rows_per_file = rows_per_file or self.rows_per_file

    @property
    def dialect(self) -> dict[str, str]:
        """Constructor arguments that must match between reader and writer. They are stored with each load."""
        return {}

    def write_options(self, schema: StructType) -> dict[str, str]:
        return {"maxRecordsPerFile": str(self.rows_per_file)}

    def read_options(self) -> dict[str, str]:
        return {}

    def file_schema(self, schema: StructType) -> StructType:
        """Return the physical file schema for the given table schema."""
        return schema

    def encode(self, df: DataFrame) -> DataFrame:
        return df

    def decode(self, df: DataFrame, schema: StructType) -> DataFrame:
        return df

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Append `df` to `path` without overwriting existing files."""
        data_schema = StructType(
            [field for field in df.schema if field.name not in partition_by]
        )
        for name, column in _get_string_partition_columns(
            df.schema, partition_by
        ).items():
            df = df.withColumn(name, _encode_partition_value(column))
        writer = (
            self.encode(df)
            .write.format(self.name)
            .options(**self.write_options(data_schema))
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.mode("append").save(path)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        reader = spark.read.format(self.name).schema(self.file_schema(schema))
        df = reader.options(**self.read_options(), **options).load(list(paths))
        if df.columns != schema.names:
            df = df.selectExpr(*map(quoted, schema.names))
        for name, column in _get_string_partition_columns(schema, partition_by).items():
            df = df.withColumn(name, decode_partition_value(column))
        return self.decode(df, schema)


class Parquet(FileFormat):
    """Parquet files with min, max and null count statistics for each column."""

    name = "parquet"
    rows_per_file = 20_000_000

    def write_options(self, schema: StructType) -> dict[str, str]:
        return {
            **super().write_options(schema),
            "parquet.column.statistics.enabled": "true",
        }


class Csv(FileFormat):
    """RFC 4180 CSV: comma-delimited, LF line endings, a header in every file, uncompressed by default.

    An unquoted empty field is null and `""` is an empty string, so no string is reserved for null.
    Nested columns are encoded as JSON and binary columns as base64.

    Single-column tables are the exception: an empty field would be a blank line, which readers skip,
    so null is written as `null_token`. No value in any table may equal that token.
    """

    name = "csv"
    # Multiline CSV files aren't splittable, so each one is read by a single task.
    rows_per_file = 1_000_000

    # Spark replaces unquoted empty fields with this sentinel, then converts the sentinel to null. With
    # the default, the empty string, quoted empty fields would become null as well.
    NULL_STAND_IN = "null-7c1e52b0a94d4f36b8e3d05f6a2c9147"

    DIALECT = {
        "header": "true",
        "sep": ",",
        "lineSep": "\n",
        "escape": '"',
        # Defaults to the NUL character, which the reader would then drop next to a quote.
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }

    COMPRESSIONS = {
        "none": {"compression": "none"},
        "gzip": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
    }

    def __init__(
        self,
        rows_per_file: int | None = None,
        null_token: str | None = None,
        compression: str = "none",
    ):
        """Set `compression` to gzip to write `.csv.gz` files. Readers infer the codec from the file extension."""
        super().__init__(rows_per_file)
        self.null_token = null_token or self.NULL_STAND_IN
        self._compression_options = self.COMPRESSIONS[compression]

    @property
    def dialect(self) -> dict[str, str]:
        return {"null_token": self.null_token}

    def write_options(self, schema: StructType) -> dict[str, str]:
        return {
            **super().write_options(schema),
            **self.DIALECT,
            **self._compression_options,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
            "nullValue": self.null_token if len(schema) == 1 else "",
        }

    def read_options(self) -> dict[str, str]:
        return {
            **self.DIALECT,
            "multiLine": "true",
            "nullValue": self.null_token,
            "mode": "FAILFAST",
        }

    def file_schema(self, schema: StructType) -> StructType:
        encoded_fields = self._fields_as_text(schema)
        return StructType(
            [
                StructField(f.name, StringType()) if f in encoded_fields else f
                for f in schema
            ]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        for field in self._fields_as_text(df.schema):
            column = col(quoted(field.name))
            is_nested = isinstance(field.dataType, _NESTED_TYPES)
            df = df.withColumn(
                field.name,
                to_json(column, LOSSLESS_JSON_OPTIONS) if is_nested else base64(column),
            )
        return df

    def decode(self, df: DataFrame, schema: StructType) -> DataFrame:
        for field in self._fields_as_text(schema):
            encoded = col(quoted(field.name))
            if isinstance(field.dataType, _NESTED_TYPES):
                parsed = from_json(
                    encoded,
                    _with_string_map_keys(field.dataType),
                    {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"},
                )
                decoded = parsed.cast(normalize_type(field.dataType))
            else:
                decoded = unbase64(encoded)
            df = df.withColumn(field.name, decoded)
        return df

    @staticmethod
    def _fields_as_text(schema: StructType) -> list[StructField]:
        return [
            field for field in schema if isinstance(field.dataType, _TEXT_ENCODED_TYPES)
        ]


CSV = Csv()
PARQUET = Parquet()
FORMATS = {file_format.name: file_format for file_format in (Csv, Parquet)}
