import csv
import gzip
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import product

import pytest

from quayside.storage.formats import CSV, PARQUET, Csv
from tests.awkward_tables import TEXTS
from tests.helpers import to_multiset, find_files, create_df

# Cover every sequence of up to three CSV special characters.
SPECIAL_CHARS = ["", '"', ",", "\\", "\n", "\r", " ", "\0", "a"]
EDGE_CASE_TEXTS = [
    *TEXTS,
    *sorted({"".join(chars) for chars in product(SPECIAL_CHARS, repeat=3)}),
]

parametrize_formats = pytest.mark.parametrize(
    "file_format", [CSV, PARQUET], ids=lambda file_format: file_format.name
)


def round_trip(df, folder, file_format=CSV):
    file_format.write(df, folder.path)
    return file_format.read(folder.spark, [folder.path], df.schema)


def test_csv_round_trips_edge_case_strings_in_any_column(spark, folder):
    rows = [
        row
        for text in EDGE_CASE_TEXTS
        for row in [(text, text, text), (text, None, None), (None, "", text)]
    ]
    assert to_multiset(
        round_trip(create_df(spark, "a string, b string, c string", rows), folder)
    ) == to_multiset(rows)


@pytest.mark.parametrize(
    ("schema", "values"), [("a string", EDGE_CASE_TEXTS), ("a int", [None, 1, None])]
)
def test_single_column_csv_preserves_blank_rows(spark, folder, schema, values):
    rows = [(value,) for value in values]
    assert to_multiset(
        round_trip(create_df(spark, schema, rows), folder)
    ) == to_multiset(rows)


def test_csv_files_are_plain_text_with_a_header(spark, folder):
    rows = [(1, 'a "b"', datetime(2024, 3, 10, 2, 30)), (None, "", None)]
    CSV.write(
        create_df(spark, "id int, name string, at timestamp_ntz", rows).coalesce(1),
        folder.path,
    )
    [file] = find_files(folder, "*.csv")
    assert (
        file.read_bytes()
        == b'id,name,at\n1,"a ""b""",2024-03-10 02:30:00.000000\n,"",\n'
    )


def test_gzip_preserves_content_and_reduces_file_size(spark, folder):
    rows = [(text, None, "") for text in EDGE_CASE_TEXTS]
    df = create_df(spark, "a string, b string, c string", rows).coalesce(1)
    CSV.write(df, (folder / "plain").path)
    assert to_multiset(
        round_trip(df, folder / "packed", Csv(compression="gzip"))
    ) == to_multiset(rows)
    [plain_file], [gzip_file] = find_files(folder, "*.csv"), find_files(
        folder, "*.csv.gz"
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert gzip_file.stat().st_size < plain_file.stat().st_size / 2


def test_csv_respects_rows_per_file_limit(spark, folder):
    assert (
        round_trip(
            spark.range(0, 25, numPartitions=1), folder, Csv(rows_per_file=10)
        ).count()
        == 25
    )
    assert [file.read_text().count("\n") for file in find_files(folder, "*.csv")] == [
        11,
        11,
        6,
    ]


def test_csv_output_is_compatible_with_stdlib_reader(spark, folder):
    rows = [
        (str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS) if text is not None
    ]
    CSV.write(create_df(spark, "id string, text string", rows), folder.path)
    actual = []
    for file in find_files(folder, "*.csv"):
        with file.open(newline="", encoding="utf-8") as lines:
            actual += [
                (record["id"], record["text"]) for record in csv.DictReader(lines)
            ]
    assert to_multiset(actual) == to_multiset(rows)


@parametrize_formats
def test_round_trip_preserves_all_data_types(spark, folder, file_format):
    values = {
        "`a.b` tinyint": -128,
        '`a, "b"` boolean': True,
        "amount decimal(38, 18)": Decimal("1E-18"),
        "ratio float": 0.1,
        "day date": date(1582, 10, 10),
        "local timestamp_ntz": datetime(1, 1, 1, 0, 0, 0, 1),
        "instant timestamp": datetime(2024, 11, 3, 6, 30, 0, 5, tzinfo=timezone.utc),
        "blob binary": bytes(range(256)),
        "list array<struct<at: timestamp_ntz, n: double>>": [
            None,
            (datetime(2024, 1, 1, 0, 0, 0, 1), None),
        ],
        "lookup map<string, string>": {'"': None, "": "\n"},
        "numbered map<int, date>": {1: date(2024, 1, 1)},
    }
    df = create_df(
        spark, ", ".join(values), [tuple(values.values()), (None,) * len(values)]
    ).coalesce(1)
    result_df = round_trip(df, folder, file_format)
    assert result_df.dtypes == df.dtypes
    assert result_df.toArrow().to_pylist() == df.toArrow().to_pylist()


@parametrize_formats
def test_empty_dataframe_writes_one_file(spark, folder, file_format):
    assert (
        round_trip(
            create_df(spark, "id int, name string", []), folder, file_format
        ).count()
        == 0
    )
    assert len(find_files(folder, f"*.{file_format.name}")) == 1
