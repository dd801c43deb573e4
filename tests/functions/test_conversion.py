import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
    VarcharType,
)

from quayside.functions.conversion import (
    parse_iso_timestamp,
    try_cast_strict,
    infer_type_name,
)
from tests.awkward_tables import DATE_TEXTS, NUMBER_TEXTS, TIMESTAMP_TEXTS, TEXTS
from tests.helpers import create_df

ALL_TEXTS = [*NUMBER_TEXTS, *DATE_TEXTS, *TIMESTAMP_TEXTS, *TEXTS]


def evaluate(spark, column, texts):
    return dict(
        create_df(spark, "text string", [(text,) for text in texts])
        .select("text", column)
        .collect()
    )


def make_integer_parser(bits):
    def parse(text):
        if not re.fullmatch("-?[0-9]+", text) or not -(2**bits) <= int(text) < 2**bits:
            raise ValueError(text)
        return int(text)

    return parse


def make_pattern_parser(pattern, parse):
    return lambda text: parse(text if re.fullmatch(pattern, text, re.ASCII) else "")


PARSERS = {
    IntegerType(): make_integer_parser(31),
    LongType(): make_integer_parser(63),
    DateType(): make_pattern_parser(r"\d{4}-\d\d-\d\d", date.fromisoformat),
    TimestampNTZType(): make_pattern_parser(
        r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", datetime.fromisoformat
    ),
}


def parse_or_none(text, data_type):
    try:
        return PARSERS[data_type](text or "")
    except ValueError:
        return None


@pytest.mark.parametrize("data_type", PARSERS, ids=DataType.simpleString)
def test_strict_cast_matches_python_reference(spark, data_type):
    assert evaluate(spark, try_cast_strict("text", data_type), ALL_TEXTS) == {
        t: parse_or_none(t, data_type) for t in ALL_TEXTS
    }


def test_infers_first_matching_type(spark):
    def infer_expected_type(text):
        types = (LongType(), DateType(), TimestampNTZType())
        return next(
            (t.simpleString() for t in types if parse_or_none(text, t) is not None),
            "string",
        )

    assert evaluate(spark, infer_type_name("text"), ALL_TEXTS) == {
        text: infer_expected_type(text) for text in ALL_TEXTS
    }


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            VarcharType(2),
            {
                "ab": "ab",
                "ab ": None,
                "\U0001f600\U0001f600": "\U0001f600\U0001f600",
                "": "",
            },
        ),
        (
            DecimalType(4, 2),
            {
                "1.5": Decimal("1.5"),
                "1.500": Decimal("1.5"),
                "1.505": None,
                "100": None,
                "1.": None,
            },
        ),
        (
            DoubleType(),
            {
                "-1.5E3": -1500.0,
                "Infinity": float("inf"),
                "1d": None,
                " 1": None,
                ".5": None,
            },
        ),
        (BooleanType(), {"true": True, "0": False, "yes": None}),
    ],
    ids=["varchar", "decimal", "double", "boolean"],
)
def test_lossy_or_malformed_casts_return_null(spark, data_type, expected):
    assert evaluate(spark, try_cast_strict("text", data_type), expected) == expected


def test_parses_iso_timestamps_as_timezone_naive(spark):
    expected = {
        "2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00Z": None,
    }
    assert evaluate(spark, parse_iso_timestamp("text"), expected) == expected


def test_strict_cast_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="binary"):
        try_cast_strict("text", BinaryType())
