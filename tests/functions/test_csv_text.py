from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import posexplode

from quayside.functions import csv_text
from tests.awkward_tables import csv_field
from tests.helpers import to_multiset, create_df

values = st.none() | st.text('a,"\n\r\\ \U0001f600', max_size=6)


def parse_cells(spark, text):
    return (
        create_df(spark, "text string", [(text,)])
        .select(posexplode(csv_text.split_csv_lines("text")).alias("line_no", "line"))
        .select("line_no", posexplode(csv_text.fields("line")).alias("place", "field"))
        .select("line_no", "place", csv_text.unquote_field("field"))
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(values, min_size=1, max_size=5), min_size=20, max_size=40))
def test_csv_values_round_trip(spark, records):
    text = "".join(",".join(map(csv_field, record)) + "\n" for record in records)
    expected = [
        (line_no, pos, value)
        for line_no, record in enumerate(records)
        for pos, value in enumerate(record)
    ]
    assert to_multiset(parse_cells(spark, text)) == to_multiset(expected)


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    value = '"x\n' * 1_000_000
    assert to_multiset(parse_cells(spark, f"{csv_field(value)},1\n")) == to_multiset(
        [(0, 0, value), (0, 1, "1")]
    )


def test_detects_truncation_mid_line_or_inside_quotes(spark):
    expected = {
        "": True,
        "a": True,
        "a\n": False,
        '"a\n': True,
        '"a\n"\n': False,
        'a\n"""\n': True,
    }
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", csv_text.is_truncated("text")).collect()) == expected


def test_header_names_are_unquoted_and_lowercased(spark):
    header_df = create_df(spark, "line string", [('ID,"A, ""b""",',)]).select(
        csv_text.parse_header("line")
    )
    assert header_df.first()[0] == ["id", 'a, "b"', ""]
