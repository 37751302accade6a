"""Compare the column parsers with plain Python on generated strings. Each batch of examples runs as one Spark job."""

import csv
import math
import random
import re
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from policymill.functions.dates import (
    MONTHS,
    parse_date,
    detect_date_format,
    to_utc_instant,
)
from policymill.functions.numbers import parse_number
from policymill.functions.text import split_csv_line, undouble_quotes
from policymill.profiles import AUDITED_PROFILE, WAREHOUSE_PROFILE
from tests.support import make_df, collect_sorted_rows

_STRPTIME_CODES = dict(
    Month="%B", Mon="%b", Y="%Y", M="%m", D="%d", h="%H", m="%M", s="%S", f="%f"
)


def evaluate_expression(spark, expression, texts) -> dict:
    df = make_df(spark, [(text,) for text in set(texts)], "text string").select(
        "text", expression(F.col("text"))
    )
    return dict(zip(*df.toArrow().to_pydict().values()))


def parse_date_reference(text: str, date_formats) -> tuple[date | None, str | None]:
    for date_format in date_formats:
        try:
            strptime_format = re.sub(
                r"Month|Mon|\w", lambda match: _STRPTIME_CODES[match[0]], date_format
            )
            return datetime.strptime(text, strptime_format).date(), date_format
        except ValueError:
            pass
    return None, None


def generate_date_like_strings(count: int) -> list[str]:
    """Generate strings in every warehouse date format, with a mix of valid and invalid field values."""
    choose = random.Random(1).choice
    small_numbers = "0 00 1 01 2 02 4 9 12 13 23 24 29 30 31 32 59 60 001".split()
    month_names = [
        variant
        for month in MONTHS
        for variant in (month, month[:3], month.upper(), month[:3].lower(), month[:4])
    ]
    field_values = dict(
        Y=["2020", "2023", "1900", "0001", "0000", "9999", "20", "20200"],
        Mon=month_names,
        Month=month_names,
    )
    field_values["f"] = ["1", "123456", "1234567", ""]
    date_formats = [choose(WAREHOUSE_PROFILE.spellings) for _ in range(count)]
    return [
        re.sub(
            r"Month|Mon|\w",
            lambda match: choose(field_values.get(match[0], small_numbers)),
            fmt,
        )
        for fmt in date_formats
    ]


@pytest.mark.parametrize(
    "spellings",
    [
        WAREHOUSE_PROFILE.spellings,
        AUDITED_PROFILE.spellings,
        ("M/D/Y", "D/M/Y", "Y-D-M", "Y-M-D"),
    ],
    ids=len,
)
def test_date_parsing_matches_strptime(spark, spellings):
    texts = generate_date_like_strings(4000)
    actual = evaluate_expression(
        spark,
        lambda text: F.struct(
            parse_date(text, spellings), detect_date_format(text, spellings)
        ),
        texts,
    )
    for text in texts:
        assert tuple(actual[text].values()) == parse_date_reference(
            text, spellings
        ), text


def test_parse_date_requires_full_match(spark):
    texts = [
        " 2020-01-05",
        "2020-01-05 ",
        "2020-01-05\n",
        "05/01/2020\r",
        "May  5 2020",
        "2020-01-05T10:00",
    ]
    texts += ["2020", "", None]
    assert set(
        evaluate_expression(
            spark, lambda text: parse_date(text, WAREHOUSE_PROFILE.spellings), texts
        ).values()
    ) == {None}


def test_parse_date_supports_custom_formats(spark):
    date_formats = ["Month D, Y", "Y-M-DTh:m"]
    actual = evaluate_expression(
        spark,
        lambda text: parse_date(text, date_formats),
        ["June 1, 2025", "2025-06-01T9:30"],
    )
    assert set(actual.values()) == {date(2025, 6, 1)}
    with pytest.raises(ValueError, match="one year, one month and one day"):
        parse_date(F.col("text"), ["M/Y"])


def test_timestamp_ntz_is_treated_as_utc_in_session_dst_gap(spark):
    df = make_df(spark, [(datetime(2025, 3, 9, 2, 30, 0, 1),)], "time timestamp_ntz")
    assert collect_sorted_rows(df.select(to_utc_instant(F.col("time")))) == [
        (datetime(2025, 3, 9, 2, 30, 0, 1),)
    ]


@pytest.mark.parametrize(
    ("number_type", "convert", "bits"),
    [("int", int, 32), ("bigint", int, 64), ("double", float, 0)],
)
def test_number_parsing_matches_python(spark, number_type, convert, bits):
    def parse_number_reference(text):
        try:
            number = convert(text)
        except ValueError:
            return None
        return (
            number
            if not bits or -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
            else None
        )

    rng = random.Random(2)
    tokens = [
        *"0159+-.eE \t\n,df",
        "0x",
        "nan",
        "NaN",
        "inf",
        "INFINITY",
        *map(str, [2**31 - 1, 2**31, 2**63 - 1]),
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(8000)]
    actual = evaluate_expression(
        spark, lambda text: parse_number(text, number_type), texts
    )
    assert {text: repr(number) for text, number in actual.items()} == {
        text: repr(parse_number_reference(text)) for text in texts
    }
    assert bits or any(number and math.isnan(number) for number in actual.values())


@pytest.mark.parametrize("number_type", ["int", "double"])
def test_parse_number_rejects_nonstandard_digits_padding_and_notation(
    spark, number_type
):
    texts = ["1_000", "٣", "\xa05", "\x005", "0x1p3", "12,50", "90 hp", None]
    assert set(
        evaluate_expression(
            spark, lambda text: parse_number(text, number_type), texts
        ).values()
    ) == {None}


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.text('ab,,"" \\', min_size=1, max_size=9), min_size=200, max_size=200)
)
def test_split_csv_line_matches_strict_csv_reader(spark, lines):
    def split_line_reference(line):
        if not re.fullmatch('(("([^"]|"")*"|[^",]*),)+', line + ","):
            return None
        return next(csv.reader([line], strict=True))

    actual = evaluate_expression(
        spark, lambda line: F.transform(split_csv_line(line), undouble_quotes), lines
    )
    assert actual == {line: split_line_reference(line) for line in lines}


def test_long_csv_line_does_not_cause_stack_overflow(spark):
    line = ",".join(['"a""b"'] * 50_000)
    assert evaluate_expression(
        spark, lambda text: F.size(split_csv_line(text)), [line]
    ) == {line: 50_000}
