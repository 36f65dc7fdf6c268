"""Tests for column expressions on individual values. The malformed times and dates are synthetic."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct

from skyledger.functions import clocks, dates, text

TIME_TO_SECONDS = {
    "00:00:00": 0,
    "23:59:59": 86_399,
    "24:00:00": 86_400,
    "25:61:00": 93_660,
    "7:5:0": 25_500,
    "9:75: 00": 36_900,
    " \t10:00:00": 36_000,
    "10:00:00 PM": 36_000,
    "10:00:001": 36_001,
    "10:00:00\n": 36_000,
    "-1:-1:-1": -3661,
    "999999999:0:0": 3_599_999_996_400,
    **dict.fromkeys([None, "", " ", "10:00", "1000", "n/a", "+1:00:00", "1 :00:00"]),
    **dict.fromkeys(["1000000000:0:0", "x10:00:00", "١٠:00:00", "--:--:--"]),
}


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_parses_time_to_seconds(spark):
    assert (
        evaluate(spark, clocks.clock_seconds("value"), TIME_TO_SECONDS)
        == TIME_TO_SECONDS
    )


def test_is_parseable_clock_agrees_with_clock_seconds(spark):
    expected = {
        time_str: seconds is not None for time_str, seconds in TIME_TO_SECONDS.items()
    }
    assert (
        evaluate(spark, clocks.is_parseable_clock("value"), TIME_TO_SECONDS) == expected
    )


@pytest.mark.parametrize("clock", ["", "10:00", None])
def test_strict_parsing_raises_on_unparseable_time(spark, clock):
    strict_expr = clocks.clock_millis("value", strict=True)
    assert evaluate(spark, strict_expr, ["10:00:00 PM"]) == {"10:00:00 PM": 36_000_000}
    with pytest.raises(PySparkException, match="unreadable clock in value"):
        evaluate(spark, strict_expr, [clock])


def test_delays_wrap_to_plus_or_minus_12_hours(spark):
    expected = {
        0: 0,
        43_199: 43_199,
        43_200: -43_200,
        -43_200: -43_200,
        -85_200: 1200,
        864_005: 5,
    }
    assert (
        evaluate(spark, clocks.wrap_to_half_day(col("value")), expected, "long")
        == expected
    )


def test_utc_day_ignores_session_time_zone(spark):
    expected = {-1: datetime.date(1969, 12, 31), 86_399: datetime.date(1970, 1, 1)}
    assert evaluate(spark, clocks.utc_day(col("value")), expected, "long") == expected


def test_parses_year_text_year_number_and_strict_date(spark):
    expected = {
        "2008-02-29": ("2008", 2008, datetime.date(2008, 2, 29)),
        "2007-02-29": ("2007", 2007, None),
        "2007-1-3": ("2007", 2007, None),
        "2007": ("2007", 2007, None),
        "2007-01-01 10:00": ("2007", 2007, None),
        "2007-01-01\n": ("2007", 2007, None),
        "2007\n": ("2007\n", None, None),
        " 2007-01-01": (" 2007", None, None),
        "2007/01/03": ("2007/01/03", None, None),
        "03-01-2007": ("03", None, None),
        "-": ("", None, None),
        None: (None, None, None),
    }
    parsed_columns = [
        parse("value")
        for parse in (dates.year_text, dates.year_number, dates.strict_date)
    ]
    assert evaluate(spark, struct(*parsed_columns), expected) == expected


def test_normalize_key_only_trims_spaces_and_uppercases_ascii(spark):
    expected = {" n1 a ": "N1 A", "\tné": "\tNé", "ß": "ß"}
    assert evaluate(spark, text.normalize_key("value"), expected) == expected


def test_normalize_name_keeps_unicode_letters_and_digits(spark):
    expected = {" Öxa-aéro 2, ": "OXAAERO2", "Ту-154": "ТУ154", "--": ""}
    assert evaluate(spark, text.normalize_name(col("value")), expected) == expected
