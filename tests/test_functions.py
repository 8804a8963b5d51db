"""Edge case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from airledger.functions import legs, numbers, times
from airledger.schemas import DOUBLE, STRING


def evaluate(spark, expression, data_type, values):
    """Evaluate an expression over column ``x`` and return the result for each input value."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            numbers.round_measure,
            "double",
            {0.0625: 0.062, 0.1875: 0.188, 0.5015: 0.501},
        ),
        (numbers.round_measure, "double", {None: None, -0.0625: -0.062}),
        (numbers.nan_to_null, "double", {math.nan: None, math.inf: math.inf, 0.0: 0.0}),
        (
            numbers.is_positive,
            "double",
            {0.1: True, 0.0: False, math.inf: False, math.nan: False},
        ),
        (numbers.raised_flag, "int", {0: 1, 1: 1, 2: 1, None: None}),
        (times.offset_seconds, "double", {5.75: 20700, -1 / 7: -514}),
        (times.offset_seconds, "double", {math.nan: None, math.inf: None}),
        (
            times.format_clock_time,
            "long",
            {177300: "01:15:00", -1: "23:59:59", 86400: "00:00:00"},
        ),
        (
            times.format_signed_time,
            "long",
            {-7260: "-02:01:00", 177300: "49:15:00", None: None},
        ),
        (
            times.calendar_date,
            "long",
            {-1: date(1969, 12, 31), 86400: date(1970, 1, 2)},
        ),
        (
            times.format_duration,
            "long",
            {
                0: "00:00:00",
                177300: "49:15:00",
                442800: "123:00:00",
                -1: "-1:59:59",
                None: None,
            },
        ),
        (
            times.parse_duration,
            "string",
            {
                "0 days 20:38:00": 74280,
                "2 days 01:15:00": 177300,
                "1 day 0:00:01.999": 86401,
                "  123:00:00 ": 442800,
                "-00:00:01": -1,
                "9999 days 9999:59:59": 899913599,
                **dict.fromkeys(
                    [None, "", "junk", "07:05", "07:5:00", "07:05:60", "07:05:00."], 0
                ),
                **dict.fromkeys(["-1 days +23:00:00", "1  day 01:00:00"], 0),
                **dict.fromkeys(["٠٧:05:00", "1:00:00\n"], 0),
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_unary_function_returns_expected_values(spark, function, kind, cases):
    assert evaluate(spark, function("x"), kind, cases) == list(cases.values())


def test_floor_division_is_exact_beyond_double_precision(spark):
    values = [-7, -6, 7, 2**62 + 1]
    assert evaluate(spark, numbers.floor_div("x", 3), "long", values) == [
        v // 3 for v in values
    ]


def test_shift_time_of_day_preserves_sign_of_sum(spark):
    local_time = times.shift_time_of_day("x", F.lit(-5 * times.HOUR))
    assert evaluate(spark, local_time, "long", [10800, 18000, 110000, None]) == [
        -7200,
        0,
        5600,
        None,
    ]


def test_sheet_key_is_null_if_any_part_is_null(spark):
    parts = [(2025, "A", "7"), (2025, "", "")]
    parts += [(None, "A", "7"), (2025, None, "7"), (2025, "A", None)]
    df = spark.createDataFrame(parts, "log_year int, ac string, fl_serial string")
    keys = [key for (key,) in df.select(legs.sheet_key()).collect()]
    assert keys == ["2025_A_7", "2025__", None, None, None]


def test_sheet_key_is_split_at_every_underscore(spark):
    parts = F.array(*legs.split_sheet_key("x").values())
    assert evaluate(spark, parts, "string", ["2025_A_B_7", "2025__"]) == [
        ["A", "B"],
        ["", ""],
    ]


def test_missing_sheet_key_parts_default_to_empty_strings(spark):
    parts = F.array(*legs.split_sheet_key("x").values())
    actual = evaluate(spark, parts, "string", ["2025_A", "2025", "", None])
    assert actual == [["A", ""], ["", ""], ["", ""], [None, None]]


def test_row_hashes_match_only_for_equal_rows(spark):
    values = [("a", None, 0.0), (None, "a", 0.0), ("a", "", 0.0), ("a", None, None)]
    values.append(("a", None, -0.0))
    df = spark.createDataFrame(values, "p string, q string, r double")
    digest = F.hex(legs.row_hash({"p": STRING, "q": STRING, "r": DOUBLE}))
    digests = [value for (value,) in df.select(digest).collect()]
    assert len(set(digests)) == 4 and digests[0] == digests[-1]
