"""Tests for the cast, timestamp and email column functions."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.functions import casts, clock
from millrace.functions.emails import email_domain, normalized_email
from millrace.operators.records import with_formatted_timestamp
from tests.builders import frame

# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 120)


def assert_maps(spark, column_func, expected, data_type="string"):
    df = frame(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_func(F.col("value"))).collect()) == expected


def test_integer_casts_validate_format_and_range(spark):
    invalid = [
        None,
        "",
        " 4 ",
        "1.0",
        "1e2",
        "4\n",
        "٤",
        "2147483648",
        "9" * 40,
        "-",
        "two",
    ]
    valid = {"007": 7, "+2": 2, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    assert_maps(spark, casts.cast_int, {**dict.fromkeys(invalid), **valid})
    assert_maps(spark, casts.cast_int, {1.0: None}, "double")
    assert_maps(spark, casts.cast_long, {"2147483648": 2**31, "9" * 40: None})


def test_cast_double_accepts_whitespace_suffixes_infinity_and_nan(spark):
    invalid = [
        None,
        "",
        ".",
        "12,50",
        "$9",
        "inf",
        "nan",
        "infinity",
        "0x1p3",
        "1e",
        "1 2",
        "NaNd",
    ]
    valid = {
        " 1.5\t": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "1e2f": 100.0,
        "2D": 2.0,
        "1e999": math.inf,
    }
    infinite = {"-Infinity": -math.inf, "+Infinity": math.inf}
    assert_maps(
        spark, casts.cast_double, {**dict.fromkeys(invalid), **valid, **infinite}
    )
    nan_cases = {"NaN": True, "-NaN": True, " +NaN ": True}
    assert_maps(spark, lambda col: F.isnan(casts.cast_double(col)), nan_cases)


def test_is_at_least_requires_decimal_at_or_above_minimum(spark):
    passing = ["0", "-0.0", "-0e5", " 18.40 ", ".5", "1e999"]
    failing = [None, "", "-1", "-1e-999", "NaN", "Infinity", "1f", "\t1", "abc"]
    expected = {**dict.fromkeys(passing, True), **dict.fromkeys(failing, False)}
    assert_maps(spark, lambda col: casts.is_at_least(col, 0), expected)
    assert_maps(
        spark, lambda col: casts.is_at_least(col, -2), {"-2": True, "-2.1": False}
    )


def test_parse_iso_validates_timestamps_and_converts_to_utc(spark):
    invalid = [
        *("", "yesterday", "2025-03-09", "2025-03-09 02:30:00", "2025-03-09T02:30"),
        *("2025-02-30T10:00:00", "2025-13-01T10:00:00", "2025-03-09T24:00:00"),
        *(
            "2025-03-09T02:30:60",
            "2025-03-09T02:30:00.1234567",
            "2025-03-09T02:30:00+0200",
        ),
        *("2025-03-09T02:30:00+02:60", " 2025-03-09T02:30:00", "2025-03-09T02:30:00\n"),
    ]
    valid = {
        "2025-03-09T02:30:00.00012": DST_GAP_TIME,
        "2025-03-09T02:30:00.00012Z": DST_GAP_TIME,
        "2025-03-09T08:00:00.00012+05:30": DST_GAP_TIME,
        "2025-03-09T02:00:00.00012-00:30": DST_GAP_TIME,
        "2024-02-29T00:00:00": datetime(2024, 2, 29),
    }
    assert_maps(spark, clock.parse_iso, {**dict.fromkeys(invalid), **valid})


def test_parse_epoch_millis_requires_thirteen_digits(spark):
    expected = {
        "1741487400000": datetime(2025, 3, 9, 2, 30),
        "174148740000": None,
        "x" * 13: None,
    }
    assert_maps(spark, clock.parse_epoch_millis, expected)


def test_timestamp_conversions_handle_dst_and_pre_epoch_values(spark):
    timestamps = [
        DST_GAP_TIME,
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    unchanged = dict(zip(timestamps, timestamps))
    assert_maps(
        spark,
        lambda col: clock.without_zone(clock.with_zone(col)),
        unchanged,
        "timestamp_ntz",
    )
    iso_strings = {ts: ts.isoformat(timespec="microseconds") for ts in timestamps}
    assert_maps(spark, clock.iso_text, iso_strings, "timestamp_ntz")

    hour = timedelta(hours=1)
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert_maps(
        spark,
        lambda col: clock.period_start(clock.period_index(col, hour), hour),
        hour_starts,
        "timestamp_ntz",
    )


@pytest.mark.parametrize(
    ("time_format", "text"),
    [
        ("ISO_LOCAL_DATE_TIME", "2025-03-09T02:30:00.000120"),
        ("ISO_LOCAL_DATE", "2025-03-09"),
        ("ISO_INSTANT", "2025-03-09T02:30:00.000120Z"),
        ("EPOCH_MILLIS", "1741487400000"),
        ("dd/MM/yyyy HH:mm", "09/03/2025 02:30"),
    ],
)
def test_with_formatted_timestamp_uses_requested_format(spark, time_format, text):
    records = frame(spark, [(DST_GAP_TIME,)], "msg_ts timestamp_ntz")
    assert (
        with_formatted_timestamp(records, "stamp", time_format, F.col("msg_ts"))
        .first()
        .stamp
        == text
    )


def test_email_functions_normalize_case_and_whitespace(spark):
    assert_maps(
        spark, normalized_email, {" A@B.example ": "a@b.example", "a": None, None: None}
    )
    assert_maps(
        spark,
        email_domain,
        {"a@b@ C.example ": "c.example", "a@": "", "a": "", None: ""},
    )
