import hashlib
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, struct

from chandlery.functions import time
from chandlery.functions.arithmetic import (
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from chandlery.functions.geo import haversine_distance
from chandlery.functions.keys import NULL_MARKER, surrogate_key
from chandlery.functions.text import slugify, slugify_name
from chandlery.functions.urls import url_host, url_parameter, url_path
from tests.build import evaluate, hour


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_epochs_convert_to_utc_across_dst_gap(spark):
    timestamps = [hour(step / 2) for step in range(20)] + [
        time.EPOCH,
        datetime(9999, 12, 31, 23, 59),
    ]
    seconds = [((ts - time.EPOCH) // timedelta(seconds=1),) for ts in timestamps]
    assert (
        evaluate(spark, "s long", seconds, time.from_epoch_seconds("s")) == timestamps
    )
    actual = evaluate(
        spark, "s long", seconds, time.from_epoch_millis(col("s") * 1000 + 120)
    )
    assert actual == [ts + timedelta(milliseconds=120) for ts in timestamps]


def test_literals_are_utc(spark):
    tz_aware = datetime(2026, 3, 8, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    literals = map(time.utc_literal, (tz_aware, hour(2.5), date(2026, 3, 8)))
    assert tuple(spark.range(1).select(*literals).first()) == (
        hour(2.5),
        hour(2.5),
        hour(0),
    )


def test_periods_between_counts_boundaries_crossed(spark):
    microsecond = timedelta.resolution
    intervals = [
        (datetime(2024, 1, 1) - microsecond, datetime(2024, 1, 1)),
        (time.EPOCH, time.EPOCH - microsecond),
        (hour(1), hour(4) - microsecond),
        (None, hour(0)),
    ]
    counts = array(*[time.periods_between(period, "a", "b") for period in time.PERIODS])
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", intervals, counts) == [
        [1] * 10,
        [-1] * 6 + [0] + [-1] * 3,
        [10_799_999_999, 10_799_999, 10_799, 179, 2, 0, 0, 0, 0, 0],
        [None] * 10,
    ]


def test_floor_time_and_add_periods_are_timezone_independent(spark):
    timestamps = [(hour(2.75),), (datetime(1969, 12, 31, 23, 30),)]
    floored = evaluate(spark, "t timestamp_ntz", timestamps, time.floor_time("t", 3600))
    assert floored == [hour(2), datetime(1969, 12, 31, 23)]
    shifted = evaluate(
        spark, "t timestamp_ntz", [(hour(1),)], time.add_periods("HOUR", 1, "t")
    )
    assert shifted == [hour(2)]
    with pytest.raises(ValueError, match="fortnight"):
        time.add_periods("fortnight", 1, "t")


def test_surrogate_key_distinguishes_null_from_empty_by_default(spark):
    rows = [("a", "b", 3), ("a", None, 3), ("a", "", 3)]
    keys = array(
        surrogate_key(list("xyz")), surrogate_key(list("xyz"), null_as_empty=True)
    )
    assert evaluate(spark, "x string, y string, z int", rows, keys) == [
        [md5("a-b-3")] * 2,
        [md5(f"a-{NULL_MARKER}-3"), md5("a--3")],
        [md5("a--3")] * 2,
    ]


def test_surrogate_key_trims_trailing_zeros_from_fractional_seconds(spark):
    rows = [(hour(2),), (hour(2) + timedelta(milliseconds=120),)]
    actual = evaluate(spark, "t timestamp_ntz", rows, surrogate_key(["t"]))
    assert actual == [md5("2026-03-08 02:00:00"), md5("2026-03-08 02:00:00.12")]


def test_safe_arithmetic_handles_nulls_and_division_by_zero(spark):
    rows = [(9, 2, 3), (8, None, 5), (None, 0, 2), (None, None, None), (7, 0, 0)]
    results = struct(
        safe_add(list("abc")), safe_subtract(list("abc")), safe_divide("a", "b")
    )
    assert evaluate(spark, "a int, b int, c int", rows, results) == [
        (14, 4, 4.5),
        (13, 3, None),
        (2, -2, None),
        (0, 0, None),
        (7, 7, None),
    ]
    with pytest.raises(ValueError, match="list"):
        safe_add("a")


def test_width_bucket_lower_bound_is_inclusive(spark):
    values = [(-50.0,), (9.99,), (10.0,), (29.99,), (30.0,), (50.0,), (None,)]
    actual = evaluate(spark, "x double", values, width_bucket("x", 10, 50, 4))
    assert actual == [0, 0, 1, 2, 3, 5, None]


def test_haversine_distance_handles_edge_cases(spark):
    coordinates = [
        (0, 0, 0, 90),
        (12.3, 45.6, 12.3, 45.6),
        (12.3, 45.6, -12.3, -134.4),
        (100, 0, 80, 180),
    ]
    coordinates += [(None, 0, 0, 0), (math.nan, 0, 0, 0), (0, math.inf, 0, 0)]
    schema = "a double, b double, c double, d double"
    half_circumference = 3961 * math.pi
    miles = evaluate(spark, schema, coordinates, haversine_distance(*"abcd"))
    assert miles == pytest.approx(
        [half_circumference / 2, 0, half_circumference, 0, None, None, None], abs=1e-3
    )
    (km,) = evaluate(
        spark, schema, coordinates[:1], haversine_distance(*"abcd", unit="km")
    )
    assert km == pytest.approx(half_circumference / 2 * 1.60934)
    with pytest.raises(ValueError, match="furlong"):
        haversine_distance(*"abcd", unit="furlong")


def test_url_functions_extract_host_path_and_parameter(spark):
    expected = {
        "https://a.example:80/v1/bars/?limit=5&x=1": (
            "a.example:80",
            "v1/bars/",
            "5",
            "5",
        ),
        "a.example?rate_limit=9&limit=5#top": ("a.example", "", "9", "5"),
        "android-app://a.example/bars?limit=": (
            "a.example",
            "/a.example/bars",
            None,
            None,
        ),
        "http://a.example": ("a.example", "a.example", None, None),
        "a.example?to=b/c&limit=1limit=2": (
            "a.example",
            "c&limit=1limit=2",
            "1",
            "1limit=2",
        ),
        "HTTP://A/b\nc": ("HTTP:", "/A/b\nc", None, None),
        "": ("", "", None, None),
        None: (None, None, None, None),
    }
    limits = url_parameter("url", "limit"), url_parameter("url", "limit", strict=True)
    parts = struct(url_host("url"), url_path("url"), *limits)
    actual = evaluate(spark, "url string", [(url,) for url in expected], parts)
    assert actual == list(expected.values())


def test_slugify_is_idempotent_and_matches_slugify_name(spark):
    expected = {
        "AB - usd!": "ab_usd",
        "10Ø–x/y": "_10xy",
        " é1 ": "_1_",
        "é1": "_1",
        "": "",
    }
    rows = [(text,) for text in (*expected, None)]
    assert evaluate(spark, "t string", rows, slugify("t")) == [*expected.values(), ""]
    assert evaluate(spark, "t string", rows, slugify(slugify("t"))) == [
        *expected.values(),
        "",
    ]
    assert {text: slugify_name(text) for text in expected} == expected
