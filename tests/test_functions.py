"""Column functions on built rows, including odd values."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from roadlog.functions import (
    canonical_address,
    canonical_issue,
    month_label,
    parse_coordinate,
    parse_report_time,
    title_case,
)
from roadlog.functions.numbers import coordinate_is_readable


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_report_time(spark):
    vals = ["2023-09-29T14:05:09.000Z", "2023-10-01T00:00:00.987", "2023-12-31T23:30:00-06:00",
            "09/29/2023 02:05:09 PM", "2023-02-30T00:00:00", "2024-01-01", "N/A", "", None,
            "2023-01-01 10:00:00", "2023", "2023-01-01T10:00:00.1234567", "2023-06-01T10:00:00+05:30"]
    got = _one(spark, vals, lambda c: F.date_format(parse_report_time(c), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert got == [
        "2023-09-29 14:05:09.000000", "2023-10-01 00:00:00.987000", "2024-01-01 05:30:00.000000",
        None, None, "2024-01-01 00:00:00.000000", None, None, None, None, None, None,
        "2023-06-01 04:30:00.000000",
    ]


def test_month_label(spark):
    got = _one(spark, ["2023-09-29T14:05:09Z", "2023-10-01", None],
               lambda c: month_label(parse_report_time(c)))
    assert got == ["9.September", "10.October", None]


def test_parse_coordinate(spark):
    vals = ["30.274061", " -97.5 ", "n/a", "NaN", "0", "999", "30,5", "", None, "1e3", "30.5f", "\t31.1\t"]
    got = _one(spark, vals, parse_coordinate)
    exp = [30.274061, -97.5, 0.0, float("nan"), 0.0, 999.0, 0.0, 0.0, 0.0, 1000.0, 0.0, 31.1]
    for g, e in zip(got, exp):
        if math.isnan(e):
            assert math.isnan(g)
        else:
            assert abs(g - e) < 1e-5
    flags = _one(spark, vals, lambda c: ~coordinate_is_readable(c))
    assert flags == [False, False, True, False, False, False, True, True, True, False, True, False]


def test_coordinate_stays_float(spark):
    df = spark.createDataFrame([(None,)], "v string").select(parse_coordinate(F.col("v")).alias("x"))
    assert df.schema["x"].dataType.simpleString() == "float"


def test_title_case(spark):
    vals = ["O'DELL CV", "COLLISION/PARKING LOT", "5TH", "PEÑASCO", "WEIßBACH", "a\tb  c", "", None, " lead"]
    got = _one(spark, vals, title_case)
    assert got == ["O'dell Cv", "Collision/parking Lot", "5th", "Peñasco", "Weißbach", "A\tb  C", "", None, " Lead"]
    twice = _one(spark, got, title_case)
    assert twice == got


def test_canonical_keys(spark):
    assert _one(spark, ["  Crash  Minor ", "crash\tminor", "", "   ", None], canonical_issue) == [
        "CRASH MINOR", "CRASH MINOR", None, None, None]
    assert _one(spark, ["W  Lamar blvd -- note -- more", "weißbach st", " -- x", None], canonical_address) == [
        "W LAMAR BLVD", "WEISSBACH ST", None, None]
