"""Payload decoding rules, one expression at a time."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wavescan.functions import decode, paths, timing


def one(spark, expr, data, data_type="int"):
    df = spark.createDataFrame([(data, data_type)], "data string, data_type string")
    return df.select(expr.alias("x")).collect()[0].x


@pytest.mark.parametrize(
    "data, decode_as, bad",
    [
        ("1,2,3", "int64", False),
        (" 1 ,\t2 , 3 ", "int64", False),
        ("1\u00a0,\u20032", "int64", False),  # non-breaking and em spaces around tokens
        ("+5,-7", "int64", False),
        ("1 2", "int64", True),
        ("1,,2", "int64", True),
        ("1.5", "int64", True),
        ("\u22121", "int64", True),  # Unicode minus
        ("9223372036854775807", "int64", False),
        ("9223372036854775808", "int64", True),
        ("123456789012345678901", "int64", True),
        ("127,-128", "int8", False),
        ("128", "int8", True),
        ("32767", "int16", False),
        ("-2147483649", "int32", True),
        ("1.5,.5,1.,1e3,-2.5E-2", "float64", False),
        ("NaN,nan,-NAN", "float32", False),
        ("1d", "double", True),
        ("Infinity", "double", True),
        ("--", "double", True),
        ("0x1p3", "double", True),
        ("", "double", True),
        ("-1,2.,3.25\n", "double", False),  # plain numbers, then a line end
        ("1.2.3", "double", True),
        ("1,-", "double", True),
        ("-999999999999999999,1\n", "int64", False),
        ("1,2.", "int64", True),
    ],
)
def test_bad_under(spark, data, decode_as, bad):
    assert one(spark, decode.bad_under(F.col("data"), F.lit(decode_as)), data) is bad


@pytest.mark.parametrize(
    "declared, canonical",
    [("int", "int64"), ("float", "float64"), ("INT16", "int16"), ("Float32", "float32"), ("Int", None),
     ("FLOAT", None), ("double", None), ("uint8", None), (None, None)],
)
def test_accepted_type(spark, declared, canonical):
    assert one(spark, decode.accepted_type(F.col("data_type")), "1", declared) == canonical


def test_mean_with_white_space_and_nan(spark):
    assert one(spark, decode.payload_mean(F.col("data")), "1, 2, 3,　6") == 3.0
    assert math.isnan(one(spark, decode.payload_mean(F.col("data")), "1,NaN"))
    assert one(spark, decode.payload_mean(F.col("data")), None) is None


def test_group_decode_type(spark):
    df = spark.createDataFrame(
        [("int", "int", False), ("float", "int", False), ("int", "int", True), (None, None, True), ("INT", "INT", False)],
        "tmin string, tmax string, tnull boolean",
    )
    got = [r.x for r in df.select(decode.group_decode_type(F.col("tmin"), F.col("tmax"), F.col("tnull")).alias("x")).collect()]
    assert got == ["int64", "double", "double", None, None]


@pytest.mark.parametrize(
    "path, date",
    [("a-w-2025-05-02.parquet", "2025-05-02"), ("a-w-2025-6-3.parquet", "2025-06-03"),
     ("/parquet/f-w-2025-05-03.parquet", "2025-05-03"), ("a-w-2025-02-30.parquet", None),
     ("a-w-2025-05-02-copy.parquet", None), ("2025-05.parquet", None), ("a-w-2025-05-02.parquet.bak", None)],
)
def test_file_date(spark, path, date):
    got = one(spark, paths.file_date(F.col("data")), path)
    assert (got.isoformat() if got else None) == date


def test_spans_ignore_session_time_zone(spark):
    df = spark.sql(
        "select timestamp_ntz'2025-03-09 01:59:59' as s, timestamp_ntz'2025-03-09 03:00:01' as e"
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(timing.micros_between(F.col("s"), F.col("e")).alias("x")).collect()[0].x
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == 3_602_000_000


def test_signed_nan_decodes_to_nan(spark):
    values = one(spark, decode.parsed_values(F.col("data")), "1,-NAN, +nan,x")
    assert values[0] == 1 and all(v != v for v in values[1:3]) and values[3] is None
