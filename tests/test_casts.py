"""Strict casts: the documented text forms pass, everything else is NULL or fails."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapkeep.functions import parse_int, parse_timestamp, parse_timestamp_with_format
from snapkeep.operators.transforms import cast_ints, cast_timestamps

INT_CASES = [
    ("7", 7),
    (" 7 ", 7),
    ("05001", 5001),
    ("06", 6),
    ("-3", -3),
    ("+4", 4),
    ("\t12", 12),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    ("2147483648", None),
    ("1.5", None),
    ("1e2", None),
    ("1_000", None),
    ("", None),
    ("x", None),
    ("ND", None),
    ("- 3", None),
    (None, None),
]

TS_CASES = [
    ("2022-01-05", dt.datetime(2022, 1, 5)),
    ("2022-01-05 10:11:12", dt.datetime(2022, 1, 5, 10, 11, 12)),
    ("2022-01-05T10:11:12.000", dt.datetime(2022, 1, 5, 10, 11, 12)),
    ("2022-01-05 10:11:12.123456789", dt.datetime(2022, 1, 5, 10, 11, 12, 123456)),
    ("2022-01-05T10:11:12-05:00", None),
    ("2022", None),
    ("5/1/2022 0:00:00", None),
    ("2022-02-30", None),
    ("2022-01-05 25:00:00", None),
    (" 2022-01-05", None),
    ("", None),
    (None, None),
]


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_edge_values_any_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _one_column(spark, [v for v, _ in INT_CASES])
        got = [r[0] for r in df.select(parse_int("v")).collect()]
        assert got == [e for _, e in INT_CASES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_edge_values_any_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _one_column(spark, [v for v, _ in TS_CASES])
        got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
        assert got == [e for _, e in TS_CASES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_timestamps_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    df = _one_column(spark, ["2023-03-12 02:30:00", "28/2/2022 0:00:00"])
    try:
        results = []
        for zone in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                df.select(parse_timestamp("v"), parse_timestamp_with_format("v", "d/M/yyyy H:mm:ss")).collect()
            )
        assert results[0] == results[1]
        assert results[0][0][0] == dt.datetime(2023, 3, 12, 2, 30)
        assert results[0][1][1] == dt.datetime(2022, 2, 28)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dayfirst_format_rejects_iso(spark):
    df = _one_column(spark, ["28/2/2022 0:00:00", "1/12/2020 13:05:09", "2022-02-28", "31/2/2022 0:00:00"])
    got = [r[0] for r in df.select(parse_timestamp_with_format("v", "d/M/yyyy H:mm:ss")).collect()]
    assert got == [dt.datetime(2022, 2, 28), dt.datetime(2020, 12, 1, 13, 5, 9), None, None]


def test_cast_ints_fails_on_malformed_and_keeps_null(spark):
    ok = spark.createDataFrame([(" 5",), (None,), ("007",)], "n string")
    assert [r[0] for r in cast_ints(ok, ["n"]).collect()] == [5, None, 7]
    with pytest.raises(PySparkException):
        cast_ints(spark.createDataFrame([("5",), ("ND",)], "n string"), ["n"]).collect()
    with pytest.raises(PySparkException):
        cast_ints(ok, ["n"], allow_null=False).collect()


def test_cast_timestamps_fails_on_malformed(spark):
    bad = spark.createDataFrame([("2022-01-05",), ("2022-13-01",)], "t string")
    with pytest.raises(PySparkException):
        cast_timestamps(bad, ["t"]).collect()
    ok = spark.createDataFrame([("2022-01-05",), (None,)], "t string")
    assert cast_timestamps(ok, ["t"]).schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert cast_timestamps(ok, ["t"]).filter(F.col("t").isNull()).count() == 1
