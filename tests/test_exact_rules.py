"""Values just outside the accepted text forms, with the results written out by hand."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from snapkeep.functions.casts import parse_timestamp, parse_timestamp_with_format
from snapkeep.functions.dates import is_calendar_date
from snapkeep.plans.extract_checks import _pandas_timestamp


def column(spark, values, expression):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    return [r.x for r in rows.select("k", expression(F.col("v")).alias("x")).orderBy("k").collect()]


def test_dates_and_timestamps_end_where_their_text_ends(spark):
    assert column(spark, ["2023-07-03", "2023-07-03\n", "2023-7-3"], is_calendar_date) == [True, False, False]
    found = column(spark, ["2023-07-03", "2023-07-03\n", "2023-07-03 01:02:03\n"], parse_timestamp)
    assert found == [dt.datetime(2023, 7, 3), None, None]


def test_day_first_text_has_one_or_two_digits(spark):
    values = ["28/2/2022 0:00:00", "8/12/2022 13:05:09", "028/2/2022 0:00:00", "28/2/2022 000:00:00", "28/2/2022 0:00:00\n", "31/2/2022 0:00:00"]
    found = column(spark, values, lambda c: parse_timestamp_with_format(c, "d/M/yyyy H:mm:ss"))
    assert found == [dt.datetime(2022, 2, 28), dt.datetime(2022, 12, 8, 13, 5, 9), None, None, None, None]


def test_pandas_timestamps_reach_beyond_nanoseconds():
    found = _pandas_timestamp(pd.Series(["1600-01-01", "2999-12-31T23:59:59.1234567", None]), "t")
    assert found.iloc[0] == pd.Timestamp("1600-01-01") and found.iloc[1] == pd.Timestamp("2999-12-31 23:59:59.123456")
    assert pd.isna(found.iloc[2])
    with pytest.raises(ValueError):
        _pandas_timestamp(pd.Series(["2023-02-30"]), "t")


def test_numbers_in_pages_keep_their_text(spark):
    from snapkeep.sources.json_records import explode_records

    # a made-up page with numbers, and strings that look like them
    body = r'[{"a": 2.50, "b": "x: 1, \"2\" \\", "c": -1e2}, {"a":7,"b":"3","c":null}]'
    got = explode_records(spark.createDataFrame([(body,)], "body string"), ["a", "b", "c"]).drop("position").collect()
    assert [tuple(r) for r in got] == [("2.50", 'x: 1, "2" \\', "-1e2"), ("7", "3", None)]
