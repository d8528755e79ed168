"""Batch transforms: drop, rename, stamp, conform, de-duplicate, pandas batches."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from snapkeep.functions.dates import today_utc, validate_date_text
from snapkeep.operators import transforms
from snapkeep.operators.transforms import (
    conform,
    counted_rows,
    dedup_rows,
    drop_columns,
    map_pandas,
    rename_positional,
    stamp_process_date,
)


def test_drop_columns_strict(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, x string, y string")
    assert drop_columns(df, ["x"]).columns == ["id", "y"]
    with pytest.raises(ValueError):
        drop_columns(df, ["x", "missing"])
    assert drop_columns(df, ["missing"], strict=False).columns == ["id", "x", "y"]


def test_rename_positional_checks_count(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert rename_positional(df, ["p", "q"]).columns == ["p", "q"]
    with pytest.raises(ValueError):
        rename_positional(df, ["p"])


@pytest.mark.parametrize("bad", ["2023-7-3", "x' OR '1'='1", " 2023-07-03", "2023-02-30", "2023-07-03T00:00:00", ""])
def test_stamp_rejects_malformed_dates(spark, bad):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        stamp_process_date(df, bad)


def test_stamp_defaults_to_today(spark):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    got = stamp_process_date(df).collect()
    assert {r["process_date"] for r in got} == {today_utc()}
    assert validate_date_text("2024-02-29") == "2024-02-29"


def test_equal_rows_are_found_on_few_columns_whatever_their_text(spark):
    # Made-up text, some of it with control characters.
    values = ["", None, "a", "\x1e", "\x1f", "a\x1f", "\x1fa", "é"]
    rows = [(x, 1, y, z) for x in values for y in values for z in ("", None)]
    df = spark.createDataFrame(rows * 3, "`a.b` string, n int, c string, d string")
    once = dedup_rows(df)
    assert once.columns == df.columns
    assert sorted(once.collect(), key=str) == sorted(map(tuple, rows), key=str)
    assert {r[4] for r in counted_rows(df, "copies").collect()} == {3}
    broken = df.limit(1).selectExpr("explode(array(x'C3', x'C4', x'C3')) x").selectExpr("CAST(x AS string) x", "CAST(x AS string) y")
    assert dedup_rows(broken).selectExpr("hex(x)", "hex(y)").distinct().count() == 2


def test_compared_rows_take_less_memory_than_their_columns(spark):
    df = spark.range(1).selectExpr(*[f"CAST(id AS string) c{i}" for i in range(20)])
    plan = dedup_rows(df)._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "HashAggregate(keys=[" in line]
    assert keys and all(k.count("#") <= 2 for k in keys)


def test_rows_gathered_for_a_write_are_compared_in_small_ranges_after_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(transforms, "ROWS_AT_ONCE", 50)
    days = ["2023-07-01", "2023-07-02", "", None]
    rows = [(str(i % 60), n, day, text) for i in range(120) for n, day in enumerate(days) for text in ("a", None)]
    df = spark.createDataFrame(rows, "id string, n int, day string, `a.b` string")
    once = dedup_rows(df, gather_by=["day", "id"])
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert once.columns == df.columns
    assert sorted(once.collect(), key=str) == sorted(set(rows), key=str)
    tasks = [{r["day"] for r in part} for part in once.rdd.glom().collect()]
    assert len(tasks) > 10 and sum(map(len, tasks)) < len(tasks) + len(days)
    few = df.select("n", "day")
    assert sorted(dedup_rows(few, gather_by=["day"]).collect(), key=str) == sorted(enumerate(days), key=str)


def test_dedup_rows_treats_nulls_equal_and_is_idempotent(spark):
    rows = [(1, None, "a"), (1, None, "a"), (1, None, "A"), (2, "x", None), (2, "x", None)]
    df = spark.createDataFrame(rows, "k int, v string, w string")
    once = dedup_rows(df)
    assert sorted(once.collect(), key=str) == sorted(dedup_rows(once).collect(), key=str)
    assert once.count() == 3


SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("txt", T.StringType()),
        T.StructField("process_date", T.StringType()),
    ]
)
LIMITS = {"txt": 50, "process_date": 10}


def test_conform_matches_by_name_and_order(spark):
    df = spark.createDataFrame(
        [("2023-07-23", " 06", "2021-01-02 03:04:05", "a", "extra")],
        "process_date string, n string, ts string, txt string, other string",
    )
    row = conform(df, SCHEMA, LIMITS).collect()[0]
    assert list(row.asDict()) == ["ts", "n", "txt", "process_date"]
    assert row["n"] == 6 and row["ts"] == dt.datetime(2021, 1, 2, 3, 4, 5)


@pytest.mark.parametrize(
    "text, ok",
    [("a" * 50, True), ("a" * 51, False), ("é" * 25, True), ("é" * 26, False), (None, True)],
)
def test_conform_limits_count_utf8_bytes(spark, text, ok):
    df = spark.createDataFrame([(None, None, text, "2023-07-23")], "ts string, n string, txt string, process_date string")
    if ok:
        assert conform(df, SCHEMA, LIMITS).count() == 1
    else:
        with pytest.raises(PySparkException):
            conform(df, SCHEMA, LIMITS).collect()


def test_conform_missing_column_fails_before_reading(spark):
    df = spark.createDataFrame([("x",)], "txt string")
    with pytest.raises(ValueError):
        conform(df, SCHEMA, LIMITS)


def test_map_pandas_result_is_independent_of_batch_size(spark):
    df = spark.range(0, 1000).selectExpr("id", "CASE WHEN id % 7 = 0 THEN NULL ELSE id * 2 END AS v")

    def double(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(v=pdf["v"] * 2)

    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    results = []
    try:
        for size in ["7", "1000"]:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            results.append(sorted(map_pandas(df.repartition(3), double, "id long, v double").collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert results[0] == results[1]
