"""Snapshot targets: create, delete, append and replace on Parquet and JDBC.

The load history: create; replace D1 with 1, 2; create again; replace D2 with
1, 2, 3; replace D2 with 2, 4 twice; a replace whose cast fails; append 4 to
D2; an empty replace (refused, then allowed); delete D1 twice.
"""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from snapkeep.operators.transforms import conform
from snapkeep.targets import keyed
from snapkeep.targets import table as parquet_table
from snapkeep.workspace import fresh_database

D1, D2 = "2023-07-22", "2023-07-23"
SCHEMA = T.StructType(
    [T.StructField("id_de_caso", T.IntegerType()), T.StructField("sexo", T.StringType()),
     T.StructField("process_date", T.StringType())]
)
LIMITS = {"sexo": 50, "process_date": 10}


def batch(spark, ids, date, raw_id=None):
    rows = [(str(i), None if i % 2 else "F", date) for i in ids]
    if raw_id is not None:
        rows.append((raw_id, "M", date))
    df = spark.createDataFrame(rows, "id_de_caso string, sexo string, process_date string")
    return conform(df, SCHEMA, LIMITS)


def state(rows_df):
    out = {}
    for r in rows_df.collect():
        out.setdefault(r["process_date"], []).append(r["id_de_caso"])
    return {k: sorted(v) for k, v in out.items()}


def test_parquet_load_history(spark):
    table = f"{fresh_database(spark, 'history')}.snap"
    assert parquet_table.ensure_table(spark, table, SCHEMA)
    parquet_table.replace_snapshot(batch(spark, [1, 2], D1), table, D1)
    assert not parquet_table.ensure_table(spark, table, SCHEMA)
    parquet_table.replace_snapshot(batch(spark, [1, 2, 3], D2), table, D2)
    for _ in range(2):
        parquet_table.replace_snapshot(batch(spark, [2, 4], D2), table, D2)
    assert state(parquet_table.read_table(spark, table)) == {D1: [1, 2], D2: [2, 4]}
    with pytest.raises(PySparkException):
        parquet_table.replace_snapshot(batch(spark, [5], D2, raw_id="x"), table, D2)
    with pytest.raises(PySparkException):
        parquet_table.replace_snapshot(batch(spark, [5], D1), table, D2)
    assert state(parquet_table.read_table(spark, table)) == {D1: [1, 2], D2: [2, 4]}
    parquet_table.append(batch(spark, [4], D2), table)
    assert state(parquet_table.read_table(spark, table)) == {D1: [1, 2], D2: [2, 4, 4]}
    with pytest.raises(parquet_table.EmptyBatchError):
        parquet_table.replace_snapshot(batch(spark, [], D2), table, D2)
    assert state(parquet_table.read_table(spark, table)) == {D1: [1, 2], D2: [2, 4, 4]}
    parquet_table.replace_snapshot(batch(spark, [], D2), table, D2, allow_empty=True)
    assert state(parquet_table.read_table(spark, table)) == {D1: [1, 2]}
    parquet_table.delete_snapshot(spark, table, D1)
    parquet_table.delete_snapshot(spark, table, D1)
    assert parquet_table.read_table(spark, table).count() == 0


def test_parquet_delete_keeps_null_and_malformed_dates(spark):
    table = f"{fresh_database(spark, 'nulls')}.snap"
    parquet_table.ensure_table(spark, table, SCHEMA)
    rows = spark.createDataFrame([(1, "F", None), (2, "F", "2023-7-3"), (3, "M", D1)], SCHEMA)
    parquet_table.append(rows, table)
    parquet_table.delete_snapshot(spark, table, D1)
    got = parquet_table.read_table(spark, table)
    assert sorted(got.collect(), key=lambda r: r[0]) == [(1, "F", None), (2, "F", "2023-7-3")]
    with pytest.raises(ValueError):
        parquet_table.delete_snapshot(spark, table, "2023-7-3")


def test_replace_works_on_any_table_partitioned_by_date(spark):
    table = f"{fresh_database(spark, 'plain')}.t"
    spark.sql(f"CREATE TABLE {table} (id_de_caso int, sexo string, process_date string) USING parquet "
              "PARTITIONED BY (process_date)")
    parquet_table.append(batch(spark, [1], D1).unionByName(batch(spark, [2], D2)), table)
    parquet_table.replace_snapshot(batch(spark, [3], D1), table, D1)
    assert state(parquet_table.read_table(spark, table)) == {D1: [3], D2: [2]}


def test_keyed_upsert_keeps_latest_and_writes_only_the_batch(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("at", T.LongType())])
    table = f"{fresh_database(spark, 'keyed')}.t"
    keyed.ensure_keyed_table(spark, table, schema, "k", "at")
    read = lambda: sorted(tuple(r) for r in keyed.read_keyed(spark, table).collect())
    late = spark.createDataFrame([(1, "old", 3), (3, "c", 1), (2, "b2", 2)], schema)
    keyed.upsert(spark.createDataFrame([(1, "new", 5), (2, "b", 1)] + [(k, "x", 0) for k in range(10, 1000)], schema), table)
    keyed.upsert(late, table)
    keyed.upsert(late.select("at", "k", "v"), table)
    expected = [(1, "new", 5), (2, "b2", 2), (3, "c", 1)] + [(k, "x", 0) for k in range(10, 1000)]
    assert read() == expected
    sizes = [r[0] for r in spark.table(table).groupBy(keyed.PART).count().select("count").collect()]
    assert sorted(sizes) == [3, 3, 992]

    assert keyed.compact(spark, table, whole=False) == 3 and read() == expected
    assert keyed.read_log(spark, table).count() == 993
    keyed.upsert(spark.createDataFrame([(3, "d", 9)], schema), table)
    keyed.upsert(spark.createDataFrame([(1, "older", 4)], schema), table)
    expected[2] = (3, "d", 9)
    assert keyed.compact(spark, table, whole=False) == 2 and read() == expected
    assert keyed.compact(spark, table) == 2 and keyed.compact(spark, table) == 0 and read() == expected
