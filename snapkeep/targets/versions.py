"""Versions of a table's dates, published by moving a pointer.

A load writes its rows to a new folder inside the table's own. Once they are
complete, each date's partition is pointed at its part of that folder, which is
one change in the catalog. So readers find a date's old rows or its new ones,
never a mix, and a load that fails at any step leaves the old ones. The old
folder stays where it was, so that ``undo_load`` can point back to it.

``<table>_loads`` records which folder replaced which. Folders that no load can
return to any more are listed by ``unused_folders``; nothing here deletes them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.casts import fail_if

_FOLDERS = "_versions"
_LOADS = "load string, value string, folder string, previous string, published_at timestamp, undone boolean"
#: Characters that Spark writes as % and two digits in the folder names of partitions.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def sql_text(value: str | None) -> str:
    """A SQL literal for ``value``."""
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_folder(column: str, value: str | None) -> str:
    """The folder name Spark gives the partition ``column = value``."""
    shown = "__HIVE_DEFAULT_PARTITION__" if value is None else _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value)
    return f"{column}={shown}"


def _described(spark: SparkSession, what: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {what} AS JSON").first()[0])


def partition_column(spark: SparkSession, table: str) -> str:
    """The one column by which ``table`` is partitioned."""
    columns = _described(spark, table).get("partition_columns") or []
    if len(columns) != 1:
        raise ValueError(f"{table} must be partitioned by one column, not by {columns}")
    return columns[0]


def folders_of(spark: SparkSession, table: str, values: Iterable[str | None]) -> dict[str | None, str | None]:
    """Where each date's rows lie now; None for a date that the table doesn't hold."""
    column = partition_column(spark, table)
    held = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    return {
        v: _described(spark, f"{table} PARTITION (`{column}` = {sql_text(v)})")["location"]
        if partition_folder(column, v) in held
        else None
        for v in values
    }


def no_empty_text(df: DataFrame, column: str) -> DataFrame:
    """Fail on empty text in the partition column, which a partitioned table would return as NULL."""
    return df.withColumn(column, fail_if(F.col(column) == "", f"{column} is empty text", F.col(column)))


def write_version(df: DataFrame, table: str, sort_by: Sequence[str] = (), and_by: str | None = None) -> str:
    """Write ``df``, partitioned by the table's column, to a new folder that no reader sees yet.

    Each file is ordered by ``sort_by``. With ``and_by``, a column that the table lacks, each date's rows are split by it
    into folders of their own, of which a load may publish one.
    """
    spark = df.sparkSession
    column = partition_column(spark, table)
    folder = f"{_described(spark, table)['location']}/{_FOLDERS}/{uuid.uuid4().hex}"
    folders = [column, and_by] if and_by else [column]
    rows = no_empty_text(df, column).select(*dict.fromkeys([*spark.table(table).columns, *folders]))
    if sort_by:
        rows = rows.sortWithinPartitions(*dict.fromkeys([*folders, *sort_by]))
    rows.write.partitionBy(*folders).parquet(folder)
    return folder


def written_rows(spark: SparkSession, table: str, folder: str, and_by: str | None = None) -> dict:
    """Rows of a new version by date, or by (date, ``and_by``), as the files' footers count them."""
    column = partition_column(spark, table)
    keys = [column] + ([and_by] if and_by else [])
    schema = ", ".join([f"`{column}` string"] + ([f"`{and_by}` int"] if and_by else []))
    counted = spark.read.schema(schema).parquet(folder).groupBy(*keys).count().collect()
    return {(r[0], r[1]) if and_by else r[0]: r["count"] for r in counted}


def _point(spark: SparkSession, table: str, folders: Mapping[str | None, str | None], held: set[str | None]) -> None:
    """Point dates at folders; None removes a date. ``held`` are those that the table has now."""
    column = partition_column(spark, table)
    partition = {v: f"PARTITION (`{column}` = {sql_text(v)})" for v in folders}
    for value in held & set(folders):
        # Dropping a partition deletes its folder, so it leaves with an empty one.
        folder = folders[value] or f"{_described(spark, table)['location']}/{_FOLDERS}/{uuid.uuid4().hex}"
        spark.sql(f"ALTER TABLE {table} {partition[value]} SET LOCATION {sql_text(folder)}")
        if folders[value] is None:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition[value]}")
    if new := [f"{partition[v]} LOCATION {sql_text(f)}" for v, f in folders.items() if f and v not in held]:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")


def _record(spark: SparkSession, table: str, loads: Iterable[tuple[str | None, str | None, str | None]]) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_loads ({_LOADS}) USING parquet")
    rows = ", ".join(f"('{uuid.uuid4().hex}', {', '.join(map(sql_text, load))}, current_timestamp(), false)" for load in loads)
    spark.sql(f"INSERT INTO {table}_loads VALUES {rows}")


def publish(spark: SparkSession, table: str, folders: Mapping[str | None, str | None]) -> None:
    """Point each date at its new folder; None removes the date from the table.

    What each folder replaces is recorded first: a stop in between leaves a date's old
    rows in place, and the record of a load that never took effect is passed over.
    """
    if not folders:
        return
    before = folders_of(spark, table, folders)
    _record(spark, table, [(value, folder, before[value]) for value, folder in folders.items()])
    _point(spark, table, folders, {value for value, folder in before.items() if folder is not None})


def _all_loads(spark: SparkSession, table: str) -> DataFrame:
    if not spark.catalog.tableExists(f"{table}_loads"):
        return spark.createDataFrame([], _LOADS)
    spark.catalog.refreshTable(f"{table}_loads")
    return spark.table(f"{table}_loads")


def undoable_loads(spark: SparkSession, table: str) -> DataFrame:
    """The loads not undone yet: id, date, the folder they wrote, the one they replaced, and when."""
    loads = _all_loads(spark, table)
    return loads.groupBy(*loads.columns[:-1]).agg(F.max("undone").alias("undone")).filter("NOT undone").drop("undone")


def _close(spark: SparkSession, table: str, loads: list[str]) -> None:
    if loads:
        closed = _all_loads(spark, table).filter(F.col("load").isin(loads)).withColumn("undone", F.lit(True)).distinct()
        closed.write.insertInto(f"{table}_loads")


def undo_load(spark: SparkSession, table: str, value: str | None) -> bool:
    """Give a date back the rows it held before its last load; False if there is nothing to undo.

    A date that the load had added is removed again. Loads can be undone one after the
    other, back to the first; rows appended to a date since its load go with that load.
    """
    now = folders_of(spark, table, [value])[value]
    loads = undoable_loads(spark, table).filter(F.col("value").eqNullSafe(F.lit(value)) & F.col("folder").eqNullSafe(F.lit(now)))
    last = loads.orderBy(F.desc("published_at")).first()
    if last is None:
        return False
    _point(spark, table, {value: last["previous"]}, {value} if now is not None else set())
    _close(spark, table, [last["load"]])
    return True


def forget_loads(spark: SparkSession, table: str, value: str | None, keep: int = 0) -> None:
    """Give up undoing a date's loads, but for the last ``keep``."""
    loads = undoable_loads(spark, table).filter(F.col("value").eqNullSafe(F.lit(value)))
    _close(spark, table, [r["load"] for r in loads.orderBy(F.desc("published_at")).collect()[keep:]])


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of earlier versions that no date uses and no load can return to."""
    both = F.explode(F.array("folder", "previous")).alias("folder")
    known = _all_loads(spark, table).select("value", both).filter("folder IS NOT NULL").distinct()
    left = known.join(undoable_loads(spark, table).select(both), "folder", "left_anti").collect()
    now = folders_of(spark, table, {r["value"] for r in left})
    return sorted(r["folder"] for r in left if r["folder"] != now[r["value"]])
