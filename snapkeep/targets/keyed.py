"""A keyed table of current rows, kept as a log that is merged when read.

New rows are appended as a part of their own, so a small batch writes about its own
size and never reads what is stored. ``read_keyed`` gives the latest row per key: an
older row never replaces a newer one, and rows that arrive twice count once.
``compact`` is a separate job that merges the parts, so that reads stay fast.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.operators.runs import latest_per_key

PART = "log_part"
_MERGED = "merged"


def ensure_keyed_table(spark: SparkSession, table: str, schema: T.StructType, key: str | Sequence[str], order_by: str) -> bool:
    """Create the table if absent. Per ``key`` the row with the latest ``order_by`` counts. Returns True if created."""
    if spark.catalog.tableExists(table):
        return False
    keys = [key] if isinstance(key, str) else list(key)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}, `{PART}` string) USING parquet PARTITIONED BY (`{PART}`) "
        f"TBLPROPERTIES ('snapkeep.key' = '{','.join(keys)}', 'snapkeep.order_by' = '{order_by}')"
    )
    return True


def _parts(spark: SparkSession, table: str) -> list[str]:
    spark.catalog.refreshTable(table)
    return [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def _append(rows: DataFrame, table: str, kind: str) -> None:
    rows = rows.withColumn(PART, F.lit(f"{kind}-{uuid.uuid4().hex}"))
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def upsert(rows: DataFrame, table: str) -> None:
    """Merge rows into the table, matched by column name. Merging the same rows again changes nothing."""
    _append(rows, table, "added")


def _latest(spark: SparkSession, table: str, parts: list[str]) -> DataFrame:
    settings = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    rows = spark.table(table).filter(F.col(PART).isin(parts)).drop(PART)
    if len(parts) == 1 and parts[0].startswith(_MERGED):
        return rows
    return latest_per_key(rows, settings["snapkeep.key"].split(","), settings["snapkeep.order_by"])


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of each key, as of now."""
    return _latest(spark, table, _parts(spark, table))


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows, of which several may belong to one key."""
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(PART)


def compact(spark: SparkSession, table: str, whole: bool = True) -> int:
    """Merge the table's parts into one with a single row per key; returns how many were merged.

    ``whole=False`` merges only what was added since the last time and leaves the large
    merged parts alone. The new part is complete before the old ones are dropped, so a
    stop at any point costs nothing but space, and rows may be merged in meanwhile. A
    query that began before may fail on the dropped files and then has to be repeated.
    """
    parts = [p for p in _parts(spark, table) if whole or not p.startswith(_MERGED)]
    if len(parts) < 2:
        return 0
    _append(_latest(spark, table, parts), table, _MERGED)
    old = ", ".join(f"PARTITION (`{PART}` = '{p}')" for p in parts)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {old}")
    return len(parts)
