"""The snapshot table as a Parquet catalog table partitioned by date.

A reload writes its rows aside and then points the date's partition at them (see
``targets.versions``), so a job that fails midway leaves the old rows in place and
readers never see a mix. The table also carries the write option
``partitionOverwriteMode=dynamic`` in its definition, so that a plain
``INSERT OVERWRITE`` by other jobs replaces only the dates present in its rows.

``ALTER TABLE ... DROP PARTITION`` on a managed table removes the date's
files as well as its catalog entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.functions.dates import validate_date_text
from snapkeep.operators.transforms import require_value
from snapkeep.targets import versions


class EmptyBatchError(ValueError):
    """A replace found no rows while empty batches are not allowed."""


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: str = "process_date",
) -> bool:
    """Create the typed, partitioned table if it does not exist.

    An existing table is never altered: its rows, types and partitions stay,
    even if ``schema`` differs. Returns True when the table was created.
    """
    if spark.catalog.tableExists(table):
        return False
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet "
        f"OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (`{partition_by}`)"
    )
    return True


def _partition_spec(column: str, value: str) -> str:
    # value is a validated YYYY-MM-DD date, so it is safe inside the literal
    return f"`{column}` = '{validate_date_text(value)}'"


def delete_snapshot(
    spark: SparkSession, table: str, process_date: str, column: str = "process_date"
) -> None:
    """Remove one date's rows and files; other dates and NULL dates stay.

    Deleting an absent date changes nothing. The date's earlier loads can't be undone
    afterwards; files of versions before the current one are left for you to remove
    (see ``versions.unused_folders``).
    """
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_partition_spec(column, process_date)})")
    versions.forget_loads(spark, table, process_date)


def _table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def append(df: DataFrame, table: str) -> None:
    """Append rows, matching the table's columns by name. Not idempotent."""
    spark = df.sparkSession
    rows = versions.no_empty_text(df, versions.partition_column(spark, table))
    rows.select(*_table_columns(spark, table)).write.insertInto(table)


def replace_snapshot(
    df: DataFrame,
    table: str,
    process_date: str,
    allow_empty: bool = False,
    column: str = "process_date",
    sort_by: Sequence[str] = (),
) -> int:
    """Make ``process_date`` hold exactly ``df``'s rows; other dates are unchanged.

    The new rows are complete before the date is pointed at them, and a failing
    batch (a bad value, or a row of another date) leaves the date as it was.
    An empty batch raises ``EmptyBatchError`` and keeps the old rows, unless
    ``allow_empty`` is set, in which case the date is removed. Rows are counted
    with an observation during the write, not by a second pass. Returns the
    number of rows written. ``versions.undo_load`` brings the old rows back.
    """
    spark = df.sparkSession
    validate_date_text(process_date)
    batch = require_value(df, column, process_date)
    seen = Observation(f"replace_{column}")
    folder = versions.write_version(batch.observe(seen, F.count(F.lit(1)).alias("rows")), table, sort_by)
    rows = seen.get["rows"]
    if rows == 0 and not allow_empty:
        raise EmptyBatchError(f"batch for {process_date} is empty; {table} unchanged")
    versions.publish(spark, table, {process_date: f"{folder}/{versions.partition_folder(column, process_date)}" if rows else None})
    return rows


def overwrite_dates(df: DataFrame, table: str, sort_by: Sequence[str] = ()) -> dict[str | None, int]:
    """Replace every date present in ``df`` with its rows, all written in one pass.

    Dates absent from ``df`` are untouched. Each date is swapped in by itself once all
    rows are written; a failing job leaves every date as it was. Returns the number of
    rows by date.
    """
    spark = df.sparkSession
    column = versions.partition_column(spark, table)
    folder = versions.write_version(df, table, sort_by)
    rows = versions.written_rows(spark, table, folder)
    versions.publish(spark, table, {v: f"{folder}/{versions.partition_folder(column, v)}" for v in rows})
    return rows


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows, columns in table order, as currently stored."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
