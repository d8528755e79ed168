"""Repair of a snapshot table that holds exact repeated rows."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snapkeep.operators.snapshots import duplicate_rows
from snapkeep.operators.transforms import dedup_rows
from snapkeep.targets import table as parquet_table
from snapkeep.workspace import cut_lineage


def remove_repeated_rows(spark: SparkSession, table: str, column: str = "process_date") -> list:
    """Keep one of each set of identical rows, rewriting only the dates that hold repeats.

    The dates are found with one aggregate (only the date list reaches the
    driver); their de-duplicated rows are checkpointed to the shared folder
    and swapped in by a dynamic partition overwrite, so readers see a date's
    old rows or new rows, never a mix. Returns the rewritten dates.
    """
    rows = spark.table(table)
    dates = [r[0] for r in duplicate_rows(rows).select(column).distinct().collect()]
    if not dates:
        return []
    named = [d for d in dates if d is not None]
    pick = F.col(column).isin(named) if named else F.lit(False)
    if None in dates:
        pick = pick | F.col(column).isNull()
    fixed = cut_lineage(dedup_rows(rows.filter(pick)))
    parquet_table.overwrite_dates(fixed, table)
    return dates
