"""Rescue of extracts that failed as a whole over a few bad values.

The rows that clean are loaded under their extract date; the others go, as they
came, to a quarantine table with the names of the columns at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep import schemas as S
from snapkeep.functions.dates import is_calendar_date
from snapkeep.operators.snapshots import partition_dates
from snapkeep.operators.transforms import dedup_rows
from snapkeep.operators.validation import columns_at_fault
from snapkeep.plans import cases
from snapkeep.targets import table as parquet_table

FAULTS = "columns_at_fault"
QUARANTINE_SCHEMA = T.StructType([*S.LANDED_SCHEMA.fields, T.StructField(FAULTS, T.ArrayType(T.StringType()))])


def salvage_extracts(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> dict[str, dict[str, int]]:
    """Load the good rows of failed extracts that ``table`` holds no rows of.

    Exact repeats count once. The quarantine is written first and each date
    replaces its own part of it, so a run that stops half-way can be repeated,
    and a second run changes neither table. Dates that the table holds, and
    extracts without bad rows, are left alone. Returns each salvaged date's
    number of ``good`` and ``bad`` rows.
    """
    cases.ensure_snapshot_table(spark, table)
    parquet_table.ensure_table(spark, quarantine, QUARANTINE_SCHEMA, S.EXTRACT_DATE)
    faults = columns_at_fault(S.INT_COLUMNS, S.TIMESTAMP_COLUMNS, S.TEXT_COLUMNS, S.TEXT_LIMIT_BYTES)
    is_bad = F.size(faults) > 0
    landed = raw.select(*S.LANDED_SCHEMA.names)
    counts = landed.filter(is_calendar_date(S.EXTRACT_DATE)).groupBy(S.EXTRACT_DATE)
    held = set(partition_dates(spark, table))
    failed = [r[0] for r in counts.agg(F.max(is_bad).alias("bad")).filter("bad").collect() if r[0] not in held]
    if not failed:
        return {}

    of_failed = landed.filter(F.col(S.EXTRACT_DATE).isin(failed))
    bad = dedup_rows(of_failed.filter(is_bad)).withColumn(FAULTS, faults)
    set_aside = parquet_table.overwrite_dates(bad, quarantine)
    good = cases.gathered_by_date(cases.clean_landed(of_failed.filter(~is_bad)))
    loaded = parquet_table.overwrite_dates(good, table, sort_by=["id_de_caso"])
    return {date: {"good": loaded.get(date, 0), "bad": set_aside[date]} for date in failed}
