"""Jobs over the landed extract table (``case_reports``): the cleaning steps
one by one, the full batch clean, and the validation reports.

Each job takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame. The default date is 2023-07-23, the day the
original daily job was pinned to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapkeep import schemas as S
from snapkeep import tables
from snapkeep.operators import transforms, validation
from snapkeep.plans import sql_rules as R
from snapkeep.plans.cases import clean_cases, extract_of

DAILY_DATE = "2023-07-23"
# Extracts that arrived with day-first timestamps, and their pattern.
DAYFIRST_DATES = ("2023-06-29", "2023-06-30")
DAYFIRST_FORMAT = "d/M/yyyy H:mm:ss"


def landed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "case_reports")


def dedup_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """All landed rows with exact repeats removed (all 22 columns compared)."""
    return transforms.dedup_rows(landed(spark, folder))


def drop_name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """All landed rows without the three name columns."""
    return transforms.drop_columns(landed(spark, folder), S.DROPPED_COLUMNS)


def rename_after_drop(spark: SparkSession, folder: str) -> DataFrame:
    """The dropped table renamed by position to its expected names."""
    dropped = drop_name_columns(spark, folder)
    names = [c for c in S.SOURCE_FIELDS if c not in S.DROPPED_COLUMNS] + [S.EXTRACT_DATE]
    return transforms.rename_positional(dropped, names)


def stamp_daily_date(spark: SparkSession, folder: str) -> DataFrame:
    """All landed rows stamped with the daily process date."""
    return transforms.stamp_process_date(landed(spark, folder), DAILY_DATE)


def conform_daily_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The daily extract, dropped and stamped, conformed to the snapshot table."""
    batch = transforms.drop_columns(extract_of(landed(spark, folder), DAILY_DATE), S.DROPPED_COLUMNS)
    batch = transforms.stamp_process_date(batch, DAILY_DATE)
    return transforms.conform(batch, S.SNAPSHOT_SCHEMA, S.SNAPSHOT_LIMITS)


def cast_daily_ints(spark: SparkSession, folder: str) -> DataFrame:
    """The daily extract with its five integer columns cast strictly."""
    return transforms.cast_ints(extract_of(landed(spark, folder), DAILY_DATE), S.INT_COLUMNS)


def cast_daily_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The daily extract with its four timestamp columns cast strictly."""
    return transforms.cast_timestamps(extract_of(landed(spark, folder), DAILY_DATE), S.TIMESTAMP_COLUMNS)


def cast_dayfirst_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The first day-first extract with its timestamps read in that pattern."""
    return transforms.cast_timestamps(
        extract_of(landed(spark, folder), DAYFIRST_DATES[0]), S.TIMESTAMP_COLUMNS, DAYFIRST_FORMAT
    )


def clean_daily_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The daily extract cleaned into snapshot rows (the batch a load writes)."""
    return clean_cases(extract_of(landed(spark, folder), DAILY_DATE), DAILY_DATE)


# ---- the drop-and-cast step written as a user's pandas function ----

_BLANKS = "[ \t\n\x0b\f\r]*"
_INT_TEXT = _BLANKS + "[+-]?[0-9]+" + _BLANKS
_TS_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
_INT32 = (-(2**31), 2**31 - 1)


def _pandas_int(s: pd.Series, name: str) -> pd.Series:
    text = s.astype("string")
    if not (text.isna() | text.str.fullmatch(_INT_TEXT).fillna(False)).all():
        raise ValueError(f"value of column {name} is not a 32-bit integer")
    values = pd.to_numeric(text.str.strip(), errors="raise")
    if not (values.isna() | values.between(*_INT32)).all():
        raise ValueError(f"value of column {name} is outside the 32-bit range")
    return values.astype("Int32")


def _pandas_timestamp(s: pd.Series, name: str) -> pd.Series:
    text = s.astype("string")
    if not (text.isna() | text.str.fullmatch(_TS_TEXT).fillna(False)).all():
        raise ValueError(f"value of column {name} is not a timestamp")
    try:
        # Microseconds, because nanoseconds reach only from 1677 to 2262.
        micros = text.str.replace(r"(\.[0-9]{6})[0-9]+", r"\1", regex=True)
        parsed = np.array(micros.fillna("NaT"), dtype="datetime64[us]")
    except ValueError as exc:
        raise ValueError(f"value of column {name} is not a calendar date") from exc
    return pd.Series(parsed, index=s.index)


def drop_and_cast_pandas(pdf: pd.DataFrame) -> pd.DataFrame:
    """Drop the name columns and cast integers and timestamps, on one batch.

    Row-local: the same rows give the same result in any batch. Integer
    columns stay nullable (``Int32``), never floats.
    """
    out = pdf.drop(columns=S.DROPPED_COLUMNS)
    for c in S.INT_COLUMNS:
        out[c] = _pandas_int(out[c], c)
    for c in S.TIMESTAMP_COLUMNS:
        out[c] = _pandas_timestamp(out[c], c)
    return out[[f.name for f in PANDAS_CLEAN_SCHEMA.fields]]


def _pandas_clean_schema() -> T.StructType:
    fields = []
    for f in S.LANDED_SCHEMA.fields:
        if f.name in S.DROPPED_COLUMNS:
            continue
        if f.name in S.INT_COLUMNS:
            fields.append(T.StructField(f.name, T.IntegerType()))
        elif f.name in S.TIMESTAMP_COLUMNS:
            fields.append(T.StructField(f.name, T.TimestampNTZType()))
        else:
            fields.append(f)
    return T.StructType(fields)


PANDAS_CLEAN_SCHEMA = _pandas_clean_schema()


def pandas_clean_daily_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The daily extract dropped and cast by the pandas function, batch by batch."""
    daily = extract_of(landed(spark, folder), DAILY_DATE)
    return transforms.map_pandas(daily, drop_and_cast_pandas, PANDAS_CLEAN_SCHEMA)


# ---- validation reports ----


def extract_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every value the strict casts reject, per extract date."""
    return validation.cast_violations(landed(spark, folder), S.INT_COLUMNS, S.TIMESTAMP_COLUMNS)


def extract_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every text value over the 50-byte limit, per extract date."""
    return validation.length_violations(landed(spark, folder), S.TEXT_COLUMNS, S.TEXT_LIMIT_BYTES)


def extract_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date: size, repeats, errors and whether it would load."""
    return validation.batch_summary(
        landed(spark, folder), S.INT_COLUMNS, S.TIMESTAMP_COLUMNS, S.TEXT_COLUMNS, S.TEXT_LIMIT_BYTES
    )


def extract_conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Case numbers that one extract reports with conflicting content."""
    return validation.conflicting_keys(landed(spark, folder), "id_de_caso", ignore=S.DROPPED_COLUMNS)


def extract_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date and source field: rows, NULLs and all-NULL."""
    return validation.null_profile(landed(spark, folder), S.SOURCE_FIELDS)



# ---- reference SQL (DuckDB) stating what the jobs above return ----


def snapshot_select(date_sql: str) -> str:
    parts = []
    for f in S.SNAPSHOT_SCHEMA.fields:
        if f.name == S.PROCESS_DATE:
            parts.append(f"{date_sql} AS process_date")
        elif f.name in S.INT_COLUMNS:
            parts.append(f"{R.int_value(f.name)} AS {f.name}")
        elif f.name in S.TIMESTAMP_COLUMNS:
            parts.append(f"{R.timestamp_value(f.name)} AS {f.name}")
        else:
            parts.append(f.name)
    return ", ".join(parts)


def _cast_columns_select(int_cols, ts_cols, drop=()) -> str:
    out = []
    for f in S.LANDED_SCHEMA.fields:
        if f.name in drop:
            continue
        if f.name in int_cols:
            out.append(f"{R.int_value(f.name)} AS {f.name}")
        elif f.name in ts_cols:
            out.append(f"{R.timestamp_value(f.name)} AS {f.name}")
        else:
            out.append(f.name)
    return ", ".join(out)


def _violations_sql() -> str:
    arms = [
        f"SELECT extract_date, '{c}' AS column_name, {c} AS value FROM case_reports WHERE {R.int_fails(c)}"
        for c in S.INT_COLUMNS
    ] + [
        f"SELECT extract_date, '{c}' AS column_name, {c} AS value FROM case_reports WHERE {R.timestamp_fails(c)}"
        for c in S.TIMESTAMP_COLUMNS
    ]
    return (
        "SELECT extract_date, column_name, value, count(*) AS n_rows FROM ("
        + " UNION ALL ".join(arms)
        + ") GROUP BY ALL"
    )


def _length_sql() -> str:
    arms = [
        f"SELECT extract_date, '{c}' AS column_name, {c} AS value FROM case_reports "
        f"WHERE strlen({c}) > {S.TEXT_LIMIT_BYTES}"
        for c in S.TEXT_COLUMNS
    ]
    return (
        "SELECT extract_date, column_name, value, CAST(strlen(value) AS INTEGER) AS n_bytes, "
        "CAST(length(value) AS INTEGER) AS n_chars, count(*) AS n_rows FROM ("
        + " UNION ALL ".join(arms)
        + ") GROUP BY ALL"
    )


def _summary_sql() -> str:
    cast_bad = " OR ".join([R.int_fails(c) for c in S.INT_COLUMNS] + [R.timestamp_fails(c) for c in S.TIMESTAMP_COLUMNS])
    len_bad = " OR ".join(f"coalesce(strlen({c}) > {S.TEXT_LIMIT_BYTES}, false)" for c in S.TEXT_COLUMNS)
    return f"""
WITH d AS (SELECT *, count(*) AS copies FROM case_reports GROUP BY ALL)
SELECT extract_date, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       sum(CASE WHEN {cast_bad} THEN copies ELSE 0 END)::BIGINT AS n_cast_errors,
       sum(CASE WHEN {len_bad} THEN copies ELSE 0 END)::BIGINT AS n_length_errors,
       (n_cast_errors = 0 AND n_length_errors = 0 AND n_rows > 0) AS loads
FROM d GROUP BY extract_date"""


def _null_profile_sql() -> str:
    arms = [
        f"SELECT extract_date, '{c}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM case_reports GROUP BY extract_date"
        for c in S.SOURCE_FIELDS
    ]
    return "SELECT *, n_null = n_rows AS all_null FROM (" + " UNION ALL ".join(arms) + ")"


_KEPT = ", ".join(c for c in S.LANDED_SCHEMA.names if c not in S.DROPPED_COLUMNS)

CLEAN_DAILY_EXTRACT_SQL = (
    f"SELECT {snapshot_select(repr(DAILY_DATE))} FROM "
    f"(SELECT DISTINCT * FROM case_reports WHERE extract_date = '{DAILY_DATE}')"
)
DEDUP_EXTRACTS_SQL = "SELECT DISTINCT * FROM case_reports"
DROP_NAME_COLUMNS_SQL = f"SELECT {_KEPT} FROM case_reports"
STAMP_DAILY_DATE_SQL = f"SELECT *, '{DAILY_DATE}' AS process_date FROM case_reports"
CONFORM_DAILY_EXTRACT_SQL = (
    f"SELECT {snapshot_select(repr(DAILY_DATE))} FROM case_reports WHERE extract_date = '{DAILY_DATE}'"
)
CAST_DAILY_INTS_SQL = (
    f"SELECT {_cast_columns_select(S.INT_COLUMNS, [])} FROM case_reports WHERE extract_date = '{DAILY_DATE}'"
)
CAST_DAILY_TIMESTAMPS_SQL = (
    f"SELECT {_cast_columns_select([], S.TIMESTAMP_COLUMNS)} FROM case_reports WHERE extract_date = '{DAILY_DATE}'"
)
PANDAS_CLEAN_DAILY_EXTRACT_SQL = (
    f"SELECT {_cast_columns_select(S.INT_COLUMNS, S.TIMESTAMP_COLUMNS, S.DROPPED_COLUMNS)} "
    f"FROM case_reports WHERE extract_date = '{DAILY_DATE}'"
)
EXTRACT_CAST_VIOLATIONS_SQL = _violations_sql()
EXTRACT_LENGTH_VIOLATIONS_SQL = _length_sql()
EXTRACT_SUMMARY_SQL = _summary_sql()
EXTRACT_CONFLICTING_IDS_SQL = f"""
WITH v AS (SELECT {_KEPT}, count(*) AS copies FROM case_reports GROUP BY ALL)
SELECT extract_date, id_de_caso, count(*) AS n_versions, sum(copies)::BIGINT AS n_rows
FROM v GROUP BY extract_date, id_de_caso HAVING count(*) >= 2"""
EXTRACT_NULL_PROFILE_SQL = _null_profile_sql()


def clean_extract_sql(date: str) -> str:
    """Reference SQL (DuckDB) of the cleaned batch of one extract date."""
    return (
        f"SELECT {snapshot_select(repr(date))} FROM "
        f"(SELECT DISTINCT * FROM case_reports WHERE extract_date = '{date}')"
    )


def clean_all_extracts_sql() -> str:
    """Reference SQL (DuckDB) of every extract cleaned under its own date."""
    return f"SELECT {snapshot_select('extract_date')} FROM (SELECT DISTINCT * FROM case_reports)"


def _dayfirst_select() -> str:
    out = []
    for f in S.LANDED_SCHEMA.fields:
        if f.name in S.TIMESTAMP_COLUMNS:
            out.append(
                f"CASE WHEN regexp_full_match({f.name}, "
                f"'{R.DAYFIRST_TEXT}') THEN try_strptime({f.name}, '%d/%m/%Y %H:%M:%S') END AS {f.name}"
            )
        else:
            out.append(f.name)
    return ", ".join(out)


CAST_DAYFIRST_TIMESTAMPS_SQL = (
    f"SELECT {_dayfirst_select()} FROM case_reports WHERE extract_date = '{DAYFIRST_DATES[0]}'"
)
