"""The daily case snapshot: from raw text records to the typed, dated table.

``clean_cases`` is one lazy projection after one de-duplicating aggregate:
no Python runs per row, so the whole batch stays inside Spark's generated
code. ``load_cases`` wraps it in the idempotent per-date replace.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep import schemas as S
from snapkeep import tables
from snapkeep.functions.casts import fail_if
from snapkeep.functions.dates import is_calendar_date, resolve_run_date, validate_date_text
from snapkeep.operators import validation
from snapkeep.operators.transforms import (
    conform,
    dedup_rows,
    drop_columns,
    stamp_process_date,
)
from snapkeep.operators.snapshots import partition_dates
from snapkeep.sources.rest import FetchError
from snapkeep.targets import jdbc, versions
from snapkeep.targets import table as parquet_table
from snapkeep.targets.table import EmptyBatchError


def extract_of(landed: DataFrame, extract_date: str) -> DataFrame:
    """The landed rows of one extract date (the filter reaches the Parquet scan)."""
    return landed.filter(F.col(S.EXTRACT_DATE) == F.lit(extract_date))


def clean_cases(
    raw: DataFrame,
    process_date: str | None = None,
    dedup: bool = True,
    timestamp_format: str | None = None,
    keep_source_identity: bool = False,
) -> DataFrame:
    """Turn raw case records into typed snapshot rows of one process date.

    Steps: remove exact repeated rows over every raw column (before the drop,
    so rows that differ only in a name column both stay), drop the three name
    columns, stamp the date, then conform to the snapshot schema: strict INT
    and TIMESTAMP_NTZ casts and the 50-byte text limits. Any malformed value
    fails the job. ``dedup=False`` keeps repeats, as the original load did.
    ``timestamp_format`` reads the timestamps in that datetime pattern.
    ``keep_source_identity`` adds ``source_row`` after the snapshot columns, a
    digest of the raw row that the cleaned row comes from.
    """
    date = resolve_run_date(process_date)
    batch = dedup_rows(raw) if dedup else raw
    identity = ["source_row"] if keep_source_identity else []
    if keep_source_identity:
        batch = batch.withColumn("source_row", F.sha2(F.to_json(F.struct(*batch.columns)), 256))
    batch = drop_columns(batch, S.DROPPED_COLUMNS)
    batch = stamp_process_date(batch, date)
    return conform(batch, S.SNAPSHOT_SCHEMA, S.SNAPSHOT_LIMITS, timestamp_format, passthrough=identity)


def clean_landed(raw: DataFrame, dedup: bool = True, date_column: str = S.EXTRACT_DATE) -> DataFrame:
    """``clean_cases`` for several extracts at once: each row's process date is
    its own extract date (which must be a real YYYY-MM-DD date).
    """
    batch = dedup_rows(raw) if dedup else raw
    batch = drop_columns(batch, S.DROPPED_COLUMNS)
    batch = batch.withColumn(
        S.PROCESS_DATE,
        fail_if(~is_calendar_date(date_column), f"{date_column} is not a YYYY-MM-DD date", F.col(date_column)),
    )
    return conform(batch, S.SNAPSHOT_SCHEMA, S.SNAPSHOT_LIMITS)


def gathered_by_date(batch: DataFrame) -> DataFrame:
    """The rows laid out for writing: each date's together, so that it fills few files.

    Adaptive execution sizes the tasks from what was shuffled: it splits a large date
    over several and lets small ones share one. Repeated rows must be removed before.
    """
    return batch.hint("rebalance", S.PROCESS_DATE)


def validate_extracts(raw: DataFrame, date_column: str = S.EXTRACT_DATE) -> DataFrame:
    """Per extract date: size, distinct rows, cast and length errors, ``loads``."""
    return validation.batch_summary(
        raw, S.INT_COLUMNS, S.TIMESTAMP_COLUMNS, S.TEXT_COLUMNS, S.TEXT_LIMIT_BYTES, group_by=date_column
    )


def _failure_reason(n_rows: int, n_cast_errors: int, n_length_errors: int) -> str:
    if n_rows == 0:
        return "empty extract"
    parts = []
    if n_cast_errors:
        parts.append(f"{n_cast_errors} rows with values the strict casts reject")
    if n_length_errors:
        parts.append(f"{n_length_errors} rows with text over {S.TEXT_LIMIT_BYTES} bytes")
    return "; ".join(parts)


_CHECKED = (S.INT_COLUMNS, S.TIMESTAMP_COLUMNS, S.TEXT_COLUMNS, S.TEXT_LIMIT_BYTES)
_FAULT = "_fault"


def _invalid(date: str | None) -> str | None:
    try:
        validate_date_text(date)
    except ValueError as exc:
        return str(exc)
    return None


def load_extract_dates(
    spark: SparkSession,
    raw: DataFrame,
    table: str | jdbc.JdbcTarget,
    dates: list[str] | None = None,
    date_column: str = S.EXTRACT_DATE,
    stored: bool = False,
) -> dict[str, str]:
    """Load several landed extracts, each under its own date, reading them once.

    All rows are cleaned and written aside in one pass, those at fault in folders of
    their own and without their values. The number of rows in each folder then shows
    which dates clean; these are published, and a failed date keeps its old rows.
    Rerunning gives the same table. Returns each date's outcome: ``loaded`` or the
    reason, in which rows that repeat count once.

    In a JDBC table each date is checked, then swapped in a transaction of its own.

    Pass ``stored=True`` for rows that are cheap to read again, as those of a stored table:
    they are counted and sampled first, so that loading them takes one shuffle instead of
    two and the memory of a task stays the same however many rows there are.
    """
    if dates is not None:
        raw = raw.filter(F.col(date_column).isin(list(dates)))
    if isinstance(table, jdbc.JdbcTarget):
        report = _load_dates_jdbc(spark, raw, table, date_column)
    else:
        report = _load_dates(spark, raw, table, date_column, stored)
    for date in dates or []:
        report.setdefault(date, "no extract")
    return report


def _load_dates(spark: SparkSession, raw: DataFrame, table: str, date_column: str, stored: bool) -> dict[str, str]:
    ensure_snapshot_table(spark, table)
    fault = F.when(is_calendar_date(date_column), validation.row_fault(*_CHECKED)).otherwise(-1)
    n_rows = raw.count() if stored else 0
    distinct = dedup_rows(raw, gather_by=[date_column, "id_de_caso"] if stored else [], n_rows=n_rows)
    judged = drop_columns(distinct.withColumn(_FAULT, fault), S.DROPPED_COLUMNS)
    values = [F.when(F.col(_FAULT) == 0, F.col(c)).alias(c) for c in S.SNAPSHOT_COLUMNS if c != S.PROCESS_DATE]
    date = F.nullif(F.col(date_column), F.lit("")).alias(S.PROCESS_DATE)
    batch = conform(judged.select(*values, date, _FAULT), S.SNAPSHOT_SCHEMA, passthrough=[_FAULT])
    batch = batch if stored else gathered_by_date(batch)
    with tables.read_in_parts(raw.sparkSession, n_rows):
        folder = versions.write_version(batch, table, sort_by=["id_de_caso"], and_by=_FAULT)

    counts: dict[str | None, dict[int, int]] = {}
    for (day, kind), rows in versions.written_rows(spark, table, folder, and_by=_FAULT).items():
        counts.setdefault(day, {})[kind] = rows
    report, clean = {}, {}
    for day, rows in counts.items():
        wrong = {flag: sum(n for kind, n in rows.items() if kind & flag) for flag in (validation.CAST_FAULT, validation.LENGTH_FAULT)}
        report[str(day)] = _invalid(day) or _failure_reason(sum(rows.values()), *wrong.values()) or "loaded"
        if report[str(day)] == "loaded":
            clean[day] = f"{folder}/{versions.partition_folder(S.PROCESS_DATE, day)}/{_FAULT}=0"
    versions.publish(spark, table, clean)
    return report


def extract_failures(raw: DataFrame, date_column: str = S.EXTRACT_DATE) -> dict[str | None, str | None]:
    """For each landed date the reason why its extract cannot be loaded, or None if it can."""
    found = validation.batch_errors(raw, *_CHECKED, group_by=date_column).collect()  # one row for each date
    return {
        r[date_column]: _invalid(r[date_column]) or _failure_reason(r["n_rows"], r["n_cast_errors"], r["n_length_errors"]) or None
        for r in found
    }


def _load_dates_jdbc(spark: SparkSession, raw: DataFrame, target: jdbc.JdbcTarget, date_column: str) -> dict[str, str]:
    report = {}
    for day, reason in extract_failures(raw, date_column).items():
        extract = raw.filter(F.col(date_column) == day)
        report[str(day)] = reason or outcome_of(lambda: load_cases_jdbc(spark, extract, target, day))
    return report


def ensure_snapshot_table(spark: SparkSession, table: str) -> bool:
    """Create the snapshot table, typed by its 19 columns, if it is absent."""
    return parquet_table.ensure_table(spark, table, S.SNAPSHOT_SCHEMA, S.PROCESS_DATE)


def load_cases(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    process_date: str | None = None,
    dedup: bool = True,
    allow_empty: bool = False,
    timestamp_format: str | None = None,
) -> int:
    """The daily job: clean one extract and reload its date in the snapshot table.

    The date is validated once; the table is created if absent; the cleaned
    rows replace the date's rows idempotently, and a failing or empty batch
    leaves the old snapshot. Returns the number of rows loaded.
    """
    date = resolve_run_date(process_date)
    ensure_snapshot_table(spark, table)
    batch = clean_cases(raw, date, dedup=dedup, timestamp_format=timestamp_format)
    return parquet_table.replace_snapshot(
        batch, table, date, allow_empty=allow_empty, sort_by=["id_de_caso"]
    )


_DATA_ERROR = re.compile(r"\[USER_RAISED_EXCEPTION\] ([^\n]*)|FetchError: ([^\n]*)")


def outcome_of(load: Callable[[], int]) -> str:
    """Run a load: ``loaded``, or the reason when its data or its source failed.

    Errors of another kind, such as a lost cluster or a full disk, say nothing
    about the date and are raised.
    """
    try:
        load()
    except EmptyBatchError:
        return "empty extract"
    except FetchError as exc:
        return str(exc)
    except Exception as exc:
        found = _DATA_ERROR.search(str(exc))
        if found is None:
            raise
        return (found[1] or found[2]).removesuffix(" SQLSTATE: P0001")
    return "loaded"


def load_missing_dates(spark: SparkSession, raw: DataFrame, table: str | jdbc.JdbcTarget) -> dict[str, str]:
    """Load only the landed extract dates the table does not hold yet.

    The held dates come from the table's partition metadata (from its rows, in
    a database); the landed dates from one small aggregate. Dates already
    present are never touched.
    """
    if isinstance(table, jdbc.JdbcTarget):
        ensure_snapshot_jdbc_table(spark, table)
        held = {r[0] for r in jdbc.read_jdbc(spark, table).select(S.PROCESS_DATE).distinct().collect()}
    else:
        ensure_snapshot_table(spark, table)
        held = {d for d in partition_dates(spark, table) if d is not None}
    landed_dates = [r[0] for r in raw.select(S.EXTRACT_DATE).distinct().collect()]
    missing = sorted(d for d in landed_dates if d not in held)
    if not missing:
        return {}
    return load_extract_dates(spark, raw, table, dates=missing, stored=True)


OUTCOME_SCHEMA = (
    "job string, dag_run_id bigint, process_date string, outcome string, n_rows bigint, error string, recorded_at timestamp"
)


def _record(
    runs: DataFrame, report: Mapping[str, str], table: str | jdbc.JdbcTarget, outcomes_table: str, job: str
) -> None:
    """Append one outcome for each row of ``runs`` (dag_run_id, process_date, valid).

    Rows are counted in the snapshot table, where a loaded date holds just its batch.
    """
    spark = runs.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {outcomes_table} ({OUTCOME_SCHEMA}) USING parquet")
    loaded = [d for d, r in report.items() if r == "loaded"]
    stored = jdbc.read_jdbc(spark, table) if isinstance(table, jdbc.JdbcTarget) else spark.table(table)
    held = stored.filter(F.col(S.PROCESS_DATE).isin(loaded)).groupBy(F.col(S.PROCESS_DATE).alias("_date"))
    reasons = spark.createDataFrame(list(report.items()), "_date string, _reason string")
    per_date = reasons.join(held.agg(F.count("*").alias("_rows")), "_date", "left")
    reason = F.col("_reason")
    outcome = (
        F.when(~F.col("valid"), "invalid_date")
        .when(reason == "loaded", "loaded")
        .when(reason == "no extract", "no_extract")
        .otherwise("batch_failed")
    )
    runs.join(per_date, F.col("process_date") == F.col("_date"), "left").select(
        F.lit(job).alias("job"),
        "dag_run_id",
        "process_date",
        outcome.alias("outcome"),
        # A loaded date without rows held an empty batch.
        F.when(outcome == "loaded", F.coalesce("_rows", F.lit(0))).alias("n_rows"),
        F.when(~F.col("valid"), "the requested process date is not a valid date").when(reason != "loaded", reason).alias("error"),
        F.current_timestamp().alias("recorded_at"),
    ).write.insertInto(outcomes_table)


def record_outcomes(
    spark: SparkSession,
    report: Mapping[str, str],
    table: str | jdbc.JdbcTarget,
    outcomes_table: str,
    job: str = "backfill",
) -> None:
    """Append the per-date report of a load into ``table`` to ``outcomes_table``."""
    dates = spark.createDataFrame([(None, d, True) for d in sorted(report)], "dag_run_id bigint, process_date string, valid boolean")
    _record(dates, report, table, outcomes_table, job)


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The last recorded outcome of each job, run and date."""
    last = F.max_by(F.struct("outcome", "n_rows", "error"), "recorded_at").alias("last")
    return outcomes.groupBy("job", "dag_run_id", "process_date").agg(last).select("job", "dag_run_id", "process_date", "last.*")


def replay_runs(
    spark: SparkSession,
    resolved: DataFrame,
    raw: DataFrame,
    table: str,
    outcomes_table: str | None = None,
) -> dict[str, str]:
    """Reload the date of every run with a valid resolved process date.

    ``resolved`` comes from ``operators.runs.resolve_process_dates``. Each
    distinct date is loaded once, whatever the number or order of runs; a
    date without an extract, or whose extract fails, keeps its rows.
    Returns each date's outcome; with ``outcomes_table`` each run's outcome
    (loaded, batch_failed, no_extract or invalid_date) is also appended there.
    """
    dates = sorted(
        r[0] for r in resolved.filter(F.col("valid")).select("process_date").distinct().collect()
    )
    ensure_snapshot_table(spark, table)
    report = load_extract_dates(spark, raw, table, dates=dates, stored=True) if dates else {}
    if outcomes_table is not None:
        _record(resolved, report, table, outcomes_table, "replay")
    return report


def reload_with_format(
    spark: SparkSession, raw: DataFrame, table: str, dates: list[str], timestamp_format: str
) -> dict[str, str]:
    """Reload extracts whose timestamps need an explicit datetime pattern.

    One idempotent replace per date; a date whose data still fails keeps its
    rows and is reported with the reason. Any other error is raised.
    """
    report = {}
    for date in dates:
        report[date] = outcome_of(
            lambda d=date: load_cases(spark, extract_of(raw, d), table, d, timestamp_format=timestamp_format)
        )
    return report


def ensure_snapshot_jdbc_table(spark: SparkSession, target: jdbc.JdbcTarget) -> bool:
    """Create the snapshot table over JDBC (text limits as declared) if absent."""
    return jdbc.ensure_jdbc_table(spark, target, S.SNAPSHOT_SCHEMA, S.SNAPSHOT_LIMITS)


def load_cases_jdbc(
    spark: SparkSession,
    raw: DataFrame,
    target: jdbc.JdbcTarget,
    process_date: str | None = None,
    dedup: bool = True,
    allow_empty: bool = False,
    timestamp_format: str | None = None,
) -> int:
    """The daily job with the snapshot table in a JDBC database.

    Same steps as ``load_cases``; the date is swapped in one transaction, so
    readers never see it half replaced and a failing batch changes nothing.
    A de-duplicated batch is staged with a digest of each raw row, so the
    move from staging can keep one row per distinct raw row: rows that a
    re-run write task staged twice are dropped, while cleaned rows that are
    equal only after the drop and the casts all stay.
    """
    date = resolve_run_date(process_date)
    ensure_snapshot_jdbc_table(spark, target)
    batch = clean_cases(raw, date, dedup=dedup, timestamp_format=timestamp_format, keep_source_identity=dedup)
    identity = [c for c in batch.columns if c not in S.SNAPSHOT_COLUMNS]
    return jdbc.replace_jdbc_date(
        batch, target, date, S.SNAPSHOT_LIMITS, allow_empty=allow_empty, distinct_rows=dedup,
        identity_columns=identity,
    )


def load_cases_into(
    spark: SparkSession, raw: DataFrame, target: str | jdbc.JdbcTarget, process_date: str | None = None, **options
) -> int:
    """The daily job into either kind of target: a catalog table's name or a JDBC table."""
    load = load_cases_jdbc if isinstance(target, jdbc.JdbcTarget) else load_cases
    return load(spark, raw, target, process_date, **options)
