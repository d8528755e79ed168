"""Jobs over the snapshot table (``case_snapshots``) and small loads into
fresh targets: audits, the clustered layout, the literal load and the
generic job on the task log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep import schemas as S
from snapkeep import tables
from snapkeep.operators import snapshots, transforms
from snapkeep.plans import etl
from snapkeep.plans.cases import extract_of, load_cases
from snapkeep.plans.extract_checks import CONFORM_DAILY_EXTRACT_SQL, DAILY_DATE
from snapkeep.targets import table as parquet_table
from snapkeep.workspace import fresh_database


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "case_snapshots").select(*S.SNAPSHOT_COLUMNS)


def snapshot_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per process date: rows, cases, repeated rows and date validity."""
    return snapshots.partition_listing(snapshot(spark, folder))


def snapshot_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored more than once, with their number of copies."""
    return snapshots.duplicate_rows(snapshot(spark, folder))


def unloaded_extract_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed extract dates with no snapshot yet, with their landed row counts."""
    return snapshots.missing_dates(tables.read(spark, folder, "case_reports"), snapshot(spark, folder))


def snapshot_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: cases new, gone, changed and unchanged since the date before."""
    return snapshots.snapshot_changes(snapshot(spark, folder))


def department_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date and department: rows, cases, deaths, recoveries, active and hospital cases."""
    return snapshots.daily_summary(snapshot(spark, folder))


def write_clustered(df: DataFrame, table: str, sort_by: str = "id_de_caso", partition_by: str = S.PROCESS_DATE) -> None:
    """Store ``df`` in a table partitioned by date, files sorted by ``sort_by``.

    Rows are dealt out by ranges of (date, key, row), so even one huge date or one hot
    key spans many tasks; equal rows travel as one with a count, and are written out by
    several tasks if there are very many. Each task sorts its rows, so every file is
    ordered by date, then key. The table is created if absent, and takes daily loads.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    ranges = transforms.packed_copies(df).repartitionByRange(parts, partition_by, sort_by, row_hash, "_from")
    parquet_table.ensure_table(spark, table, df.schema, partition_by)
    parquet_table.overwrite_dates(transforms.unpacked_copies(ranges), table, sort_by=[sort_by])


def clustered_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot stored co-located by date and sorted by case, read back."""
    table = f"{fresh_database(spark, 'clustered')}.case_snapshots"
    write_clustered(snapshot(spark, folder), table)
    return spark.table(table).select(*S.SNAPSHOT_COLUMNS)


def literal_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The daily load without removing repeats, into a fresh table, read back."""
    table = f"{fresh_database(spark, 'literal')}.case_snapshots"
    raw = extract_of(tables.read(spark, folder, "case_reports"), DAILY_DATE)
    load_cases(spark, raw, table, DAILY_DATE, dedup=False)
    return parquet_table.read_table(spark, table)


def task_log_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The generic job on the task log: de-duplicate, drop hostname, stamp, replace."""
    table = f"{fresh_database(spark, 'task_log')}.task_log_snapshots"
    etl.run_etl(
        spark,
        tables.read(spark, folder, "task_runs"),
        [transforms.dedup_rows, lambda df: transforms.drop_columns(df, ["hostname"])],
        table,
        DAILY_DATE,
    )
    return parquet_table.read_table(spark, table)


# ---- reference SQL (DuckDB) stating what the jobs above return ----

_SNAPSHOT_COLS = ", ".join(S.SNAPSHOT_COLUMNS)

SNAPSHOT_PARTITIONS_SQL = f"""
WITH d AS (SELECT {_SNAPSHOT_COLS}, count(*) AS copies FROM case_snapshots GROUP BY ALL)
SELECT process_date, sum(copies)::BIGINT AS n_rows, count(DISTINCT id_de_caso) AS n_cases,
       (sum(copies) - count(*))::BIGINT AS n_repeats,
       coalesce(regexp_full_match(process_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND TRY_CAST(process_date AS DATE) IS NOT NULL, false) AS valid
FROM d GROUP BY process_date"""

SNAPSHOT_REPEATS_SQL = f"""
SELECT {_SNAPSHOT_COLS}, count(*) AS n_copies FROM case_snapshots GROUP BY ALL HAVING count(*) > 1"""

UNLOADED_EXTRACT_DATES_SQL = """
SELECT extract_date, count(*) AS n_rows FROM case_reports
WHERE extract_date NOT IN (SELECT process_date FROM case_snapshots WHERE process_date IS NOT NULL)
GROUP BY extract_date"""

CLUSTERED_SNAPSHOT_SQL = f"SELECT {_SNAPSHOT_COLS} FROM case_snapshots"

TASK_LOG_SNAPSHOT_SQL = f"""
SELECT DISTINCT task_run_id, dag_run_id, dag_id, task_id, try_number, state, start_date, end_date, updated_at,
       '{DAILY_DATE}' AS process_date
FROM (SELECT DISTINCT * FROM task_runs)"""


# Without de-duplication the loaded rows are the conformed extract.
LITERAL_DAILY_LOAD_SQL = CONFORM_DAILY_EXTRACT_SQL

_CONTENT = ", ".join(c for c in S.SNAPSHOT_COLUMNS if c != "process_date")

SNAPSHOT_DAY_OVER_DAY_SQL = f"""
WITH v AS (SELECT * FROM case_snapshots WHERE id_de_caso IS NOT NULL
           AND regexp_full_match(process_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           AND TRY_CAST(process_date AS DATE) IS NOT NULL),
k AS (SELECT process_date, id_de_caso,
             string_agg(DISTINCT md5(CAST(({_CONTENT}) AS VARCHAR)), ',' ORDER BY md5(CAST(({_CONTENT}) AS VARCHAR))) AS content
      FROM v GROUP BY process_date, id_de_caso),
d AS (SELECT process_date, lead(process_date) OVER (ORDER BY process_date) AS nxt,
             lag(process_date) OVER (ORDER BY process_date) AS prv FROM (SELECT DISTINCT process_date FROM v)),
cur AS (SELECT process_date AS dt, id_de_caso, content AS now FROM k),
prev AS (SELECT d.nxt AS dt, k.id_de_caso, k.content AS before FROM k JOIN d USING (process_date) WHERE d.nxt IS NOT NULL),
c AS (SELECT coalesce(cur.dt, prev.dt) AS dt, now, before FROM cur FULL OUTER JOIN prev
      ON cur.dt = prev.dt AND cur.id_de_caso = prev.id_de_caso)
SELECT c.dt AS process_date, d.prv AS previous_date,
       count(*) FILTER (WHERE before IS NULL) AS n_new, count(*) FILTER (WHERE now IS NULL) AS n_gone,
       count(*) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL AND now <> before) AS n_changed,
       count(*) FILTER (WHERE now = before) AS n_unchanged
FROM c JOIN d ON c.dt = d.process_date WHERE d.prv IS NOT NULL GROUP BY c.dt, d.prv"""

DEPARTMENT_DAILY_SUMMARY_SQL = """
SELECT process_date, departamento, count(*) AS n_rows, count(DISTINCT id_de_caso) AS n_cases,
       count(*) FILTER (WHERE lower(trim(recuperado)) = 'fallecido') AS n_deceased,
       count(*) FILTER (WHERE lower(trim(recuperado)) = 'recuperado') AS n_recovered,
       count(*) FILTER (WHERE lower(trim(recuperado)) = 'activo') AS n_active,
       count(*) FILTER (WHERE lower(trim(ubicacion)) = 'hospital') AS n_in_hospital
FROM case_snapshots
WHERE regexp_full_match(process_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(process_date AS DATE) IS NOT NULL
GROUP BY process_date, departamento"""
