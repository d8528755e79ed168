"""Jobs over the page log of the case API (``case_pages``).

The log records every HTTP request of every paged read; these jobs decide
which reads completed, turn their bodies into records, report schema drift,
and land or load the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep import schemas as S
from snapkeep import tables
from snapkeep.plans.cases import load_extract_dates, record_outcomes
from snapkeep.plans.extract_checks import EXTRACT_SUMMARY_SQL, clean_all_extracts_sql
from snapkeep.sources import json_records, pages
from snapkeep.targets import table as parquet_table
from snapkeep.targets.jdbc import JdbcTarget
from snapkeep.targets.versions import sql_text
from snapkeep.workspace import cut_lineage, fresh_database


def page_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "case_pages")


def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per paged read: pages, records, first failure, completeness."""
    return pages.fetch_outcomes(page_log(spark, folder))


def chosen_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint and extract date, the fetch whose records count (or none)."""
    return pages.chosen_fetches(pages.fetch_outcomes(page_log(spark, folder)))


def api_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of every chosen fetch, with the 21 declared source fields."""
    return pages.chosen_records(page_log(spark, folder), S.SOURCE_FIELDS)


def page_records_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every status-200 page with the declared source fields."""
    ok = pages.ok_pages(page_log(spark, folder))
    return json_records.explode_records(ok, S.SOURCE_FIELDS, keep=("page_id",)).withColumn(
        "position", F.col("position").cast("int")
    )


def page_records_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every status-200 page; the columns are the keys found, sorted.

    A body that is not a JSON array of objects, NULL included, fails the scan.
    """
    ok = pages.ok_pages(page_log(spark, folder))
    fields = json_records.infer_fields(ok)
    return json_records.explode_records(ok, fields, keep=("page_id",)).withColumn(
        "position", F.col("position").cast("int")
    )


def api_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys the API added and fields it stopped sending, per endpoint and date."""
    return pages.schema_drift(page_log(spark, folder), S.SOURCE_FIELDS)


def complete_dates(chosen: DataFrame) -> DataFrame:
    """Extract dates for which every endpoint that was fetched has a chosen fetch."""
    return (
        chosen.groupBy("extract_date")
        .agg(F.count_if(F.col("chosen_fetch_id").isNull()).alias("_failed"))
        .filter(F.col("_failed") == 0)
        .select("extract_date")
    )


LANDING_SCHEMA_COLUMNS = S.SOURCE_FIELDS + ["endpoint", "extract_date"]


def land_records(spark: SparkSession, log: DataFrame, table: str) -> dict[tuple[str, str], str]:
    """Land the chosen records in a raw table partitioned by extract date and endpoint.

    Each (extract date, endpoint) partition is replaced idempotently; a
    complete fetch without records leaves none. Pairs without a complete fetch
    keep what they held and are reported as failed.
    """
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{c}` string" for c in LANDING_SCHEMA_COLUMNS)
        spark.sql(
            f"CREATE TABLE {table} ({cols}) USING parquet "
            "OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (extract_date, endpoint)"
        )
    outcomes = cut_lineage(pages.fetch_outcomes(log))
    records = pages.chosen_records(log, S.SOURCE_FIELDS, pages.chosen_fetches(outcomes))
    records.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    report = {}
    sizes = outcomes.select(F.col("fetch_id").alias("chosen_fetch_id"), "n_records")
    for row in pages.chosen_fetches(outcomes).join(sizes, "chosen_fetch_id", "left").collect():
        pair = (row["extract_date"], row["endpoint"])
        report[pair] = "landed" if row["chosen_fetch_id"] is not None else "no complete fetch"
        if row["n_records"] == 0:
            spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS PARTITION (extract_date = {sql_text(pair[0])}, "
                f"endpoint = {sql_text(pair[1])})"
            )
    return report


def land_api_records(spark: SparkSession, folder: str) -> DataFrame:
    """Land the API's records in a fresh raw table and read it back."""
    table = f"{fresh_database(spark, 'landing')}.case_landing"
    land_records(spark, page_log(spark, folder), table)
    return spark.table(table).select(*LANDING_SCHEMA_COLUMNS)


def load_from_api(spark: SparkSession, log: DataFrame, table: str | JdbcTarget) -> dict[str, str]:
    """Clean and load every extract date that every endpoint read completely.

    Returns each date's outcome; a date with an endpoint lacking a complete
    fetch is reported and loads nothing.
    """
    chosen = cut_lineage(pages.chosen_fetches(pages.fetch_outcomes(log)))
    records = pages.chosen_records(log, S.SOURCE_FIELDS, chosen)
    complete = complete_dates(chosen)
    landed = records.join(complete, "extract_date", "left_semi").select(*S.SOURCE_FIELDS, "extract_date")
    if isinstance(table, JdbcTarget):
        landed = cut_lineage(landed)  # read again for each date
    report = load_extract_dates(spark, landed, table)
    fetched = chosen.select("extract_date").distinct().join(complete.withColumn("complete", F.lit(True)), "extract_date", "left")
    for row in fetched.collect():
        report.setdefault(row[0], "empty extract" if row["complete"] else "an endpoint has no complete fetch")
    return report


def case_api_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the API's complete reads into a fresh snapshot table and read it back."""
    table = f"{fresh_database(spark, 'api_load')}.case_snapshots"
    report = load_from_api(spark, page_log(spark, folder), table)
    record_outcomes(spark, report, table, f"{table}_outcomes", job="api load")
    return parquet_table.read_table(spark, table)


# ---- reference SQL (DuckDB) stating what the jobs above return ----

_FIELDS_TEXT = ", ".join(f"rec ->> '{f}' AS {f}" for f in S.SOURCE_FIELDS)

_PAGE_FACTS = """
p AS (SELECT DISTINCT * FROM case_pages),
f AS (SELECT page_id, fetch_id, endpoint, extract_date, attempt, page_offset, page_limit, status, fetched_at,
             CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                  THEN json_array_length(body) END AS n_records
      FROM p)"""

FETCH_SUMMARY_SQL = f"""
WITH {_PAGE_FACTS},
o AS (
  SELECT fetch_id, any_value(endpoint) AS endpoint, any_value(extract_date) AS extract_date,
         any_value(attempt) AS attempt, count(*) AS n_pages,
         coalesce(sum(n_records) FILTER (WHERE status = 200), 0)::BIGINT AS n_records,
         min(fetched_at) AS first_fetched_at,
         min_by(status, page_offset) FILTER (WHERE status <> 200) AS failed_status,
         coalesce(bool_and(status = 200 AND n_records IS NOT NULL)
           AND min(page_offset) = 0 AND count(DISTINCT page_offset) = count(*)
           AND bool_and(page_offset % page_limit = 0) AND count(DISTINCT page_limit) = 1
           AND max(page_limit) > 0 AND max(page_offset) = (count(*) - 1) * max(page_limit)
           AND count(*) FILTER (WHERE n_records = 0) = 1 AND max_by(n_records, page_offset) = 0, false) AS complete
  FROM f GROUP BY fetch_id)
SELECT fetch_id, endpoint, extract_date, attempt, n_pages, n_records, first_fetched_at,
       failed_status::INTEGER AS failed_status, complete FROM o"""

CHOSEN_FETCH_SQL = f"""
WITH o AS ({FETCH_SUMMARY_SQL})
SELECT endpoint, extract_date, count(*) AS n_fetches, count(*) FILTER (WHERE complete) AS n_complete,
       max_by(fetch_id, (first_fetched_at, fetch_id)) FILTER (WHERE complete) AS chosen_fetch_id
FROM o GROUP BY endpoint, extract_date"""

API_RECORDS_SQL = f"""
WITH c AS ({CHOSEN_FETCH_SQL}),
pg AS (SELECT DISTINCT * FROM case_pages WHERE fetch_id IN (SELECT chosen_fetch_id FROM c)),
r AS (SELECT endpoint, extract_date, fetch_id, page_offset,
             unnest(CAST(json(body) AS JSON[])) AS rec,
             generate_subscripts(CAST(json(body) AS JSON[]), 1) - 1 AS idx
      FROM pg)
SELECT endpoint, extract_date, fetch_id, page_offset + idx AS position, {_FIELDS_TEXT} FROM r"""

_OK_PAGE_RECORDS = """
pg AS (SELECT DISTINCT * FROM case_pages WHERE status = 200),
r AS (SELECT page_id, endpoint, extract_date, unnest(CAST(json(body) AS JSON[])) AS rec,
             generate_subscripts(CAST(json(body) AS JSON[]), 1) - 1 AS idx FROM pg)"""

PAGE_RECORDS_DECLARED_SQL = f"""
WITH {_OK_PAGE_RECORDS}
SELECT page_id, CAST(idx AS INTEGER) AS position, {_FIELDS_TEXT} FROM r"""

API_SCHEMA_DRIFT_SQL = f"""
WITH {_OK_PAGE_RECORDS},
k AS (SELECT endpoint, extract_date, count(*) AS n_records,
             list_distinct(flatten(list(json_keys(rec)))) AS seen FROM r GROUP BY endpoint, extract_date)
SELECT endpoint, extract_date, n_records,
       list_sort(list_filter(seen, lambda x: NOT list_contains({S.SOURCE_FIELDS!r}, x))) AS extra_keys,
       list_sort(list_filter({S.SOURCE_FIELDS!r}, lambda x: NOT list_contains(seen, x))) AS missing_keys
FROM k"""

LAND_API_RECORDS_SQL = f"SELECT {', '.join(LANDING_SCHEMA_COLUMNS)} FROM ({API_RECORDS_SQL})"


def _api_load_sql() -> str:
    landed = (
        f"SELECT {', '.join(S.SOURCE_FIELDS)}, extract_date FROM ({API_RECORDS_SQL}) "
        f"WHERE extract_date IN (SELECT extract_date FROM ({CHOSEN_FETCH_SQL}) GROUP BY extract_date "
        "HAVING count(*) FILTER (WHERE chosen_fetch_id IS NULL) = 0)"
    )
    return (
        f"WITH case_reports AS ({landed}) SELECT * FROM ({clean_all_extracts_sql()}) "
        f"WHERE process_date IN (SELECT extract_date FROM ({EXTRACT_SUMMARY_SQL}) WHERE loads)"
    )


CASE_API_LOAD_SQL = _api_load_sql()

_INFERRED_FIELDS = sorted(S.SOURCE_FIELDS + ["fecha_actualizacion"])

# With the tables as given, inference finds the 21 fields and one added key.
PAGE_RECORDS_INFERRED_SQL = f"""
WITH {_OK_PAGE_RECORDS}
SELECT page_id, CAST(idx AS INTEGER) AS position, {', '.join(f"rec ->> '{f}' AS {f}" for f in _INFERRED_FIELDS)}
FROM r"""

RECORDED_API_READ_SQL = f"SELECT endpoint, extract_date, {', '.join(S.SOURCE_FIELDS)} FROM ({API_RECORDS_SQL})"
