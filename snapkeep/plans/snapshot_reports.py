"""Reports that readers and keepers of the snapshot table ask for: the history
of each case, the epidemic curve, and whether stored dates match their extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep import schemas as S
from snapkeep import tables
from snapkeep.functions.dates import is_calendar_date
from snapkeep.operators import snapshots
from snapkeep.operators.validation import batch_errors
from snapkeep.plans.cases import clean_landed
from snapkeep.plans.extract_checks import EXTRACT_SUMMARY_SQL, snapshot_select
from snapkeep.plans.snapshot_jobs import snapshot
from snapkeep.plans.sql_rules import calendar_date
from snapkeep.workspace import fresh_database

CONTENT_COLUMNS = [c for c in S.SNAPSHOT_COLUMNS if c != S.PROCESS_DATE]


def case_versions(stored: DataFrame) -> DataFrame:
    """Each version of a case once for every unbroken run of snapshot dates that hold it.

    Rows shuffle once, by content, with repeats removed before the shuffle; a
    version carries at most one entry for each snapshot date. Rows without a valid
    date are left out.
    """
    valid = stored.filter(is_calendar_date(S.PROCESS_DATE))
    in_order = Window.orderBy(S.PROCESS_DATE)  # one row for each snapshot date
    dates = valid.select(S.PROCESS_DATE).distinct().select(
        S.PROCESS_DATE,
        F.row_number().over(in_order).alias("number"),
        F.lead(S.PROCESS_DATE).over(in_order).isNull().alias("latest"),
    )
    held = F.array_sort(F.collect_set(F.struct("number", S.PROCESS_DATE, "latest")))
    return (
        valid.join(F.broadcast(dates), S.PROCESS_DATE)  # at most one row for each calendar day
        .groupBy(*CONTENT_COLUMNS)
        .agg(held.alias("held"))
        .select(*CONTENT_COLUMNS, F.posexplode("held").alias("place", "date"))
        .groupBy(*CONTENT_COLUMNS, (F.col("date.number") - F.col("place")).alias("run"))
        .agg(
            F.min(f"date.{S.PROCESS_DATE}").alias("valid_from"),
            F.max(f"date.{S.PROCESS_DATE}").alias("valid_to"),
            F.count("*").alias("n_snapshots"),
            F.bool_or("date.latest").alias("is_current"),
        )
        .drop("run")
    )


def case_history(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshots condensed into a stored history table, read back."""
    table = f"{fresh_database(spark, 'history')}.case_history"
    case_versions(snapshot(spark, folder)).write.format("parquet").saveAsTable(table)
    return spark.table(table)


def case_curve(rows: DataFrame, place: str = "ciudad_municipio") -> DataFrame:
    """New cases per place and report day, with totals of seven days and since the start.

    A case counts once for each place and day. Windows run over days, not rows, so
    each place has at most one row for each day.
    """
    daily = (
        rows.filter("fecha_reporte_web IS NOT NULL")
        .groupBy(place, F.to_date("fecha_reporte_web").alias("report_day"))
        .agg(F.count_distinct("id_de_caso").alias("new_cases"))
    )
    by_day = Window.partitionBy(place).orderBy(F.unix_date("report_day"))
    return daily.select(
        place,
        "report_day",
        "new_cases",
        F.sum("new_cases").over(by_day.rangeBetween(-6, 0)).alias("cases_7d"),
        F.sum("new_cases").over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("cases_total"),
    )


def municipality_case_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The epidemic curve of each municipality, from the latest snapshot."""
    return case_curve(snapshots.latest_snapshot_of(snapshot(spark, folder)))


def reconcile(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per date: stored rows against the rows that its landed extract should have given.

    Expected and stored rows are counted together by their content, so neither side
    is joined and repeats shrink before the shuffle. ``status`` tells whether the date
    has no extract, an extract that does not clean, no stored rows, or rows that are
    equal or differ.
    """
    judged = batch_errors(landed, S.INT_COLUMNS, S.TIMESTAMP_COLUMNS, S.TEXT_COLUMNS, S.TEXT_LIMIT_BYTES).select(
        F.col(S.EXTRACT_DATE).alias(S.PROCESS_DATE), (F.col("loads") & is_calendar_date(S.EXTRACT_DATE)).alias("cleans")
    )
    verdicts = [(r[0], r[1]) for r in judged.collect()]  # one row for each extract
    good = [date for date, cleans in verdicts if cleans]
    expected = clean_landed(landed.filter(F.col(S.EXTRACT_DATE).isin(good))).select(*S.SNAPSHOT_COLUMNS)
    both = expected.withColumn("due", F.lit(1)).unionByName(stored.select(*S.SNAPSHOT_COLUMNS, F.lit(0).alias("due")))
    counts = both.groupBy(*S.SNAPSHOT_COLUMNS).agg(F.sum("due").alias("due"), F.sum(1 - F.col("due")).alias("held"))
    none = F.lit(0).cast("long")
    extracts = landed.sparkSession.createDataFrame(verdicts, f"{S.PROCESS_DATE} string, cleans boolean")
    facts = counts.select(S.PROCESS_DATE, "due", "held", F.lit(None).cast("boolean").alias("cleans")).unionByName(
        extracts.select(S.PROCESS_DATE, none.alias("due"), none.alias("held"), "cleans")
    )
    total = facts.groupBy(S.PROCESS_DATE).agg(
        F.bool_or("cleans").alias("cleans"),
        F.sum("due").alias("n_expected"),
        F.sum("held").alias("n_stored"),
        F.sum(F.greatest(F.col("due") - F.col("held"), none)).alias("n_missing"),
        F.sum(F.greatest(F.col("held") - F.col("due"), none)).alias("n_surplus"),
    )
    known = F.coalesce("cleans", F.lit(True))
    return total.select(
        S.PROCESS_DATE,
        F.when(F.col("cleans").isNull(), "no_extract")
        .when(~F.col("cleans"), "batch_failed")
        .when(F.col("n_stored") == 0, "not_loaded")
        .when(F.col("n_missing") + F.col("n_surplus") == 0, "equal")
        .otherwise("differs")
        .alias("status"),
        F.when(known, F.col("n_expected")).alias("n_expected"),
        "n_stored",
        F.when(known, F.col("n_missing")).alias("n_missing"),
        F.when(known, F.col("n_surplus")).alias("n_surplus"),
    )


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored dates match their extracts, and which need a reload."""
    return reconcile(tables.read(spark, folder, "case_reports"), snapshot(spark, folder))


# ---- reference SQL (DuckDB) stating what the reports above return ----

_CONTENT = ", ".join(CONTENT_COLUMNS)


def history_sql(snapshots: str) -> str:
    return f"""
WITH v AS (SELECT DISTINCT {_CONTENT}, process_date FROM {snapshots} WHERE {calendar_date('process_date')}),
n AS (SELECT *, dense_rank() OVER (ORDER BY process_date) AS number FROM v),
r AS (SELECT *, number - row_number() OVER (PARTITION BY {_CONTENT} ORDER BY number) AS run FROM n)
SELECT {_CONTENT}, min(process_date) AS valid_from, max(process_date) AS valid_to, count(*) AS n_snapshots,
       max(process_date) = (SELECT max(process_date) FROM v) AS is_current
FROM r GROUP BY {_CONTENT}, run"""


CASE_HISTORY_SQL = history_sql("case_snapshots")

_ALL = ", ".join(S.SNAPSHOT_COLUMNS)

SNAPSHOT_RECONCILIATION_SQL = f"""
WITH j AS (SELECT extract_date AS d, loads AND {calendar_date('extract_date')} AS cleans FROM ({EXTRACT_SUMMARY_SQL})),
e AS (SELECT {snapshot_select('extract_date')} FROM
      (SELECT DISTINCT * FROM case_reports WHERE extract_date IN (SELECT d FROM j WHERE cleans))),
s AS (SELECT {_ALL} FROM case_snapshots),
c AS (SELECT process_date AS d, 1 AS e, 0 AS s, 0 AS m, 0 AS x FROM e UNION ALL SELECT process_date, 0, 1, 0, 0 FROM s
      UNION ALL SELECT process_date, 0, 0, 1, 0 FROM (SELECT {_ALL} FROM e EXCEPT ALL SELECT {_ALL} FROM s)
      UNION ALL SELECT process_date, 0, 0, 0, 1 FROM (SELECT {_ALL} FROM s EXCEPT ALL SELECT {_ALL} FROM e)
      UNION ALL SELECT d, 0, 0, 0, 0 FROM j),
t AS (SELECT d, sum(e)::BIGINT AS e, sum(s)::BIGINT AS s, sum(m)::BIGINT AS m, sum(x)::BIGINT AS x FROM c GROUP BY d)
SELECT t.d AS process_date,
       CASE WHEN cleans IS NULL THEN 'no_extract' WHEN NOT cleans THEN 'batch_failed' WHEN s = 0 THEN 'not_loaded'
            WHEN m + x = 0 THEN 'equal' ELSE 'differs' END AS status,
       CASE WHEN coalesce(cleans, true) THEN e END AS n_expected, s AS n_stored,
       CASE WHEN coalesce(cleans, true) THEN m END AS n_missing, CASE WHEN coalesce(cleans, true) THEN x END AS n_surplus
FROM t LEFT JOIN j ON t.d = j.d"""

MUNICIPALITY_CASE_CURVE_SQL = f"""
WITH v AS (SELECT * FROM case_snapshots WHERE {calendar_date('process_date')}),
d AS (SELECT ciudad_municipio, CAST(fecha_reporte_web AS DATE) AS report_day, count(DISTINCT id_de_caso) AS new_cases
      FROM v WHERE process_date = (SELECT max(process_date) FROM v) AND fecha_reporte_web IS NOT NULL GROUP BY ALL)
SELECT a.ciudad_municipio, a.report_day, a.new_cases,
       CAST(sum(b.new_cases) FILTER (WHERE b.report_day > a.report_day - 7) AS BIGINT) AS cases_7d,
       CAST(sum(b.new_cases) AS BIGINT) AS cases_total
FROM d a JOIN d b ON a.ciudad_municipio IS NOT DISTINCT FROM b.ciudad_municipio AND b.report_day <= a.report_day
GROUP BY ALL"""
