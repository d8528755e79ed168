"""Statistics of the latest snapshot that raw counts would get wrong: fatality
between departments of different ages, and onset days whose reports are still to come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.operators.snapshots import latest_snapshot_of
from snapkeep.plans.snapshot_jobs import snapshot
from snapkeep.plans.sql_rules import calendar_date

#: Units of ``edad`` by code, as parts of a year.
AGE_UNITS = {"1": 1, "2": 12, "3": 365}
#: The last of the ten-year age bands, 80 or more.
OLDEST_BAND = 8


def standardised_fatality(rows: DataFrame) -> DataFrame:
    """Per department: deaths against those expected from the ages of its cases.

    The expected deaths apply the fatality of each ten-year age band over all
    departments. Rows without a usable age are left out, and a case that is repeated
    counts once. After that first count only one row for each department and band is left.
    """
    per_year = F.coalesce(*[F.when(F.col("unidad_medida") == unit, parts) for unit, parts in AGE_UNITS.items()])
    band = F.least(F.floor(F.col("edad") / per_year / 10), F.lit(OLDEST_BAND)).alias("band")
    death = F.coalesce(F.lower("recuperado") == "fallecido", F.lit(False)).alias("death")
    people = rows.filter(per_year.isNotNull() & (F.col("edad") >= 0)).select("id_de_caso", "departamento", band, death).distinct()
    groups = people.groupBy("departamento", "band").agg(F.count("*").alias("cases"), F.count_if("death").alias("deaths"))
    everywhere = Window.partitionBy("band")
    rate = F.sum("deaths").over(everywhere) / F.sum("cases").over(everywhere)
    totals = groups.withColumn("expected", F.col("cases") * rate).groupBy("departamento").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), F.sum("expected").alias("deaths_expected")
    )
    return totals.select(
        "departamento",
        "cases",
        "deaths",
        (F.col("deaths") / F.col("cases")).alias("fatality"),
        "deaths_expected",
        F.try_divide("deaths", "deaths_expected").alias("ratio"),
    )


def department_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """Which departments lose more cases than the ages of their cases explain."""
    return standardised_fatality(latest_snapshot_of(snapshot(spark, folder)))


def nowcast_onsets(rows: DataFrame) -> DataFrame:
    """Per department and onset day: cases reported so far, and those to expect in the end.

    How many cases are reported within so many days of their onset is estimated from all
    departments, each delay from the onset days old enough to show it. A case that was
    reported has a delay no longer than its onset's age, so both counts behind an estimate
    are running totals over single days, and no onset day is paired with a delay.
    """
    onset, report = F.to_date("fecha_inicio_sintomas"), F.to_date("fecha_reporte_web")
    people = rows.select("id_de_caso", "departamento", onset.alias("onset_day"), report.alias("report_day"))
    people = people.filter("report_day >= onset_day").distinct()
    groups = people.groupBy("departamento", "onset_day", "report_day").agg(F.count("*").alias("n"))
    groups = groups.withColumn("last", groups.agg(F.max("report_day")).scalar())
    age = F.datediff("last", "onset_day")
    both = F.explode(
        F.array(
            F.struct(F.datediff("report_day", "onset_day").alias("days"), F.col("n").alias("late"), F.lit(0).alias("old")),
            F.struct(age.alias("days"), F.lit(0).alias("late"), F.col("n").alias("old")),
        )
    )
    days = groups.select(both.alias("x")).groupBy("x.days").agg(F.sum("x.late").alias("late"), F.sum("x.old").alias("old"))
    in_order = Window.orderBy("days")  # one row for each number of days
    up_to, before = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.sum("late").over(up_to) - F.coalesce(F.sum("old").over(before), F.lit(0))
    in_time = days.withColumn("in_time", F.when(F.col("late") > 0, 1 - F.col("late") / seen).otherwise(1.0))
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    shares = in_time.select("days", F.coalesce(F.product("in_time").over(later), F.lit(1.0)).alias("share_reported"))
    reported = groups.groupBy("departamento", "onset_day", age.alias("days")).agg(F.sum("n").alias("cases_reported"))
    return reported.join(shares, "days").select(
        "departamento",
        "onset_day",
        "cases_reported",
        "share_reported",
        F.try_divide("cases_reported", "share_reported").alias("cases_expected"),
    )


def onset_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot's onset days, corrected for reports still to come."""
    return nowcast_onsets(latest_snapshot_of(snapshot(spark, folder)))


# ---- reference SQL (DuckDB) stating what the reports above return ----

_LATEST = f"""
v AS (SELECT * FROM case_snapshots WHERE {calendar_date('process_date')}),
s AS (SELECT * FROM v WHERE process_date = (SELECT max(process_date) FROM v))"""

DEPARTMENT_FATALITY_SQL = f"""
WITH {_LATEST},
y AS (SELECT *, CASE unidad_medida WHEN '1' THEN edad WHEN '2' THEN edad // 12 WHEN '3' THEN edad // 365 END AS years
      FROM s WHERE edad >= 0),
c AS (SELECT DISTINCT id_de_caso, departamento, least(years // 10, 8) AS band,
             coalesce(lower(recuperado) = 'fallecido', false) AS death
      FROM y WHERE years IS NOT NULL),
r AS (SELECT band, avg(death::INT) AS rate FROM c GROUP BY band),
t AS (SELECT departamento, count(*) AS cases, count(*) FILTER (WHERE death) AS deaths, sum(rate) AS expected
      FROM c JOIN r USING (band) GROUP BY departamento)
SELECT departamento, cases, deaths, deaths / cases AS fatality, expected AS deaths_expected,
       deaths / nullif(expected, 0) AS ratio
FROM t"""

ONSET_NOWCAST_SQL = f"""
WITH {_LATEST},
c AS (SELECT DISTINCT id_de_caso, departamento, fecha_inicio_sintomas::DATE AS onset_day, fecha_reporte_web::DATE AS report_day
      FROM s WHERE fecha_reporte_web::DATE >= fecha_inicio_sintomas::DATE),
d AS (SELECT *, report_day - onset_day AS delay, (SELECT max(report_day) FROM c) - onset_day AS age FROM c),
k AS (SELECT DISTINCT delay AS k FROM d),
g AS (SELECT k, count(*) FILTER (WHERE delay = k) / count(*) FILTER (WHERE delay <= k AND age >= k) AS g FROM k, d GROUP BY k),
a AS (SELECT age, coalesce((SELECT product(1 - g) FROM g WHERE k > age), 1) AS share FROM (SELECT DISTINCT age FROM d)),
n AS (SELECT departamento, onset_day, age, count(*) AS reported FROM d GROUP BY ALL)
SELECT departamento, onset_day, reported AS cases_reported, share AS share_reported, reported / nullif(share, 0) AS cases_expected
FROM n JOIN a USING (age)"""
