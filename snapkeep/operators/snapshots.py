"""Reads and audits of the date-partitioned snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.functions.dates import DATE_TEXT_PATTERN, is_calendar_date, validate_date_text

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_date(df: DataFrame, process_date: str, column: str = "process_date") -> DataFrame:
    """Rows whose date equals ``process_date`` exactly, repeats kept.

    On a partitioned table the equality prunes to that one partition.
    """
    return df.filter(F.col(column) == F.lit(process_date))


def partition_dates(spark: SparkSession, table: str, column: str = "process_date") -> list[str | None]:
    """The table's partition values, from the catalog (no data is read)."""
    out: list[str | None] = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for part in row[0].split("/"):
            name, _, value = part.partition("=")
            if name == column:
                out.append(None if value == _NULL_PARTITION else value)
    return out


def latest_valid_date(dates: list[str | None]) -> str | None:
    """The greatest value that is exactly a real YYYY-MM-DD date."""
    valid = []
    for d in dates:
        try:
            valid.append(validate_date_text(d))
        except ValueError:
            pass
    return max(valid) if valid else None


def latest_snapshot(spark: SparkSession, table: str, column: str = "process_date") -> DataFrame:
    """The rows of the most recent valid date of a partitioned table.

    The date is chosen from partition metadata, then only its partition is
    read. A table without a valid date gives no rows.
    """
    latest = latest_valid_date(partition_dates(spark, table, column))
    rows = spark.table(table)
    if latest is None:
        return rows.limit(0)
    return read_date(rows, latest, column)


def latest_snapshot_of(df: DataFrame, column: str = "process_date") -> DataFrame:
    """``latest_snapshot`` for any DataFrame, choosing the date with an aggregate."""
    latest = df.filter(is_calendar_date(column)).agg(F.max(column).alias("_latest"))
    return df.join(latest, F.col(column) == F.col("_latest"), "left_semi")


def partition_listing(df: DataFrame, key: str = "id_de_caso", column: str = "process_date") -> DataFrame:
    """Per date (NULL as its own row): rows, distinct keys, repeated rows, validity.

    ``n_repeats`` is the number of rows minus the number of distinct rows.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(column)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count_distinct(key).alias("n_cases"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .select(
            column,
            "n_rows",
            "n_cases",
            (F.col("n_rows") - F.col("_distinct")).alias("n_repeats"),
            is_calendar_date(column).alias("valid"),
        )
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with ``n_copies``."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def missing_dates(
    landed: DataFrame,
    snapshot: DataFrame,
    extract_column: str = "extract_date",
    column: str = "process_date",
) -> DataFrame:
    """Landed extract dates that the snapshot does not hold, with their row counts.

    A date matches only an equal, non-null process date. Both sides are
    reduced to one row per date before the anti join.
    """
    counts = landed.groupBy(extract_column).agg(F.count(F.lit(1)).alias("n_rows"))
    held = snapshot.select(F.col(column).alias("_held")).filter(F.col("_held").isNotNull()).distinct()
    return counts.join(held, F.col(extract_column) == F.col("_held"), "left_anti")


__all__ = [
    "DATE_TEXT_PATTERN",
    "duplicate_rows",
    "latest_snapshot",
    "latest_snapshot_of",
    "latest_valid_date",
    "missing_dates",
    "partition_dates",
    "partition_listing",
    "daily_summary",
    "read_date",
    "snapshot_changes",
]


def daily_summary(df: DataFrame, by: str = "departamento", column: str = "process_date") -> DataFrame:
    """Per valid snapshot date and ``by``: rows, distinct cases, and cases by outcome.

    Outcomes are compared without regard to case or surrounding blanks
    (``Fallecido`` and ``fallecido`` are one outcome). One aggregate with a
    map-side partial step, so a group holding most rows (one large
    department) is collapsed before the shuffle; the distinct-case count is
    planned by Spark as a two-step aggregate on (date, group, case).
    """
    outcome = F.lower(F.trim(F.col("recuperado")))
    place = F.lower(F.trim(F.col("ubicacion")))
    return (
        df.filter(is_calendar_date(column))
        .groupBy(column, by)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id_de_caso").alias("n_cases"),
            F.count_if(outcome == "fallecido").alias("n_deceased"),
            F.count_if(outcome == "recuperado").alias("n_recovered"),
            F.count_if(outcome == "activo").alias("n_active"),
            F.count_if(place == "hospital").alias("n_in_hospital"),
        )
    )


def snapshot_changes(df: DataFrame, key: str = "id_de_caso", column: str = "process_date") -> DataFrame:
    """Per valid date and the valid date before it: new, gone, changed and unchanged keys.

    A key's content in one snapshot is the set of its distinct rows (all
    columns but the date). Every row of a date is also relabelled with the
    next valid date, through a map of the (few) valid dates; the two sides
    are unioned and compared with two aggregates, (date, key, content) then
    (date, key), both with map-side partial steps. No rows of a key are
    collected or paired, so a key with very many rows or versions stays
    spread over tasks. The first valid date has no previous one and gives no
    row; NULL and malformed dates are ignored.
    """
    valid = df.filter(is_calendar_date(column) & F.col(key).isNotNull())
    content = [c for c in df.columns if c not in (column, key)]
    dates = sorted(r[0] for r in valid.select(column).distinct().collect())
    if len(dates) < 2:
        return df.sparkSession.createDataFrame(
            [], f"{column} string, previous_date string, n_new long, n_gone long, n_changed long, n_unchanged long"
        )
    following = F.create_map(*[x for a, b in zip(dates, dates[1:]) for x in (F.lit(a), F.lit(b))])
    now = valid.select(F.col(column).alias("_date"), key, *content, F.lit(1).alias("_now"), F.lit(0).alias("_before"))
    before = valid.select(
        following[F.col(column)].alias("_date"), key, *content, F.lit(0).alias("_now"), F.lit(1).alias("_before")
    ).filter(F.col("_date").isNotNull())
    per_row = now.unionByName(before).groupBy("_date", key, *content).agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before")
    )
    per_key = per_row.groupBy("_date", key).agg(
        F.max("_now").alias("_now"),
        F.max("_before").alias("_before"),
        F.count_if(F.col("_now") != F.col("_before")).alias("_unmatched"),
    )
    previous = F.create_map(*[x for a, b in zip(dates[1:], dates) for x in (F.lit(a), F.lit(b))])
    both = (F.col("_now") == 1) & (F.col("_before") == 1)
    return (
        per_key.filter(F.col("_date") != F.lit(dates[0]))
        .groupBy("_date")
        .agg(
            F.count_if(F.col("_before") == 0).alias("n_new"),
            F.count_if(F.col("_now") == 0).alias("n_gone"),
            F.count_if(both & (F.col("_unmatched") > 0)).alias("n_changed"),
            F.count_if(both & (F.col("_unmatched") == 0)).alias("n_unchanged"),
        )
        .select(
            F.col("_date").alias(column),
            previous[F.col("_date")].alias("previous_date"),
            "n_new",
            "n_gone",
            "n_changed",
            "n_unchanged",
        )
    )
