"""Validation reports over landed extracts, computed before anything loads.

All reports are aggregations: values are filtered to the offending ones on
the executors first, so only those (and per-date counters) are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapkeep.functions.casts import int_cast_fails, timestamp_cast_fails, utf8_bytes
from snapkeep.operators.transforms import counted_rows


def _any(flags: Sequence[Column]) -> Column:
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def cast_violations(
    df: DataFrame,
    int_columns: Sequence[str],
    timestamp_columns: Sequence[str],
    group_by: str = "extract_date",
) -> DataFrame:
    """Every distinct non-null value that its column's strict cast rejects.

    One row per (``group_by``, column_name, value) with ``n_rows``, the rows
    holding it. Values are kept exactly as stored.
    """
    checks = [(c, int_cast_fails(c)) for c in int_columns] + [
        (c, timestamp_cast_fails(c)) for c in timestamp_columns
    ]
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), bad.alias("bad"))
            for c, bad in checks
        ]
    )
    return (
        df.select(group_by, F.explode(F.filter(cells, lambda x: x["bad"])).alias("cell"))
        .select(group_by, "cell.column_name", "cell.value")
        .groupBy(group_by, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def length_violations(
    df: DataFrame,
    text_columns: Sequence[str],
    limit_bytes: int,
    group_by: str = "extract_date",
) -> DataFrame:
    """Distinct text values longer than ``limit_bytes`` UTF-8 bytes.

    One row per (``group_by``, column_name, value) with its byte length, its
    length in code points and the rows holding it. NULL never violates.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for c in text_columns
        ]
    )
    return (
        df.select(
            group_by,
            F.explode(F.filter(cells, lambda x: utf8_bytes(x["value"]) > limit_bytes)).alias("cell"),
        )
        .select(group_by, "cell.column_name", "cell.value")
        .groupBy(group_by, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            group_by,
            "column_name",
            "value",
            utf8_bytes("value").cast("int").alias("n_bytes"),
            F.char_length("value").cast("int").alias("n_chars"),
            "n_rows",
        )
    )


def columns_at_fault(
    int_columns: Sequence[str], timestamp_columns: Sequence[str], text_columns: Sequence[str], limit_bytes: int
) -> Column:
    """The names of a row's columns that break a strict cast or the byte limit, sorted."""
    checks = {c: int_cast_fails(c) for c in int_columns} | {c: timestamp_cast_fails(c) for c in timestamp_columns}
    checks |= {c: F.coalesce(utf8_bytes(c) > limit_bytes, F.lit(False)) for c in text_columns}
    return F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in sorted(checks)]))


#: What ``row_fault`` adds up.
CAST_FAULT, LENGTH_FAULT = 1, 2


def row_fault(
    int_columns: Sequence[str], timestamp_columns: Sequence[str], text_columns: Sequence[str], limit_bytes: int
) -> Column:
    """0 for a row that loads; 1 where a strict cast fails, plus 2 where a text is over the limit."""
    cast_bad = _any([int_cast_fails(c) for c in int_columns] + [timestamp_cast_fails(c) for c in timestamp_columns])
    length_bad = _any([F.coalesce(utf8_bytes(c) > limit_bytes, F.lit(False)) for c in text_columns])
    return F.when(cast_bad, CAST_FAULT).otherwise(0) + F.when(length_bad, LENGTH_FAULT).otherwise(0)


def batch_summary(
    df: DataFrame,
    int_columns: Sequence[str],
    timestamp_columns: Sequence[str],
    text_columns: Sequence[str],
    limit_bytes: int,
    group_by: str = "extract_date",
) -> DataFrame:
    """Per batch: rows, distinct rows, rows with cast errors, rows over a limit.

    ``loads`` is true when the batch has rows and neither kind of error. The
    distinct rows are what a de-duplicated load writes. Identical rows are
    first collapsed with a count (map-side), then the flags are summed per
    batch, so the per-batch shuffle carries one small row per distinct row.
    """
    cast_bad = _any([int_cast_fails(c) for c in int_columns] + [timestamp_cast_fails(c) for c in timestamp_columns])
    length_bad = _any([F.coalesce(utf8_bytes(c) > limit_bytes, F.lit(False)) for c in text_columns])
    distinct_rows = counted_rows(df, "_copies")
    return (
        distinct_rows.select(
            group_by,
            "_copies",
            cast_bad.cast("long").alias("_cast_bad"),
            length_bad.cast("long").alias("_length_bad"),
        )
        .groupBy(group_by)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum(F.col("_copies") * F.col("_cast_bad")).alias("n_cast_errors"),
            F.sum(F.col("_copies") * F.col("_length_bad")).alias("n_length_errors"),
        )
        .withColumn(
            "loads",
            (F.col("n_cast_errors") == 0) & (F.col("n_length_errors") == 0) & (F.col("n_rows") > 0),
        )
    )


def batch_errors(
    df: DataFrame,
    int_columns: Sequence[str],
    timestamp_columns: Sequence[str],
    text_columns: Sequence[str],
    limit_bytes: int,
    group_by: str = "extract_date",
) -> DataFrame:
    """Per batch: rows, rows with cast errors, rows over a limit, and ``loads``.

    The decision a load needs, in one pass with only map-side partial
    aggregates shuffled (one small row per batch and task); unlike
    ``batch_summary`` it does not count distinct rows.
    """
    cast_bad = _any([int_cast_fails(c) for c in int_columns] + [timestamp_cast_fails(c) for c in timestamp_columns])
    length_bad = _any([F.coalesce(utf8_bytes(c) > limit_bytes, F.lit(False)) for c in text_columns])
    return (
        df.groupBy(group_by)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(cast_bad).alias("n_cast_errors"),
            F.count_if(length_bad).alias("n_length_errors"),
        )
        .withColumn(
            "loads",
            (F.col("n_cast_errors") == 0) & (F.col("n_length_errors") == 0) & (F.col("n_rows") > 0),
        )
    )


def conflicting_keys(
    df: DataFrame, key: str, group_by: str = "extract_date", ignore: Sequence[str] = ()
) -> DataFrame:
    """Keys that one batch reports with different content.

    Columns in ``ignore`` are left out of the comparison. ``n_versions``
    counts distinct rows of the key (NULL equal to NULL) and ``n_rows`` all
    its rows; only keys with two or more versions are returned.
    """
    kept = [c for c in df.columns if c not in set(ignore)]
    return (
        counted_rows(df.select(*kept), "_copies")
        .groupBy(group_by, key)
        .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_copies").alias("n_rows"))
        .filter(F.col("n_versions") >= 2)
    )


def null_profile(df: DataFrame, columns: Sequence[str], group_by: str = "extract_date") -> DataFrame:
    """Per batch and column: rows, NULLs, and whether the column is all NULL.

    Empty or blank text is a value. One aggregate over all columns at once,
    then an unpivot of the small per-batch result.
    """
    agg = df.groupBy(group_by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null")) for i, c in enumerate(columns)]
    )
    return agg.select(group_by, "n_rows", F.explode(cells).alias("cell")).select(
        group_by,
        "cell.column_name",
        "n_rows",
        F.col("cell.n_null").cast("long").alias("n_null"),
        (F.col("cell.n_null") == F.col("n_rows")).alias("all_null"),
    )
