"""Row-preserving DataFrame transforms of a daily batch.

Each function takes a DataFrame and returns a new lazy DataFrame; nothing is
collected. Errors in the data surface as task failures through
``raise_error``, so a bad batch fails the job that consumes it and writes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.functions.casts import fail_if, strict_int, strict_timestamp
from snapkeep.functions.dates import resolve_run_date


#: Between the texts of a joined row, and in place of a NULL.
_BETWEEN, _MISSING = "\x1f", "\x1e"


def _texts_joined(df: DataFrame, first: Sequence[str] = ()) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with its text columns joined into one, and a function that parts them again.

    Columns named in ``first`` lead and stay columns of their own.

    Rows are equal before if and only if they are equal after. They take about half the
    memory, which counts where whole rows are compared. Rows whose text holds the marks,
    or is not valid UTF-8, keep their texts in a list instead.
    """
    fields = [(str(i), f.dataType == T.StringType() and f.name not in first) for i, f in enumerate(df.schema.fields)]
    texts = [c for c, is_text in fields if is_text]
    if len(texts) < 2:
        texts = []
    leading = [str(df.columns.index(c)) for c in first]
    others = list(dict.fromkeys([*leading, *(c for c, _ in fields if c not in texts)]))
    packed = df.toDF(*[c for c, _ in fields])
    if texts:
        listed = packed.select(*others, F.array(*texts).alias("_list"))
        joined = listed.withColumns({"_joined": F.array_join("_list", _BETWEEN, _MISSING), "_bare": F.array_join("_list", "", "")})
        unfit = F.col("_bare").contains(_BETWEEN) | F.col("_bare").contains(_MISSING) | ~F.is_valid_utf8("_joined")
        packed = joined.select(*others, F.when(~unfit, F.col("_joined")).alias("_joined"), F.when(unfit, F.col("_list")).alias("_list"))
    else:
        packed = packed.select(*others)

    def parted(rows: DataFrame) -> DataFrame:
        added = [c for c in rows.columns if c not in packed.columns]
        parts = rows.withColumn("_parts", F.split("_joined", _BETWEEN, -1)) if texts else rows
        text = {c: F.coalesce(F.nullif(F.col("_parts")[i], F.lit(_MISSING)), F.col("_list")[i]) for i, c in enumerate(texts)}
        return parts.select(*[text.get(c, F.col(c)).alias(name) for (c, _), name in zip(fields, df.columns)], *added)

    return packed, parted


#: So many rows are compared in one task where they are laid out for it.
ROWS_AT_ONCE = 200_000


def dedup_rows(df: DataFrame, gather_by: Sequence[str] = (), n_rows: int | None = None) -> DataFrame:
    """Keep one of each set of identical rows, comparing every column.

    NULL equals NULL and text is compared exactly. Spark plans this as a
    partial aggregate before the shuffle, so repeats collapse map-side.

    With ``gather_by``, rows are counted, unless ``n_rows`` gives their number, then laid
    out in ranges of these columns' values, each of about ``ROWS_AT_ONCE`` rows, and
    compared there. That one shuffle also serves a write partitioned by the first of them,
    and the memory of a task stays the same however many rows there are.
    """
    rows, parted = _texts_joined(df, gather_by)
    if gather_by:
        # The other columns only split ranges in which these are all alike.
        n_rows = df.count() if n_rows is None else n_rows
        rows = rows.repartitionByRange(n_rows // ROWS_AT_ONCE + 1, *rows.columns)
    return parted(rows.dropDuplicates())


def counted_rows(df: DataFrame, count: str) -> DataFrame:
    """One of each set of identical rows, as ``dedup_rows`` keeps them, with their number."""
    rows, parted = _texts_joined(df)
    return parted(rows.groupBy(*rows.columns).agg(F.count("*").alias(count)))


#: Equal rows are written out by so many in one task.
COPIES_AT_ONCE = 10_000


def packed_copies(df: DataFrame) -> DataFrame:
    """Equal rows as one row that stands for copies ``_from`` to ``_to``, at most ``COPIES_AT_ONCE``.

    So a row that makes up a third of a table can still be spread over tasks, and each
    copy has a number that stays the same if a task runs again. Undo it with
    ``unpacked_copies``.
    """
    counted = counted_rows(df, "_to")
    starts = F.sequence(F.lit(1).cast("long"), F.col("_to"), F.lit(COPIES_AT_ONCE).cast("long"))
    packs = counted.withColumn("_from", F.explode(starts))
    return packs.withColumn("_to", F.least("_to", F.col("_from") + (COPIES_AT_ONCE - 1)))


def unpacked_copies(packs: DataFrame, number: str = "_copy") -> DataFrame:
    """One row for each copy, with its number."""
    return packs.withColumn(number, F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")


def drop_columns(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Remove ``columns``; with ``strict`` a listed column that is absent fails.

    Spark's ``drop`` silently ignores unknown names, hence the check.
    """
    if strict:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns to drop are absent: {missing}")
    return df.drop(*columns)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the columns ``names`` in order; a list of the wrong length fails."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"{len(names)} names given for {len(df.columns)} columns"
        )
    return df.toDF(*names)


def stamp_process_date(
    df: DataFrame, process_date: str | None = None, column: str = "process_date"
) -> DataFrame:
    """Add the run's process date to every row as YYYY-MM-DD text.

    The date is validated once, on the driver, before any row is produced;
    ``None`` means today in UTC.
    """
    return df.withColumn(column, F.lit(resolve_run_date(process_date)))


def cast_ints(df: DataFrame, columns: Iterable[str], allow_null: bool = True) -> DataFrame:
    """Cast text columns to INT strictly: malformed text fails the job.

    With ``allow_null=False`` a NULL fails too.
    """
    exprs = {}
    for c in columns:
        e = strict_int(c)
        if not allow_null:
            e = fail_if(F.col(c).isNull(), f"column {c} holds NULL", e)
        exprs[c] = e
    return df.withColumns(exprs)


def cast_timestamps(df: DataFrame, columns: Iterable[str], fmt: str | None = None) -> DataFrame:
    """Cast text columns to TIMESTAMP_NTZ strictly; NULL stays NULL.

    Without ``fmt`` the text must be ISO (date, optional time and fraction);
    with ``fmt`` it must match that datetime pattern.
    """
    return df.withColumns({c: strict_timestamp(c, fmt) for c in columns})


def _conform_expr(
    field: T.StructField, source_type: T.DataType, limit: int | None, timestamp_format: str | None
) -> Column:
    name, target = field.name, field.dataType
    if isinstance(target, T.IntegerType) and isinstance(source_type, T.StringType):
        e = strict_int(name)
    elif isinstance(target, T.TimestampNTZType) and isinstance(source_type, T.StringType):
        e = strict_timestamp(name, timestamp_format)
    elif source_type == target:
        e = F.col(name)
    else:
        e = F.col(name).cast(target)
    if limit is not None:
        e = fail_if(
            F.octet_length(F.col(name)) > limit,
            f"value of column {name} is longer than {limit} bytes",
            e,
        )
    return e.alias(name)


def conform(
    df: DataFrame,
    schema: T.StructType,
    limits: Mapping[str, int] | None = None,
    timestamp_format: str | None = None,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Make ``df`` meet a table's contract: names, order, types and byte limits.

    Columns are matched by name, so the input order does not matter; input
    columns the table lacks are left out. Text becomes INT or TIMESTAMP_NTZ by
    the strict casts, and a text value over its limit fails the job. A target
    column missing from the input fails at once, before any row is read.
    Columns named in ``passthrough`` are kept unchanged after the table's.
    """
    limits = dict(limits or {})
    source_types = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in source_types]
    if missing:
        raise ValueError(f"input lacks target columns: {missing}")
    return df.select(
        *[
            _conform_expr(f, source_types[f.name], limits.get(f.name), timestamp_format)
            for f in schema.fields
        ],
        *passthrough,
    )


def require_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Fail the job on a row whose ``column`` is not exactly ``value``."""
    return df.withColumn(
        column,
        fail_if(
            ~F.col(column).eqNullSafe(F.lit(value)),
            f"a row's {column} is not {value}",
            F.col(column),
        ),
    )


def map_pandas(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply a row-local pandas function to Arrow batches on the executors.

    ``fn`` sees one batch at a time, so it must not depend on other rows; the
    result is then the same for any batch size or partitioning.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)
