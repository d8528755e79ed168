"""The generic extract-transform-load run for one process date.

A job is a source DataFrame, a list of DataFrame-to-DataFrame steps and a
target table; ``run_etl`` chains the steps into one lazy plan, stamps the
date, creates the target if absent and replaces that date. Nothing in it
knows a schema. A step that fails (at plan time or in a task) leaves the
target as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapkeep.functions.dates import resolve_run_date
from snapkeep.operators.transforms import stamp_process_date
from snapkeep.targets import jdbc
from snapkeep.targets import table as parquet_table

Step = Callable[[DataFrame], DataFrame]


def build(source: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` in order with ``DataFrame.transform``."""
    df = source
    for step in steps:
        df = df.transform(step)
    return df


def run_etl(
    spark: SparkSession,
    source: DataFrame,
    steps: Sequence[Step],
    table: str | jdbc.JdbcTarget,
    process_date: str | None = None,
    allow_empty: bool = False,
    column: str = "process_date",
) -> int:
    """Run source, steps and a per-date replace of ``table`` as one job.

    The date (``None`` means today in UTC) is validated once and stamped on
    every row after the steps. ``table`` is a catalog table's name or a table in
    a JDBC database. Returns the number of rows written.
    """
    date = resolve_run_date(process_date)
    batch = stamp_process_date(build(source, steps), date, column)
    if isinstance(table, jdbc.JdbcTarget):
        jdbc.ensure_jdbc_table(spark, table, batch.schema)
        return jdbc.replace_jdbc_date(batch, table, date, allow_empty=allow_empty, column=column)
    parquet_table.ensure_table(spark, table, batch.schema, column)
    return parquet_table.replace_snapshot(batch, table, date, allow_empty=allow_empty, column=column)
