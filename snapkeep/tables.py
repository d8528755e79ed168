"""Reading the named Parquet tables of a data folder, and large ones in parts that fit in memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: So many rows are read in one task where they are shuffled whole.
ROWS_READ_AT_ONCE = 800_000

_LEAST_PARTS = "spark.sql.files.minPartitionNum"


@contextmanager
def read_in_parts(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Jobs started inside read the files of ``n_rows`` rows in parts of about ``ROWS_READ_AT_ONCE``.

    A shuffle to more than 200 partitions holds all rows that a task has read, which take
    many times the memory that they take in a file. The 128 MB of a file that Spark reads in
    one task would spill to disk. Parts that are smaller anyway stay as they are.

    This is an option of the session, set back at the end. If loads overlap in one session,
    the smaller parts may stay on.
    """
    before = spark.conf.get(_LEAST_PARTS, None)
    usual = before or spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) or spark.sparkContext.defaultParallelism
    spark.conf.set(_LEAST_PARTS, max(int(usual), n_rows // ROWS_READ_AT_ONCE + 1))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_LEAST_PARTS)
        else:
            spark.conf.set(_LEAST_PARTS, before)
