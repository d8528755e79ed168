"""Where jobs put the tables and folders they create.

Everything goes under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for checkpoints; a job never falls back to a
machine-local temporary folder. Each run takes a fresh, uniquely named
sub-folder, so concurrent runs never collide and nothing has to be cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the scratch root (not created yet)."""
    return f"{scratch_root(spark)}/snapkeep/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new database whose managed tables live under the scratch root."""
    name = f"snapkeep_{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_folder(spark, label)}'")
    return name


def cut_lineage(df):
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch_root(spark)}/snapkeep/checkpoints")
    return df.checkpoint(eager=True)
