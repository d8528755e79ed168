"""Current task states and the delay alert, maintained as the task log streams in.

The states are a keyed table: each micro-batch is appended to it and merged when the
table is read, so a late row never overwrites a newer one and a replayed batch
changes nothing. Run ``keyed.compact`` on it from time to time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapkeep import schemas as S
from snapkeep.operators.runs import DEFAULT_THRESHOLD_S, overdue_tasks, zoneless
from snapkeep.targets import keyed


def task_log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The task log as a stream of Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(S.TASK_RUNS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def ensure_state_table(spark: SparkSession, table: str) -> bool:
    """Create the table of task states, keyed by try, if it is absent."""
    return keyed.ensure_keyed_table(spark, table, S.TASK_RUNS_SCHEMA, "task_run_id", "updated_at")


def start_state_stream(
    spark: SparkSession, log: DataFrame, table: str, checkpoint: str
) -> StreamingQuery:
    """Keep ``table`` (a keyed table, created if absent) at each try's latest row."""
    ensure_state_table(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(batch, table)

    return log.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()


def current_alerts(spark: SparkSession, states: str, threshold_s: float = DEFAULT_THRESHOLD_S) -> DataFrame:
    """The tries overdue as of the latest change in ``states``; an alert that later rows contradict is gone."""
    as_of = keyed.read_log(spark, states).agg(F.max("updated_at")).first()[0]
    return overdue_tasks(keyed.read_keyed(spark, states), as_of or dt.datetime.min, threshold_s)


def start_alert_stream(
    spark: SparkSession,
    log: DataFrame,
    states: str,
    alert_log: str,
    checkpoint: str,
    threshold_s: float = DEFAULT_THRESHOLD_S,
) -> StreamingQuery:
    """Raise each try's delay alert once, in ``alert_log``, judged as of the latest change seen.

    A micro-batch appends its rows to ``states`` and moves a clock, the greatest
    ``updated_at`` so far. Only two kinds of tries can have become overdue by that:
    those that started when a row of the batch says, and those whose time ran out
    between the old clock and the new one. Both are ranges of start dates, so the scan
    of ``states`` skips whatever lies outside them. All rows of a try that name its
    start must name the same one. ``current_alerts`` gives the tries overdue now.
    """
    clock = f"{alert_log}_clock"
    ensure_state_table(spark, states)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {alert_log} (task_run_id bigint, raised_as_of timestamp_ntz, "
        "elapsed_s double) USING parquet"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {clock} (as_of timestamp_ntz, batch_id bigint) USING parquet "
        "OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (batch_id)"
    )
    allowed = dt.timedelta(seconds=threshold_s)

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest, first_start, last_start = batch.agg(F.max("updated_at"), F.min("start_date"), F.max("start_date")).first()
        if latest is None:
            return
        keyed.upsert(batch, states)
        session.catalog.refreshTable(clock)
        before = session.table(clock).filter(F.col("batch_id") < batch_id).agg(F.max("as_of")).first()[0]
        as_of = max(latest, before or latest)
        now = session.createDataFrame([(as_of, batch_id)], "as_of timestamp_ntz, batch_id bigint")
        now.write.insertInto(clock, overwrite=True)

        started = F.col("start_date")
        at_risk = started <= zoneless(as_of - allowed)
        if before is not None:
            at_risk = at_risk & (started >= zoneless(before - allowed))
        if first_start is not None:
            at_risk = at_risk | started.between(zoneless(first_start), zoneless(last_start))
        overdue = overdue_tasks(keyed.read_log(session, states).filter(at_risk), as_of, threshold_s)
        session.catalog.refreshTable(alert_log)
        raised = overdue.join(session.table(alert_log), "task_run_id", "left_anti")
        raised.select("task_run_id", zoneless(as_of).alias("raised_as_of"), "elapsed_s").write.insertInto(alert_log)

    return log.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint).start()
