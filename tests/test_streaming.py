"""Streaming jobs: late rows, restarts from the checkpoint, withdrawn alerts,
and a date whose later rows fail."""

import datetime as dt

from snapkeep import schemas as S
from snapkeep.plans.cases import ensure_snapshot_table
from snapkeep.streaming import task_states
from snapkeep.targets import keyed
from snapkeep.targets import table as parquet_table
from snapkeep.workspace import fresh_database, fresh_folder

T0 = dt.datetime(2023, 7, 23, 10, 0, 0)


def _task_row(tid, state, start, end, updated):
    return (tid, 1, "case_snapshot_daily", "load_cases", 1, state, "host", start, end, updated)


def _run_pieces(spark, pieces, schema, landing, start):
    spark.createDataFrame(pieces[0], schema).coalesce(1).write.mode("append").parquet(landing)
    query = start()
    try:
        query.processAllAvailable()
        for i, piece in enumerate(pieces[1:], start=1):
            spark.createDataFrame(piece, schema).coalesce(1).write.mode("append").parquet(landing)
            query.processAllAvailable()
            if i == 1:
                query.stop()
                query = start()
                query.processAllAvailable()
    finally:
        query.stop()


def test_state_and_alert_streams_with_late_rows_and_a_restart(spark):
    late_end = T0 + dt.timedelta(seconds=600)
    pieces = [
        # try 1 and 2 start; try 3 is queued
        [_task_row(1, "running", T0, None, T0), _task_row(2, "running", T0, None, T0), _task_row(3, "queued", None, None, T0)],
        # time passes: try 2 is now over 900 s and still running
        [_task_row(4, "running", T0 + dt.timedelta(seconds=1000), None, T0 + dt.timedelta(seconds=1000))],
        # a late row: try 2 had in fact ended after 600 s (so its alert is withdrawn); a stale row of try 1
        [_task_row(2, "success", T0, late_end, late_end), _task_row(1, "queued", None, None, T0 - dt.timedelta(1))],
        # try 1 finishes after 1200 s; a repeated row
        [_task_row(1, "success", T0, T0 + dt.timedelta(seconds=1200), T0 + dt.timedelta(seconds=1200))] * 2,
    ]
    db = fresh_database(spark, "streams")
    landing = fresh_folder(spark, "task_landing")
    states = f"{db}.states"
    _run_pieces(
        spark, pieces, S.TASK_RUNS_SCHEMA, landing,
        lambda: task_states.start_state_stream(
            spark, task_states.task_log_stream(spark, landing), states, f"{landing}-state-checkpoint"
        ),
    )
    got = {r.task_run_id: (r.state, r.updated_at) for r in keyed.read_keyed(spark, states).collect()}
    assert got == {
        1: ("success", T0 + dt.timedelta(seconds=1200)),
        2: ("success", late_end),
        3: ("queued", T0),
        4: ("running", T0 + dt.timedelta(seconds=1000)),
    }

    landing2 = fresh_folder(spark, "alert_landing")
    _run_pieces(
        spark, pieces, S.TASK_RUNS_SCHEMA, landing2,
        lambda: task_states.start_alert_stream(
            spark, task_states.task_log_stream(spark, landing2), f"{db}.a_states", f"{db}.alert_log",
            f"{landing2}-checkpoint",
        ),
    )
    alerts = {r.task_run_id: (r.elapsed_s, r.still_running) for r in task_states.current_alerts(spark, f"{db}.a_states").collect()}
    assert alerts == {1: (1200.0, False)}
    logged = [r.task_run_id for r in parquet_table.read_table(spark, f"{db}.alert_log").collect()]
    assert sorted(logged) == [1, 2]


def _landed(case_id, date, sexo="F"):
    row = {c: None for c in S.LANDED_SCHEMA.names}
    row.update(id_de_caso=case_id, extract_date=date, sexo=sexo)
    return row
