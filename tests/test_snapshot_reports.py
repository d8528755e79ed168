"""Reports over small snapshot tables, with the expected rows written out."""

import datetime as dt
import os

import pytest

from snapkeep import schemas as S
from snapkeep.plans import snapshot_reports
from tests.oracle import compare


def stored(spark, rows):
    """Snapshot rows from (case, municipality, report day, age, process date)."""
    names = ["id_de_caso", "ciudad_municipio", "fecha_reporte_web", "edad", "process_date"]
    full = []
    for row in rows:
        given = dict(zip(names, row))
        if given["fecha_reporte_web"]:
            given["fecha_reporte_web"] = dt.datetime(2023, 7, given["fecha_reporte_web"], 13)
        full.append(tuple(given.get(c) for c in S.SNAPSHOT_COLUMNS))
    return spark.createDataFrame(full, S.SNAPSHOT_SCHEMA)


def landed(spark, rows):
    """Landed rows from (case, age, extract date), all text."""
    columns = sorted({*S.INT_COLUMNS, *S.TIMESTAMP_COLUMNS, *S.TEXT_COLUMNS, *S.DROPPED_COLUMNS}) + ["extract_date"]
    given = [dict(zip(["id_de_caso", "edad", "extract_date"], r)) for r in rows]
    return spark.createDataFrame([tuple(g.get(c) for c in columns) for g in given], ", ".join(f"{c} string" for c in columns))


def test_a_version_that_returns_starts_a_new_row(spark):
    rows = [(1, 5, None, 30, d) for d in ("2023-07-01", "2023-07-08", "2023-07-08", "2023-07-22")]
    rows += [(1, 5, None, 31, "2023-07-15"), (2, None, None, None, "2023-07-08"), (3, 5, None, 1, "2023-7-3"), (3, 5, None, 1, None)]
    found = snapshot_reports.case_versions(stored(spark, rows))
    got = found.select("id_de_caso", "edad", "valid_from", "valid_to", "n_snapshots", "is_current").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, 30, "2023-07-01", "2023-07-08", 2, False),
        (1, 30, "2023-07-22", "2023-07-22", 1, True),
        (1, 31, "2023-07-15", "2023-07-15", 1, False),
        (2, None, "2023-07-08", "2023-07-08", 1, False),
    ]


def test_the_curve_counts_days_not_rows(spark):
    rows = [(1, 5, 1, 30, "x"), (1, 5, 1, 31, "x"), (2, 5, 7, 30, "x"), (3, 5, 8, 30, "x"), (4, None, 8, 30, "x"), (5, 5, None, 30, "x")]
    got = snapshot_reports.case_curve(stored(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == [
        (5, dt.date(2023, 7, 1), 1, 1, 1),
        (5, dt.date(2023, 7, 7), 1, 2, 2),
        (5, dt.date(2023, 7, 8), 1, 2, 3),
        (None, dt.date(2023, 7, 8), 1, 1, 1),
    ]


def test_reconciliation_names_each_kind_of_date(spark):
    extracts = [("1", "30", "2023-07-01"), ("1", "30", "2023-07-01"), ("2", "40", "2023-07-01"), ("1", "30", "2023-07-02")]
    extracts += [("1", "ND", "2023-07-03"), ("1", "30", "2023-07-04"), ("1", "30", "2023-7-5")]
    kept = [(1, None, None, 30, "2023-07-01")] * 3 + [(1, None, None, 30, "2023-07-02"), (1, None, None, 30, "2023-07-03")]
    kept += [(1, None, None, 30, None), (9, None, None, 30, "2023-06-10")]
    got = snapshot_reports.reconcile(landed(spark, extracts), stored(spark, kept)).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("2023-06-10", "no_extract", 0, 1, 0, 1),
        ("2023-07-01", "differs", 2, 3, 1, 2),
        ("2023-07-02", "equal", 1, 1, 0, 0),
        ("2023-07-03", "batch_failed", None, 1, None, None),
        ("2023-07-04", "not_loaded", 1, 0, 1, 0),
        ("2023-7-5", "batch_failed", None, 0, None, None),
        (None, "no_extract", 0, 1, 0, 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (snapshot_reports.case_history, snapshot_reports.CASE_HISTORY_SQL),
        (snapshot_reports.snapshot_reconciliation, snapshot_reports.SNAPSHOT_RECONCILIATION_SQL),
        (snapshot_reports.municipality_case_curve, snapshot_reports.MUNICIPALITY_CASE_CURVE_SQL),
    ],
)
def test_report_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    ok, message = compare(job(spark, folder), sql, folder)
    assert ok, message


def test_reconciliation_balances(spark, data_root):
    found = snapshot_reports.snapshot_reconciliation(spark, os.path.join(data_root, "sf0.01"))
    rows = [r for r in found.collect() if r.n_expected is not None]
    assert rows and all(r.n_expected - r.n_missing == r.n_stored - r.n_surplus for r in rows)
