"""The run from the API to the table, rescue of failed extracts, and landed pages.

Cases, answers and databases here are made up for the tests.
"""

import io
import json
import os
import urllib.error
import uuid

import pytest
from pyspark.sql import types as T

from snapkeep import schemas as S
from snapkeep.plans import api_pages, cases, salvage
from snapkeep.workspace import fresh_database, fresh_folder
from tests.test_sources import page


def record_pages(spark, *answers):
    """A folder of recorded answers, two records a page."""
    folder = fresh_folder(spark, "api")
    os.makedirs(folder)
    for i, records in enumerate(answers):
        with open(os.path.join(folder, f"page-{2 * i}.json"), "w", encoding="utf-8") as fh:
            fh.write(records if isinstance(records, str) else json.dumps(records))
    return folder


def ages(rows):
    found = [(r.process_date, r.id_de_caso, r.edad) for r in rows.collect()]
    return sorted(found, key=lambda r: r[:2])


def test_errors_that_say_nothing_about_the_data_are_raised():
    def lost():
        raise RuntimeError("the cluster is gone")

    with pytest.raises(RuntimeError):
        cases.outcome_of(lost)


def landed(spark, rows):
    full = [tuple({"id_de_caso": i, "edad": a, "ubicacion": u, "extract_date": d}.get(c) for c in S.LANDED_SCHEMA.names) for i, a, u, d in rows]
    return spark.createDataFrame(full, S.LANDED_SCHEMA)


def test_salvage_loads_good_rows_and_quarantines_the_others(spark):
    db = fresh_database(spark, "salvage")
    held, failed, hopeless, clean = "2023-07-01", "2023-07-02", "2023-07-03", "2023-07-04"
    cases.load_cases(spark, landed(spark, [("9", "1", None, held)]), f"{db}.snap", held)
    raw = landed(spark, [
        ("1", "x", None, held), ("1", "5", None, failed), ("1", "5", None, failed), ("2", "ND", "y" * 51, failed),
        ("2", "ND", "y" * 51, failed), ("3", "?", None, hopeless), ("4", "1", None, clean),
    ])
    for report in ({failed: {"good": 1, "bad": 1}, hopeless: {"good": 0, "bad": 1}}, {hopeless: {"good": 0, "bad": 1}}):
        assert salvage.salvage_extracts(spark, raw, f"{db}.snap", f"{db}.bad") == report
        assert ages(spark.table(f"{db}.snap")) == [(held, 9, 1), (failed, 1, 5)]
        bad = spark.table(f"{db}.bad").select("extract_date", "id_de_caso", "edad", "columns_at_fault").collect()
        assert sorted(map(tuple, bad)) == [(failed, "2", "ND", ["edad", "ubicacion"]), (hopeless, "3", "?", ["edad"])]


def test_a_complete_fetch_without_records_clears_what_was_landed(spark):
    table = f"{fresh_database(spark, 'landing')}.landing"
    rows = [page(1, 1, 0, 200, '[{"id_de_caso": "1"}]'), page(2, 1, 2, 200, "[]")]
    log = spark.createDataFrame(rows, S.CASE_PAGES_SCHEMA)
    assert list(api_pages.land_records(spark, log, table).values()) == ["landed"]
    assert spark.table(table).count() == 1
    failed = spark.createDataFrame([page(3, 2, 0, 503, None)], S.CASE_PAGES_SCHEMA)
    assert list(api_pages.land_records(spark, failed, table).values()) == ["no complete fetch"]
    assert spark.table(table).count() == 1
    empty = spark.createDataFrame([page(4, 3, 0, 200, "[]")], S.CASE_PAGES_SCHEMA)
    assert list(api_pages.land_records(spark, empty, table).values()) == ["landed"]
    assert spark.table(table).count() == 0
    snap = f"{fresh_database(spark, 'empty')}.snap"
    assert api_pages.load_from_api(spark, empty, snap) == {"2023-07-23": "empty extract"}
    assert api_pages.load_from_api(spark, failed, snap) == {"2023-07-23": "an endpoint has no complete fetch"}
