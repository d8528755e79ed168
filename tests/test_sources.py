"""JSON page bodies, fetch completeness, JSON Lines and the paged REST reader."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException

from snapkeep.schemas import CASE_PAGES_SCHEMA
from snapkeep.sources import json_records, pages
from snapkeep.workspace import fresh_folder

T0 = dt.datetime(2023, 7, 23, 2, 0, 0)
EP = "https://api.invalid/cases.json"


def page(page_id, fetch_id, offset, status, body, limit=2, date="2023-07-23", attempt=1, at=T0):
    return (page_id, fetch_id, EP, date, attempt, offset, limit, status, at, body)


def test_records_keep_text_numbers_nulls_and_escapes(spark):
    body = '[{"b": 48, "a": "x\\u00e9", "c": null}, {"a": " y ", "b": "7"}, {}]'
    df = spark.createDataFrame([page(1, 1, 0, 200, body)], CASE_PAGES_SCHEMA)
    got = json_records.explode_records(df, ["a", "b", "c"], keep=("page_id",)).collect()
    assert [(r.position, r.a, r.b, r.c) for r in got] == [(0, "xé", "48", None), (1, " y ", "7", None), (2, None, None, None)]


@pytest.mark.parametrize("body", ['{"a": 1}', "[1, 2]", "not json", None])
def test_records_strict_rejects_bodies_that_are_not_arrays_of_objects(spark, body):
    df = spark.createDataFrame([page(1, 1, 0, 200, body)], CASE_PAGES_SCHEMA)
    with pytest.raises(PySparkException):
        json_records.explode_records(df, ["a"]).collect()


def test_infer_fields_is_sorted_union(spark):
    bodies = ['[{"z": 1, "a": 2}]', '[{"m": null}]', "[]"]
    df = spark.createDataFrame([page(i, 1, 0, 200, b) for i, b in enumerate(bodies)], CASE_PAGES_SCHEMA)
    assert json_records.infer_fields(df) == ["a", "m", "z"]


def test_fetch_completeness(spark):
    one = '[{"a": "1"}, {"a": "2"}]'
    rows = [
        # fetch 1: complete (0, 2, empty at 4), with one page logged twice
        page(1, 1, 0, 200, one), page(1, 1, 0, 200, one), page(2, 1, 2, 200, one), page(3, 1, 4, 200, "[]"),
        # fetch 2: a failure ends it
        page(4, 2, 0, 200, one), page(5, 2, 2, 503, None),
        # fetch 3: a gap in the offsets
        page(6, 3, 0, 200, one), page(7, 3, 4, 200, "[]"),
        # fetch 4: never reaches an empty page
        page(8, 4, 0, 200, one),
        # fetch 5: complete and later than fetch 1, same endpoint and date
        page(9, 5, 0, 200, one, at=T0 + dt.timedelta(hours=1)), page(10, 5, 2, 200, "[]", at=T0 + dt.timedelta(hours=1)),
    ]
    df = spark.createDataFrame(rows, CASE_PAGES_SCHEMA)
    out = {r.fetch_id: r for r in pages.fetch_outcomes(df).collect()}
    assert out[1].complete and out[1].n_pages == 3 and out[1].n_records == 4
    assert not out[2].complete and out[2].failed_status == 503
    assert not out[3].complete and not out[4].complete and out[5].complete
    chosen = pages.chosen_fetches(pages.fetch_outcomes(df)).collect()
    assert [(r.n_fetches, r.n_complete, r.chosen_fetch_id) for r in chosen] == [(5, 2, 5)]
    recs = pages.chosen_records(df, ["a"]).collect()
    assert sorted((r.fetch_id, r.position, r.a) for r in recs) == [(5, 0, "1"), (5, 1, "2")]


def test_json_lines_round_trip(spark):
    schema = "a string, b string, c string"
    rows = [("é", None, " x "), (None, None, None), ("1", "2", "")]
    df = spark.createDataFrame(rows, schema)
    path = fresh_folder(spark, "jsonl")
    json_records.write_json_lines(df.repartition(2), path)
    from pyspark.sql.types import _parse_datatype_string

    back = json_records.read_json_lines(spark, path, _parse_datatype_string(schema))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def _recorded_api(spark, pages_by_offset, statuses=None):
    folder = fresh_folder(spark, "api")
    os.makedirs(folder)
    for offset, records in pages_by_offset.items():
        with open(os.path.join(folder, f"page-{offset}.json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(records))
    for offset, status in (statuses or {}).items():
        with open(os.path.join(folder, f"page-{offset}.status"), "w") as fh:
            fh.write(str(status))
    return folder


@pytest.mark.parametrize("bad_line", ['[{"a": "2"}]', '"x"', "not json", "{"])
def test_json_lines_line_that_is_not_an_object_fails(spark, bad_line):
    from pyspark.sql.types import _parse_datatype_string

    folder = fresh_folder(spark, "bad_lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        fh.write('{"a": "1", "b": 7}\n\n' + bad_line + "\n")
    with pytest.raises(Exception):
        json_records.read_json_lines(spark, folder, _parse_datatype_string("a string, b string")).collect()
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        fh.write('{"a": "1", "b": 7}\n\n{"b": "x\\u00e9"}\n')
    got = json_records.read_json_lines(spark, folder, _parse_datatype_string("a string, b string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("1", "7"), (None, "xé")], key=str)


def test_api_load_needs_every_endpoint_complete(spark):
    from snapkeep.plans import api_pages
    from snapkeep.workspace import fresh_database

    other = "https://api.invalid/other.json"
    one = '[{"id_de_caso": "1"}]'

    def other_page(page_id, fetch_id, offset, status, body, date):
        return (page_id, fetch_id, other, date, 1, offset, 2, status, T0, body)

    rows = [
        # 2023-07-23: both endpoints read completely
        page(1, 1, 0, 200, one), page(2, 1, 2, 200, "[]"),
        other_page(3, 2, 0, 200, one, "2023-07-23"), other_page(4, 2, 2, 200, "[]", "2023-07-23"),
        # 2023-07-24: the first endpoint is complete, the other's only fetch fails
        page(5, 3, 0, 200, one, date="2023-07-24"), page(6, 3, 2, 200, "[]", date="2023-07-24"),
        other_page(7, 4, 0, 503, None, "2023-07-24"),
    ]
    log = spark.createDataFrame(rows, CASE_PAGES_SCHEMA)
    assert sorted(r.extract_date for r in api_pages.complete_dates(pages.chosen_fetches(pages.fetch_outcomes(log))).collect()) == ["2023-07-23"]
    table = f"{fresh_database(spark, 'api_rule')}.case_snapshots"
    report = api_pages.load_from_api(spark, log, table)
    assert report == {"2023-07-23": "loaded", "2023-07-24": "an endpoint has no complete fetch"}
    # the same case read from both endpoints is one row after de-duplication
    counts = {str(r[0]): r[1] for r in spark.table(table).groupBy("process_date").count().collect()}
    assert counts == {"2023-07-23": 1}


def test_only_the_fetch_with_a_malformed_last_page_is_incomplete(spark):
    rows = []
    for fetch, last in enumerate(["[]", "[] x", "[{'a':1}]", " [ ] "]):
        rows += [page(10 * fetch, fetch, 0, 200, '[{"a": "1"}]', date=f"2023-07-0{fetch + 1}")]
        rows += [page(10 * fetch + 1, fetch, 2, 200, last, date=f"2023-07-0{fetch + 1}")]
    df = spark.createDataFrame(rows, CASE_PAGES_SCHEMA)
    assert {r.fetch_id: r.complete for r in pages.fetch_outcomes(df).collect()} == {0: True, 1: False, 2: False, 3: True}
    assert sorted(tuple(r) for r in pages.chosen_records(df, ["a"]).select("fetch_id", "a").collect()) == [(0, "1"), (3, "1")]


@pytest.mark.parametrize("body", ['["{\\"a\\": 1}"]', '[{"a": 1}, "{}"]', "[null]", "[[]]"])
def test_text_that_reads_like_a_record_is_refused(spark, body):
    df = spark.createDataFrame([page(1, 1, 0, 200, body)], CASE_PAGES_SCHEMA)
    with pytest.raises(PySparkException, match="not a JSON array of objects"):
        json_records.explode_records(df, ["a"]).collect()


def test_any_key_becomes_a_column(spark):
    body = '[{"a.b": 2.50, "x`y": "1", "Key": 1e2}, {"key": "low", "": "empty"}]'
    df = spark.createDataFrame([page(1, 1, 0, 200, body)], CASE_PAGES_SCHEMA)
    for fields, expected in (
        (["a.b", "x`y", ""], [("2.50", "1", None), (None, None, "empty")]),
        (["", "Key", "a.b", "key"], [(None, "1e2", "2.50", None), ("empty", None, None, "low")]),
    ):
        found = json_records.explode_records(df, fields)
        assert found.columns == ["position", *fields] and [tuple(r)[1:] for r in found.collect()] == expected
    assert json_records.infer_fields(df) == ["", "Key", "a.b", "key", "x`y"]


def test_copies_of_pages_are_dropped_without_shuffling_bodies(spark):
    once = [page(k, k, 0, 200, '[{"a": "1"}]') for k in range(40)]
    folder = fresh_folder(spark, "pages")
    for rows in (once, once[:5], once[:3] * 2):
        spark.createDataFrame(rows, CASE_PAGES_SCHEMA).write.mode("append").parquet(folder)
    kept = pages.ok_pages(spark.read.parquet(folder))
    assert sorted(tuple(r) for r in kept.collect()) == once and kept.columns == CASE_PAGES_SCHEMA.names
    plan = spark._jvm.PythonSQLUtils.explainString(kept._jdf.queryExecution(), "formatted")
    exchanges = [node for node in plan.split("\n\n") if "Exchange\n" in node]
    assert exchanges and not any("body" in node for node in exchanges)


def test_bodies_of_chosen_pages_are_not_shuffled(spark):
    folder = fresh_folder(spark, "pages")
    rows = [page(1, 1, 0, 200, '[{"a": 1}]'), page(2, 1, 2, 200, "[]")]
    spark.createDataFrame(rows + rows[:1], CASE_PAGES_SCHEMA).write.parquet(folder)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        records = pages.chosen_records(spark.read.parquet(folder), ["a"])
        assert [r.a for r in records.collect()] == ["1"]
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_json_lines_are_compressed_files_of_bounded_size(spark):
    from pyspark.sql.types import _parse_datatype_string

    path = fresh_folder(spark, "lines")
    json_records.write_json_lines(spark.range(0, 25, 1, 1).selectExpr("string(id) AS a"), path, rows_per_file=10)
    back = json_records.read_json_lines(spark, path, _parse_datatype_string("a string"))
    assert sorted(int(r.a) for r in back.collect()) == list(range(25))
    files = [r[0] for r in spark.read.text(path).selectExpr("_metadata.file_name").distinct().collect()]
    assert len(files) == 3 and all(f.endswith(".gz") for f in files)
