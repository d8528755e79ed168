"""Publishing dates by pointer: failures at every step, undone loads, odd dates."""

import pytest
from pyspark.errors import PySparkException

from snapkeep import schemas as S
from snapkeep import tables
from snapkeep.operators import transforms
from snapkeep.plans.cases import load_extract_dates
from snapkeep.targets import table as parquet_table
from snapkeep.targets import versions
from snapkeep.workspace import fresh_database

DATE, OTHER = "2023-07-22", "2023-07-23"


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id int, process_date string")


def held(spark, table):
    out = {}
    for r in parquet_table.read_table(spark, table).collect():
        out.setdefault(r.process_date, []).append(r.id)
    return {k: sorted(v) for k, v in out.items()}


@pytest.fixture
def table(spark):
    name = f"{fresh_database(spark, 'versions')}.t"
    start = rows(spark, (1, DATE), (1, DATE), (5, None), (6, "2023-7-3"), (7, "a/b %'\\"))
    parquet_table.ensure_table(spark, name, start.schema)
    parquet_table.append(start, name)
    return name


START = {DATE: [1, 1], None: [5], "2023-7-3": [6], "a/b %'\\": [7]}


@pytest.mark.parametrize("step", ["write_version", "folders_of", "_record", "_point"])
def test_a_failure_at_any_step_keeps_the_old_rows(spark, table, monkeypatch, step):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(versions, step, stop)
        with pytest.raises(RuntimeError):
            parquet_table.replace_snapshot(rows(spark, (2, DATE)), table, DATE)
    assert held(spark, table) == START
    assert not versions.undo_load(spark, table, DATE)
    parquet_table.replace_snapshot(rows(spark, (2, DATE)), table, DATE)
    assert held(spark, table) == START | {DATE: [2]}
    assert versions.undo_load(spark, table, DATE)
    assert held(spark, table) == START


def test_loads_are_undone_one_after_the_other(spark, table):
    for date, ids in ((DATE, [2]), (OTHER, [3]), (DATE, [4, 4]), (OTHER, [])):
        parquet_table.replace_snapshot(rows(spark, *((i, date) for i in ids)) if ids else rows(spark, (0, date)).limit(0), table, date, allow_empty=True)
    assert held(spark, table) == START | {DATE: [4, 4]}
    assert versions.undoable_loads(spark, table).count() == 4
    for date, result, after in (
        (DATE, True, {DATE: [2]}), (OTHER, True, {DATE: [2], OTHER: [3]}), (DATE, True, {OTHER: [3]}),
        (DATE, False, {OTHER: [3]}), (OTHER, True, {}), (OTHER, False, {}), ("2023-07-01", False, {}),
    ):
        assert versions.undo_load(spark, table, date) == result
        assert held(spark, table) == START | after


def test_dates_of_any_text_are_replaced_and_restored(spark, table):
    new = rows(spark, *((9, date) for date in START))
    assert parquet_table.overwrite_dates(new, table) == dict.fromkeys(START, 1)
    assert held(spark, table) == dict.fromkeys(START, [9])
    assert all(versions.undo_load(spark, table, date) for date in START)
    assert held(spark, table) == START
    with pytest.raises(PySparkException, match="process_date is empty text"):
        parquet_table.append(rows(spark, (1, "")), table)
    with pytest.raises(PySparkException, match="process_date is empty text"):
        parquet_table.overwrite_dates(rows(spark, (1, "")), table)


def test_a_deleted_date_has_no_history_and_old_folders_are_listed(spark, table):
    for k in (2, 3, 4):
        parquet_table.replace_snapshot(rows(spark, (k, DATE)), table, DATE)
    assert versions.unused_folders(spark, table) == []
    versions.forget_loads(spark, table, DATE, keep=1)
    first, second = versions.unused_folders(spark, table)
    assert {spark.read.parquet(f).first()[0] for f in (first, second)} == {1, 2}
    assert versions.undo_load(spark, table, DATE) and not versions.undo_load(spark, table, DATE)
    assert held(spark, table) == START | {DATE: [3]}
    parquet_table.delete_snapshot(spark, table, DATE)
    assert not versions.undo_load(spark, table, DATE) and DATE not in held(spark, table)


def test_several_extracts_load_in_one_reading(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    extracts = {DATE: ["1", "1", "2"], OTHER: ["3", "x", "x"], "2023-7-3": ["4"], "": ["5"]}
    cells = [tuple({"id_de_caso": i, "extract_date": d}.get(c) for c in S.LANDED_SCHEMA.names) for d, ids in extracts.items() for i in ids]
    raw = spark.createDataFrame(cells, S.LANDED_SCHEMA).mapInPandas(counted, S.LANDED_SCHEMA)
    name = f"{fresh_database(spark, 'once')}.t"
    report = load_extract_dates(spark, raw, name)
    assert report.pop(DATE) == "loaded" and report.pop(OTHER) == "1 rows with values the strict casts reject"
    assert len(report) == 2 and "loaded" not in report.values()
    assert read.value == len(cells)
    assert sorted(tuple(r) for r in parquet_table.read_table(spark, name).select("id_de_caso", "process_date").collect()) == [(1, DATE), (2, DATE)]


def test_stored_extracts_load_as_computed_ones_do(spark, monkeypatch):
    monkeypatch.setattr(transforms, "ROWS_AT_ONCE", 3)
    extracts = {DATE: ["1", "1", "2", "12", "3"], OTHER: ["3", "x", "x"], "2023-7-3": ["4"], "": ["5"]}
    cells = [tuple({"id_de_caso": i, "extract_date": d}.get(c) for c in S.LANDED_SCHEMA.names) for d, ids in extracts.items() for i in ids]
    raw = spark.createDataFrame(cells, S.LANDED_SCHEMA)
    db = fresh_database(spark, "stored")
    reports = [load_extract_dates(spark, raw, f"{db}.t{stored}", stored=bool(stored)) for stored in (0, 1)]
    assert reports[0] == reports[1] and reports[1][DATE] == "loaded"
    first, second = (sorted(map(str, parquet_table.read_table(spark, f"{db}.t{n}").collect())) for n in (0, 1))
    assert first == second and len(second) == 4


def test_stored_extracts_are_read_in_small_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "ROWS_READ_AT_ONCE", 2)
    cells = [tuple({"id_de_caso": str(i), "extract_date": DATE}.get(c) for c in S.LANDED_SCHEMA.names) for i in range(24)]
    spark.createDataFrame(cells, S.LANDED_SCHEMA).repartition(12).write.parquet(f"{tmp_path}/case_reports.parquet")
    raw = tables.read(spark, str(tmp_path), "case_reports")
    parts, write = [], versions.write_version

    def watched(*args, **options):
        parts.append(tables.read(spark, str(tmp_path), "case_reports").rdd.getNumPartitions())
        return write(*args, **options)

    monkeypatch.setattr(versions, "write_version", watched)
    before = raw.rdd.getNumPartitions()
    name = f"{fresh_database(spark, 'parts')}.t"
    assert load_extract_dates(spark, raw, name, stored=True) == {DATE: "loaded"}
    assert before <= 4 and parts == [12]
    assert tables.read(spark, str(tmp_path), "case_reports").rdd.getNumPartitions() == before
    assert parquet_table.read_table(spark, name).count() == 24


def test_reading_in_parts_keeps_options_that_make_them_smaller(spark):
    key = "spark.sql.files.minPartitionNum"
    spark.conf.set(key, "50")
    try:
        with pytest.raises(ValueError), tables.read_in_parts(spark, 10 * tables.ROWS_READ_AT_ONCE):
            assert spark.conf.get(key) == "50"
            raise ValueError
        with tables.read_in_parts(spark, 99 * tables.ROWS_READ_AT_ONCE):
            assert spark.conf.get(key) == "100"
        assert spark.conf.get(key) == "50"
    finally:
        spark.conf.unset(key)
