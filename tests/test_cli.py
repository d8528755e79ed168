"""The command line runs the daily load and reports the outcome as JSON."""

import json

from snapkeep.__main__ import main
from snapkeep.schemas import LANDED_SCHEMA
from snapkeep.workspace import fresh_database, fresh_folder


def _landed(spark, path):
    rows = []
    for i, date in [(1, "2023-07-22"), (2, "2023-07-22"), (3, "2023-07-23")]:
        row = {c: None for c in LANDED_SCHEMA.names}
        row.update(id_de_caso=str(i), extract_date=date, sexo="F")
        rows.append(row)
    bad = {c: None for c in LANDED_SCHEMA.names}
    bad.update(id_de_caso="x", extract_date="2023-07-21")
    spark.createDataFrame(rows + [bad], LANDED_SCHEMA).write.parquet(path)


def test_cli_load_and_backfill(spark, capsys):
    path = fresh_folder(spark, "cli_landed")
    _landed(spark, path)
    table = f"{fresh_database(spark, 'cli')}.snap"
    assert main(["load", "--landed", path, "--table", table, "--date", "2023-07-22"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {
        "process_date": "2023-07-22", "outcome": "loaded", "rows": 2
    }
    assert main(["load", "--landed", path, "--table", table, "--date", "2023-07-21"]) == 1
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["outcome"] == "failed"
    assert main(["backfill", "--missing-only", "--landed", path, "--table", table]) == 1
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["2023-07-23"] == "loaded" and report["2023-07-21"] != "loaded" and "2023-07-22" not in report
    assert sorted(r.id_de_caso for r in spark.table(table).collect()) == [1, 2, 3]
