"""Command line: run the jobs from a scheduler, e.g. with ``spark-submit``.

    spark-submit snapkeep/__main__.py load --landed /data/case_reports --table wh.case_snapshots --date 2023-07-23
    python -m snapkeep backfill --landed /data/case_reports --table wh.case_snapshots
    python -m snapkeep validate --landed /data/case_reports
    python -m snapkeep api-load --pages /data/case_pages --table wh.case_snapshots
    python -m snapkeep live-load --url https://host/cases.json --param '$order=:id' --table case_snapshots \\
        --jdbc-url jdbc:postgresql://db/wh --jdbc-user loader --date 2023-07-23
    python -m snapkeep salvage --landed /data/case_reports --table wh.case_snapshots --quarantine wh.case_quarantine
    python -m snapkeep overdue --task-log /data/task_runs --as-of "2023-07-24 00:00:00"

Inputs are Parquet paths; tables are catalog names, so daily runs need a
catalog that outlives one process (a cluster's metastore, or
``--hive-catalog`` for a local Hive metastore). The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings (including
``spark.checkpoint.dir``) are those given to ``spark-submit``. A load prints
one JSON line with its outcome; a failed load exits with status 1. With
``--jdbc-url`` a load's table is one of that database; its password is read from
the environment variable ``SNAPKEEP_JDBC_PASSWORD``.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="snapkeep", description=__doc__.split("\n\n")[0])
    p.add_argument(
        "--hive-catalog",
        action="store_true",
        help="keep tables in a Hive metastore, so they persist between runs without a cluster catalog",
    )
    sub = p.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="clean one extract date and replace it in the snapshot table")
    load.add_argument("--landed", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--date", help="process date YYYY-MM-DD (default: today in UTC)")
    load.add_argument("--keep-repeats", action="store_true", help="do not remove repeated rows")
    load.add_argument("--allow-empty", action="store_true")
    load.add_argument("--timestamp-format", help="datetime pattern of the timestamp columns")
    back = sub.add_parser("backfill", help="load every landed extract date (or the missing ones)")
    back.add_argument("--landed", required=True)
    back.add_argument("--table", required=True)
    back.add_argument("--missing-only", action="store_true")
    back.add_argument("--outcomes-table")
    val = sub.add_parser("validate", help="per-date size, repeats, cast and length errors")
    val.add_argument("--landed", required=True)
    api = sub.add_parser("api-load", help="load every date that the API page log read completely")
    api.add_argument("--pages", required=True)
    api.add_argument("--table", required=True)
    live = sub.add_parser("live-load", help="read the live API and replace one date in the snapshot table")
    live.add_argument("--url", required=True, action="append", help="an endpoint; give one --url for each")
    live.add_argument("--param", action="append", default=[], help="NAME=VALUE sent with each request")
    live.add_argument("--page-size", type=int, default=1000)
    live.add_argument("--timeout", default="30", help="seconds for each request")
    live.add_argument("--table", required=True)
    live.add_argument("--date", help="process date YYYY-MM-DD (default: today in UTC)")
    for command in (load, back, api, live):
        command.add_argument("--jdbc-url", help="the table is in this database")
        command.add_argument("--jdbc-user")
        command.add_argument("--jdbc-driver", help="class of the database's driver")
    salv = sub.add_parser("salvage", help="load the good rows of failed extracts, quarantine the others")
    salv.add_argument("--landed", required=True)
    salv.add_argument("--table", required=True)
    salv.add_argument("--quarantine", required=True)
    over = sub.add_parser("overdue", help="task tries over the delay threshold")
    over.add_argument("--task-log", required=True)
    over.add_argument("--as-of", required=True)
    over.add_argument("--threshold-s", type=float, default=900)
    return p


def print_rows(df) -> None:
    """Every row as one JSON line, fetched one partition at a time."""
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), default=str, ensure_ascii=False))


def _target(args: argparse.Namespace):
    """The table to load: a catalog name, or a table in the database given."""
    if not args.jdbc_url:
        return args.table
    from snapkeep.targets.jdbc import JdbcTarget

    password = os.environ.get("SNAPKEEP_JDBC_PASSWORD")
    return JdbcTarget(args.jdbc_url, args.table, args.jdbc_user, password, args.jdbc_driver)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"snapkeep {args.command}")
    if args.hive_catalog:
        builder = builder.enableHiveSupport()
    spark = builder.getOrCreate()
    from snapkeep.deploy import ship_to_executors
    from snapkeep.operators.runs import overdue_tasks
    from snapkeep.plans import api_pages, cases, live_api, salvage

    ship_to_executors(spark)
    if args.command == "load":
        landed = spark.read.parquet(args.landed)
        date = cases.resolve_run_date(args.date)
        try:
            rows = cases.load_cases_into(
                spark, cases.extract_of(landed, date), _target(args), date, dedup=not args.keep_repeats,
                allow_empty=args.allow_empty, timestamp_format=args.timestamp_format,
            )
        except Exception as exc:
            print(json.dumps({"process_date": date, "outcome": "failed", "reason": str(exc).splitlines()[0]}))
            return 1
        print(json.dumps({"process_date": date, "outcome": "loaded", "rows": rows}))
        return 0
    if args.command == "backfill":
        raw = spark.read.parquet(args.landed)
        if args.missing_only:
            report = cases.load_missing_dates(spark, raw, _target(args))
        else:
            report = cases.load_extract_dates(spark, raw, _target(args), stored=True)
        if args.outcomes_table:
            cases.record_outcomes(spark, report, args.table, args.outcomes_table)
        print(json.dumps(report, sort_keys=True))
        return 0 if all(v == "loaded" for v in report.values()) else 1
    if args.command == "validate":
        print_rows(cases.validate_extracts(spark.read.parquet(args.landed)).orderBy("extract_date"))
        return 0
    if args.command == "api-load":
        report = api_pages.load_from_api(spark, spark.read.parquet(args.pages), _target(args))
        print(json.dumps(report, sort_keys=True))
        return 0 if all(v == "loaded" for v in report.values()) else 1
    if args.command == "live-load":
        date = cases.resolve_run_date(args.date)
        params = dict(p.split("=", 1) for p in args.param)
        outcome = live_api.load_live_api(
            spark, args.url, _target(args), date, args.page_size, params=params, timeout=args.timeout
        )
        print(json.dumps({"process_date": date, "outcome": outcome}))
        return 0 if outcome == "loaded" else 1
    if args.command == "salvage":
        report = salvage.salvage_extracts(spark, spark.read.parquet(args.landed), args.table, args.quarantine)
        print(json.dumps(report, sort_keys=True))
        return 0
    if args.command == "overdue":
        print_rows(overdue_tasks(spark.read.parquet(args.task_log), args.as_of, args.threshold_s))
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
