"""Hot keys and hot groups of copies: results stay exact and plans collapse
repeats before they are shuffled."""

import random

import pandas as pd

from snapkeep.operators.snapshots import snapshot_changes
from snapkeep.plans.cases import clean_landed, gathered_by_date
from snapkeep.schemas import LANDED_SCHEMA


def _landed_row(case_id, date, **extra):
    row = {c: None for c in LANDED_SCHEMA.names}
    row.update(id_de_caso=case_id, extract_date=date, **extra)
    return row


def test_hot_copies_collapse_before_the_layout_shuffle(spark):
    hot = _landed_row("1", "2023-07-20", sexo="F")
    rows = [hot] * 5000 + [_landed_row(str(i), "2023-07-21") for i in range(2, 50)]
    raw = spark.createDataFrame(rows, LANDED_SCHEMA).repartition(4)
    cleaned = gathered_by_date(clean_landed(raw))
    assert cleaned.count() == 49
    plan = cleaned._jdf.queryExecution().executedPlan().toString().splitlines()
    first_dedup_exchange = max(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    assert "HashAggregate" in plan[first_dedup_exchange + 1]


def _brute_force(rows, columns):
    pdf = pd.DataFrame(rows, columns=columns)
    valid = pdf[pdf["process_date"].str.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", na=False) & pdf["k"].notna()]
    dates = sorted(valid["process_date"].unique())
    content = {}
    for d in dates:
        part = valid[valid["process_date"] == d]
        content[d] = {
            k: frozenset(tuple(r) for r in g.drop(columns=["process_date", "k"]).itertuples(index=False))
            for k, g in part.groupby("k")
        }
    out = set()
    for prev, cur in zip(dates, dates[1:]):
        a, b = content[prev], content[cur]
        new = sum(1 for k in b if k not in a)
        gone = sum(1 for k in a if k not in b)
        changed = sum(1 for k in b if k in a and a[k] != b[k])
        same = sum(1 for k in b if k in a and a[k] == b[k])
        out.add((cur, prev, new, gone, changed, same))
    return out


def test_snapshot_changes_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    dates = ["2023-07-01", "2023-07-08", "2023-07-15", None, "2023-7-3"]
    rows = []
    for _ in range(600):
        rows.append((rnd.randrange(40), rnd.choice(["a", "b", None]), rnd.choice(dates)))
    # one hot key with many versions on every date, and exact repeats
    for d in dates[:3]:
        rows += [(0, f"v{rnd.randrange(60)}", d) for _ in range(300)]
    rows += [(None, "x", "2023-07-08")]
    df = spark.createDataFrame(rows, "k int, v string, process_date string")
    got = {tuple(r) for r in snapshot_changes(df, key="k").collect()}
    assert got == _brute_force(rows, ["k", "v", "process_date"])


def test_clustered_write_spreads_a_hot_key_and_keeps_files_sorted(spark):
    from snapkeep.plans.snapshot_jobs import write_clustered
    from snapkeep.workspace import fresh_database

    rows = [(7, f"v{i}", "2023-07-01") for i in range(3000)] + [(i, "x", "2023-07-01") for i in range(1, 400)]
    rows += [(i, None, None) for i in range(5)]
    df = spark.createDataFrame(rows, "id_de_caso int, v string, process_date string")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        table = f"{fresh_database(spark, 'hot')}.t"
        write_clustered(df, table)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    back = spark.table(table)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    files = [r[0] for r in back.selectExpr("input_file_name()").distinct().collect()]
    hot_files = [f for f in files if spark.read.parquet(f).filter("id_de_caso = 7").count() > 0]
    assert len(hot_files) > 1
    for f in files:
        ids = [r[0] for r in spark.read.parquet(f).select("id_de_caso").collect()]
        assert ids == sorted(ids)


def test_very_many_equal_rows_fill_several_files_of_a_table_that_takes_daily_loads(spark):
    from snapkeep.plans.snapshot_jobs import write_clustered
    from snapkeep.targets import table as parquet_table
    from snapkeep.workspace import fresh_database

    table = f"{fresh_database(spark, 'equal')}.t"
    row = spark.createDataFrame([(7, "v", "2023-07-01")], "id_de_caso int, v string, process_date string")
    write_clustered(spark.range(40_000).crossJoin(row).drop("id"), table)
    stored = parquet_table.read_table(spark, table)
    assert stored.count() == 40_000 and stored.distinct().collect() == row.collect()
    assert stored.selectExpr("input_file_name()").distinct().count() > 1
    parquet_table.replace_snapshot(row, table, "2023-07-01")
    assert parquet_table.read_table(spark, table).collect() == row.collect()
