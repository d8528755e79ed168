"""Ingesting the case API's page log as a stream.

Page rows arrive in any order, some twice. Each micro-batch appends its rows to a
page table partitioned by extract date, where rows of one page_id count once, so a
replay changes nothing. It then chooses anew the complete fetch of every (endpoint,
extract date) it touched, from all pages stored so far, and replaces those pairs'
records. A fetch counts only once complete, and a later complete fetch replaces the
records of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapkeep import schemas as S
from snapkeep.sources.pages import chosen_fetches, chosen_records, fetch_outcomes
from snapkeep.targets import table as parquet_table
from snapkeep.targets.versions import sql_text

RECORD_COLUMNS = ["endpoint", "extract_date", "fetch_id", "position"] + S.SOURCE_FIELDS


def page_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Page rows as a stream of Parquet files arriving in ``folder``."""
    return spark.readStream.schema(S.CASE_PAGES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_page_stream(
    spark: SparkSession, pages: DataFrame, page_table: str, record_table: str, checkpoint: str
) -> StreamingQuery:
    """Keep ``record_table`` at the records of each pair's chosen fetch."""
    parquet_table.ensure_table(spark, page_table, S.CASE_PAGES_SCHEMA, "extract_date")
    cols = ", ".join(
        ["endpoint string", "extract_date string", "fetch_id bigint", "position bigint"]
        + [f"`{c}` string" for c in S.SOURCE_FIELDS]
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {record_table} ({cols}) USING parquet "
        "OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (extract_date, endpoint)"
    )

    def ingest(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parquet_table.append(batch, page_table)
        pairs = batch.select("endpoint", "extract_date").distinct()
        dates = [r[0] for r in pairs.select("extract_date").distinct().collect()]
        stored = parquet_table.read_table(session, page_table).filter(F.col("extract_date").isin(dates))
        touched = stored.join(F.broadcast(pairs), ["endpoint", "extract_date"], "left_semi")
        # Straight from their files, the chosen pages need no shuffle to find copies.
        records = chosen_records(stored, S.SOURCE_FIELDS, chosen_fetches(fetch_outcomes(touched)))
        records.select(*session.table(record_table).columns).write.insertInto(record_table, overwrite=True)
        loaded = records.select("endpoint", "extract_date").distinct()
        for row in pairs.join(loaded, ["endpoint", "extract_date"], "left_anti").collect():
            session.sql(
                f"ALTER TABLE {record_table} DROP IF EXISTS PARTITION "
                f"(extract_date = {sql_text(row['extract_date'])}, endpoint = {sql_text(row['endpoint'])})"
            )

    return pages.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint).start()
