"""Paged reads of the case API, as recorded in a page log.

Each page row is one HTTP request: ``fetch_id`` groups the pages of one paged
read of one endpoint for one extract date. A fetch is complete when all its
pages have status 200, their offsets are 0, L, 2L, ... with no gap or repeat
(L the page limit), and only the last page's body is the empty array.

Page rows may be logged twice (identical rows), so each ``page_id`` counts
once. Copies are found, and completeness is decided, on narrow per-page rows, so no
bodies are shuffled; they are read again only for the chosen fetches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.sources.json_records import explode_records, record_count, record_texts


def each_page_once(pages: DataFrame) -> DataFrame:
    """The rows without copies of a page.

    Rows straight from Parquet files are told apart by their place in these: one narrow
    pass finds the first place of each ``page_id`` that is there more than once, and the
    rows at other places are left out. Other rows are compared by shuffling them whole.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = pages.withColumn("_place", place)
    except AnalysisException:
        return pages.dropDuplicates(["page_id"])
    copied = placed.groupBy(F.col("page_id").alias("_copied")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    later_copy = F.col("page_id").eqNullSafe(F.col("_copied")) & (F.col("_place") != F.col("_first"))
    return placed.join(F.broadcast(copied.filter("_n > 1")), later_copy, "left_anti").drop("_place")


def page_facts(pages: DataFrame) -> DataFrame:
    """One narrow row per distinct page: ids, status, offset, limit, time, records."""
    return pages.select(
        "page_id",
        "fetch_id",
        "endpoint",
        "extract_date",
        "attempt",
        "page_offset",
        "page_limit",
        "status",
        "fetched_at",
        F.when(F.col("status") == 200, record_count(F.col("body"))).alias("n_records"),
    ).dropDuplicates(["page_id"])


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """One row per fetch: pages, records, first failure and completeness."""
    facts = page_facts(pages)
    ok = (F.col("status") == 200) & F.col("n_records").isNotNull()
    summary = facts.groupBy("fetch_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.first("extract_date").alias("extract_date"),
        F.first("attempt").alias("attempt"),
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(F.when(F.col("status") == 200, F.col("n_records"))).alias("n_records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min_by(F.when(F.col("status") != 200, F.col("status")),
                 F.when(F.col("status") != 200, F.col("page_offset"))).alias("failed_status"),
        F.count_if(~ok).alias("_bad"),
        F.min("page_offset").alias("_min_off"),
        F.max("page_offset").alias("_max_off"),
        F.count_distinct("page_offset").alias("_n_off"),
        F.count_if(F.col("page_offset") % F.col("page_limit") != 0).alias("_off_mult"),
        F.count_distinct("page_limit").alias("_n_limits"),
        F.max("page_limit").alias("_limit"),
        F.count_if(F.col("n_records") == 0).alias("_n_empty"),
        F.max_by(F.col("n_records"), F.col("page_offset")).alias("_last_records"),
    )
    complete = (
        (F.col("_bad") == 0)
        & (F.col("_min_off") == 0)
        & (F.col("_n_off") == F.col("n_pages"))
        & (F.col("_off_mult") == 0)
        & (F.col("_n_limits") == 1)
        & (F.col("_limit") > 0)
        & (F.col("_max_off") == (F.col("n_pages") - 1) * F.col("_limit"))
        & (F.col("_n_empty") == 1)
        & (F.col("_last_records") == 0)
    )
    return summary.select(
        "fetch_id",
        "endpoint",
        "extract_date",
        "attempt",
        "n_pages",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
        "first_fetched_at",
        F.col("failed_status").cast("int").alias("failed_status"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def chosen_fetches(outcomes: DataFrame) -> DataFrame:
    """Per endpoint and extract date: fetch counts and the fetch whose records count.

    The chosen fetch is the complete one that started last (earliest page
    time), ties to the larger fetch_id; NULL when none is complete.
    """
    order = F.struct(F.col("first_fetched_at"), F.col("fetch_id"))
    return outcomes.groupBy("endpoint", "extract_date").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if("complete").alias("n_complete"),
        F.max_by(F.when(F.col("complete"), F.col("fetch_id")), F.when(F.col("complete"), order)).alias(
            "chosen_fetch_id"
        ),
    )


def chosen_records(pages: DataFrame, fields: Sequence[str], chosen: DataFrame | None = None) -> DataFrame:
    """The records of each endpoint and date's chosen fetch, repeats kept.

    ``chosen`` is what ``chosen_fetches`` gives for these pages, if it is known already.

    ``position`` is the record's index within the fetch (page offset plus the
    index in the page). Pairs without a complete fetch give no rows.
    """
    if chosen is None:
        chosen = chosen_fetches(fetch_outcomes(pages))
    chosen = chosen.filter(F.col("chosen_fetch_id").isNotNull())
    picked = each_page_once(pages).join(
        F.broadcast(chosen.select(F.col("chosen_fetch_id").alias("fetch_id"))), "fetch_id", "left_semi"
    )
    return explode_records(
        picked,
        fields,
        keep=("endpoint", "extract_date", "fetch_id"),
        position_offset=F.col("page_offset"),
    )


def ok_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages, each page_id once."""
    return each_page_once(pages.filter(F.col("status") == 200))


def schema_drift(pages: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per endpoint and extract date: records, unexpected keys and absent fields.

    Over every status-200 page, all fetches. An explicit null counts as a key
    being present. Both lists are sorted by code point, without repeats.
    Keys are made distinct per endpoint and date before they are gathered,
    so a group holds at most one entry per distinct key name.
    """
    expected_arr = F.array(*[F.lit(f) for f in sorted(expected)])
    records = ok_pages(pages).select(
        "endpoint", "extract_date", F.explode(record_texts(F.col("body"))).alias("_text")
    )
    counts = records.groupBy("endpoint", "extract_date").agg(F.count(F.lit(1)).alias("n_records"))
    keys = (
        records.select("endpoint", "extract_date", F.explode(F.json_object_keys("_text")).alias("_key"))
        .distinct()
        .groupBy("endpoint", "extract_date")
        .agg(F.collect_list("_key").alias("_seen"))
    )
    grouped = counts.join(keys, ["endpoint", "extract_date"], "left").withColumn(
        "_seen", F.coalesce(F.col("_seen"), F.array().cast("array<string>"))
    )
    return grouped.select(
        "endpoint",
        "extract_date",
        "n_records",
        F.array_sort(F.array_except(F.col("_seen"), expected_arr)).alias("extra_keys"),
        F.array_sort(F.array_except(expected_arr, F.col("_seen"))).alias("missing_keys"),
    )
