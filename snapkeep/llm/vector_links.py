"""Exact links between embedding vectors of one label whose cosine reaches a threshold.

Unit vectors with cosine c lie sqrt(2 - 2c) apart. Every vector belongs to the
cell of its nearest pivot and is also copied to each other cell whose border
lies within that distance, so all links of a vector are found in its own cell.
Equal vectors are worked once. A cell is compared in blocks of bounded size, and
a block returns counts and one link per vector, on either side, instead of all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.components import connected_components, local_roots, stored
from snapkeep.tables import read

THRESHOLD = 0.98
#: Vectors on either side of one block of comparisons.
BLOCK_ROWS = 2000
#: Pivots grow with the square root of the vectors, up to so many.
MOST_PIVOTS = 1024


def unit_rows(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as rows of unit length, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _place(pivots, threshold: float):
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))

    def place(batches):
        centres = pivots.value
        apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
        for whole in batches:
            for start in range(0, len(whole), 4096):
                batch = whole.slice(start, 4096)
                near = unit_rows(batch.column("vector")) @ centres.T
                home = near.argmax(axis=1)
                rows = np.arange(len(home))
                # A vector's distance to the border with another cell is (own - other) / pivots' distance.
                copies = near[rows, home][:, None] - near <= reach * apart[home] + 1e-9
                copies[rows, home] = True
                row, cell = np.nonzero(copies)
                out = batch.take(pa.array(row))
                columns = [*out.columns, pa.array(cell, pa.int32()), pa.array(cell == home[row])]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cell", "home"])

    return place


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        side = table.column("left").to_numpy()
        ids, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        rows = unit_rows(table.column("vector").combine_chunks())
        left, right = np.flatnonzero(side), np.flatnonzero(~side)
        a, b = np.nonzero(rows[left] @ rows[right].T >= threshold)
        a, b = left[a], right[b]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        links = np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
        order = np.argsort(ids, kind="stable")
        same = np.searchsorted(ids[order], ids)  # a vector may stand on both sides
        root = local_roots(same[a], same[b], len(ids))
        keep = np.unique(np.concatenate([a, b]))  # those on the right count no links here, but join the component
        return pa.table({"rep": ids[keep], "links": links[keep], "near": ids[order][root[same[keep]]]})

    return compare


def link_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Per vector: how many others it links with, and its component.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable over
    links) and ``kept``. Vectors link when their labels are equal and their cosine is
    at least ``threshold``. A vector that is NULL, empty, zero or holds a NULL or
    non-finite component, or whose label is NULL, links with nothing; so do vectors
    of different lengths. ``vec_id`` must be a unique integer; other columns are ignored.
    """
    spark = vectors.sparkSession
    source = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    fit = F.col("label").isNotNull() & (F.size("vector") > 0)
    fit &= F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit &= F.exists("vector", lambda x: x != 0)
    fit = F.coalesce(fit, F.lit(False))
    key = F.sha2(F.to_json(F.struct("label", "vector")), 256).alias("same")
    usable = source.filter(fit)
    distinct = stored(
        usable.groupBy(key, "label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vectors"
    )
    found = None
    for (width,) in distinct.select(F.size("vector")).distinct().collect():
        links = _links_of_width(spark, distinct.filter(F.size("vector") == width), threshold)
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = spark.createDataFrame([], "rep long, links long, near long")
    found = stored(found, "vector-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(found, "rep", "near").withColumnRenamed("node", "rep")
    by_rep = distinct.select("same", "rep", "copies").join(counts, "rep", "left").join(parts, "rep", "left")
    members = usable.select("id", key).join(by_rep, "same")
    rows = members.select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    alone = source.filter(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.unionByName(alone).select(
        F.col("id").alias(vec_id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def choose_pivots(distinct: DataFrame) -> np.ndarray:
    """Some of the vectors, as rows of unit length."""
    wanted = min(MOST_PIVOTS, max(1, math.isqrt(distinct.count()) // 4))
    chosen = distinct.orderBy(F.xxhash64("rep")).limit(wanted).select("vector").toArrow().column("vector").combine_chunks()
    return np.unique(unit_rows(chosen), axis=0)


def _links_of_width(spark: SparkSession, distinct: DataFrame, threshold: float) -> DataFrame:
    """Links between distinct vectors of one length: partial counts and one neighbour each."""
    pivots = spark.sparkContext.broadcast(choose_pivots(distinct))
    rows = distinct.select("rep", "copies", "label", "vector")
    schema = f"rep long, copies long, label {rows.schema['label'].dataType.simpleString()}, vector array<double>, cell int, home boolean"
    placed = stored(rows.mapInArrow(_place(pivots, threshold), schema), "cells")
    size = placed.groupBy("label", "cell").agg(F.count("*").alias("n")).select(
        "label", "cell", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = placed.join(size, ["label", "cell"])
    left = placed.filter("home").withColumns({"row": own, "left": F.lit(True)}).withColumn("column", F.explode(every))
    right = placed.withColumns({"column": own, "left": F.lit(False)}).withColumn("row", F.explode(every))
    blocks = left.unionByName(right).select("label", "cell", "row", "column", "rep", "copies", "vector", "left")
    return blocks.groupBy("label", "cell", "row", "column").applyInArrow(_compare(threshold), "rep long, links long, near long")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors of the embeddings table."""
    return link_vectors(read(spark, folder, "embeddings"))
