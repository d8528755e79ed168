"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.workspace import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so lost executors cost no recomputation."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number reachable from each of n nodes over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of a link; the component is its smallest node.

    Repeats of a link and links of a node with itself change nothing; links with a
    NULL end are ignored. Each pass points every node's neighbours at the smallest
    one among them, first the larger neighbours, then the smaller, until only
    stars remain. A node with very many links is reduced to one minimum before the
    shuffle, and its links are joined back without gathering them in one place.
    """
    stars = stored(
        links.select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("component"))
        .filter(f"{a} IS NOT NULL AND {b} IS NOT NULL AND node != component")
        .distinct(),
        "links",
    )
    before = _mark(stars)
    while before[0]:
        turned = stars.select(F.col("component").alias("node"), F.col("node").alias("component"))
        both = stars.unionByName(turned)
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = turned.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        own = stars.join(least, "node").filter("least = node").select("component", "least")
        large = large.unionByName(own.toDF("node", "component")).filter("node != component").distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").filter("component != least").select("component", "least")
        stars = stored(small.unionByName(least.toDF("component", "least")).toDF("node", "component").distinct(), "links")
        after = _mark(stars)
        if after == before:
            break
        before = after
    return stars


def _mark(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("node", "component")
    return tuple(stars.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())
