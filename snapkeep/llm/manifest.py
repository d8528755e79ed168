"""Prove that rows belong to a dataset, by one tree of digests over all of them.

The rows of each group, in order, are the leaves of a subtree, and the groups' roots
are the leaves of the tree above. A row's proof is what its path to the root needs
besides its own digest. Leaves are appended one after the other: a finished subtree
waits for its siblings with the proofs of its leaves so far, and when the last sibling
is finished, all of them grow by one step. Tasks do this for aligned blocks of leaves;
the roots of these blocks are then appended in the same way.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.llm.components import stored
from snapkeep.tables import read

#: Up to so many leaves are appended in one task call.
LEAVES_AT_ONCE = 4096

_STEPS = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def joined_digest(digests: list[str]) -> str:
    """The digest over other digests, as hexadecimal text."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class GrowingTree:
    """A tree of digests to which leaves are appended.

    ``proofs`` has a list of (digests before, digests after) for each leaf, one step
    for each level above it that is finished.
    """

    def __init__(self, width: int):
        self.width = width
        self.proofs: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, int, int]]] = [[]]  # by level: digest, first and last leaf + 1

    def append(self, leaf: str) -> None:
        at = len(self.proofs)
        self.proofs.append([])
        self._add(0, (leaf, at, at + 1))

    def _add(self, level: int, subtree: tuple[str, int, int]) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append(subtree)
        if len(self._open[level]) == self.width:
            self._join(level)

    def _join(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        digests = [digest for digest, _, _ in siblings]
        for k, (_, start, stop) in enumerate(siblings):
            step = ("".join(digests[:k]), "".join(digests[k + 1 :]))
            for proof in self.proofs[start:stop]:
                proof.append(step)
        self._add(level + 1, (joined_digest(digests), siblings[0][1], siblings[-1][2]))

    def close(self, levels: int) -> str:
        """The root after ``levels`` levels; runs that still miss siblings are joined as they are."""
        for level in range(levels):
            if self._open[level]:
                self._join(level)
        return self._open[levels][0][0]


def _levels(leaves: int, width: int) -> int:
    """How many levels a tree over ``leaves`` has above them."""
    levels = 0
    while width**levels < leaves:
        levels += 1
    return levels


def _grown(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes with the proof inside their block, the block's root and how many blocks their tree has."""
    levels = 1
    while width ** (levels + 1) <= LEAVES_AT_ONCE:
        levels += 1
    size = width**levels
    schema = T.StructType(nodes.schema.fields).add("block", "long").add("blocks", "long").add("top", "string")
    schema = schema.add("proof", _STEPS)
    steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        n = block.column("n")[0].as_py()
        tree = GrowingTree(width)
        for leaf in block.column("digest").to_pylist():
            tree.append(leaf)
        top = tree.close(levels if n > size else _levels(n, width))
        rows = len(block)
        block = block.append_column("blocks", pa.array([-(-n // size)] * rows, pa.int64()))
        block = block.append_column("top", pa.array([top] * rows, pa.string()))
        return block.append_column("proof", pa.array(tree.proofs, steps)).select(schema.names)

    return nodes.withColumn("block", F.expr(f"place div {size}")).groupBy("tree", "block").applyInArrow(grow, schema)


def _placed(nodes: DataFrame) -> DataFrame:
    """Nodes with their place in their tree, by ``rank``, and the tree's number of nodes.

    Equal nodes are dealt out at random, so that many of them share no single task.
    """
    keys = ["tree", "rank", "digest", "deal"]
    ordered = nodes.withColumn("deal", F.rand(1)).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "part", (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n")
    )
    return ordered.join(parts, ["tree", "part"]).select("item", "tree", "digest", (F.col("row") + F.col("shift")).alias("place"), "n")


def _proven(nodes: DataFrame, width: int, grouped: bool) -> DataFrame:
    """(item, tree, place, digest, proof, subroot, root) of each node, from the blocks of its layer and the layers above."""
    layer = stored(_grown(nodes, width), "proofs")
    tops = layer.select(F.struct("tree").alias("item"), "tree", F.col("block").alias("place"), F.col("blocks").alias("n"), F.col("top").alias("digest"))
    tops = tops.distinct()
    own = ["item", "tree", "place", "digest"]
    if not tops.filter("n > 1").isEmpty():
        above = _proven(tops, width, grouped).select("tree", F.col("place").alias("block"), F.col("proof").alias("rest"), "subroot", "root")
    elif grouped:
        groups = _placed(tops.select("item", F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest"))
        above = _proven(groups, width, False)
        above = above.select("item.tree", F.lit(0).cast("long").alias("block"), F.col("proof").alias("rest"), F.col("digest").alias("subroot"), "root")
    else:
        return layer.select(*own, "proof", F.col("top").alias("subroot"), F.col("top").alias("root"))
    return layer.join(above, ["tree", "block"]).select(*own, F.concat("proof", "rest").alias("proof"), "subroot", "root")


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def with_proofs(leaves: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf", width: int = 3) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``proof``, an array of (before, after) from the leaf to the root.

    ``leaf`` holds each row's digest (see ``record_digest``), and ``width`` nodes in a
    row are joined to one. Groups are ordered as text, NULL first; rows by ``order``,
    NULL first, then by digest, so the root doesn't depend on how rows are stored.
    Repeated rows are leaves of their own. Other columns are kept, those named like a
    result are replaced. An empty table has no root and gives no rows.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = leaves.select(F.struct(*kept).alias("item"), tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("digest"))
    return _proven(_placed(stored(nodes, "leaves")), width, True).select("item.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the manifest, and whether its proof still holds after half of the texts lost their line breaks."""
    documents = read(spark, folder, "documents")
    shorter = F.replace("text", F.lit("\n"), F.lit(""))
    seen = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, shorter).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select("doc_id", "source", record_digest(*fields, F.col("text")).alias("leaf"), record_digest(*fields, seen).alias("seen_leaf"))
    proven = with_proofs(leaves).withColumn("folded_root", folded(F.col("seen_leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
