import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from snapkeep.llm import manifest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, width):
    """Root and proofs, level by level over the whole list."""
    proofs, nodes, under = [[] for _ in leaves], list(leaves), [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + width, len(nodes))) for k in range(0, len(nodes), width)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, under = [H(*(nodes[k] for k in run)) for run in runs], [[leaf for k in run for leaf in under[k]] for run in runs]
    return nodes[0], proofs


SIZES = {None: 2, "": 1, "a": 100, "b": 27, "ab": 28, "é": 9, "z": 1}


@pytest.mark.parametrize("width, at_once", [(3, 9), (2, 4096), (3, 3)])
def test_proofs_against_a_tree_built_level_by_level(spark, monkeypatch, width, at_once):
    monkeypatch.setattr(manifest, "LEAVES_AT_ONCE", at_once)
    rows = [(k, source, H(f"{source}{k}"), "kept") for source, size in SIZES.items() for k in reversed(range(size))]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, place string").repartition(5)
    found = {(r.source, r.doc_id): r for r in manifest.with_proofs(table, width=width).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()}
    assert len(found) == len(rows)
    sources = sorted(SIZES, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: tree([H(f"{s}{k}") for k in range(SIZES[s])], width) for s in sources}
    root, outer = tree([inner[s][0] for s in sources], width)
    for (source, doc_id), row in found.items():
        subroot, proofs = inner[source]
        assert (row.subroot, row.root, row.folded, row.place) == (subroot, root, root, "kept")
        assert [tuple(s) for s in row.proof] == proofs[doc_id] + outer[sources.index(source)]


def test_digests_tell_rows_apart(spark):
    rows = [(None, "a"), ("", "a"), ("a", None), ("a", ""), ("-", "a"), ("1:a", ""), ("é", "a"), ("e", "a")]
    table = spark.createDataFrame(rows, "x string, y string")
    digests = [r[0] for r in table.select(manifest.record_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(digests)) == len(rows)
    assert digests[0] == H("-1:a") and digests[6] == H("2:é1:a")


def test_a_changed_text_breaks_only_its_own_proof(spark, tmp_path):
    rows = [(k, "s", None, k, f"line {k}\nend" if k % 2 else None) for k in range(40)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_proofs(spark, str(tmp_path)).collect()
    for row in found:
        assert row.verified == (row.doc_id % 2 == 0 or zlib.crc32(str(row.doc_id).encode()) % 2 == 1)
    assert {r.verified for r in found} == {True, False}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(None, None, H("x"))] * 30 + [(None, None, H("y")), (1, None, H("x"))]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    found = manifest.with_proofs(table).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 32 and {r.folded for r in found} == {found[0].root}
    again = manifest.with_proofs(table.repartition(7)).first()
    assert again.root == found[0].root
    assert manifest.with_proofs(table.limit(0)).count() == 0
