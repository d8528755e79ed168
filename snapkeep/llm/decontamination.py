"""Find and remove passages of benchmark texts in training documents.

Each benchmark text gives windows of 13 consecutive words; a shorter text is a
single window. The windows' hashes travel to every task, which slides the same
window over its documents, compares each hit word for word, and reports the
words covered. Documents are never shuffled. A benchmark too large for one
broadcast is taken in slices, whose hits are merged for each document.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import Words, text_blocks
from snapkeep.llm.components import stored
from snapkeep.tables import read

WINDOW = 13
#: A broadcast holds the windows of at most so many bytes of benchmark text.
SLICE_BYTES = 16_000_000
_HITS = "key long, n_words long, hits array<struct<first:long,last:long>>, bytes array<struct<start:long,stop:long>>, items array<string>"


class BenchmarkWindows:
    """The windows of benchmark texts, searchable by hash."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        found: dict[tuple[int, int], dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            words = Words(data, np.array([0, len(data)]))
            if length := min(size, len(words.hashes)):
                for at, value in zip(*(x.tolist() for x in words.windows(length))):
                    found[length, value][words.normal(at, at + length)].add(item)
        self.texts = {k: {text: sorted(ids) for text, ids in v.items()} for k, v in found.items()}
        self.hashes = {n: np.array([h for m, h in found if m == n], np.uint64) for n in {n for n, _ in found}}
        self.maybe = {}
        for n, hashes in self.hashes.items():
            self.maybe[n] = np.zeros(1 << 20, bool)
            self.maybe[n][hashes >> np.uint64(44)] = True

    def in_block(self, words: Words) -> list[tuple[int, int, list[str]]]:
        """(first word, word after the last, item ids) of every window that occurs."""
        out = []
        for n, hashes in self.hashes.items():
            at, values = words.windows(n)
            near = np.flatnonzero(self.maybe[n][values >> np.uint64(44)])
            for k in near[np.isin(values[near], hashes)].tolist():
                first = int(at[k])
                if ids := self.texts[n, int(values[k])].get(words.normal(first, first + n)):
                    out.append((first, first + n, ids))
        return sorted(out, key=lambda x: x[:2])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans made one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(windows):
    def scan(batches):
        known = windows.value
        for batch, data, bounds in text_blocks(batches, "text"):
            words = Words(data, bounds)
            by_text: dict[int, list] = defaultdict(list)
            for first, last, ids in known.in_block(words):
                by_text[int(np.searchsorted(words.first, first, side="right")) - 1].append((first, last, ids))
            hits, spans, items = [], [], []
            for i in range(len(batch)):
                own = merged([x[:2] for x in by_text[i]]) if i in by_text else []
                base = int(words.first[i])
                hits.append([{"first": a - base, "last": b - base} for a, b in own])
                spans.append([{"start": int(words.starts[a] - bounds[i]), "stop": int(words.ends[b - 1] - bounds[i])} for a, b in own])
                items.append(sorted({x for hit in by_text[i] for x in hit[2]}) if i in by_text else [])
            span = lambda a, b: pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(hits, span("first", "last")),
                    pa.array(spans, span("start", "stop")),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=["key", "n_words", "hits", "bytes", "items"],
            )

    return scan


def _merge_slices(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    out = {"key": key[0].as_py(), "n_words": rows[0]["n_words"]}
    for name, a, b in (("hits", "first", "last"), ("bytes", "start", "stop")):
        out[name] = [{a: x, b: y} for x, y in merged([(s[a], s[b]) for r in rows for s in r[name]])]
    out["items"] = sorted({x for r in rows for x in r["items"]})
    return pa.Table.from_pylist([out], schema=table.schema)


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Per document: words, runs of words that occur in the benchmark, and whose they are.

    Returns ``doc_id``, ``n_words``, ``hits`` (word ranges, merged), ``bytes`` (the
    same ranges as UTF-8 byte positions) and ``items`` (ids as text, sorted). NULL
    or empty texts have no words and no hits; benchmark rows without words or id
    match nothing; other columns are ignored. ``doc_id`` must be an integer; rows
    without one, or with the same one, are judged each by itself.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // slice_bytes) or 1
    source = documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    if slices > 1:  # hits are merged by row, since ids may be missing or repeated
        rows = stored(source.withColumnRenamed("key", "id").withColumn("key", F.monotonically_increasing_id()), "numbered-documents")
        source = rows.select("key", "text")
    found = None
    for k in range(slices):
        part = items if slices == 1 else items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k)
        windows = spark.sparkContext.broadcast(BenchmarkWindows([tuple(r) for r in part.collect()], window))
        hits = source.mapInArrow(_scan(windows), _HITS)
        found = hits if found is None else found.unionByName(hits)
    if slices > 1:
        found = found.groupBy("key").applyInArrow(_merge_slices, _HITS).join(rows.select("key", "id"), "key")
        found = found.withColumn("key", F.col("id")).drop("id")
    return found.withColumnRenamed("key", doc_id)


def contaminated(hits: str = "hits", n_words: str = "n_words"):
    """True where benchmark text covers at least a twentieth of a document's words."""
    n_hit = covered_words(hits)
    return (n_hit > 0) & (20 * n_hit >= F.col(n_words))


def covered_words(hits: str = "hits"):
    """Words inside the merged ranges."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, whole and with all columns, less the contaminated ones.

    Both tables need the columns of ``find_benchmark_text``; a document with a NULL
    id or text stays.
    """
    found = find_benchmark_text(documents.filter("doc_id IS NOT NULL"), benchmark)
    bad = found.filter(contaminated()).select("doc_id")
    return documents.join(bad, "doc_id", "left_anti").select(documents.columns)


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given UTF-8 byte ranges (sorted, disjoint)."""
    data, out, at = text.encode(), [], 0
    for a, b in spans:
        out.append(data[at:a])
        at = b
    return b"".join([*out, data[at:]]).decode()


def cut_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with each benchmark passage removed from the text instead."""
    found = find_benchmark_text(documents.filter("doc_id IS NOT NULL"), benchmark)
    spans = found.filter(F.size("bytes") > 0).select("doc_id", F.col("bytes").alias("__cut"))

    @F.pandas_udf("string")
    def cut(texts, cuts):
        return texts.combine(cuts, lambda t, c: t if c is None else cut_spans(t, [(x["start"], x["stop"]) for x in c]))

    joined = documents.join(spans, "doc_id", "left")
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(cut("text", "__cut"))
    return joined.withColumn("text", text).select(documents.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged against the benchmark table."""
    found = find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        covered_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
