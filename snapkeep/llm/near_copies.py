"""Group documents whose texts are nearly the same.

Texts are compared by their runs of five words, weighted by how often a run
occurs and how rare its words are in the corpus. Consistent weighted sampling
draws from each text so that two texts draw alike as often as their weighted
Jaccard similarity says; texts that agree on a whole band of samples are
compared in full. Equal texts are worked once, each bucket is first compared
with a single text of it, and only texts that remain in different groups meet
again, so a large group of copies costs no more than its size.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import Words, mixed, slices, text_blocks
from snapkeep.llm.components import connected_components, local_roots, stored
from snapkeep.tables import read

SHINGLE = 5
THRESHOLD = 0.8
#: Fifteen bands of four samples: texts of similarity 0.8 share a band with probability 0.9996.
BANDS, BAND_SIZE = 15, 4
#: Document frequencies are counted for so many hashed groups of words, which bounds the table sent to each task.
WORD_BITS = 16
#: Rows on either side of one block of comparisons within a bucket.
BLOCK_ROWS = 1000
#: Texts that agree on fewer of the 60 samples are not compared in full; at similarity 0.8 that befalls 1 pair in 10^7.
LEAST_AGREEING = 30

_DRAWS = np.random.Generator(np.random.PCG64(7))
_SCALE = _DRAWS.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
_COST = np.log(_DRAWS.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
_SHIFT = _DRAWS.random(1 << 16).astype(np.float32)
_SEEDS = _DRAWS.integers(1, 2**63, BANDS * BAND_SIZE, dtype=np.uint64)


def _count_words(batches):
    total = np.zeros(1 << WORD_BITS, np.int64)
    for _, data, bounds in text_blocks(batches, "text"):
        words = Words(data, bounds)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first)).astype(np.uint64)
        seen = np.unique((text << np.uint64(WORD_BITS)) | (words.hashes >> np.uint64(64 - WORD_BITS)))
        total += np.bincount((seen & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["word", "texts"])


def word_weights(documents: DataFrame, text: str = "text") -> np.ndarray:
    """From 1 for words that every text holds to 2 for the rarest, by hashed word."""
    source = documents.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    counts = source.mapInArrow(_count_words, "word int, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    rows = counts.toArrow()  # at most 65,536 rows
    texts = np.ones(1 << WORD_BITS)
    texts[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    most = max(2.0, float(texts.max()))
    return (2 - np.log(texts) / math.log(most)).astype(np.float32)


def weighted_shingles(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """(text number, hash, weight) of each distinct run of five words, in that order.

    A shorter text is one run of all its words.
    """
    words = Words(data, bounds)
    rarity = np.concatenate([[0], np.cumsum(weights[(words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)], dtype=np.float64)])
    at, hashes = words.windows(SHINGLE)
    mean = (rarity[at + SHINGLE] - rarity[at]) / SHINGLE
    text = np.searchsorted(words.first, at, side="right") - 1
    count = np.diff(words.first)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(count == n)
        if len(short):
            begin = words.first[short]
            places, values = words.windows(n)
            text = np.concatenate([text, short])
            hashes = np.concatenate([hashes, values[np.searchsorted(places, begin)]])
            mean = np.concatenate([mean, (rarity[begin + n] - rarity[begin]) / n])
    order = np.lexsort((hashes, text))
    text, hashes, mean = text[order], hashes[order], mean[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))) if len(text) else np.empty(0, np.int64)
    times = np.diff(new, append=len(text))
    return text[new], hashes[new], (mean[new] * times).astype(np.float32), words


def draw_samples(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Consistent weighted samples: a row of 60 for each set starting at ``first``."""
    out = np.empty((len(first), len(_SEEDS)), np.uint64)
    log_weight, low = np.log(weights), np.uint64(0xFFFF)
    of = np.repeat(np.arange(len(first)), np.diff(first, append=len(hashes)))
    for k, seed in enumerate(_SEEDS):
        x = (hashes ^ seed) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(32)
        scale, shift = _SCALE.take((x & low).view(np.int64)), _SHIFT.take(((x >> np.uint64(16)) & low).view(np.int64))
        level = np.floor(log_weight / scale + shift)
        cost = _COST.take((x >> np.uint64(48)).view(np.int64)) - scale * (level - shift + 1)
        best = np.minimum.reduceat(cost, first)
        hit = np.flatnonzero(cost == best[of])
        hit = hit[np.append(True, of[hit][1:] != of[hit][:-1])]
        out[:, k] = mixed(hashes[hit] + level[hit].astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return out


def _sketch(shared):
    def sketch(batches):
        for batch, data, bounds in text_blocks(batches, "text"):
            text, hashes, weights, words = weighted_shingles(data, bounds, shared.value)
            if not len(text):
                continue
            first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            samples = draw_samples(hashes, weights, first)
            bands = np.zeros((len(first), BANDS), np.uint64)
            for k in range(BAND_SIZE):
                bands = mixed(bands * np.uint64(3) + samples[:, k::BAND_SIZE] + np.arange(BANDS, dtype=np.uint64))
            codes = (samples >> np.uint64(56)).astype(np.uint8)
            rows = text[first]
            same = [b" ".join([words.data[a:b].tobytes() for a, b in zip(words.starts[i:j], words.ends[i:j])]) for i, j in zip(words.first[rows], words.first[rows + 1])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(rows)),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in same], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                ],
                names=["key", "same", "bands", "codes"],
            )

    return sketch


def similarity(a: str, b: str, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts; 0 when neither has words."""
    parts = [a.encode(), b.encode()]
    text, hashes, weight, _ = weighted_shingles(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]), weights)
    order = np.argsort(hashes, kind="stable")
    hashes, weight = hashes[order], weight[order].astype(float)
    both = np.flatnonzero(hashes[1:] == hashes[:-1])
    shared = np.minimum(weight[both], weight[both + 1]).sum()
    total = weight.sum() - shared
    return float(shared / total) if total else 0.0


def _verify(pairs: DataFrame, texts: DataFrame, shared, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    def check(batches):
        for batch in slices(batches):
            a, b = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            good = np.array([similarity(x, y, shared.value) >= threshold for x, y in zip(a, b)], bool)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good))

    one = pairs.join(texts.toDF("a", "text_a"), "a")
    return one.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _between_groups(shared, threshold: float):
    """Links between different groups within one block of a bucket.

    Every pair that agrees on enough samples is compared in full; what is returned
    joins all texts that the links connect, with no more than one link for each.
    """

    def compare(table: pa.Table) -> pa.Table:
        side = table.column("left").to_numpy()
        ids, group = table.column("rep").to_numpy(), table.column("component").to_numpy()
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(len(ids), -1)
        found, done = [], 0
        for part, data, bounds in text_blocks(table.select(["text"]).to_batches(), "text"):
            number, *values, _ = weighted_shingles(data, bounds, shared.value)
            found.append((number + done, *values))
            done += len(part)
        text, hashes, weights = map(np.concatenate, zip(*found))
        first = np.searchsorted(text, np.arange(len(ids) + 1))
        total = np.add.reduceat(weights.astype(float), first[:-1])
        left, right = np.flatnonzero(side), np.flatnonzero(~side)
        a, b = [], []
        for i in left:
            near = right[(group[right] != group[i]) & ((codes[right] == codes[i]).sum(axis=1) >= LEAST_AGREEING)]
            if not len(near):
                continue
            own, own_weights = hashes[first[i] : first[i + 1]], weights[first[i] : first[i + 1]]
            size = first[near + 1] - first[near]
            begin = np.cumsum(size) - size
            at = np.repeat(first[near] - begin, size) + np.arange(int(size.sum()))
            place = np.minimum(np.searchsorted(own, hashes[at]), len(own) - 1)
            common = np.where(own[place] == hashes[at], np.minimum(own_weights[place], weights[at]), 0.0)
            both = np.add.reduceat(common, begin)
            near = near[both >= threshold * (total[i] + total[near] - both)]
            a.append(np.full(len(near), i))
            b.append(near)
        a, b = np.concatenate([*a, np.empty(0, np.int64)]), np.concatenate([*b, np.empty(0, np.int64)])
        order = np.argsort(ids, kind="stable")
        same = np.searchsorted(ids[order], ids)  # a text may stand on both sides
        root = local_roots(same[a], same[b], len(ids))[same]
        linked = np.unique(np.concatenate([a, b]))
        return pa.table({"a": ids[linked], "b": ids[order][root[linked]]})

    return compare


def group_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, class_id): documents linked by similar texts share a class, named by its smallest id.

    Texts with equal words are copies. A text that is NULL or has no word is a class
    of its own. ``doc_id`` must be a unique integer; rows without one are left out and
    other columns are ignored.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("string").alias("text")).filter("key IS NOT NULL")
    shared = documents.sparkSession.sparkContext.broadcast(word_weights(source))
    sketches = stored(source.mapInArrow(_sketch(shared), "key long, same binary, bands array<long>, codes binary"), "sketches")
    distinct = stored(sketches.groupBy("same").agg(F.min("key").alias("rep"), F.min_by(F.struct("bands", "codes"), "key").alias("x")), "texts")
    buckets = stored(distinct.select("rep", F.explode("x.bands").alias("bucket")), "buckets")
    centres = buckets.groupBy("bucket").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    pairs = buckets.join(centres, "bucket").filter("rep != centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct()
    pairs = stored(pairs, "pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = stored(source.join(met, "key"), "candidates")
    links = stored(_verify(pairs, texts, shared, threshold), "copies")
    groups = connected_components(links)
    several = (
        buckets.join(centres.select("bucket"), "bucket")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("bucket", "rep", F.coalesce("component", "rep").alias("component"))
    )
    open_buckets = several.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    rest = several.join(open_buckets.filter("low != high").select("bucket", "blocks"), "bucket").join(distinct.select("rep", "x.codes"), "rep")
    rest = rest.join(texts.toDF("rep", "text"), "rep")
    own, every = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    rest = stored(rest, "open-buckets")
    left = rest.withColumns({"row": own, "left": F.lit(True)}).withColumn("column", F.explode(every))
    right = rest.withColumns({"column": own, "left": F.lit(False)}).withColumn("row", F.explode(every))
    blocks = left.unionByName(right).groupBy("bucket", "row", "column")
    more = stored(blocks.applyInArrow(_between_groups(shared, threshold), "a long, b long"), "copies")
    links = links.unionByName(more)
    groups = connected_components(links).withColumnRenamed("node", "rep")
    classes = distinct.select("same", "rep").join(groups, "rep", "left").select("same", F.coalesce("component", "rep").alias("class_id"))
    placed = sketches.select("key", "same").join(classes, "same").select("key", "class_id")
    alone = source.select("key").join(placed, "key", "left")
    return alone.select(F.col("key").alias(doc_id), F.coalesce("class_id", "key").alias("class_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest id.

    Documents without an id stay.
    """
    extra = group_near_copies(documents).filter("doc_id != class_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies, and whether it is the one to keep."""
    classes = group_near_copies(read(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
