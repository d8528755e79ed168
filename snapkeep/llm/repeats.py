"""Remove long strings that occur more than once in a corpus, by suffix arrays.

A string of 200 bytes that stands in two places has the same smallest hash of 100
consecutive bytes in both: its anchor. Each document is cut into stretches of
strings with one anchor. Anchors met once cannot hide a repeat, and stretches
alike in every byte need no comparison. The distinct rest is gathered by anchor
into shards of bounded size, where a suffix array and the common prefixes of
neighbouring suffixes show which strings repeat. An anchor whose distinct
stretches are too much for a shard, as in a passage that very many documents
share, is first split by anchors of more bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import prefix_hashes, slices, stretch_hashes, text_blocks
from snapkeep.llm.components import stored
from snapkeep.llm.suffix_array import common_prefixes, suffix_array
from snapkeep.tables import read

LENGTH = 200
#: The anchor is the smallest hash of this share of a string.
GRAM_SHARE = 2
#: Text of about so many bytes goes into one suffix array; an anchor with more is split by longer anchors.
SHARD_BYTES = 500_000
#: Ends a stretch inside a shard; no UTF-8 text holds this byte.
_END = np.uint8(255)
_STRETCH = "anchor long, own long, key long, start int, n int, twice boolean"
_PIECE = "anchor long, hot boolean, key long, start int, text binary"


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _stretches(length: int, gram: int, with_text: bool = False):
    """Cuts each text into stretches of strings whose smallest hash of ``gram`` bytes is the same."""
    width = length - gram + 1

    def cut(batches):
        for batch, data, bounds in text_blocks(batches, "text"):
            if len(data) < length:
                continue
            sums = prefix_hashes(data)
            at = np.arange(len(data) - gram + 1)
            grams = stretch_hashes(sums, at, at + gram)
            least = sliding_minimum(grams, width)
            stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])  # after the last string of each text
            text = np.flatnonzero(stops > bounds[:-1])
            new = np.append(True, least[1:] != least[:-1])
            new[bounds[text]] = True
            starts = np.flatnonzero(new)
            of = np.searchsorted(bounds, starts, side="right") - 1
            whole = starts < stops[of]
            starts, of, after = starts[whole], of[whole], np.append(starts[1:], len(data))[whole]
            count = np.minimum(after, stops[of]) - starts
            windows = np.lib.stride_tricks.sliding_window_view(grams, width)
            first = starts + windows[starts].argmin(axis=1)
            last = starts + count - 1
            last = last + width - 1 - windows[last][:, ::-1].argmin(axis=1)
            ends = starts + count + length - 1
            columns = {
                "anchor": pa.array(least[starts].view(np.int64)),
                "own": pa.array(stretch_hashes(sums, starts, ends).view(np.int64)),
                "key": batch.column("key").take(pa.array(of)),
                "start": pa.array((starts - bounds[of] + batch.column("start").to_numpy()[of]).astype(np.int32)),
                "n": pa.array(count.astype(np.int32)),
                "twice": pa.array(first != last),  # the anchor stands here twice
            }
            if with_text:
                columns["text"] = pa.array([data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def _pieces(length: int):
    def take(batches):
        for batch in slices(batches):
            for row in batch.to_pylist():
                text = row["text"].encode()
                parts = row["parts"]
                column = lambda name, kind: pa.array([p[name] for p in parts], kind)
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": column("anchor", pa.int64()),
                        "hot": column("hot", pa.bool_()),
                        "key": pa.array([row["key"]] * len(parts), pa.int64()),
                        "start": column("start", pa.int32()),
                        "text": pa.array([text[p["start"] : p["start"] + p["n"] + length - 1] for p in parts], pa.binary()),
                    }
                )

    return take


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of true values."""
    edges = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _in_shard(length: int):
    def find(table: pa.Table) -> pa.Table:
        pieces = table.column("text").to_pylist()
        text = np.frombuffer(b"".join(x for p in pieces for x in (p, b"\xff")), np.uint8)
        begins = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        order = suffix_array(text)
        shared = common_prefixes(text, order, length)
        repeats = shared >= length
        before = np.empty(len(text), np.int64)
        before[order[1:]] = order[:-1]
        repeats[before[np.flatnonzero(repeats)]] = True
        strings = np.concatenate([[0], np.cumsum(text == _END)])
        whole = np.flatnonzero(repeats)
        repeats[whole[strings[np.minimum(whole + length, len(text))] != strings[whole]]] = False
        starts, stops = _ranges(repeats)
        of = np.searchsorted(begins, starts, side="right") - 1
        base = table.column("start").to_numpy()[of] - begins[of]
        key = table.column("key").take(pa.array(of))
        return pa.table({"key": key, "first": (base + starts).astype(np.int32), "last": (base + stops).astype(np.int32)})

    return find


def _compared(stretches: DataFrame, length: int, last: bool = False) -> tuple[DataFrame, DataFrame]:
    """What repeats as a whole, as (key, first, last), and one stretch for each distinct text that may repeat in part.

    ``last`` says that stretches with one anchor hold one string each, or runs of it.
    A distinct stretch is ``hot`` if those of its anchor are too much for one suffix array.
    """
    anchors = stretches.groupBy("anchor").agg(
        F.count("*").alias("places"), F.max("twice").alias("any_twice"), F.min("own").alias("low"), F.max("own").alias("high")
    )
    alike = F.lit(last) | F.expr("places > 1 AND low = high")
    anchors = anchors.filter("places > 1 OR any_twice").select("anchor", alike.alias("alike"))
    suspects = stored(stretches.drop("twice").join(anchors, "anchor"), "suspects")
    mixed = suspects.filter("NOT alike")
    at = F.struct(*[c for c in ("key", "start", "n", "text") if c in stretches.columns])
    variants = stored(mixed.groupBy("anchor", "own").agg(F.count("*").alias("copies"), F.min(at).alias("at")), "variants")
    copied = mixed.join(variants.filter("copies > 1").select("anchor", "own"), ["anchor", "own"], "left_semi")
    whole = suspects.filter("alike").select(copied.columns).unionByName(copied)
    hot = variants.groupBy("anchor").agg(F.sum(F.col("at.n") + length).alias("bytes")).filter(F.col("bytes") > SHARD_BYTES)
    distinct = variants.join(hot, "anchor", "left").select("anchor", F.col("bytes").isNotNull().alias("hot"), "at.*")
    return whole.select("key", F.col("start").alias("first"), (F.col("start") + F.col("n")).alias("last")), distinct


def find_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, first, last): in document ``key``, the strings of ``length`` bytes that
    start from ``first`` up to before ``last`` also start somewhere else.

    Ranges may touch or overlap. Texts are UTF-8 bytes; NULL and shorter texts hold no
    such string. ``doc_id`` must be a unique integer; rows without one are left out.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("string").alias("text")).filter("key IS NOT NULL")
    gram = max(1, length // GRAM_SHARE)
    long_enough = source.filter(F.octet_length("text") >= length).withColumn("start", F.lit(0))
    found, distinct = _compared(stored(long_enough.mapInArrow(_stretches(length, gram), _STRETCH), "stretches"), length)
    parts = distinct.groupBy("key").agg(F.collect_list(F.struct("anchor", "hot", "start", "n")).alias("parts"))  # no more than a document's length allows
    pieces = stored(source.join(parts, "key").mapInArrow(_pieces(length), _PIECE), "pieces")
    small, hot = pieces.filter("NOT hot"), pieces.filter("hot")
    while not hot.isEmpty():
        # Equal strings share the smallest hash of any number of bytes, so longer grams part the others and lose no repeat.
        gram = length - (length - gram) // 4
        cut = hot.mapInArrow(_stretches(length, gram, with_text=True), _STRETCH + ", text binary")
        whole, distinct = _compared(stored(cut, "stretches"), length, last=gram == length)
        found = found.unionByName(whole)
        small = small.unionByName(distinct.filter("NOT hot").select(small.columns))
        hot = distinct.filter("hot")
    size = small.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // SHARD_BYTES + 1)).alias("shard")
    partly = small.select(shard, "key", "start", "text").groupBy("shard").applyInArrow(_in_shard(length), "key long, first int, last int")
    return found.unionByName(partly)


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the byte ranges (in any order), and the number of separate gaps."""
    out, at, gaps = [], 0, 0
    for a, b in sorted(spans):
        if a > at or not gaps:
            out.append(text[at:a])
            gaps += 1
        at = max(at, b)
    return b"".join([*out, text[at:]]), gaps


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Each document's bytes outside every string of ``length`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (binary: a cut may fall inside a
    character) and ``n_spans``, the number of removed runs. NULL texts count as
    empty; see ``find_repeats`` for ids.
    """
    found = stored(find_repeats(documents, doc_id, text, length), "repeats")
    spans = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))
    source = documents.select(F.col(doc_id).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def remove(batches):
        for batch in slices(batches):
            keys, texts, cuts = (batch.column(k).to_pylist() for k in ("key", "text", "spans"))
            texts = [t.encode() for t in texts]
            kept = [kept_bytes(t, [(x["first"], x["last"] + length - 1) for x in c or []]) for t, c in zip(texts, cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array([k for k, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())],
                names=["key", "n_bytes", "kept", "n_spans"],
            )

    joined = source.filter("key IS NOT NULL").join(spans, "key", "left")
    return joined.mapInArrow(remove, "key long, n_bytes long, kept binary, n_spans long").withColumnRenamed("key", doc_id)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what every document keeps once repeated strings of 200 bytes are removed."""
    kept = remove_repeats(read(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return kept.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
