"""Byte-level BPE encoding by replaying merges over a whole batch of words.

Each task gathers the distinct words of its texts and applies the vocabulary's
merges to all of them at once, in rank order. An inverted index leads from a
merge to the places where its pair stands; a merge updates only the pairs on
either side of it. The ids equal those of encoding every word by itself.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import text_blocks
from snapkeep.llm.piece_cache import TOGETHER_BYTES, PieceCache
from snapkeep.tables import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """A vocabulary whose merges are replayed over many words together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.width = max(self.tokens) + 1
        self.pairs = {
            ranks[token[:k]] * self.width + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word; a word that is itself a token stays whole."""
        out: list = [[self.ranks[w]] if w in self.ranks else None for w in words]
        open_words = [k for k, ids in enumerate(out) if ids is None]
        joined = b"".join(words[k] for k in open_words)
        ids = list(map(self.byte_ids.__getitem__, joined))
        n = len(ids)
        after, before, word_of = list(range(1, n + 1)), list(range(-1, n - 1)), [0] * n
        spans, at = [], 0
        for number, k in enumerate(open_words):
            end = at + len(words[k])
            spans.append((at, end))
            if end > at:
                after[end - 1] = before[at] = -1
                word_of[at:end] = [number] * (end - at)
            at = end
        self._replay(ids, after, before, word_of)
        for k, (start, end) in zip(open_words, spans):
            out[k] = [x for x in ids[start:end] if x >= 0]
        return out

    def _replay(self, ids: list[int], after: list[int], before: list[int], word_of: list[int]) -> None:
        """Merge in place; -1 marks the places that a merge has taken up."""
        pair, width = self.pairs.get, self.width
        places: dict[int, list[int]] = {}
        for i, j in enumerate(after):
            if j >= 0 and (rank := pair(ids[i] * width + ids[j])) is not None:
                places.setdefault(rank, []).append(i)
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            here = places.pop(rank)
            here.sort()
            waiting, later = -1, []
            for i in here:
                j = after[i]
                if j < 0 or ids[i] < 0 or pair(ids[i] * width + ids[j]) != rank:
                    continue
                if word_of[i] == waiting:  # a merge of lower rank has just become possible in this word
                    later.append(i)
                    continue
                ids[i], ids[j], k, p = rank, -1, after[j], before[i]
                after[i] = k
                if k >= 0:
                    before[k] = i
                for left, right in ((p, i), (i, k)):
                    if left >= 0 and right >= 0 and (new := pair(ids[left] * width + ids[right])) is not None:
                        if new in places:
                            places[new].append(left)
                        else:
                            places[new] = [left]
                            heapq.heappush(queue, new)
                        if new < rank:
                            waiting = word_of[i]
            if later:
                places[rank] = later
                heapq.heappush(queue, rank)

    def decode(self, ids: bytes) -> bytes:
        """The text bytes of ids given as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_LOADED: dict[tuple, tuple[MergeReplay, PieceCache]] = {}


def _codec(ranks: dict[bytes, int], key: str) -> tuple[MergeReplay, PieceCache]:
    if key not in _LOADED:
        replay = MergeReplay(ranks)
        encode = lambda pieces: [np.array(x, "<u4").tobytes() for x in replay.encode_words([p.encode() for p in pieces])]
        _LOADED.clear()
        _LOADED[key] = replay, PieceCache(encode)
    return _LOADED[key]


def encode_texts(documents: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids and the text that they decode to.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded`` (binary: UTF-8). NULL and empty texts have no ids. Repeated ids of
    documents are encoded row by row; other columns are ignored. ``rank_file`` is
    read by the driver, so executors need no copy.
    """
    ranks = read_ranks(rank_file)
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        replay, cache = _codec(shared.value, name)
        for batch, data, bounds in text_blocks(batches, "text", TOGETHER_BYTES):
            ids = cache.encode([data[a:b].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:])])
            columns = [batch.column("key"), pa.array(ids, pa.binary()), pa.array(map(replay.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "ids", "decoded"])

    source = documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(encode, "key long, ids binary, decoded binary").withColumnRenamed("key", doc_id)


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Count and digests of each document's ids, and the digest of its decoded text."""
    return encoded.select(
        "doc_id",
        F.expr("CAST(octet_length(ids) / 4 AS LONG)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document, by the multilingual vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(encode_texts(read(spark, folder, "documents"), path))
