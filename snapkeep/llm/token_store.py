"""Token ids in files of 64-bit words, each holding as many ids as fit.

The top four bits of a word say how many ids of which width it holds, from 240
zeros to one id of 60 bits, the escape for anything wider than 30. Documents
follow each other in ascending id order, each closed by an end id. Every block
records how many ids precede it, so readers decode blocks independently.
"""

from __future__ import annotations

import os
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.arrow_text import text_blocks
from snapkeep.tables import read
from snapkeep.workspace import fresh_folder

#: Bytes of text encoded together; each of their distinct words is looked up once.
TOGETHER_BYTES = 4_000_000
VOCABULARY_FILE = "byte_bpe_50k.json"
#: Selector k: so many ids in a word, of so many bits each.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_FILE = "part int, before long, doc_ids array<long>, lengths array<long>, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """64-bit words that hold the ids (below 2**60), greedily filled."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    choice = np.full(n, 15, np.uint8)
    # widest[p][i]: the bits that the widest of the p ids from i on needs, for powers of two p.
    widest = {1: np.frexp(ids.astype(np.float64))[1].astype(np.uint8)}
    for k in range(14, -1, -1):
        count = int(COUNTS[k])
        if count > n:
            break
        power = 1 << (count.bit_length() - 1)
        while power not in widest:
            p = max(widest)
            widest[2 * p] = np.maximum(widest[p][: n - 2 * p + 1], widest[p][p:])
        part = widest[power]
        need = np.maximum(part[: n - count + 1], part[count - power : n - power + 1])
        choice[: len(need)][need <= WIDTHS[k]] = k
    steps, at, starts = COUNTS[choice].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for k in np.unique(selectors):
        rows = np.flatnonzero(selectors == k)
        for j in range(int(COUNTS[k]) if WIDTHS[k] else 0):
            words[rows] |= ids[starts[rows] + j] << np.uint64(j * WIDTHS[k])
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids held by 64-bit words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for k in np.unique(selectors):
        rows = np.flatnonzero(selectors == k)
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for j in range(int(COUNTS[k]) if WIDTHS[k] else 0):
            out[ends[rows] - COUNTS[k] + j] = (words[rows] >> np.uint64(j * WIDTHS[k])) & mask
    return out


def _bytes_of(characters: str, k: int = 0) -> np.ndarray:
    """A table of the bytes that stand at place ``k`` of these characters."""
    table = np.zeros(256, bool)
    table[[c.encode()[k] for c in characters]] = True
    return table


_SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))
_STARTS_SPACE, _ENDS_SPACE = _bytes_of(_SPACES), _bytes_of(_SPACES, -1)
_MARKS = punctuation.replace("'", "")
_LETTER, _MARK = _bytes_of(ascii_letters), _bytes_of(_MARKS)


def borders(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where UTF-8 texts can be cut so that each part is encoded as it is in its text.

    That is at the start of each text, before blanks and between a letter and a
    punctuation mark other than an apostrophe. The split pattern keeps a run of white
    space together up to its last character, so a blank is no border if white space, or
    a byte that may belong to some, stands before it and after it, or if it ends a text
    after white space.
    """
    before, after = np.append(np.uint8(0), data), np.append(data, np.uint8(0))
    cuts = _LETTER[before] & _MARK[after]
    end = np.zeros(len(data) + 2, bool)
    end[bounds] = True
    blanks = np.flatnonzero(data == 32)
    inside = _ENDS_SPACE[before[blanks]] & (_STARTS_SPACE[after[blanks + 1]] | end[blanks + 1])
    cuts[blanks[~inside]] = True
    cuts[bounds] = True
    return np.flatnonzero(cuts)


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, one run after the other."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes with a byte-level vocabulary of the tokenizers library, each distinct word of many texts once.

    Words met in earlier texts are remembered. Beyond ``limit`` of them only those of
    the latest texts are kept, which changes no result.
    """

    def __init__(self, vocabulary: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # the text of a special token is ordinary text
        # Byte-level tokens are spelt with one character for each byte.
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.bytes[number] = len(token)
        self.limit = limit
        self.words = pa.array([], pa.large_string())
        self.ids, self.first, self.size = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        cuts = borders(data, bounds)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        parts = parts.dictionary_encode()
        known = pc.fill_null(pc.index_in(parts.dictionary, self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(known < 0)
        if len(new):
            known[new] = len(self.words) + np.arange(len(new))
            self._learn(parts.dictionary.take(pa.array(new)))
        place = known[parts.indices.to_numpy()]
        ids = self.ids[_runs(self.first[place], self.size[place])]
        ends = np.append(0, np.cumsum(self.size[place]))
        if len(self.words) > self.limit:
            self.words, self.size = parts.dictionary, self.size[known]
            self.ids = self.ids[_runs(self.first[known], self.size)]
            self.first = np.cumsum(self.size) - self.size
        return ids, np.diff(ends[np.searchsorted(cuts, bounds)])

    def _learn(self, new: pa.Array, together: int = 500) -> None:
        """Encode new words, many in one text where the split pattern surely parts them.

        It does so before a blank that a word begins with, and between a letter and a mark.
        """
        words = new.to_pylist()
        letter = len(words)  # stands before each mark
        kind = [0 if w[0] == " " and not w[1:2].isspace() and len(w) > 1 else 1 if w[0] in _MARKS else 2 for w in words]
        blank, mark, other = ([k for k, own in enumerate(kind) if own == wanted] for wanted in range(3))
        order = [*blank, *(k for m in mark for k in (letter, m)), *other]
        words.append(" a")
        row = [words[k] for k in order]
        alone = len(row) - len(other)
        texts = ["".join(row[k : min(k + together, alone)]) for k in range(0, alone, together)] + row[alone:]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
        ends = np.cumsum([len(w.encode()) for w in row])
        stops = np.searchsorted(np.cumsum(self.bytes[ids]), ends, side="right")
        first, size = np.empty(letter + 1, np.int64), np.empty(letter + 1, np.int64)
        size[order] = np.diff(stops, prepend=0)
        first[order] = stops
        first -= size
        self.words = pa.concat_arrays([self.words, new])
        self.first = np.concatenate([self.first, first[:-1] + len(self.ids)])
        self.size = np.concatenate([self.size, size[:-1]])
        self.ids = np.concatenate([self.ids, ids])


_ENCODERS: dict[int, Encoder] = {}


def _encoder(vocabulary: str) -> Encoder:
    """One encoder for each vocabulary and Python process."""
    if (key := hash(vocabulary)) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def write_token_files(
    documents: DataFrame, vocabulary_file: str, path: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode all documents and write their ids to ``path`` in ascending ``doc_id`` order.

    NULL and empty texts hold the end id alone. Documents with equal ids stand side
    by side in any order; other columns are not written. The vocabulary is a
    byte-level one of the tokenizers library, read by the driver.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch, data, bounds in text_blocks(batches, "text", TOGETHER_BYTES):
            ids, lengths = encoder.encode(data, bounds)
            words = pack(np.insert(ids, np.cumsum(lengths), end_id))
            lengths = (lengths + 1).tolist()
            row = [[part], [before], [batch.column("key").to_pylist()], [lengths], [words.astype("<u8").tobytes()]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=["part", "before", "doc_ids", "lengths", "words"])
            before += sum(lengths)

    source = documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    source.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(encode, _FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, 32 bits an
    id, lowest byte first.
    """
    blocks = spark.read.schema(_FILE).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    first, total = {}, 0
    for part, n in sorted(tuple(r) for r in sizes.collect()):  # one row for each written partition
        first[part], total = total, total + n

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], "<u8")).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + first[row["part"]] + row["before"], pa.int64()), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: position, length and checksum."""
    path = fresh_folder(spark, "tokens")
    write_token_files(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("CAST(octet_length(ids) / 4 AS LONG)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
