"""Text columns as NumPy byte arrays, and hashes of their words.

Spark hands text to Python tasks as Arrow batches. These helpers view a batch
as one array of UTF-8 bytes and hash all its words at once, so no Python object
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 250_000

_MIX = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, size=256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POWERS: list[np.ndarray] = []


def text_blocks(
    batches: Iterator[pa.RecordBatch], text: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the bytes of their text (or binary) column and each row's bounds in them.

    NULL text counts as empty. Row i of a slice holds ``data[bounds[i]:bounds[i + 1]]``.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            continue
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
        start = 0
        while start < len(column):
            stop = int(np.searchsorted(bounds, bounds[start] + block_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), len(column))
            yield (
                batch.slice(start, stop - start),
                data[bounds[start] : bounds[stop]],
                bounds[start : stop + 1] - bounds[start],
            )
            start = stop


def slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The batches in parts small enough to become Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0 to n, and its inverses, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        _POWERS[:] = [
            np.concatenate(([np.uint64(1)], np.multiply.accumulate(np.full(size, x, np.uint64)))) for x in (_BASE, _INVERSE)
        ]
    return _POWERS[0][: n + 1], _POWERS[1][: n + 1]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of ``data`` follows."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_MIX[data] * up[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[starts:ends]``, equal for equal bytes wherever they lie."""
    _, down = powers(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


class Words:
    """The words of a block of texts: runs of letters, digits and non-ASCII
    characters after lower-casing A-Z, never across two texts.

    ``starts`` and ``ends`` are byte positions, ``hashes`` the words' hashes,
    and the words of text i are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _WORD[self.data]
        begins = inside[1:] & ~inside[:-1]
        cuts = bounds[1:-1]
        begins[cuts] = inside[1:][cuts]
        stops = inside[:-1] & ~inside[1:]
        stops[cuts] = inside[:-1][cuts]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.hashes = stretch_hashes(prefix_hashes(self.data), self.starts, self.ends)
        self.first = np.searchsorted(self.starts, bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For every run of ``size`` words of one text: its first word's index and its hash."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * _BASE + self.hashes[k : k + n]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        whole = np.flatnonzero(text[:n] == text[size - 1 :])
        return whole, mixed(total[whole])

    def normal(self, start: int, stop: int) -> bytes:
        """Words ``start`` to ``stop`` as lower-cased bytes, joined by blanks."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start:stop], self.ends[start:stop]))
