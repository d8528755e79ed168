"""Encode texts with byte-level vocabularies, working each distinct word once.

A text is cut before its blanks, except those with white space of any kind before
them and white space or the end of the text after them: the split pattern keeps a
run of white space whole up to its last character. What follows a cut is encoded alike
wherever it stands. Each task keeps the ids of the stretches it has met, so only
new ones are split by the pattern and encoded.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable

import regex

#: The pattern by which the byte-level vocabularies split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text encoded together; the new words of all of them are worked at once.
TOGETHER_BYTES = 1_000_000

_INNER_BLANK = re.compile(r" (?!\S)(?<=\s )")
_BORDER_BLANK = re.compile(r" (?:(?=\S)|(?<!\s ))")


class _Memory(dict):
    """Notes in ``new`` each key that is asked for before it is known."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> bytes:
        self.new.append(key)
        self[key] = b""
        return b""


class PieceCache:
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``encode_pieces`` maps new pieces of text to such bytes. ``limit`` bounds the
    stretches and pieces remembered; beyond it the memory starts afresh, which
    changes no result.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]], limit: int = 500_000):
        self.encode_pieces, self.limit = encode_pieces, limit
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.stretches, self.pieces = _Memory(), _Memory()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        for memory in (self.stretches, self.pieces):
            memory.new.clear()
            if len(memory) > self.limit:
                memory.clear()
        stretch, piece = self.stretches.__getitem__, self.pieces.__getitem__
        cut = [_BORDER_BLANK.split(t) if _INNER_BLANK.search(t) else t.split(" ") for t in texts]
        first = [self.split(c.pop(0)) for c in cut]
        for c in cut:
            deque(map(stretch, c), 0)
        split = [self.split(" " + s) for s in self.stretches.new]
        for parts in (*first, *split):
            deque(map(piece, parts), 0)
        self.pieces.update(zip(self.pieces.new, self.encode_pieces(self.pieces.new)))
        self.stretches.update(zip(self.stretches.new, [b"".join(map(piece, p)) for p in split]))
        return [b"".join([*map(piece, f), *map(stretch, c)]) for f, c in zip(first, cut)]
