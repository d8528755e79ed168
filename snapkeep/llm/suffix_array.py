"""Suffix arrays by induced sorting, one NumPy step for each symbol's bucket.

Suffixes are classed as larger (L) or smaller (S) than their successor. The
leftmost S suffixes of each run (LMS) are sorted first, by recursion over the
names of the substrings between them; every other suffix then follows from the
order of its successor in two sweeps over the buckets.
"""

from __future__ import annotations

import numpy as np

#: Strings over more symbols than this are spelt with two smaller symbols each.
MOST_SYMBOLS = 256


def _runs(base: np.ndarray, run_start: np.ndarray) -> np.ndarray:
    """``base`` followed by its predecessors within the same run of equal symbols, nearest first."""
    room = base - run_start[base]
    inside = np.flatnonzero(room)
    if not len(inside):
        return base
    room = room[inside]
    back = np.arange(1, room.sum() + 1) - np.repeat(np.cumsum(room) - room, room)
    return np.concatenate([base, (np.repeat(base[inside], room) - back)[np.argsort(back, kind="stable")]])


def _induce(s: np.ndarray, size: int, lms: np.ndarray, run_start: np.ndarray) -> np.ndarray:
    """All suffixes, given the LMS suffixes ordered within each bucket."""
    symbols = s[lms]
    order = np.argsort(symbols, kind="stable")
    lms, edges = lms[order], np.searchsorted(symbols[order], np.arange(size + 1))
    sizes = np.bincount(s, minlength=size)
    start = np.cumsum(sizes) - sizes
    box = np.empty(len(s), run_start.dtype)  # what each bucket has been sent so far

    def send(entries: np.ndarray, symbol: int, upwards: bool) -> None:
        before = entries[entries > 0] - 1
        to = s[before]
        keep = to > symbol if upwards else to < symbol
        before, to = before[keep], to[keep]
        if len(to):
            order = np.argsort(to, kind="stable")
            counts = np.bincount(to, minlength=size)
            box[np.arange(len(to)) + (filled - np.cumsum(counts) + counts)[to[order]]] = before[order]
            filled[:] += counts

    present = np.flatnonzero(sizes).tolist()
    larger: dict[int, np.ndarray] = {}
    filled = start.copy()
    box[start[s[-1]]] = len(s) - 1
    filled[s[-1]] += 1
    for c in present:
        larger[c] = _runs(box[start[c] : filled[c]].copy(), run_start)
        send(np.concatenate([larger[c], lms[edges[c] : edges[c + 1]]]), c, upwards=True)
    out = []
    filled = start.copy()
    for c in reversed(present):
        down = np.concatenate([_runs(box[start[c] : filled[c]].copy(), run_start), larger[c][::-1]])
        send(down, c, upwards=False)
        out.append(down)
    return np.concatenate(out)[::-1]


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``s`` (small non-negative integers) in ascending order."""
    n = len(s)
    if n < 2:
        return np.arange(n)
    size = int(s.max()) + 1
    s = s.astype(np.uint16 if size <= 65_536 else np.int64)
    change = np.flatnonzero(s[1:] != s[:-1])
    run_end = np.repeat(np.append(change, n - 1), np.diff(np.append(change, n - 1), prepend=-1))
    run_start = np.repeat(np.append(0, change + 1), np.diff(np.append(change, n - 1), prepend=-1))
    after = np.append(s, 0)[run_end + 1]
    is_s = (after > s) & (run_end < n - 1)
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    place = np.int32 if n < 2**31 else np.int64
    lms, run_start = lms.astype(place), run_start.astype(place)
    if len(lms) > 1:
        order = _induce(s, size, lms, run_start)
        number = np.full(n, -1)
        number[lms] = np.arange(len(lms))
        ranked = number[order]
        ranked = ranked[ranked >= 0]  # LMS substrings in order, as numbers from the left
        names = _names(s, lms, ranked)
        if names.max() + 1 < len(lms):
            ranked = _ordered(names)
        lms = lms[ranked]
    return _induce(s, size, lms, run_start)


def _names(s: np.ndarray, lms: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """For each LMS substring its rank, equal for equal substrings."""
    length = np.append(np.diff(lms) + 1, len(s) - lms[-1] + 1)  # the last one ends beyond the text
    a, b = ranked[:-1], ranked[1:]
    same = length[a] == length[b]
    same &= (a != len(lms) - 1) & (b != len(lms) - 1)
    at = np.flatnonzero(same)
    if len(at):
        n = length[a[at]]
        first = np.cumsum(n) - n
        within = np.arange(int(n.sum())) - np.repeat(first, n)
        equal = s[np.repeat(lms[a[at]], n) + within] == s[np.repeat(lms[b[at]], n) + within]
        same[at] = np.logical_and.reduceat(equal, first)
    names = np.empty(len(lms), np.int64)
    names[ranked] = np.append(0, np.cumsum(~same))
    return names


def _ordered(names: np.ndarray) -> np.ndarray:
    """The suffix array of the names, by recursion."""
    size = int(names.max()) + 1
    if size <= MOST_SYMBOLS:
        return suffix_array(names)
    base = int(np.ceil(np.sqrt(size)))
    spelt = np.empty(2 * len(names), np.int64)
    spelt[::2], spelt[1::2] = names // base, names % base
    order = suffix_array(spelt)
    return order[order % 2 == 0] // 2


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, stride: int = 16) -> np.ndarray:
    """For each start in ``text`` (bytes), how many bytes its suffix shares with the
    one before it in ``order``, up to ``most``.

    From one start to the next this number falls by one at most, so every
    ``stride``-th start is compared first and the others begin from there.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(most + 8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded.view(), (n + most, 8), (1, 1)).copy().view("<u8").ravel()
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)

    def compare(at: np.ndarray) -> None:
        at = at[before[at] >= 0]
        while len(at):
            i, j, k = at, before[at], shared[at]
            difference = words[i + k] ^ words[j + k]
            lowest = difference & (~difference + np.uint64(1))
            equal = np.where(difference == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
            room = np.minimum(n - np.maximum(i, j), most)
            shared[at] = np.minimum(k + equal, room)
            at = at[(equal == 8) & (k + 8 < room)]

    sampled = np.arange(0, n, stride)
    compare(sampled)
    rest = np.flatnonzero(np.arange(n) % stride)
    known = rest - rest % stride
    shared[rest] = np.where(before[rest] >= 0, np.maximum(0, shared[known] - (rest - known)), 0)
    compare(rest)
    return shared
