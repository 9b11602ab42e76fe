"""Signature trees: find linked sets inside a group without comparing every pair.

A leaf is one set of hashed shingles with a 512-bit bitmap, one bit per shingle.  A
node above holds the OR of its leaves' bitmaps and the range of their sizes.  Two
nodes are walked down together only while some pair of sets below them could still
overlap enough: every bit of a set that the other side lacks is a shingle not shared.

The walk stops where all sets below two nodes already hang together, so a group of
thousands of near copies needs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

BITMAP_WORDS = 8
_FANOUT = 8
_SLICE = 4096  # node pairs opened at once

Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


def bitmaps(row: np.ndarray, shingles: np.ndarray, rows: int) -> np.ndarray:
    """A ``rows x BITMAP_WORDS`` array with one bit set per shingle."""
    bits = np.zeros((rows, BITMAP_WORDS * 64), bool)
    bits[row, (shingles >> np.uint64(55)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class _Level:
    """Nodes of one height: member ranges, bitmaps, sizes, and shingles hidden behind shared bits."""

    def __init__(self, bits, low, high, hidden, begin, end):
        self.bits, self.low, self.high, self.hidden, self.begin, self.end = bits, low, high, hidden, begin, end

    def above(self) -> _Level:
        at = np.arange(0, len(self.low), _FANOUT)
        last = np.minimum(at + _FANOUT, len(self.low)) - 1
        return _Level(np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at), np.maximum.reduceat(
            self.high, at), np.maximum.reduceat(self.hidden, at), self.begin[at], self.end[last])


def _possible(level: _Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below node a and some below node b may reach the threshold."""
    shared = np.bitwise_count(level.bits[a] & level.bits[b]).sum(axis=1, dtype=np.int64)
    most = shared + np.minimum(level.hidden[a], level.hidden[b])
    most = np.minimum(most, np.minimum(level.high[a], level.high[b]))
    return (most * (100 + percent) >= percent * (level.low[a] + level.low[b])) & (
        100 * level.high[a] >= percent * level.low[b]) & (100 * level.high[b] >= percent * level.low[a])


def _expand(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the node pairs, each once."""
    i, j = np.divmod(np.arange(_FANOUT * _FANOUT), _FANOUT)
    a, b = (a[:, None] * _FANOUT + i).ravel(), (b[:, None] * _FANOUT + j).ravel()
    keep = (a <= b) & (b < count)
    return a[keep], b[keep]


class _Parts:
    """Which sets hang together so far, as one label per set."""

    def __init__(self, label: np.ndarray):
        self.label = label

    def join(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
        """Link pairs; yields those that joined two parts."""
        up: dict[int, int] = {}

        def root(x: int) -> int:
            while x in up:
                x = up[x]
            return x

        for i, j, x, y in zip(a.tolist(), b.tolist(), self.label[a].tolist(), self.label[b].tolist()):
            x, y = root(x), root(y)
            if x != y:
                up[max(x, y)] = min(x, y)
                yield i, j
        if up:
            new = np.arange(len(self.label))
            new[list(up)] = [root(x) for x in up]
            self.label = new[self.label]


def spanning_links(sizes: np.ndarray, bits: np.ndarray, percent: int, test: Test | None = None,
                   parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which all links together connect.

    Sets are linked when ``test`` says so, or without it when their bitmaps allow
    ``100 * intersection >= percent * union``.  Sets with equal numbers in ``parts``, which
    are below ``len(sizes)``, hang together from the start.
    """
    order = np.lexsort((bits[:, 0], sizes))
    sizes, bits = sizes[order].astype(np.int64), bits[order]
    own = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    one = np.arange(len(sizes))
    levels = [_Level(bits, sizes, sizes, sizes - own, one, one + 1)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    parts, links = _Parts(one.copy() if parts is None else parts[order]), []
    stack = [(len(levels) - 1, np.array([0]), np.array([0]))]
    while stack:
        height, a, b = stack.pop()
        if len(a) > _SLICE and height:
            stack += [(height, a[i:i + _SLICE], b[i:i + _SLICE]) for i in range(0, len(a), _SLICE)][::-1]
            continue
        level = levels[height]
        if height:
            low, high = (f.reduceat(parts.label, level.begin) for f in (np.minimum, np.maximum))
            apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        else:
            apart = parts.label[a] != parts.label[b]
        a, b = a[apart], b[apart]
        good = _possible(level, a, b, percent)
        a, b = a[good], b[good]
        if height:
            if len(a):
                stack.append((height - 1, *_expand(a, b, len(levels[height - 1].low))))
            continue
        width = 1
        while len(a):  # a few partners of every part at a time: most pairs are settled before their turn
            by = np.argsort(parts.label[a], kind="stable")
            a, b = a[by], b[by]
            group = parts.label[a]
            turn = np.arange(len(a)) - np.searchsorted(group, group) < width
            x, y = a[turn], b[turn]
            if test:
                linked = test(order[x], order[y])
                x, y = x[linked], y[linked]
            links += parts.join(x, y)
            a, b = a[~turn], b[~turn]
            apart = parts.label[a] != parts.label[b]
            a, b, width = a[apart], b[apart], width * 2
    return [(int(order[i]), int(order[j])) for i, j in links]


def overlap_test(sets: list[np.ndarray], percent: int) -> Test:
    """The exact test ``100 * intersection >= percent * union`` between members of ``sets`` (sorted, distinct)."""

    def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.zeros(len(a), bool)
        for k, (i, j) in enumerate(zip(a.tolist(), b.tolist())):
            x, y = sets[i], sets[j]
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            out[k] = shared * (100 + percent) >= percent * len(both)
        return out

    return test
