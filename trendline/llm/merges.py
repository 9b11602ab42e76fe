"""Byte-pair merges for many short units at once.

A unit is a word or a part of one that no merge can cross.  Each keeps its own
agenda: in every round the pair with the best rank, leftmost on a tie, is merged in
all units together, until no pair is left.  That is the usual merge order, with the
work of a round done in arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from trendline.llm.words import ragged_range

NEVER = np.iinfo(np.int64).max
_PLACE_BITS = 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_END = (1 << 31) - 1  # no symbol of any vocabulary


class MergeTable:
    """``left, right -> merge`` with a rank (lower first) and the merged symbol for each merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, result: np.ndarray):
        self.rank, self.result = rank.astype(np.int64), result.astype(np.int64)
        bits = int(4 * len(left) + 1).bit_length()
        self.slots, self.shift = 1 << bits, np.uint64(64 - bits)
        self.keys, self.index = np.full(self.slots, -1, np.int64), np.full(self.slots, -1, np.int64)
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = self.keys[at[todo]] < 0
            self.keys[at[todo[free]]], self.index[at[todo[free]]] = keys[todo[free]], todo[free]
            todo = todo[self.keys[at[todo]] != keys[todo]]
            at[todo] = (at[todo] + 1) % self.slots

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _SPREAD >> self.shift).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair, or -1."""
        keys = left << 32 | right
        at = self._slot(keys)
        seen = self.keys[at]
        out = np.where(seen == keys, self.index[at], -1)
        todo = np.flatnonzero((seen != keys) & (seen >= 0))
        while len(todo):
            at[todo] = (at[todo] + 1) % self.slots
            seen = self.keys[at[todo]]
            out[todo] = np.where(seen == keys[todo], self.index[at[todo]], -1)
            todo = todo[(seen != keys[todo]) & (seen >= 0)]
        return out


def merge_units(symbols: np.ndarray, counts: np.ndarray, table: MergeTable,
                skip: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None,
                made: list[tuple[np.ndarray, np.ndarray, np.ndarray]] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Merge each unit of ``counts[i] > 0`` symbols to the end; returns all symbols and their new counts.

    ``skip(unit, place, merge)`` may rule candidate merges out: ``place`` is where the
    left symbol begins in its unit, counted in first symbols.  ``made`` is given the same
    three arrays for the merges that were made.

    Symbols stay in place and are chained, so a round touches only what it merges,
    besides one pass for each unit's best pair.
    """
    n = len(symbols)
    units = np.arange(len(counts))
    begin = np.cumsum(counts) - counts
    symbols = np.append(symbols, _END).astype(np.int64)
    unit, place = np.repeat(units, counts), ragged_range(np.zeros(len(counts), np.int64), counts)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[begin + counts - 1], before[begin], after[n] = n, n, n  # position n stands for no symbol
    order, merge, alive = np.full(n + 1, NEVER), np.full(n + 1, -1), np.ones(n, bool)
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def enter(left: np.ndarray) -> None:
        """Put the pairs that begin at ``left`` on the agenda: rank, then place, as one number."""
        found = table.find(symbols[left], symbols[after[left]])
        good = found >= 0
        if skip is not None:
            at = np.flatnonzero(good)
            good[at] = ~skip(unit[left[at]], place[left[at]], found[at])
        merge[left] = found
        order[left] = np.where(good, table.rank[found] << _PLACE_BITS | place[left], NEVER)

    enter(np.arange(n))
    while len(begin):
        best = np.minimum.reduceat(order[:-1], begin)
        going = best != NEVER
        if 2 * np.count_nonzero(going) < len(begin):  # set finished units aside
            size = np.diff(np.append(begin, len(alive)))
            stay = np.repeat(going, size)
            out = alive & ~stay
            done.append((unit[out], place[out], symbols[:-1][out]))
            moved = np.append(np.cumsum(stay) - 1, np.count_nonzero(stay))
            stay_all = np.append(stay, True)
            after, before = moved[after[stay_all]], moved[before[stay_all]]
            symbols, order, merge = symbols[stay_all], order[stay_all], merge[stay_all]
            unit, place, alive = unit[stay], place[stay], alive[stay]
            size, best = size[going], best[going]
            begin = np.cumsum(size) - size
            going = best != NEVER
        left = begin[going] + (best[going] & ((1 << _PLACE_BITS) - 1))
        if made is not None:
            made.append((unit[left], place[left], merge[left]))
        right = after[left]
        symbols[left] = table.result[merge[left]]
        alive[right], order[right] = False, NEVER
        after[left] = after[right]
        before[after[left]] = left
        earlier = before[left]
        enter(np.concatenate([left, earlier[earlier < len(alive)]]))
    if not done:
        return symbols[:-1], np.zeros(len(counts), np.int64)
    unit, place, symbols = (np.concatenate(x) for x in zip(*done))
    return symbols[np.argsort(unit << _PLACE_BITS | place)], np.bincount(unit, minlength=len(counts))
