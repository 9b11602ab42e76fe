"""Periodic runs: find words or phrases said over and over in a row, and keep them once.

A run is a stretch of words in which every word equals the one ``period`` words before,
for the stretch's smallest such period, and which no neighbouring word extends.  It must
hold at least ``least_repeats`` periods and ``least_words`` words.

Runs are read off an enhanced suffix array.  Where the sorted suffixes to both sides of a
place share exactly their first d words, a suffix i on the smaller side whose neighbour
i + d or i - d lies on the other side starts or continues a square: a phrase of d words
said twice, with another word after it.  Each run has one such square, at its end.  It is
rotated left as long as words match, which gives the whole run.  Looking only at smaller
sides keeps the work near the number of words, however repetitive a text is.

A null text counts as empty.  A text without words has no runs and stays empty.  Repeated
rows are treated each on its own, an empty table gives an empty result, and other columns
are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.words import Chunk, chunks, mix, ragged_range

_BLOCK = 4_000_000  # suffixes looked at in one go


class SuffixArray:
    """Sorted suffixes of a sequence of 64-bit values.

    ``names[k][i]`` names the ``2**k`` values from place i: equal stretches have equal
    names.  The last names are all different, and say where each suffix is in ``order``.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.order = np.argsort(values, kind="stable")
        self.names: list[np.ndarray] = []
        slots, at, keys = np.arange(n), self.order, values[self.order]
        names, step = np.full(n + 1, -1, np.int32), 1  # nothing equals what lies past the end
        while True:
            new = np.ones(len(slots), bool)
            new[1:] = keys[1:] != keys[:-1]
            names[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
            self.names.append(names)
            open_ = ~(new & np.append(new[1:], True))
            slots, at = slots[open_], at[open_]
            if not len(slots):
                return
            keys = names[at].astype(np.int64) * (n + 1) + names[np.minimum(at + step, n)] + 1
            by = np.argsort(keys, kind="stable")
            at, keys = at[by], keys[by]
            self.order[slots] = at
            names, step = names.copy(), step * 2

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values the suffixes from ``a`` and ``b`` have in common."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 2, -1, -1):
            total += (self.names[k][a + total] == self.names[k][b + total]).astype(np.int64) << k
        return total

    def rotated(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """The first place from which all values up to ``at`` equal those ``period`` places on."""
        at = at.copy()
        for k in range(len(self.names) - 2, -1, -1):
            back = at - (1 << k)
            at = np.where((back >= 0) & (self.names[k][back] == self.names[k][np.maximum(back, 0) + period]), back, at)
        return at


def _sides(depth: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Around each place: from where on ``depth`` is larger before it, and up to where no smaller after it."""
    left, right, waiting = [0] * len(depth), [len(depth)] * len(depth), [0]
    for i in range(1, len(depth)):
        d = depth[i]
        while depth[waiting[-1]] > d:
            right[waiting.pop()] = i
        left[i] = waiting[-1]
        waiting.append(i)
    return np.array(left), np.array(right)


def find_runs(values: np.ndarray, least_repeats: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs in a sequence of 64-bit values, by start, then end."""
    suffixes = SuffixArray(values)
    order, place = suffixes.order, suffixes.names[-1]
    depth = np.zeros(len(values), np.int64)  # values shared with the suffix sorted before
    same = np.flatnonzero(suffixes.names[0][order[1:]] == suffixes.names[0][order[:-1]]) + 1
    depth[same] = suffixes.shared(order[same - 1], order[same])
    left, right = _sides(depth.tolist())
    cut = np.flatnonzero((depth > 0) & (right - left >= least_repeats))  # a run's phrase starts that many suffixes
    left, right, depth = left[cut], right[cut], depth[cut]
    small = cut - left <= right - cut  # the side before the cut
    begin, end = np.where(small, left, cut), np.where(small, cut, right)
    other_begin, other_end = np.where(small, cut, left), np.where(small, right, cut)
    blocks = np.searchsorted(np.cumsum(end - begin), np.arange(_BLOCK, (end - begin).sum(), _BLOCK))
    found = []
    for some in np.split(np.arange(len(cut)), blocks):
        which = np.repeat(some, end[some] - begin[some])
        i, d = order[ragged_range(begin[some], end[some] - begin[some])], depth[which]
        for first, partner in ((i, i + d), (i - d, i - d)):
            good = np.flatnonzero((partner >= 0) & (first - d * (least_repeats - 2) >= 0))
            at = place[partner[good]]
            good = good[(at >= other_begin[which[good]]) & (at < other_end[which[good]])]
            for back in range(1, least_repeats - 1):
                at = place[first[good] - d[good] * back]
                good = good[(at >= left[which[good]]) & (at < right[which[good]])]
            found.append((first[good], d[good]))
    first, period = (np.concatenate(x) for x in zip(*found))
    start, end = suffixes.rotated(first, period), first + 2 * period
    long = end - start >= np.maximum(least_words, least_repeats * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.ones(len(start), bool)  # a run of period 2 also has period 4
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[new], end[new], period[new]


def _collapsed(batches: Iterable[pa.RecordBatch], least_repeats: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        base = chunk.word_starts
        n_words = np.diff(base)
        row = np.repeat(np.arange(len(chunk), dtype=np.uint64), n_words)
        own = mix(chunk.word_hashes ^ mix(row + np.uint64(1)))  # texts share no word, so no run crosses them
        start, end, period = find_runs(own, least_repeats, least_words) if len(own) else [np.zeros(0, np.int64)] * 3
        where = np.searchsorted(base, start, "right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array(start - base[where]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(where, np.arange(len(chunk) + 1)).astype(np.int32)), runs)
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column(0), pa.array(n_words), lists, _kept(chunk, start + period, end)],
            ["key", "n_words", "runs", "text"])


def _kept(chunk: Chunk, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Texts without the words of the spans, joined by one space."""
    base = chunk.word_starts
    change = np.zeros(base[-1] + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    keep = np.cumsum(change[:-1]) == 0
    data, kept = chunk.data.tobytes(), keep.tolist()
    whole = np.logical_and.reduceat(np.append(keep, True), base[:-1]) if len(base) > 1 else keep
    texts = [b" ".join(data[a:b].split() if all_ else compress(data[a:b].split(), kept[i:j]))
             for a, b, i, j, all_ in zip(chunk.starts, chunk.starts[1:], base, base[1:], whole.tolist())]
    return pa.array(texts, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least_repeats: int = 4,
                  least_words: int = 6) -> DataFrame:
    """``key, n_words, runs, text``: each text's runs, and the text with only the first period of each.

    ``runs`` is an array of ``start, length, period`` in words, by start, then length.
    """
    if least_repeats < 2:
        raise ValueError("a run has at least two periods")
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        lambda b: _collapsed(b, least_repeats, least_words),
        f"key {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string",
    ).withColumnRenamed("key", key)
