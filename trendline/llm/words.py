"""Words of Arrow text columns as NumPy arrays, hashed without a Python loop over words.

Tasks that read whole texts work on chunks: about a megabyte of UTF-8 text of
neighbouring rows, laid end to end as in Arrow's own buffers.  A word is a run of
bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), which in UTF-8 is the
same run of characters.  Word hashes are 64-bit polynomial hashes of the bytes,
mixed; equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 16

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of a common generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _span_hashes(size: int, items: Callable[[int, int], np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans of ``size`` values that ``items(i, j)`` gives block by block, so one array of that size is held."""
    sums = np.zeros(size + 1, np.uint64)
    for i in range(0, size, _BLOCK):
        block = sums[i + 1:i + 1 + _BLOCK]
        np.multiply(items(i, i + len(block)), _UP[:len(block)], out=block)
        block *= np.uint64(pow(_BASE, i, 1 << 64))
    np.cumsum(sums, out=sums)
    back = _DOWN[start & (_BLOCK - 1)]
    if size >= _BLOCK:
        back *= np.array([pow(_INVERSE, i, 1 << 64) for i in range(0, size + 1, _BLOCK)], np.uint64)[start >> 16]
    return mix((sums[end] - sums[start]) * back + (end - start).astype(np.uint64))


def hash_items(items: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the sequence ``items[start:end]`` of 64-bit values, for each span."""
    return _span_hashes(len(items), lambda i, j: items[i:j], start, end)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``data[start:end]`` of each span."""
    return _span_hashes(len(data), lambda i, j: _BYTE[data[i:j]], start, end)


@dataclass
class Chunk:
    """Whole texts of neighbouring rows: ``data[starts[i]:starts[i + 1]]`` is row i's UTF-8."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lower_ascii(self) -> Chunk:
        return Chunk(self.rows, LOWER[self.data], self.starts)

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word; texts never share a word."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~IS_SPACE[self.data]
        turns = inside[1:] != inside[:-1]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.starts[:-1]] = True
        first &= inside[1:] & inside[:-1]  # a text that begins where the last one ended in a word
        return (np.flatnonzero(turns & inside[1:] | first), np.flatnonzero(turns & inside[:-1] | first))

    @cached_property
    def word_starts(self) -> np.ndarray:
        """Number of words before each text, and of all."""
        return np.searchsorted(self.word_spans[0], self.starts)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return hash_spans(self.data, *self.word_spans)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """``first, counts``: first word of every run of ``length`` words inside one text, and runs per text."""
        counts = np.maximum(np.diff(self.word_starts) - length + 1, 0)
        return ragged_range(self.word_starts[:-1], counts), counts


def ragged_range(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begin[i], begin[i] + 1, ...`` with ``counts[i]`` items each, end to end."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(np.asarray(begin) - before, counts)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut batches into chunks of about ``limit`` bytes of text; a longer text is a chunk of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, starts = text_buffers(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
            yield Chunk(batch.slice(row, end - row), data[starts[row]:starts[end]], starts[row:end + 1] - starts[row])
            row = end


def per_text(counts: np.ndarray, values: np.ndarray, how: np.ufunc, empty) -> np.ndarray:
    """Reduce consecutive groups of ``values`` with ``how``; groups without values give ``empty``."""
    out = np.full(len(counts), empty, values.dtype)
    some = counts > 0
    if some.any():
        out[some] = how.reduceat(values, (np.cumsum(counts) - counts)[some])
    return out
