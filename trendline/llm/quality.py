"""Quality classifier: a generalised additive model with pairwise interactions.

Every text is reduced to a few measures of its characters, words and lines.  Each
measure is cut into bins, and the model is one lookup table per measure plus one per
chosen pair of measures.  A score adds up the table entries of a text's bins, so each
measure's part in it can be read off.

The tables are learned by boosting shallow trees in turns: every measure gets a small
correction per round, so none can take over what another explains as well.  Pairs are
learned last, on what single measures leave unexplained.

Training uses a bounded number of labelled rows, chosen by hash.  Null text counts as
empty and is scored like any text; rows without a label teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.sampling import in_sample
from trendline.llm.words import Chunk, chunks, hash_spans, per_text

MEASURES = ("log_bytes", "log_words", "word_length", "upper", "digits", "signs", "distinct_words", "echoed_words",
            "repeated_lines", "line_length", "non_ascii")
BINS = 32
ROUNDS = 200
PAIR_ROUNDS = 60
PAIRS = 6
RATE = 0.1
_LEAST_ROWS = 10

_UPPER, _ALPHA, _DIGIT, _SIGN = (np.zeros(256, bool) for _ in range(4))
_UPPER[ord("A"):ord("Z") + 1] = True
_ALPHA[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_DIGIT[ord("0"):ord("9") + 1] = True
_SIGN[0x21:0x7F] = True
_SIGN &= ~(_ALPHA | _DIGIT)


def _distinct(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Number of distinct hashes in each text."""
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(row[new], minlength=len(counts))


def measures(chunk: Chunk) -> np.ndarray:
    """A row per text, a column per name in ``MEASURES``."""
    size = np.diff(chunk.starts)
    some = np.maximum(size, 1)

    def share(table: np.ndarray) -> np.ndarray:
        return per_text(size, table[chunk.data].astype(np.int64), np.add, 0)

    words = np.diff(chunk.word_starts)
    hashes = chunk.word_hashes
    echo = np.zeros(len(hashes), np.int64)
    echo[1:] = hashes[1:] == hashes[:-1]
    echo[chunk.word_starts[:-1][words > 0]] = 0
    breaks = np.flatnonzero(chunk.data == 0x0A)
    begin = np.unique(np.concatenate([chunk.starts[:-1][size > 0], breaks[breaks + 1 < len(chunk.data)] + 1]))
    end = np.append(begin[1:], len(chunk.data))[:len(begin)]
    lines = np.diff(np.searchsorted(begin, chunk.starts))
    line_hashes = hash_spans(chunk.data, begin, end)
    letters = share(_ALPHA)
    return np.column_stack([
        np.log1p(size), np.log1p(words), size / np.maximum(words, 1), share(_UPPER) / np.maximum(letters, 1),
        share(_DIGIT) / some, share(_SIGN) / some, _distinct(words, hashes) / np.maximum(words, 1) * np.log1p(words),
        per_text(words, echo, np.add, 0) / np.maximum(words, 1), 1 - _distinct(lines, line_hashes) / np.maximum(lines, 1),
        np.log1p(size / np.maximum(lines, 1)), share(np.arange(256) >= 0x80) / some])


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 from measures."""
        at = self.bins(x)
        total = self.base + sum(t[at[:, i]] for i, t in enumerate(self.tables))
        total = total + sum(t[at[:, i], at[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _step(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gain / (weight + 1.0)


def _cut(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[int, float]:
    """The best place to cut a line of bins in two, and what it explains; 0 for none."""
    g, w, n = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1], np.cumsum(rows)[:-1]
    good = (n >= _LEAST_ROWS) & (rows.sum() - n >= _LEAST_ROWS)
    if not good.any():
        return 0, 0.0
    explained = g ** 2 / (w + 1) + (gain.sum() - g) ** 2 / (weight.sum() - w + 1) - gain.sum() ** 2 / (weight.sum() + 1)
    explained[~good] = 0
    return int(explained.argmax()) + 1, float(explained.max())


def _tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A tree of two levels over one measure's bins, as a table."""
    first, _ = _cut(gain, weight, rows)
    ends = {0, first, len(gain)}
    for i, j in ((0, first), (first, len(gain))):
        if j - i > 1:
            ends.add(i + _cut(gain[i:j], weight[i:j], rows[i:j])[0])
    ends = sorted(ends)
    return np.concatenate([np.full(j - i, _step(gain[i:j].sum(), weight[i:j].sum())) for i, j in zip(ends, ends[1:])])


def _pair_tree(gain: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts one measure, then the other on each side; and what it explains."""
    best, most = np.zeros_like(gain), 0.0
    for turn in (False, True):
        g, w, n = (x.T if turn else x for x in (gain, weight, rows))
        for first in range(4, len(g), 4):
            out, total = np.zeros_like(g), 0.0
            for side in (slice(0, first), slice(first, None)):
                a, b, c = g[side].sum(0), w[side].sum(0), n[side].sum(0)
                at, _ = _cut(a, b, c)
                for part in (slice(0, at), slice(at, None)):
                    out[side, part] = _step(a[part].sum(), b[part].sum())
                    total += a[part].sum() ** 2 / (b[part].sum() + 1)
            if total > most:
                best, most = (out.T if turn else out), total
    return best, most


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn from measures ``x`` and labels ``y`` (0 or 1)."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if not len(y):
        return model
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def sums(where: np.ndarray, size: int) -> list[np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return [np.bincount(where, v, size) for v in (y - p, p * (1 - p), np.ones(len(y)))]

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            change = RATE * _tree(*sums(at[:, i], len(table)))
            table += change
            total += change[at[:, i]]

    def pair_sums(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return [s.reshape(shape) for s in sums(at[:, i] * shape[1] + at[:, j], shape[0] * shape[1])]

    strength = {p: _pair_tree(*pair_sums(*p))[1] for p in combinations(range(x.shape[1]), 2)}
    for pair in sorted(strength, key=strength.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros([len(model.tables[i]) for i in pair])
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            change = RATE * _pair_tree(*pair_sums(i, j))[0]
            table += change
            total += change[at[:, i], at[:, j]]
    return model


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        x = measures(chunk)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([chunk.rows.column("label"), lists], ["label", "x"])


def fit_quality(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
                max_rows: int = 20_000) -> AdditiveModel:
    """Learn from up to about ``max_rows`` of the rows of ``docs`` that ``labels`` marks 0 or 1."""
    marks = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    marks = marks.where(in_sample(max_rows, marks.count(), "key"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(marks), "key")  # max_rows bounds it
    rows = rows.select("label", "text").mapInArrow(_measured, "label int, x array<double>").toPandas()
    x = np.array(rows.x.tolist(), float).reshape(-1, len(MEASURES))
    order = np.lexsort((*x.T, rows.label))  # rows arrive in any order; sums of floats should not depend on it
    return fit(x[order], rows.label.to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` of every row."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_arrays([chunk.rows.column(0), pa.array(model.score(measures(chunk)))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        scored, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: AdditiveModel, *, text: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, unchanged."""

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, text):
            yield chunk.rows.filter(pa.array(model.score(measures(chunk)) >= least))

    return docs.mapInArrow(kept, docs.schema)
