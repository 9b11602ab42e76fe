"""Substring deduplication: remove every passage of ``length`` words that also stands elsewhere.

Seeds are winnowed anchors.  Of the short word runs inside each window of ``length``
words, the one with the least hash (the leftmost, on a tie) is the window's anchor.
Equal windows have equal anchors at the same place, so joining on anchors alone
finds every repeat, and neighbouring windows share an anchor, so there are few.

A seed is extended both ways as far as windows keep its anchor.  That stretch of text
is its zone.

* A zone that occurs twice is repeated as a whole.
* Where zones with one anchor differ, as beside an edit or at the end of a shared
  passage, their single windows are compared; one occurrence stands for all equal
  zones.

Neighbouring repeats join to maximal ones.  Comparisons are counts of equal hashes,
never pairs of documents, so a passage that a third of all texts share costs no more
than any other text.  Every window found elsewhere loses its words, all occurrences
included.

Null text has no words.  Rows that repeat an id and its text are copies of each other;
a null id is an id like any other.  Words are runs of characters other than ASCII
white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.llm.skew import join_to_groups
from trendline.llm.words import Chunk, chunks, hash_items, ragged_range
from trendline.session import shared_dir

_SPANS = "array<struct<first:int,last:int>>"
_LAST_BITS = 16  # a zone's windows all contain its anchor, so they are fewer than a window's words


def _anchors(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``length`` words: first word, text, first word of its anchor; and the anchors' hashes."""
    first, counts = chunk.runs(length)
    size = max(1, length // 2 - 1)
    span = length - size + 1  # anchors to choose from
    words = chunk.word_hashes
    begin = np.arange(max(len(words) - size + 1, 0))
    least = hash_items(words, begin, begin + size)
    hashes, at, width = least, begin, 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    return first, np.repeat(np.arange(len(chunk)), counts), at[first] if len(first) else first, hashes


def _zones(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        first, row, at, hashes = _anchors(chunk, length)
        if not len(first):
            continue
        begin = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
        last = np.concatenate([begin[1:], [len(first)]]) - 1
        rows, base = row[begin], chunk.word_starts[row[begin]]
        whole = hash_items(chunk.word_hashes, first[begin], first[last] + length)
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column(0).take(pa.array(rows)), chunk.rows.column(1).take(pa.array(rows)),
            pa.array(hashes[at[begin]].view(np.int64)), pa.array(whole.view(np.int64)),
            pa.array(first[begin] - base << _LAST_BITS | first[last] - first[begin])], ["key", "hash", "anchor", "zone", "spot"])


def _spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last of every span in the chunk's ``spans`` column."""
    column = chunk.rows.column("spans")
    flat = column.flatten()
    counts = np.asarray(column.value_lengths().fill_null(0))
    return (np.repeat(np.arange(len(chunk)), counts), np.asarray(flat.field("first"), dtype=np.int64),
            np.asarray(flat.field("last"), dtype=np.int64))


def _windows(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of the rows' ``spans``, by hash."""
    for chunk in chunks(batches):
        row, first, last = _spans(chunk)
        row = np.repeat(row, last - first + 1)
        start = ragged_range(first, last - first + 1)
        begin = start + chunk.word_starts[row]
        half = length // 2
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column(0).take(pa.array(row)), chunk.rows.column(1).take(pa.array(row)),
            pa.array(hash_items(chunk.word_hashes, begin, begin + half).view(np.int64)),
            pa.array(hash_items(chunk.word_hashes, begin + half, begin + length).view(np.int64)),
            pa.array(start.astype(np.int32))], ["key", "hash", "left", "right", "first"])


def _without(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its spans."""
    for chunk in chunks(batches):
        row, first, last = _spans(chunk)
        base = chunk.word_starts
        change = np.zeros(base[-1] + 1, np.int64)
        np.add.at(change, base[row] + first, 1)
        np.add.at(change, base[row] + last + length, -1)
        keep = np.cumsum(change[:-1]) == 0
        left = np.concatenate([[0], np.cumsum(keep)])[base]
        data, kept = chunk.data.tobytes(), keep.tolist()
        texts = [b" ".join(compress(data[a:b].split(), kept[i:j]))
                 for a, b, i, j in zip(chunk.starts, chunk.starts[1:], base, base[1:])]
        n_words = np.diff(base)
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column(0), pa.array(n_words), pa.array(n_words - np.diff(left)),
            pa.array(texts, pa.binary()).cast(pa.string())], ["key", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """``key, n_words, n_removed, text``: every row's text without repeated passages, words joined by one space."""
    shared_dir(docs.sparkSession)
    if not 4 <= length < 1 << _LAST_BITS:
        raise ValueError(f"length must be from 4 to {(1 << _LAST_BITS) - 1} words")
    kind = docs.schema[key].dataType.simpleString()
    body = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    body = body.select("key", F.coalesce(F.col("key").cast("string"), F.lit("")).alias("id"), F.hash("text").alias("hash"), "text")
    rows = body.select("key", "hash", "text").mapInArrow(
        lambda b: _zones(b, length), f"key {kind}, hash int, anchor long, zone long, spot long")

    anchors = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("total"), F.min("zone").alias("a"), F.max("zone").alias("b"))
    anchors = anchors.where("total > 1").select("anchor", (F.col("a") == F.col("b")).alias("same"))
    shared = join_to_groups(rows, anchors, ["anchor"], "spot", salts=1).checkpoint()  # a small part of all rows, read three times
    mixed = shared.where("NOT same").drop("same")
    zones = mixed.groupBy("anchor", "zone").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("speaker"))
    mixed = join_to_groups(mixed, zones, ["anchor", "zone"], "spot", salts=1).select(
        "key", "hash", "spot", (F.col("n") > 1).alias("repeated"), F.col("key").eqNullSafe(F.col("speaker")).alias("compare"))
    seeds = shared.where("same").select("key", "hash", "spot", F.lit(True).alias("repeated"), F.lit(False).alias("compare"))
    seeds = seeds.union(mixed.where("repeated OR compare")).checkpoint()
    first = F.shiftright("spot", _LAST_BITS)
    seeds = seeds.select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("id"), "hash", first.cast("int").alias("first"),
        (first + F.col("spot").bitwiseAND(F.lit((1 << _LAST_BITS) - 1))).cast("int").alias("last"), "repeated", "compare")

    def joined(spans: DataFrame, how: str) -> DataFrame:
        lists = spans.groupBy("id", "hash").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
        return body.join(lists, ["id", "hash"], how).select("key", "hash", "text", F.coalesce(
            "spans", F.array().cast(_SPANS)).alias("spans"))

    # Not cut off by a checkpoint: within one plan the texts are shuffled once for both joins.
    single = joined(seeds.where("compare"), "inner").mapInArrow(
        lambda b: _windows(b, length), f"key {kind}, hash int, left long, right long, first int")
    again = single.groupBy("left", "right").count().where("count > 1").select("left", "right")
    single = join_to_groups(single, again, ["left", "right"], "first", salts=1).select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("id"), "hash", "first", F.col("first").alias("last"))
    found = seeds.where("repeated").select("id", "hash", "first", "last").union(single)
    return joined(found, "left").mapInArrow(
        lambda b: _without(b, length), f"key {kind}, n_words long, n_removed long, text string").withColumnRenamed("key", key)
