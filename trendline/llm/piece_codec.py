"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A byte-pair model merges the best-scoring neighbours of a text again and again.  With
dropout, each candidate merge is skipped when a hash keyed by the seed, the
document's id, the word, its place in the text, the place in the word and the merged piece
falls under ``dropout``.  So a word is cut in other ways each time it comes up, and a
document for each seed, but the same way on every machine and after every retry.  A text
without skipped merges gets the library's own pieces.
Characters that are no piece become byte pieces, so decoding restores every text.

The underscore-like U+2581 that models use for a space becomes byte pieces too, as
decoding would turn it into a space.  Null text stays null; an empty text has no
pieces.  Ids may be null or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendline.llm.merges import MergeTable, merge_units
from trendline.llm.words import Chunk, chunks, hash_spans, mix, ragged_range

_SPACE = "▁"


@dataclass
class PieceModel:
    table: MergeTable
    chars: np.ndarray  # piece of each code point, or -1
    bytes_: np.ndarray  # piece of each byte
    data: np.ndarray  # text of all pieces
    ends: np.ndarray


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """Read a byte-pair SentencePiece model with byte fallback; a worker reads a file once."""
    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = {model.id_to_piece(i): i for i in range(size)
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    pairs = [(plain[p[:i]], plain[p[i:]], n) for p, n in plain.items() for i in range(1, len(p)) if p[:i] in plain and p[i:] in plain]
    left, right, result = np.array(pairs).T
    scores = np.array([model.get_score(i) for i in range(size)])
    rank = np.unique(-scores, return_inverse=True)[1]
    chars = np.full(0x110000, -1, np.int32)
    for piece, n in plain.items():
        if len(piece) == 1:
            chars[ord(" " if piece == _SPACE else piece)] = n
    bytes_ = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    texts = [b""] * size
    for piece, n in plain.items():
        texts[n] = piece.replace(_SPACE, " ").encode()
    for b, n in enumerate(bytes_):
        texts[n] = bytes([b])
    return PieceModel(MergeTable(left, right, rank[result], result), chars, bytes_,
                      np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def _symbols(data: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """First pieces of UTF-8 text, one per known character or else per byte, and the byte each begins at."""
    begin = np.flatnonzero((data & 0xC0) != 0x80)
    length = np.diff(np.append(begin, len(data)))
    code = np.where(length == 1, data[begin], data[begin] & (0xFF >> (length + 1))).astype(np.int64)
    for i in (1, 2, 3):
        more = length > i
        code[more] = code[more] << 6 | data[begin[more] + i] & 0x3F
    piece = model.chars[code].astype(np.int64)
    own = np.repeat(piece, length)
    head = np.zeros(len(data), bool)
    head[begin] = True
    keep = np.flatnonzero(head | (own < 0))
    return np.where(own[keep] < 0, model.bytes_[data[keep]], own[keep]), keep


def _with_space(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The chunk's bytes with a space before each text that isn't empty, and where texts begin."""
    some = np.diff(chunk.starts) > 0
    return (np.insert(chunk.data, chunk.starts[:-1][some], 0x20), chunk.starts + np.concatenate([[0], np.cumsum(some)]))


def _merged(data: np.ndarray, begin: np.ndarray, end: np.ndarray, model: PieceModel, skip=None, made=None):
    """Pieces of the spans of ``data``, and how many each has."""
    size = end - begin
    symbols, at = _symbols(data[ragged_range(begin, size)], model)
    return merge_units(symbols, np.diff(np.searchsorted(at, np.concatenate([[0], np.cumsum(size)]))), model.table, skip, made)


def _encode(batches: Iterable[pa.RecordBatch], path: str, dropout: float, seed: int) -> Iterator[pa.RecordBatch]:
    model, limit = load_model(path), np.uint64(min(dropout * 2.0 ** 64, 2.0 ** 64 - 2048))
    for chunk in chunks(batches, limit=600_000):
        data, starts = _with_space(chunk)
        space = data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[starts[:-1][np.diff(starts) > 0]] = True
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(data))[:len(begin)]
        row = np.searchsorted(starts, begin, "right") - 1
        words, which, back = np.unique(hash_spans(data, begin, end), return_index=True, return_inverse=True)
        made: list = []
        pieces, counts = _merged(data, begin[which], end[which], model, made=made)
        if dropout and made:
            salt = mix(np.asarray(chunk.rows.column("salt")).view(np.uint64) + np.uint64(seed))
            keys = mix(words[back] ^ mix(salt[row] + (begin - starts[row]).astype(np.uint64)))

            def skip(unit: np.ndarray, place: np.ndarray, merge: np.ndarray) -> np.ndarray:
                return mix(keys[unit] + mix((place << 32 | model.table.result[merge]).view(np.uint64))) < limit

            # Where none of a word's plain merges is skipped, the word has its plain pieces.
            unit, place, merge = (np.concatenate(x) for x in zip(*made))
            by = np.argsort(unit, kind="stable")
            unit, place, merge = unit[by], place[by], merge[by]
            first = np.searchsorted(unit, np.arange(len(words) + 1))
            some = np.diff(first)[back]
            at, tried = np.repeat(np.arange(len(back)), some), ragged_range(first[back], some)
            other = at[skip(at, place[tried], merge[tried])]  # in order
            other = other[np.append(True, other[1:] != other[:-1])] if len(other) else other
            back[other] = len(words) + np.arange(len(other))
            more, more_counts = _merged(data, begin[other], end[other], model, lambda unit, *what: skip(other[unit], *what))
            pieces, counts = np.concatenate([pieces, more]), np.concatenate([counts, more_counts])
        first = np.cumsum(counts) - counts
        pieces = pieces[ragged_range(first[back], counts[back])]
        ends = np.concatenate([[0], np.cumsum(counts[back])])[np.searchsorted(begin, starts)]
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(pieces.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([chunk.rows.column("key"), lists], ["key", "pieces"])


def _slices(batch: pa.RecordBatch, limit: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` pieces; a longer text is a run of its own."""
    ends = np.cumsum(np.asarray(batch.column("pieces").value_lengths().fill_null(0)), dtype=np.int64)
    row, before = 0, 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(row, end - row)
        row, before = end, int(ends[end - 1])


def _decode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = load_model(path)
    for batch in (part for whole in batches for part in _slices(whole)):
        lists = batch.column("pieces")
        pieces = np.asarray(lists.flatten())
        counts = np.asarray(lists.value_lengths().fill_null(0))
        size = np.diff(model.ends)[pieces]
        data = model.data[ragged_range(model.ends[pieces], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        texts = [data[i + 1:j] for i, j in zip(ends, ends[1:])]  # without the space set before a text
        yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))


def encode(docs: DataFrame, model: str, *, key: str = "doc_id", text: str = "text", dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``key, pieces ARRAY<INT>`` of every text, under the SentencePiece model file ``model``."""
    kind = docs.schema[key].dataType.simpleString()
    model = os.path.abspath(model)
    body = docs.select(F.col(key).alias("key"), F.xxhash64(key).alias("salt"), F.col(text).alias("text"))
    return body.mapInArrow(lambda b: _encode(b, model, dropout, seed), f"key {kind}, pieces array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, restored from the column ``pieces``; other columns stay."""
    model = os.path.abspath(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + ", text string"
    return encoded.mapInArrow(lambda b: _decode(b, model), schema)
