"""Language identification with one Bloom filter for all languages.

Each cell of the filter holds one bit per language.  A character sequence sets its
language's bit in two cells; the AND of a sequence's cells names every language that
contains it.  A text's score for a language is the share of its sequences that have the
language's bit, less the share that would have it by chance.

Sequences are four UTF-8 bytes of lower-cased text, with everything that isn't a
letter read as a space.  The filter learns from a bounded number of labelled texts per
language, chosen by a hash of their key, so a rare language is not drowned by a common one.

A text that is null or has no letter is ``und`` with score 0.  Letters without any known
sequence give the first language by name, with score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.llm.sampling import sample_end, sample_place
from trendline.llm.words import LOWER, Chunk, chunks, mix, per_text, ragged_range

CELLS = 1 << 20
SEQUENCES = 20_000  # most frequent ones of each language
_WORD = 64  # languages whose bits share one number
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _b in b"abcdefghijklmnopqrstuvwxyz":
    _LETTERS[_b] = _b


def _sequences(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte sequences of the chunk's texts, each text between spaces; and how many each has."""
    data = _LETTERS[LOWER[chunk.data]]
    accent = np.flatnonzero((data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[:-1] == 0xC3)) + 1
    data[accent] += 0x20
    data = np.append(np.insert(data, chunk.starts[:-1], 0x20), np.full(4, 0x20, np.uint8)).astype(np.uint64)
    codes = data[:-3] << np.uint64(24) | data[1:-2] << np.uint64(16) | data[2:-1] << np.uint64(8) | data[3:]
    size = np.diff(chunk.starts)
    counts = np.maximum(size - 1, 0)
    codes = codes[ragged_range(chunk.starts[:-1] + np.arange(len(size)), counts)]
    said = (codes & np.uint64(0xFFFFFF)) != 0x202020
    return codes[said], per_text(counts, said.astype(np.int64), np.add, 0)


def _cells(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(codes + np.uint64(1))
    return (h & np.uint64(CELLS - 1)).astype(np.int64), (h >> np.uint64(32) & np.uint64(CELLS - 1)).astype(np.int64)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        codes, counts = _sequences(chunk)
        langs, which = np.unique(np.array(chunk.rows.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        both = np.repeat(which, counts).astype(np.uint64) << np.uint64(32) | codes
        both, seen = np.unique(both, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.array(langs).take(pa.array((both >> np.uint64(32)).astype(np.int64))),
            pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(seen)], ["lang", "code", "seen"])


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    cells: np.ndarray  # a row for every 64 languages
    chance: np.ndarray  # how often a foreign sequence has each language's bit

    def scores(self, chunk: Chunk) -> np.ndarray:
        """Corrected share of sequences, a row per text and a column per language."""
        codes, counts = _sequences(chunk)
        first, second = _cells(codes)
        hits = []
        for word in self.cells:
            found = word[first] & word[second]
            hits += [per_text(counts, (found >> i & 1).astype(np.int64), np.add, 0)
                     for i in range(min(_WORD, len(self.languages) - len(hits)))]
        share = np.array(hits).T / np.maximum(counts, 1)[:, None]
        return np.maximum((share - self.chance) / (1 - self.chance), 0)


def fit_languages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  max_documents: int = 3000) -> LanguageFilter:
    """Learn from up to about ``max_documents`` rows of each language of ``docs``; null labels don't count."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageFilter((), np.zeros((1, CELLS), np.uint8), np.zeros(0))
    ends = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, sample_end(max_documents, n))))
    sample = known.where(sample_place("key") <= F.element_at(ends, F.col("lang"))).select("lang", "text")
    seen = sample.mapInArrow(_counted, "lang string, code long, seen long").groupBy("lang", "code").agg(F.sum("seen").alias("seen"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("seen"), "code"))
    top = seen.where("seen > 1").withColumn("place", place).where(F.col("place") <= SEQUENCES).select("lang", "code").toPandas()
    kind = np.dtype(f"u{max(1, 1 << (min(_WORD, len(languages)) - 1).bit_length() >> 3)}")
    cells = np.zeros(((len(languages) - 1) // _WORD + 1, CELLS), kind)
    load = np.zeros(len(languages))
    for i, name in enumerate(languages):
        word, bit = cells[i // _WORD], kind.type(1 << i % _WORD)
        for at in _cells(top.code[top.lang == name].to_numpy(np.uint64)):
            word[at] |= bit
        load[i] = np.count_nonzero(word & bit) / CELLS
    return LanguageFilter(languages, cells, load ** 2)


def _predicted(batches: Iterable[pa.RecordBatch], model: LanguageFilter) -> Iterator[pa.RecordBatch]:
    ascii_letter = np.zeros(256, bool)
    ascii_letter[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
    for chunk in chunks(batches):
        size = np.diff(chunk.starts)
        letters = per_text(size, ascii_letter[chunk.data], np.logical_or, False)
        for i in np.flatnonzero(~letters & (size > 0)):
            letters[i] = any(map(str.isalpha, chunk.data[chunk.starts[i]:chunk.starts[i + 1]].tobytes().decode()))
        if model.languages:
            scores = model.scores(chunk)
            names = np.array(model.languages, object)[scores.argmax(axis=1)]
            best = scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-12)
        else:
            letters[:], names, best = False, np.full(len(chunk), "und", object), np.zeros(len(chunk))
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column(0), pa.array(np.where(letters, names, "und"), pa.string()),
            pa.array(np.where(letters, best, 0.0))], ["key", "lang_pred", "score"])


def predict_language(docs: DataFrame, model: LanguageFilter, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` of every row."""
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        lambda b: _predicted(b, model), f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
