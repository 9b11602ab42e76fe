"""Token ids of a ``tokenizers`` word-end BPE file (lower case, white space dropped) for whole columns.

Plain words, made of ASCII and the common Latin accents, are cut into runs of letters,
single digits and runs of other signs, as the file's rules do.  Each distinct piece is
merged once per chunk, in arrays.  Every other word (apostrophes, other scripts,
special tokens) goes to the library as it is; tokens never cross white space, so both
ways give the ids that the library gives for the whole text.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from trendline.llm.merges import MergeTable, merge_units
from trendline.llm.words import IS_SPACE, LOWER, Chunk, hash_spans, ragged_range

_LETTER, _DIGIT, _SIGN, _OTHER = range(4)
_WORD_END = "</w>"


def _classes() -> np.ndarray:
    kind = np.full(256, _OTHER, np.uint8)
    kind[0x21:0x7F] = _SIGN
    kind[ord("0"):ord("9") + 1] = _DIGIT
    for first, last in ("az", "AZ"):
        kind[ord(first):ord(last) + 1] = _LETTER
    kind[[ord("'"), ord("<")]] = _OTHER  # contractions and special tokens
    return kind


_KIND = _classes()


class WordTokenizer:
    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        model = json.loads(self.library.to_str())["model"]
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, result = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]).T
        self.table = MergeTable(left, right, np.arange(len(merges)), result)
        # Byte-level vocabularies name printable bytes by themselves and the others by code points from 256 on.
        shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
        names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.inner = np.array([vocab[names[b]] for b in range(256)])
        self.last = np.array([vocab[names[b] + _WORD_END] for b in range(256)])

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's texts, and how many each text has."""
        data = LOWER[chunk.data]
        kind = _KIND[data]
        accent = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF: letters, but for two signs
        follow = data[accent + 1]
        accent = accent[(follow >= 0x80) & (follow != 0x97) & (follow != 0xB7)]
        kind[accent], kind[accent + 1] = _LETTER, _LETTER
        upper = accent[data[accent + 1] < 0x9F]
        data[upper + 1] += 0x20
        begin, end = chunk.word_spans
        if not len(begin):
            return np.zeros(0, np.int64), np.zeros(len(chunk), np.int64)
        odd = np.maximum.reduceat(np.where(IS_SPACE[data], 0, kind), begin) == _OTHER
        cut = np.zeros(len(data), bool)
        cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        inside_odd = np.zeros(len(data) + 1, np.int8)
        inside_odd[begin[odd]] = 1
        np.add.at(inside_odd, end[odd], -1)
        inside_odd = np.cumsum(inside_odd[:-1], dtype=np.int8) > 0
        cut &= ~(IS_SPACE[data] | inside_odd)
        cut[begin] = True
        start = np.flatnonzero(cut)
        word = np.searchsorted(begin, start, "right") - 1
        stop = np.minimum(np.append(start[1:], len(data)), end[word])
        # Words for the library keep their case: it lowers more than ASCII.
        data = np.where(inside_odd, chunk.data, data)
        _, which, back = np.unique(hash_spans(data, start, stop), return_index=True, return_inverse=True)
        ids, counts = self._distinct(data, start[which], stop[which], odd[word[which]])
        first = np.cumsum(counts) - counts
        ids = ids[ragged_range(first[back], counts[back])]
        ends = np.concatenate([[0], np.cumsum(counts[back])])
        return ids, np.diff(ends[np.searchsorted(start, chunk.starts)])

    def _distinct(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = (stop - start)[~odd]
        symbols = data[ragged_range(start[~odd], size)]
        ends = np.cumsum(size)
        ids = self.inner[symbols]
        ids[ends - 1] = self.last[symbols[ends - 1]]
        ids, some = merge_units(ids, size, self.table)
        texts = [data[i:j].tobytes().decode() for i, j in zip(start[odd].tolist(), stop[odd].tolist())]
        rest = [x.ids for x in self.library.encode_batch(texts, add_special_tokens=False)]
        counts = np.zeros(len(start), np.int64)
        counts[~odd], counts[odd] = some, [len(x) for x in rest]
        out = np.zeros(int(counts.sum()), np.int64)
        first = np.cumsum(counts) - counts
        out[ragged_range(first[~odd], some)] = ids
        out[ragged_range(first[odd], counts[odd])] = [i for x in rest for i in x]
        return out, counts


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """A worker process reads a file once."""
    return WordTokenizer(path)
