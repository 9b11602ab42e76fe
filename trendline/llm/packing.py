"""Pack documents into training sequences, neighbours along a space-filling curve together.

Every text becomes token ids and ends with a separator id.  Its hashed tokens are
summed into a vector of a few dimensions, and the vector's place on a Hilbert curve is
the document's key, so texts with similar words get keys close by.  The documents are
sorted by key, laid end to end, and cut every ``length`` tokens.  A document is cut only
where a sequence ends.

Only the last sequence can be short.  It is split at powers of two, which need no
padding, so none is left.

Null text counts as empty: a document of the separator alone.  Repeated rows and null
ids are packed like any other row.  Equal keys are ordered by id, then row.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.llm.word_tokens import load_tokenizer
from trendline.llm.words import chunks, mix, per_text
from trendline.session import work_dir

DIMENSIONS = 4
BITS = 10


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of coordinates in ``range(2 ** bits)``.

    The Gray-code method: undo the curve's turns from the top bit down, then
    interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(dims):
            set_ = x[i] >> bit & 1 == 1
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def _places(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents from their token ids."""
    points = []
    weight = np.log2(2.0 + ids)  # later merges are rarer and say more
    hashes = mix(ids.view(np.uint64) + np.uint64(1))
    for i in range(DIMENSIONS):
        side = (hashes >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.float64) / 0x8000 - 1
        points.append(per_text(counts, side * weight, np.add, 0.0))
    points = np.array(points).T
    length = np.sqrt((points ** 2).sum(axis=1, keepdims=True))
    unit = points / np.maximum(length, 1e-9)
    return hilbert_key(np.clip((unit + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1))


def _tokens(batches: Iterable[pa.RecordBatch], path: str, separator: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(path)
    for chunk in chunks(batches, limit=4_000_000):  # the more text at once, the fewer distinct words in it
        ids, counts = tokenizer.encode(chunk)
        curve = _places(ids, counts)
        ids = np.insert(ids, np.cumsum(counts), separator).astype("<u4")
        ends = np.concatenate([[0], np.cumsum(counts + 1)])
        if ids.max() < 1 << 16:
            ids = ids.astype("<u2")  # two bytes an id on disk and in the shuffle
        data, width = ids.tobytes(), ids.itemsize
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column(0), pa.array(curve), pa.array(counts + 1),
            pa.array([data[i * width:j * width] for i, j in zip(ends, ends[1:])], pa.binary())], ["key", "curve", "n", "ids"])


def _cuts(position: int, n: int, total: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``start, size, sequence, offset`` of the pieces of a document at ``position`` of the whole line."""
    full = total // length
    at = position
    while at < position + n:
        sequence, begin, size = at // length, at // length * length, length
        if sequence == full:  # the rest: one sequence for each power of two in it, largest first
            rest, begin = total - full * length, full * length
            size = 1 << rest.bit_length() - 1
            while at >= begin + size:
                begin, rest, sequence = begin + size, rest - size, sequence + 1
                size = 1 << rest.bit_length() - 1
        end = min(begin + size, position + n)
        yield at - position, end - at, sequence, at - begin
        at = end


def _pieces(batches: Iterable[pa.RecordBatch], total: int, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            which, rows, ids = [], [], []
            for i, (n, position, data) in enumerate(zip(*(part.column(c).to_pylist() for c in ("n", "position", "ids")))):
                tokens = np.frombuffer(data, "<u2" if len(data) == 2 * n else "<u4").astype("<u4")
                for cut in _cuts(position, n, total, length):
                    which.append(i)
                    rows.append((*cut, n))
                    ids.append(tokens[cut[0]:cut[0] + cut[1]].tobytes())
            if rows:
                start, size, sequence, offset, n = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(which)), start, size, n, sequence, offset, pa.array(ids, pa.binary())],
                    ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", length: int = 2048,
         separator: int = 1) -> DataFrame:
    """One row per piece: ``key, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers.  The token
    table is written once to the session's shared folder, so no text is tokenized twice.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    tokenizer = os.path.abspath(tokenizer)
    path = work_dir(spark, "tokens")
    body = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    (body.mapInArrow(lambda b: _tokens(b, tokenizer, separator), f"key {kind}, curve long, n long, ids binary")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    tokens = spark.read.schema(f"key {kind}, curve long, n long, ids binary, row long").parquet(path)

    line = ["curve", "key", "row"]
    order = tokens.select(*line, "n").repartitionByRange(*line).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = order.groupBy("part").agg(F.sum("n").alias("size"))
    total = parts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))  # a row per partition
    within = F.sum("n").over(Window.partitionBy("part").orderBy(*line)) - F.col("n")
    order = order.withColumn("within", within).join(F.broadcast(before), "part").select(
        "row", (F.col("before") + F.col("within")).alias("position"))
    return tokens.select("key", "n", "ids", "row").join(order, "row").mapInArrow(
        lambda b: _pieces(b, total, length),
        f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary").withColumnRenamed("key", key)
