"""Prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of first turns; the root has none.  Conversations become
paths of turn digests, which are sorted over the cluster and cut into shards.  A node
whose conversations lie in several shards is a prefix of a path at which two shards meet,
the splitter.  The trie of these splitters is the skeleton.  It is small, at most one node
for each turn of each splitter, and every task gets it.  A shard finishes all its other
nodes alone, in one pass over its sorted paths.  For the skeleton's nodes it gives partial
sums, which are then added up.  So a prefix that a third of all conversations share is
spread over many tasks, as are the copies of one conversation.

The digest of a node's conversation ids is defined over their text in order, so the ids of
one node pass through one task in the end: as a stream of strings, one for each shard.

Null turns lists count as empty, a null role or text as an empty one.  Conversations with a
null id are left out; a repeated id counts each time.  Without conversations there are no
nodes.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.session import shared_dir

SHARD_ROWS = 50_000  # conversations in a shard, which bounds what a task holds
_DIGEST, _TURN = 16, 24  # bytes of a turn's digest, and with the length of its text
# Of a node: its smallest conversation and its parent's, sums over its conversations, and digests that name it and
# its parent where they belong to the skeleton.
_COLUMNS = ["depth", "conv", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends", "own", "above"]


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a row per turn: turns in order of ``turn`` (null first), then role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


def _path(turns: Column) -> Column:
    """For each turn a digest of role and text and the text's length, as one binary value."""

    def step(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
        return F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 2 * (_TURN - _DIGEST), "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), step), ""))


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // _TURN
    return next(i for i in range(0, most, _TURN) if a[i:i + _TURN] != b[i:i + _TURN]) // _TURN


def _skeleton(ends: list) -> dict[int, tuple[bytes | None, bytes | None]]:
    """For each shard the path it shares with the shard before and with the one after, if there is one."""
    ends = sorted((r.shard, bytes(r.first), bytes(r.last)) for r in ends)
    meets = [b[1][:_TURN * _shared(a[2], b[1])] for a, b in zip(ends, ends[1:])]
    return {shard: pair for (shard, *_), pair in zip(ends, zip([None, *meets], [*meets, None]))}


@dataclass
class _Node:
    """A node whose conversations are being read."""

    size: int  # bytes of its last text
    before: bool  # whether the shard before has some of its conversations too
    after: bool
    ends: object  # ids of the conversations that end here, or in a node of this shard alone their digest so far
    n_convs: int = 0
    first: object = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    waiting: list = field(default_factory=list)  # finished children, which still need this node's smallest id

    @property
    def shared(self) -> bool:
        return self.before or self.after


class _Shard:
    """One pass over a shard's sorted paths, with the nodes of the latest path on a stack."""

    def __init__(self, before: bytes | None, after: bytes | None):
        self.neighbours = before, after
        self.path, self.stack, self.done = b"", [], []
        self._open(b"")

    def _open(self, path: bytes) -> None:
        """Put the nodes of ``path`` on the stack that aren't there."""
        before, after = (-1 if x is None else _shared(x, path) for x in self.neighbours)
        for i in range(len(self.stack), len(path) // _TURN + 1):
            size = int.from_bytes(path[_TURN * i - (_TURN - _DIGEST):_TURN * i]) if i else 0
            self.stack.append(_Node(size, before >= i, after >= i, [] if max(before, after) >= i else sha256()))
        self.path = path

    def add(self, path: bytes, conv) -> None:
        if path != self.path:
            self.close(_shared(self.path, path))
            self._open(path)
        node = self.stack[-1]
        if node.shared:
            node.ends.append(str(conv))
        else:
            node.ends.update(f",{conv}".encode() if node.n_convs else str(conv).encode())
        node.n_convs += 1
        node.first = conv if node.first is None else min(node.first, conv)

    def close(self, depth: int) -> None:
        """Finish the nodes deeper than ``depth`` and add them to those above."""
        while len(self.stack) > depth + 1:
            node = self.stack.pop()
            at, above = len(self.stack), self.stack[-1] if self.stack else None
            if not node.n_leaves and not node.after:  # paths that go on sort last, so a node's last shard knows
                node.n_leaves = 1
            node.saved += node.size * (node.n_convs - (not node.before))
            for row in node.waiting:
                row[2] = node.first
            self.done += node.waiting
            ends = ",".join(node.ends) if node.shared else node.ends.hexdigest()
            row = [at, node.first, None, node.n_convs, node.n_children, node.n_leaves, node.saved, ends,
                   self._name(at) if node.shared else None, self._name(at - 1) if above and above.shared else None]
            (self.done if above is None or above.shared else above.waiting).append(row)
            if above:
                above.n_convs += node.n_convs
                above.first = node.first if above.first is None else min(above.first, node.first)
                above.n_children += not node.before
                above.n_leaves += node.n_leaves
                above.saved += node.saved

    def _name(self, depth: int) -> bytes:
        return md5(self.path[:_TURN * depth]).digest()


def _batch(rows: list, conv: pa.DataType) -> pa.RecordBatch:
    kinds = [pa.int64(), conv, conv, *[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], _COLUMNS)


def _nodes(batches: Iterable[pa.RecordBatch], skeleton: dict) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard; those of the skeleton with what the shard knows of them."""
    shard = None
    for batch in batches:
        kind = batch.column("conv").type
        for number, path, conv in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv"))):
            shard = shard or _Shard(*skeleton[number])
            shard.add(path, conv)
        if shard and shard.done:
            yield _batch(shard.done, kind)
            shard.done = []
    if shard:
        shard.close(-1)
        yield _batch(shard.done, kind)


def _reduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each skeleton node, which come together and in order of their shards."""
    row, digest = None, None
    for batch in batches:
        kind = batch.column("conv").type
        for depth, conv, parent, *sums, ends, own, above in zip(*(batch.column(c).to_pylist() for c in _COLUMNS)):
            if row is None or row[8] != own:
                if row:
                    yield _batch([[*row[:7], digest.hexdigest(), *row[8:]]], kind)
                row, digest, comma = [depth, conv, parent, *sums, None, own, above], sha256(), ""
            else:
                row[1] = min(row[1], conv)
                row[3:7] = [a + b for a, b in zip(row[3:7], sums)]
            if ends:
                digest.update((comma + ends).encode())
                comma = ","
    if row:
        yield _batch([[*row[:7], digest.hexdigest(), *row[8:]]], kind)


def prefix_trie(conversations: DataFrame, *, key: str = "conv_id", turns: str = "turns", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The nodes of all first turns of ``key, turns ARRAY<STRUCT<role, text>>``.

    ``conv_id`` is a node's smallest conversation and ``parent_conv_id`` its parent's;
    with ``depth`` it names the node.  ``saved_tokens`` adds up, over the node's subtree,
    the bytes of each last text times the conversations beyond the first that have it.
    ``ends_sha256`` digests the ids of the conversations without further turns.
    """
    spark = conversations.sparkSession
    shared_dir(spark)
    kind = conversations.schema[key].dataType.simpleString()
    paths = conversations.where(F.col(key).isNotNull()).select(_path(F.col(turns)).alias("path"), F.col(key).alias("conv")).checkpoint()
    number = max(paths.count() // shard_rows + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shards = (paths.repartitionByRange(number, "path", "conv").sortWithinPartitions("path", "conv")
              .select(F.spark_partition_id().alias("shard"), "path", "conv").checkpoint())
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    skeleton = spark.sparkContext.broadcast(_skeleton(ends.collect()))  # two paths for each shard
    layout = (f"depth long, conv {kind}, parent {kind}, n_convs long, n_children long, n_leaves long, saved_tokens long, "
              "ends string, own binary, above binary")
    nodes = shards.mapInArrow(lambda b: _nodes(b, skeleton.value), layout)
    nodes = nodes.withColumn("shard", F.spark_partition_id()).checkpoint()
    parts = nodes.where("own IS NOT NULL").repartition("own").sortWithinPartitions("own", "shard")
    common = parts.mapInArrow(_reduced, layout).checkpoint()
    names = common.select(F.col("own").alias("above"), F.col("conv").alias("above_conv"))
    nodes = nodes.where("own IS NULL").drop("shard").union(common).join(F.broadcast(names), "above", "left")
    return nodes.select(
        F.col("conv").alias("conv_id"), "depth", F.coalesce("parent", "above_conv").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))

