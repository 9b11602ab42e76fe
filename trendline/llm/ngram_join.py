"""Near-duplicate join on word shingles: link texts whose shingle sets have a high Jaccard similarity.

Words are lower-cased (A-Z) runs of characters other than ASCII white space.  A text's
set holds its distinct runs of ``size`` words; a shorter text is one shingle as a
whole, and a text without words has none and is linked with nothing.

1. Every text gets a sketch: set size, a 128-bit digest of the set, a bitmap and a few
   routing keys, each made of three minimum hashes.  Texts with equal sets become one
   class with one speaker.
2. Speakers that share a key meet in a signature tree, which drops pairs whose bitmaps
   rule the threshold out.  What remains splits into small candidate clusters.
3. Each cluster's full sets meet once, in a second tree that tests pairs exactly.

Two sets at the threshold miss each other on all keys with a probability under 1e-10,
and less above it; that is the only chance in the join.  A key or cluster with more
than ``block`` members is dealt out over several tasks.  The join yields groups, not all
pairs: of the links inside a group it looks for as many as hold the group together.

A text without an id takes part in no link and has no component.  Rows that repeat an
id keep one row each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.signature_tree import BITMAP_WORDS, bitmaps, overlap_test, spanning_links
from trendline.llm.skew import join_to_groups
from trendline.llm.words import Chunk, chunks, hash_items, mix, per_text
from trendline.operators.graph import connected_components
from trendline.session import shared_dir

KEY_HASHES = 3
MISS = 1e-10
BLOCK = 2048


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, by row, then hash."""
    chunk = chunk.lower_ascii()
    first, counts = chunk.runs(size)
    short = np.flatnonzero((counts == 0) & (np.diff(chunk.word_starts) > 0))
    row = np.concatenate([np.repeat(np.arange(len(chunk)), counts), short])
    begin = np.concatenate([first, chunk.word_starts[short]])
    end = np.concatenate([first + size, chunk.word_starts[short + 1]])
    hashes = hash_items(chunk.word_hashes, begin, end)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _sketches(batches: Iterable[pa.RecordBatch], size: int, keys: int) -> Iterator[pa.RecordBatch]:
    twist = mix(np.arange(1, keys * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    for chunk in chunks(batches):
        row, shingles = shingle_sets(chunk, size)
        counts = np.bincount(row, minlength=len(chunk))
        digest = [per_text(counts, mix(shingles + np.uint64(salt)), np.add, 0).view(np.int64) for salt in (1, 2)]
        routes = np.zeros((len(chunk), keys), np.uint64)
        for i, factor in enumerate(twist):
            least = per_text(counts, (shingles ^ (factor >> np.uint64(7))) * factor, np.minimum, 0)
            routes[:, i // KEY_HASHES] = mix(routes[:, i // KEY_HASHES] + least + np.uint64(i + 1))
        bits = bitmaps(row, shingles, len(chunk))
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column(0), pa.array(counts), *map(pa.array, digest),
            pa.FixedSizeListArray.from_arrays(pa.array(routes.ravel().view(np.int64)), keys).cast(pa.list_(pa.int64())),
            pa.array([x.tobytes() for x in bits], pa.binary())], ["key", "n", "digest_a", "digest_b", "routes", "bits"])


def _full_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        row, shingles = shingle_sets(chunk, size)
        at = np.searchsorted(row, np.arange(len(chunk) + 1))
        yield pa.RecordBatch.from_arrays([
            chunk.rows.column(0), chunk.rows.column(1),
            pa.array([shingles[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())], ["key", "route", "shingles"])


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of rows with equal ``route, own``, from rows sorted by them."""
    waiting: list[pa.RecordBatch] = []
    seen = None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([np.asarray(batch.column(c)) for c in ("route", "own")])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for i, j in zip(cuts, cuts[1:]):
            mark = tuple(marks[:, i])
            if waiting and mark != seen:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(i, j - i))
            seen = mark
    if waiting:
        yield pa.Table.from_batches(waiting)


def _stars(keys: list, links: list[tuple[int, int]]) -> Iterator[tuple]:
    """Each linked key with the smallest it hangs together with.

    Groups that overlap then give many equal links, which count once later on.
    """
    up: dict = {}

    def root(x):
        while x in up:
            x = up[x]
        return x

    for i, j in links:
        low, high = sorted((root(keys[i]), root(keys[j])))
        if low != high:
            up[high] = low
    for x in up:
        yield root(x), x


def _links(batches: Iterable[pa.RecordBatch], percent: int, exact: bool) -> Iterator[pa.RecordBatch]:
    src, dst = [], []
    for group in _groups(batches):
        parts = np.unique(group["part"].to_numpy(), return_inverse=True)[1] if "part" in group.column_names else None
        if exact:
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets])
            bits = bitmaps(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), len(sets))
            links = spanning_links(sizes, bits, percent, overlap_test(sets, percent), parts)
        else:
            bits = np.frombuffer(b"".join(group["bits"].to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)
            links = spanning_links(np.asarray(group["n"]), bits, percent, None, parts)
        for low, high in _stars(group["key"].to_pylist(), links):
            src.append(low)
            dst.append(high)
        if len(src) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])
            src, dst = [], []
    if src:
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])


def _block(size: Column, block: int, turn: int = 0) -> Column:
    """A member's own block where ``size`` members are dealt into blocks of about ``block``."""
    return F.pmod(F.xxhash64("key", F.lit(turn)), F.ceil(size / block)).cast("int")


def _links_in_groups(members: DataFrame, sizes: DataFrame, work: Callable, kind: str, block: int) -> DataFrame:
    """``src, dst`` that connect the ``members`` of each ``route`` as all links among them do.

    ``work`` links the members that share ``route, own``.  First everyone meets its own
    block of up to ``block`` members.  In larger groups one speaker of each connected part
    then meets those of the other blocks, again and again while that joins many parts.
    What still lies outside a group's largest part visits all its blocks.  So near copies
    are sent a few times, however many there are.
    """

    def meet(rows: DataFrame) -> DataFrame:
        return rows.repartition("route", "own").sortWithinPartitions("route", "own").mapInArrow(work, f"src {kind}, dst {kind}")

    members = members.join(sizes, "route").withColumn("own", _block(F.col("members"), block))
    if (sizes.agg(F.max("members")).first()[0] or 0) <= block:
        return meet(members.drop("members"))
    links = meet(members.drop("members")).checkpoint()
    members = members.where(F.col("members") > block).checkpoint()
    places, content = members.select("route", "key", "own", "members"), members.drop("own", "members")

    def with_parts() -> DataFrame:
        parts = connected_components(links).select(F.col("node").alias("key"), F.col("label").alias("part"))
        return places.join(parts, "key", "left").withColumn("part", F.coalesce("part", "key")).checkpoint()

    parts, turn, before = with_parts(), 0, math.inf
    while True:
        speakers = parts.groupBy("route", "part").agg(F.min("key").alias("key"))
        counts = speakers.groupBy("route").agg(F.count(F.lit(1)).alias("members"))
        total, most = counts.agg(F.sum("members"), F.max("members")).first()
        if most == 1 or 2 * total > before:
            break
        turn, before = turn + 1, total
        speakers = speakers.join(counts, "route").select("route", "key", _block(F.col("members"), block, turn).alias("own"))
        links = links.union(meet(content.join(speakers, ["route", "key"]))).checkpoint()
        parts = with_parts()
    if most == 1:
        return links
    main = parts.groupBy("route", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("route").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    blocks = F.when(F.col("part") == F.col("main"), F.array("own")).otherwise(
        F.sequence(F.lit(0), F.ceil(F.col("members") / block).cast("int") - 1))
    visits = parts.join(main, "route").select("route", "key", "part", F.explode(blocks).alias("own"))
    return links.union(meet(content.join(visits, ["route", "key"])))


def similar_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                   block: int = BLOCK) -> DataFrame:
    """``key, n_shingles, component_id``: the smallest id reachable over links from each text, its own included."""
    shared_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    keys = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** KEY_HASHES))
    body = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketches = body.mapInArrow(
        lambda b: _sketches(b, size, keys),
        f"key {kind}, n long, digest_a long, digest_b long, routes array<long>, bits binary").checkpoint()
    digest = ["digest_a", "digest_b"]
    classes = sketches.where("n > 0 AND key IS NOT NULL").groupBy(*digest).agg(F.min("key").alias("speaker"))
    speakers = sketches.join(classes.select(*digest, F.col("speaker").alias("key")), [*digest, "key"]).dropDuplicates(["key"])

    routes = speakers.select("key", F.explode("routes").alias("route"))
    shared = routes.groupBy("route").agg(F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("who"))
    once = shared.where("members > 1").groupBy("who", "members").agg(F.min("route").alias("route"))
    once = once.select("route", "members").checkpoint()  # equal groups meet once
    met = routes.join(once.select("route"), "route").join(speakers.select("key", "n", "bits"), "key")
    maybe = _links_in_groups(met, once, lambda b: _links(b, percent, False), kind, block)

    clusters = connected_components(maybe).select(F.col("node").alias("key"), F.col("label").alias("route")).checkpoint()
    sets = body.join(clusters, "key").select("key", "route", "text").mapInArrow(
        lambda b: _full_sets(b, size), f"key {kind}, route {kind}, shingles binary")
    sizes = clusters.groupBy("route").agg(F.count(F.lit(1)).alias("members"))
    links = _links_in_groups(sets, sizes, lambda b: _links(b, percent, True), kind, block)

    merged = connected_components(links).withColumnsRenamed({"node": "speaker", "label": "component_id"})
    classes = classes.join(merged, "speaker", "left").select(*digest, F.coalesce("component_id", "speaker").alias("component_id"))
    linked = sketches.where("n > 0 AND key IS NOT NULL").select("key", "n", *digest)
    linked = join_to_groups(linked, classes, digest, "key").select("key", "n", "component_id")
    alone = sketches.where("n = 0 OR key IS NULL").select("key", "n", F.col("key").alias("component_id"))
    return linked.union(alone).toDF(key, "n_shingles", "component_id")


def drop_similar(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of every linked group: the one with the smallest id.

    Ids should be unique.  Of rows that repeat an id and its text, one stays; rows that
    repeat an id with other texts all stay, so no text is lost by its id.
    """
    groups = similar_groups(docs, key=key, text=text, size=size, percent=percent)
    texts = docs.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), F.xxhash64(text).alias("hash")).agg(F.count(F.lit(1)).alias("rows"))
    ids = texts.groupBy("id").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("texts")).where("rows > 1").checkpoint()
    extra = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("id")).distinct()
    extra = extra.join(ids.where("texts > 1"), "id", "left_anti")
    kept = docs.join(extra, docs[key] == extra["id"], "left_anti")
    if ids.isEmpty():
        return kept
    again = ids.where("rows > texts").select("id")
    once = kept.join(again, kept[key] == again["id"], "left_semi").dropDuplicates([key, text])
    return kept.join(again, kept[key] == again["id"], "left_anti").union(once)
