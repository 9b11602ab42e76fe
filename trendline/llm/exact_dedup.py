"""Exact deduplication that shuffles only rows which may have a copy.

Two passes over the texts.  The first sets a few bits per text hash in a Bloom
filter and keeps only the bits that were set more than once.  Every text with a
copy has all its bits in that filter; almost no other text does.  The second pass
tests each row against the broadcast filter where the row is read: rows that fail
have no copy and pass straight through, and the rest are grouped by the SHA-256 of
the text.

A 64-bit word of the filter is one row, and all bits of a text lie in one word, so
a test is one lookup.  The filter grows with the table up to ``max_words`` words
(16 bytes each), which bounds the broadcast.  Beyond that, more rows without a copy
take the grouped path; results never depend on the filter.

Null text counts as empty, and all empty texts are equal.  Of equal texts the row
with the greatest id stays; a null id loses to any other.  Rows that repeat both id
and text are copies too.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.skew import join_to_groups

BITS_PER_ROW = 16
BITS_SET = 4
MAX_WORDS = 1 << 20


def _word(text: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(words))


def _bits(text: Column) -> list[Column]:
    """The positions in its word that a text sets."""
    h = F.xxhash64(text, F.lit("bits"))
    return [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_SET)]


def _mask(bits: list[Column]) -> Column:
    mask = F.lit(0).cast("bigint")
    for bit in bits:
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return mask


def repeated_bits(texts: DataFrame, words: int) -> DataFrame:
    """``word, bits``: the filter's bits that more than one row of ``text`` sets."""
    text = F.col("text")
    return (texts.select(_word(text, words).alias("word"), F.explode(F.array_distinct(F.array(*_bits(text)))).alias("bit"))
            .groupBy("word", "bit").count().where("count > 1")
            .groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("bits")))


def _with_maybe(rows: DataFrame, max_words: int) -> DataFrame:
    """Add ``maybe``: whether the row's ``text`` may have a copy."""
    wanted = rows.count() * BITS_PER_ROW // 64
    words = min(max_words, 1 << max(0, wanted - 1).bit_length())
    found = F.broadcast(repeated_bits(rows.select("text"), words))
    mask = _mask(_bits(F.col("text")))
    return (rows.withColumn("word", _word(F.col("text"), words)).join(found, "word", "left")
            .withColumn("maybe", F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False)))
            .drop("word", "bits"))


def group_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                 max_words: int = MAX_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``key, keep_id, group_size, kept, text_sha256``."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = _with_maybe(rows, max_words).select("key", "maybe", F.sha2("text", 256).alias("sha"))
    maybe = marked.where("maybe").select("key", "sha")
    groups = maybe.groupBy("sha").agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    repeated = join_to_groups(maybe, groups, ["sha"], "key").select(
        "key", "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "sha")
    single = marked.where("NOT maybe").select(
        "key", F.col("key").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "sha")
    return single.union(repeated).toDF(key, "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with one whole row left of each group of equal texts, columns unchanged.

    Copies meet in map-side partial aggregates first, so a text that fills a third
    of the table crosses the network once per task.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = _with_maybe(rows, max_words)
    order = F.struct(F.col("key").isNotNull(), "key", F.xxhash64("row"))
    kept = (marked.where("maybe").groupBy(F.sha2("text", 256).alias("sha"))
            .agg(F.max_by("row", order).alias("row")).select("row.*"))
    return marked.where("NOT maybe").select("row.*").union(kept)
