"""Topic reports: reach, display spellings, hourly change, co-occurrence, first sight.

All of them start from one parse per line and aggregate before they shuffle:
a hot topic or group collapses into one partial row per task and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import rsvp_json as J
from trendline.functions.time import bucket_end_ms, epoch_ms, utc_day
from trendline.operators.mentions import topic_mentions, topic_of, with_document


def distinct_topics(doc: Column) -> Column:
    """Distinct non-empty lower-cased topic names of a document, sorted (binary order)."""
    names = F.transform(J.topic_elements(doc), topic_of)
    return F.array_sort(F.array_distinct(F.filter(names, lambda t: t != F.lit(""))))


def member_topics(lines: DataFrame) -> DataFrame:
    """``arrival_ts, member_id, topic`` per distinct non-empty topic of lines with a member id."""
    docs = with_document(lines, "arrival_ts")
    doc = F.col("doc")
    return docs.select(
        "arrival_ts", J.integer_at(doc, "$.member.member_id").alias("member_id"),
        F.explode(distinct_topics(doc)).alias("topic"),
    ).where(F.col("member_id").isNotNull())


def member_reach_per_topic(lines: DataFrame) -> DataFrame:
    """Exact distinct members per UTC day and topic.

    Spark plans the distinct count in two phases: (day, topic, member) is
    de-duplicated first, shuffled on all three, so a hot topic spreads over
    many tasks; only then are the members counted per (day, topic).
    """
    rows = member_topics(lines)
    return rows.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "topic").agg(
        F.countDistinct("member_id").cast("bigint").alias("members"))


def topic_display_names(lines: DataFrame) -> DataFrame:
    """For each lower-cased topic, its most frequent raw spelling (ties: smallest)."""
    docs = with_document(lines)
    raw = F.filter(F.transform(J.topic_elements(F.col("doc")), J.topic_name),
                   lambda t: t.isNotNull())
    spellings = docs.select(F.explode(raw).alias("raw")).select(
        F.lower("raw").alias("topic"), "raw").where(F.col("topic") != F.lit(""))
    counted = spellings.groupBy("topic", "raw").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.col("raw"), F.struct((-F.col("n")).alias("neg_n"), F.col("raw")))
    return counted.groupBy("topic").agg(
        best.alias("display_name"), F.sum("n").cast("bigint").alias("mentions"))


def topic_score_change(lines: DataFrame, *, window_s: int = 3600, n: int = 20) -> DataFrame:
    """Topics whose score grew most against the previous window (tumbling windows).

    Each mention counts once toward its own window's score and once toward
    the next window's ``prev_score``, so one aggregation (partial, then
    final) yields both numbers without joining the scores to themselves.
    """
    size_ms = window_s * 1000
    mentions = topic_mentions(lines)
    end = bucket_end_ms(epoch_ms(F.col("arrival_ts")), window_s)
    zero = F.lit(0).cast("bigint")
    both = mentions.select(
        "topic",
        F.inline(F.array(
            F.struct(end.alias("window_end_ms"), F.col("weight").alias("cur"),
                     zero.alias("prev"), F.lit(True).alias("present")),
            F.struct((end + F.lit(size_ms)).alias("window_end_ms"), zero.alias("cur"),
                     F.col("weight").alias("prev"), F.lit(False).alias("present")),
        )))
    sums = both.groupBy("window_end_ms", "topic").agg(
        F.sum("cur").alias("score"), F.sum("prev").alias("prev_score"),
        F.max("present").alias("present"))
    changed = sums.where("present").withColumn("change", F.col("score") - F.col("prev_score"))
    order = Window.partitionBy("window_end_ms").orderBy(F.desc("change"), F.asc("topic"))
    return changed.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= F.lit(n)).select(
        F.col("window_end_ms").cast("bigint").alias("window_end_ms"),
        F.col("rank").cast("bigint").alias("rank"), "topic",
        F.col("score").cast("bigint").alias("score"),
        F.col("prev_score").cast("bigint").alias("prev_score"),
        F.col("change").cast("bigint").alias("change"))


def topic_set_counts(lines: DataFrame, *, by_day: bool) -> DataFrame:
    """Documents per distinct topic set (and UTC day): the input of pair counting.

    Lines of one group repeat the same topic set, so counting sets first
    turns the pair expansion into work per distinct set instead of per line.
    """
    docs = with_document(lines, "arrival_ts")
    keys = [utc_day(F.col("arrival_ts")).alias("day")] if by_day else []
    sets = docs.select(*keys, distinct_topics(F.col("doc")).alias("topics")).where(
        F.size("topics") >= 2)
    return sets.groupBy(*(["day"] if by_day else []), "topics").agg(
        F.count(F.lit(1)).alias("documents"))


def pair_documents(lines: DataFrame, *, by_day: bool) -> DataFrame:
    """``[day,] topic_a, topic_b, documents``: documents sharing each topic pair.

    One generator gives the first topic of a pair and another the topics behind it, so
    the pairs of a document with many topics stream by and never form one array.
    """
    day = ["day"] if by_day else []
    sets = topic_set_counts(lines, by_day=by_day)
    firsts = sets.select(*day, "documents", "topics", F.posexplode("topics").alias("i", "topic_a"))
    pairs = firsts.select(*day, "documents", "topic_a", F.explode(
        F.slice("topics", F.col("i") + 2, F.size("topics"))).alias("topic_b"))
    return pairs.groupBy(*day, "topic_a", "topic_b").agg(
        F.sum("documents").cast("bigint").alias("documents"))


def topic_cooccurrence(lines: DataFrame, *, n: int = 50) -> DataFrame:
    """The ``n`` topic pairs sharing most documents per UTC day."""
    pairs = pair_documents(lines, by_day=True)
    order = Window.partitionBy("day").orderBy(F.desc("documents"), "topic_a", "topic_b")
    return pairs.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= F.lit(n)).select(
        "day", F.col("rank").cast("bigint").alias("rank"), "topic_a", "topic_b", "documents")


def first_sightings(lines: DataFrame) -> DataFrame:
    """Per non-empty topic: earliest arrival and the smallest line id at that arrival."""
    docs = with_document(lines, "line_id", "arrival_ts")
    rows = docs.select("line_id", "arrival_ts",
                       F.explode(distinct_topics(F.col("doc"))).alias("topic"))
    return first_sightings_of(rows)


def first_sightings_of(rows: DataFrame) -> DataFrame:
    """``topic, first_seen, first_line_id`` from rows of ``topic, arrival_ts, line_id``."""
    first = F.min(F.struct("arrival_ts", "line_id"))
    return rows.groupBy("topic").agg(first.alias("f")).select(
        "topic", F.col("f.arrival_ts").alias("first_seen"),
        F.col("f.line_id").alias("first_line_id"))
