"""Group and place reports over the feed, joined with the group directory.

Lines are aggregated per group or place before any join, so the join sees one
row per group (or per day and rank), and the hot group that carries a large
share of the feed collapses map-side.  Joins with the directory are left to
the optimizer (adaptive execution broadcasts the directory when it is small
at run time, and sort-merges it when it is not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import rsvp_json as J
from trendline.functions.time import bucket_end_ms, epoch_ms, utc_day
from trendline.operators.mentions import place_of, topic_of, weight_of, with_document


def group_lines(lines: DataFrame) -> DataFrame:
    """Object lines naming a group by integer id: ``group_id, arrival_ts, weight``."""
    docs = with_document(lines, "arrival_ts")
    doc = F.col("doc")
    return docs.select(
        J.integer_at(doc, "$.group.group_id").alias("group_id"), "arrival_ts",
        weight_of(doc).alias("weight"),
    ).where(F.col("group_id").isNotNull())


def top_groups_daily(lines: DataFrame, directory: DataFrame, *, n: int = 20) -> DataFrame:
    """The ``n`` groups with most people per UTC day, named from the directory."""
    daily = group_lines(lines).groupBy(utc_day(F.col("arrival_ts")).alias("day"), "group_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rsvps"),
        F.sum("weight").cast("bigint").alias("people"))
    order = Window.partitionBy("day").orderBy(F.desc("people"), F.asc("group_id"))
    top = daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(n))
    names = directory.select("group_id", "group_name")
    return top.join(names, "group_id", "left").select(
        "day", F.col("rank").cast("bigint").alias("rank"), "group_id", "group_name",
        "rsvps", "people")


def orphan_groups(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Groups named by RSVPs but missing from the directory: lines and first arrival."""
    seen = group_lines(lines).groupBy("group_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("arrival_ts").alias("first_arrival"))
    return seen.join(directory.select("group_id"), "group_id", "left_anti")


def place_scores(lines: DataFrame, *, window_s: int = 3600) -> DataFrame:
    """Per tumbling window and place: RSVP documents and people, once per document."""
    docs = with_document(lines, "arrival_ts")
    doc = F.col("doc")
    per_line = docs.where(J.is_object(doc)).select(
        bucket_end_ms(epoch_ms(F.col("arrival_ts")), window_s).alias("window_end_ms"),
        *[place_of(doc, p).alias(p) for p in ("country", "state", "city")],
        weight_of(doc).alias("weight"))
    return per_line.groupBy("window_end_ms", "country", "state", "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("rsvps"),
        F.sum("weight").cast("bigint").alias("people"))


def _topic_set(names: Column) -> Column:
    """Distinct non-empty names, without spaces around them, in binary order."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(names, lambda t: F.trim(t)), lambda t: t != F.lit(""))))


def group_topic_drift(lines: DataFrame, canonical: DataFrame) -> DataFrame:
    """Topics that a group's RSVPs and its canonical list (``group_id, topics``) don't share.

    ``group_id, topic, change, rsvps, group_rsvps``; ``change`` is ``feed_only`` or
    ``directory_only``.  Groups that only one side knows are left out.  Lines are counted
    per distinct topic set first.  Both sides then add up in one aggregate, in which a
    null topic stands for the group as a whole.
    """
    doc = F.col("doc")
    seen = with_document(lines).select(
        J.integer_at(doc, "$.group.group_id").alias("group_id"),
        _topic_set(F.transform(J.topic_elements(doc), topic_of)).alias("topics"))
    seen = seen.where(F.size("topics") > 0).groupBy("group_id", "topics").agg(F.count(F.lit(1)).alias("rsvps"))
    listed = canonical.select("group_id", F.coalesce(
        _topic_set(F.transform("topics", lambda t: F.lower(t["topic_name"]))), F.array().cast("array<string>")).alias("topics"))
    both = seen.withColumn("listed", F.lit(False)).unionByName(
        listed.withColumn("rsvps", F.lit(0).cast("bigint")).withColumn("listed", F.lit(True)))
    whole = F.array(F.lit(None).cast("string"))
    topics = both.where(F.col("group_id").isNotNull()).select(
        "group_id", "rsvps", "listed", F.explode(F.concat(whole, "topics")).alias("topic")).groupBy("group_id", "topic").agg(
        F.sum("rsvps").alias("rsvps"), F.max("listed").alias("listed"))
    group = Window.partitionBy("group_id")
    known = topics.withColumns({
        "group_rsvps": F.max(F.when(F.col("topic").isNull(), F.col("rsvps"))).over(group),
        "group_listed": F.max(F.when(F.col("topic").isNull(), F.col("listed"))).over(group)})
    return known.where("topic IS NOT NULL AND group_listed AND group_rsvps > 0 AND listed != (rsvps > 0)").select(
        "group_id", "topic", F.when(F.col("listed"), "directory_only").otherwise("feed_only").alias("change"),
        "rsvps", "group_rsvps")
