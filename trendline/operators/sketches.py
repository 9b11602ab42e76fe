"""Approximate reports with mergeable summaries.

* Distinct members per sliding window use DataSketches HLL sketches built per
  slide-sized pane and unioned per window: each mention is read once (not
  once per window), small counts stay exact in the sketch's list mode, and
  the same sketches can be kept by a stream.
* Latency percentiles use ``percentile_approx`` (Greenwald-Khanna summaries,
  merged across tasks) with a rank error of ``1 / accuracy``.
* Heavy topics per day are found from one aggregation pass; sums are exact,
  as a partial aggregate per task already bounds the state by the distinct
  topics of that task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions import rsvp_json as J
from trendline.functions.time import bucket_start, epoch_ms, utc_day
from trendline.operators.mentions import place_of, topic_mentions, with_document
from trendline.operators.topics import member_topics

HLL_LG_K = 12  # 4096 buckets: about 1.6% relative standard error


def approx_member_reach_per_topic(lines: DataFrame, *, window_s: int = 3600,
                                  slide_s: int = 600, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct members per sliding window and topic."""
    if window_s % slide_s:
        raise ValueError("the window must be a whole number of slides")
    slide_us, slide_ms = slide_s * 1_000_000, slide_s * 1000
    rows = member_topics(lines)
    pane_end = ((F.floor(F.unix_micros("arrival_ts") / slide_us) + 1) * slide_ms).cast("bigint")
    panes = rows.groupBy(pane_end.alias("pane_end_ms"), "topic").agg(
        F.hll_sketch_agg("member_id", lg_k).alias("sketch"))
    steps = window_s // slide_s
    windows = panes.select(
        F.explode(F.sequence(F.col("pane_end_ms"),
                             F.col("pane_end_ms") + F.lit((steps - 1) * slide_ms),
                             F.lit(slide_ms))).alias("window_end_ms"),
        "topic", "sketch")
    return windows.groupBy("window_end_ms", "topic").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("members_estimate"))


def reach_by_place_level(lines: DataFrame, *, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct members per UTC day in every city, state and country, and overall.

    ``day, level, country, state, city, members_estimate``; places above the row's level are
    set and those below are null.  Lines are read into one sketch per day and city, and the
    higher levels are unions of these, so a member active in two cities counts once above them.
    """
    doc, places = F.col("doc"), ["country", "state", "city"]
    rows = with_document(lines, "arrival_ts").select(
        utc_day(F.col("arrival_ts")).alias("day"), *[place_of(doc, part).alias(part) for part in places],
        J.integer_at(doc, "$.member.member_id").alias("member_id")).where(F.col("member_id").isNotNull())
    cities = rows.groupBy("day", *places).agg(F.hll_sketch_agg("member_id", lg_k).alias("sketch"))
    level = (F.when(F.grouping("country") == 1, "all").when(F.grouping("state") == 1, "country")
              .when(F.grouping("city") == 1, "state").otherwise("city"))
    return cities.groupingSets([["day", *places[:i]] for i in range(4)], "day", *places).agg(
        level.alias("level"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("members_estimate")).select(
        "day", "level", *places, "members_estimate")


def _lag(arrival_ms: Column, mtime: Column) -> Column:
    """Arrival less modification time, held at the BIGINT limits."""
    limit = F.when(mtime < 0, F.lit((1 << 63) - 1)).when(mtime > 0, F.lit(-(1 << 63)))
    return F.coalesce(F.try_subtract(arrival_ms, mtime), limit)


def feed_latency_percentiles(lines: DataFrame, *, accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival hour: lines with an integer mtime and p50/p90/p99 of arrival - mtime."""
    docs = with_document(lines, "arrival_ts")
    lags = docs.select(
        bucket_start(F.col("arrival_ts"), 3600).alias("hour_start"),
        _lag(epoch_ms(F.col("arrival_ts")), J.integer_at(F.col("doc"), "$.mtime")).alias("lag_ms"),
    ).where(F.col("lag_ms").isNotNull())
    pct = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("hour_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), pct.alias("p")).select(
        "hour_start", "lines",
        F.col("p")[0].cast("bigint").alias("p50_ms"),
        F.col("p")[1].cast("bigint").alias("p90_ms"),
        F.col("p")[2].cast("bigint").alias("p99_ms"))


def approx_heavy_topics(lines: DataFrame, *, share: float = 0.01) -> DataFrame:
    """Topics carrying at least ``share`` of a UTC day's people, with their score."""
    mentions = topic_mentions(lines)
    daily = mentions.groupBy(utc_day(F.col("arrival_ts")).alias("day"), "topic").agg(
        F.sum("weight").alias("score"))
    totals = daily.groupBy("day").agg(F.sum("score").alias("total"))  # a row per day
    return daily.join(F.broadcast(totals), "day").where(
        F.col("score") >= F.col("total") * F.lit(share)).select(
        "day", "topic", F.col("score").cast("bigint").alias("score_estimate"))
