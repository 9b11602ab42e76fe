"""The trending-topics job and its variants.

    lines -> mentions -> [geo filter] -> window + sum -> rank -> top n

Every variant is a declarative DataFrame plan: Catalyst pushes the day filter
of a replay into the parquet scan, evaluates geo filters right after the
mention generator, sums partially before the shuffle and cuts each window to
its top n before the second, small shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.operators.filters import WHITE_SPACE, filter_geo, normalize_argument
from trendline.operators.mentions import topic_mentions
from trendline.operators.windows import assign_windows, assign_windows_ms, leaderboard, rank_topics, topic_scores

DEFAULT_N = 20
DEFAULT_WINDOW_S = 30
DEFAULT_SLIDE_S = 10

# A watch list at most this long is broadcast to the tasks; a longer one is
# joined with a shuffle.
WATCHLIST_BROADCAST_ROWS = 100_000


def trending_topics(lines: DataFrame, *, window_s: int = DEFAULT_WINDOW_S,
                    slide_s: int = DEFAULT_SLIDE_S, n: int | None = DEFAULT_N,
                    country: str | None = None, state: str | None = None,
                    city: str | None = None, drop_empty: bool = False,
                    event_time: bool = False) -> DataFrame:
    """Top ``n`` topics by people per sliding window.

    ``event_time=True`` windows by the document's own ``mtime`` instead of
    arrival time; mentions without one (sentinels included) are left out.
    ``drop_empty=True`` removes the empty topic before summing.
    """
    mentions = topic_mentions(lines, event_time=event_time)
    mentions = filter_geo(mentions, country, state, city)
    if drop_empty:
        mentions = mentions.where(F.col("topic") != F.lit(""))
    if event_time:
        windowed = assign_windows_ms(mentions.where(F.col("mtime").isNotNull()), F.col("mtime"), window_s, slide_s)
        return rank_topics(windowed.groupBy("window_end_ms", "topic").agg(F.sum("weight").alias("score")), n=n)
    return leaderboard(mentions, window_s, slide_s, n)


def arrival_day(lines: DataFrame, day: str) -> DataFrame:
    """Lines that arrived on UTC date ``day`` (ISO ``YYYY-MM-DD``)."""
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return lines.where((F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(end)))


def trending_topics_replay_day(lines: DataFrame, day: str, **kwargs) -> DataFrame:
    """The leaderboard over one UTC day of the feed only."""
    return trending_topics(arrival_day(lines, day), **kwargs)


def trending_episodes(board: DataFrame, *, slide_s: int = DEFAULT_SLIDE_S) -> DataFrame:
    """From when to when each topic stood on the leaderboard ``board`` without a break.

    ``topic, first_window_end_ms, last_window_end_ms, windows, best_rank, peak_score``.
    Windows that follow one another lie equally far from their number in the topic's
    order.  A topic has at most one row per window, so its order grows with time only.
    """
    number = F.row_number().over(Window.partitionBy("topic").orderBy("window_end_ms"))
    runs = board.withColumn("run", F.col("window_end_ms") - number * F.lit(slide_s * 1000))
    return runs.groupBy("topic", "run").agg(
        F.min("window_end_ms").alias("first_window_end_ms"), F.max("window_end_ms").alias("last_window_end_ms"),
        F.count(F.lit(1)).alias("windows"), F.min("rank").alias("best_rank"), F.max("score").alias("peak_score")).drop("run")


def trending_topics_by_country(lines: DataFrame, *, window_s: int = 3600,
                               n: int = 10) -> DataFrame:
    """Top ``n`` topics per country in every tumbling window, all countries at once."""
    mentions = topic_mentions(lines)
    return leaderboard(mentions, window_s, window_s, n, keys=["country"])


def _watch_args(watchlist: DataFrame, default_n: int) -> DataFrame:
    def arg(name: str):
        cleaned = F.lower(F.btrim(F.col(name), F.lit(WHITE_SPACE)))
        return F.when(cleaned != "", cleaned)

    watches = watchlist.select(
        "watch_id", arg("country").alias("w_country"), arg("state").alias("w_state"),
        arg("city").alias("w_city"),
        F.coalesce(F.col("top_n"), F.lit(default_n)).alias("n"))
    mask = (F.when(F.col("w_country").isNotNull(), 1).otherwise(0)
            + F.when(F.col("w_state").isNotNull(), 2).otherwise(0)
            + F.when(F.col("w_city").isNotNull(), 4).otherwise(0))
    return watches.where(F.col("n") > 0).select(
        "watch_id", "n", mask.alias("mask"),
        F.coalesce("w_country", F.lit("")).alias("k_country"),
        F.coalesce("w_state", F.lit("")).alias("k_state"),
        F.coalesce("w_city", F.lit("")).alias("k_city"))


def trending_topics_per_watch(lines: DataFrame, watchlist: DataFrame, *,
                              window_s: int = 3600, slide_s: int = 3600,
                              default_n: int = DEFAULT_N) -> DataFrame:
    """One leaderboard per saved geographic filter, all in one job.

    Mentions are first summed per window, place and topic (hot places and
    topics collapse map-side).  Each place row is then offered once for each way of
    skipping country, state and city that the watch list uses (there are eight), and
    meets the filters with the same skipped arguments through an equi-join.  Watches
    with the same filter share one ranking; only ranked rows are then copied to each watch.
    """
    places = ["country", "state", "city"]
    scores = topic_scores(topic_mentions(lines), window_s, slide_s, keys=places)
    watches = _watch_args(watchlist, default_n)
    size, most, masks = watches.agg(F.count(F.lit(1)), F.max("n"), F.collect_set("mask")).first()
    offered = scores.select(
        "window_end_ms", "topic", "score",
        F.inline(F.array(*[
            F.struct(
                F.lit(mask).alias("mask"),
                (F.col("country") if mask & 1 else F.lit("")).alias("k_country"),
                (F.col("state") if mask & 2 else F.lit("")).alias("k_state"),
                (F.col("city") if mask & 4 else F.lit("")).alias("k_city"))
            for mask in sorted(masks) or [0]])))
    place_filter = ["mask", "k_country", "k_state", "k_city"]
    filters = watches.select(*place_filter).distinct()
    if size <= WATCHLIST_BROADCAST_ROWS:
        watches, filters = F.broadcast(watches), F.broadcast(filters)
    summed = offered.join(filters, place_filter).groupBy(*place_filter, "window_end_ms", "topic").agg(
        F.sum("score").alias("score"))
    ranked = rank_topics(summed, keys=place_filter, n=most or 0)
    return ranked.join(watches, place_filter).where(F.col("rank") <= F.col("n")).select(
        "watch_id", "window_end_ms", "rank", "topic", "score")


__all__ = [
    "trending_topics", "trending_topics_replay_day", "trending_topics_by_country",
    "trending_topics_per_watch", "arrival_day", "normalize_argument",
]


def lateness_marks(lines: DataFrame, *, lateness_s: int = 60, batch_col: str = "landed_file") -> DataFrame:
    """``batch_col, watermark_ms``: the latest arrival in all earlier files less the allowed lateness.

    Null for the first file.  The running maximum sees one row per landed file.
    """
    batches = lines.groupBy(batch_col).agg(F.max("arrival_ts").alias("batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return batches.select(batch_col, (F.floor(F.unix_micros(F.max("batch_max").over(earlier)) / 1000)
                                      - F.lit(int(lateness_s) * 1000)).alias("watermark_ms"))


def trending_topics_with_lateness(lines: DataFrame, *, lateness_s: int = 60,
                                  window_s: int = DEFAULT_WINDOW_S,
                                  slide_s: int = DEFAULT_SLIDE_S, n: int | None = DEFAULT_N,
                                  batch_col: str = "landed_file") -> DataFrame:
    """What the streaming leaderboard publishes when each ``batch_col`` value is one
    micro-batch, taken in ascending order, recomputed as one batch job.

    The watermark of a batch is the latest arrival in all earlier batches
    minus ``lateness_s``; a mention counts only in windows ending after it.
    Useful to audit a live run or to replay it after changing the lateness.
    """
    marks = lateness_marks(lines, lateness_s=lateness_s, batch_col=batch_col)
    marked = lines.select("line_id", "arrival_ts", "value", batch_col).join(marks, batch_col)
    mentions = topic_mentions(marked, carry=("watermark_ms",))
    windowed = assign_windows(mentions.select("watermark_ms", "topic", "weight", "arrival_ts"),
                              F.col("arrival_ts"), window_s, slide_s)
    counted = windowed.where(F.col("watermark_ms").isNull()
                             | (F.col("window_end_ms") > F.col("watermark_ms")))
    scores = counted.groupBy("window_end_ms", "topic").agg(F.sum("weight").alias("score"))
    return rank_topics(scores, n=n)
