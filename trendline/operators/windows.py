"""Sliding windows, topic scores and per-window ranking.

Windows are ``[end - W, end)`` with ``end`` a multiple of the slide ``S``
since the epoch; a row lies in every window containing its time, so it lands
in ``W / S`` windows.  Windows are named by ``window_end_ms`` (epoch ms).

Scores are sums of mention weight per window and topic.  Two plans compute
them and give identical rows:

* few windows per row (``W / S`` up to ``EXPAND_LIMIT``): Spark's ``window``
  copies each mention into its windows and the sum runs partial (map side)
  then final, so hot topics collapse before the shuffle;
* many windows per row (a day sliding by a minute): mentions are summed into
  slide-sized panes first, each pane becomes an "enters at p, leaves at p + W"
  pair of deltas, and a running sum per topic gives the score of every window
  between consecutive deltas.  Work grows with the windows a topic is present
  in, not with rows x ``W / S``; rows per topic are bounded by time, not data.

Ranking uses ``row_number`` over ``(window, keys)`` ordered by score
descending and topic ascending (binary UTF-8 order); a ``rank <= n`` filter is
planned as a partial top-n before the shuffle and a final one after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXPAND_LIMIT = 12


def _check(window_s: int, slide_s: int) -> None:
    if slide_s <= 0 or window_s <= 0:
        raise ValueError("window and slide must be positive")
    if window_s % slide_s:
        raise ValueError("the window must be a whole number of slides")


def assign_windows(df: DataFrame, time_col: Column, window_s: int, slide_s: int) -> DataFrame:
    """Copy each row into every window holding ``time_col``; adds window bounds in ms."""
    _check(window_s, slide_s)
    win = F.window(time_col, f"{window_s} seconds", f"{slide_s} seconds")
    return (df.withColumn("_window", win)
              .withColumn("window_start_ms", F.unix_millis(F.col("_window.start")))
              .withColumn("window_end_ms", F.unix_millis(F.col("_window.end")))
              .drop("_window"))


def assign_windows_ms(df: DataFrame, ms: Column, window_s: int, slide_s: int) -> DataFrame:
    """Copy each row into every window holding epoch milliseconds ``ms``, which may be any
    BIGINT; adds ``window_end_ms``.  Windows whose bounds don't fit a BIGINT are left out."""
    _check(window_s, slide_s)
    slide_ms = slide_s * 1000
    begin = F.try_subtract(ms, F.pmod(ms, F.lit(slide_ms)))
    ends = [F.try_add(begin, F.lit(i * slide_ms)) for i in range(1, window_s // slide_s + 1)]
    return df.withColumn("window_end_ms", F.explode(F.array_compact(F.array(*ends))))


def sliding_window(mentions: DataFrame, window_s: int = 30, slide_s: int = 10) -> DataFrame:
    """One row per mention and window it falls in (``W / S`` rows per mention)."""
    out = assign_windows(mentions, F.col("arrival_ts"), window_s, slide_s)
    return out.select("line_id", "topic", "weight", "window_start_ms", "window_end_ms")


def topic_scores(mentions: DataFrame, window_s: int = 30, slide_s: int = 10, *,
                 time_col: Column | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """``window_end_ms, *keys, topic, score``: summed weight per window, key and topic.

    Only windows holding at least one mention of the topic have a row; the
    score may be 0 or negative (weights are not clamped).
    """
    _check(window_s, slide_s)
    time_col = F.col("arrival_ts") if time_col is None else time_col
    if window_s // slide_s <= EXPAND_LIMIT:
        windowed = assign_windows(mentions.select(*keys, "topic", "weight", time_col.alias("_t")),
                                  F.col("_t"), window_s, slide_s)
        return (windowed.groupBy("window_end_ms", *keys, "topic")
                        .agg(F.sum("weight").alias("score")))
    return _scores_from_panes(mentions, time_col, window_s, slide_s, list(keys))


def _scores_from_panes(mentions: DataFrame, time_col: Column, window_s: int,
                       slide_s: int, keys: list[str]) -> DataFrame:
    slide_ms, window_ms = slide_s * 1000, window_s * 1000
    slide_us = slide_s * 1_000_000
    pane_end = ((F.floor(F.unix_micros(time_col) / slide_us) + 1) * slide_ms).cast("bigint")
    panes = (mentions.groupBy(pane_end.alias("pane_end_ms"), *keys, "topic")
                     .agg(F.sum("weight").alias("s"), F.count(F.lit(1)).alias("c")))
    deltas = panes.select(
        *keys, "topic",
        F.inline(F.array(
            F.struct(F.col("pane_end_ms").alias("at"), F.col("s").alias("ds"), F.col("c").alias("dc")),
            F.struct((F.col("pane_end_ms") + window_ms).alias("at"), (-F.col("s")).alias("ds"),
                     (-F.col("c")).alias("dc")),
        )),
    ).groupBy(*keys, "topic", "at").agg(F.sum("ds").alias("ds"), F.sum("dc").alias("dc"))
    per_topic = Window.partitionBy(*keys, "topic").orderBy("at")
    running = per_topic.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = deltas.select(
        *keys, "topic", "at",
        F.sum("ds").over(running).alias("score"),
        F.sum("dc").over(running).alias("present"),
        F.lead("at").over(per_topic).alias("next_at"),
    )
    return steps.where(F.col("present") > 0).select(
        F.explode(F.sequence(F.col("at"), F.col("next_at") - slide_ms, F.lit(slide_ms)))
         .alias("window_end_ms"),
        *keys, "topic", "score",
    )


def rank_topics(scores: DataFrame, *, keys: Sequence[str] = (), n: int | None = None) -> DataFrame:
    """Rank topics within each window (and key) by score desc, then topic asc.

    With ``n`` only ranks ``1..n`` are kept; ties at the cut do not extend it.
    """
    order = Window.partitionBy("window_end_ms", *keys).orderBy(F.desc("score"), F.asc("topic"))
    ranked = scores.withColumn("_rank", F.row_number().over(order))
    if n is not None:
        ranked = ranked.where(F.col("_rank") <= F.lit(int(n)))
    return ranked.select(
        F.col("window_end_ms").cast("bigint").alias("window_end_ms"), *keys,
        F.col("_rank").cast("bigint").alias("rank"), "topic",
        F.col("score").cast("bigint").alias("score"))


def topic_names(leaderboard: DataFrame) -> DataFrame:
    """Drop the score; ``rank`` carries the order of the names."""
    return leaderboard.select("window_end_ms", "rank", "topic")


def leaderboard(mentions: DataFrame, window_s: int = 30, slide_s: int = 10, n: int | None = 20, *,
                time_col: Column | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Scores then ranks: the top ``n`` topics of every window (all topics if ``n`` is None)."""
    scores = topic_scores(mentions, window_s, slide_s, time_col=time_col, keys=keys)
    return rank_topics(scores, keys=keys, n=n)
