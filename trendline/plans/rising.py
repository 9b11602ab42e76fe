"""Topics whose share of people grows fastest from one sliding window to the next.

Every mention counts in its own windows and, as the past, in the window after each of
them.  So one aggregate holds both numbers, and a stream can publish a window
as soon as it closes without looking up what it published before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.operators.mentions import topic_mentions


def share_sums(lines: DataFrame, *, window_s: int = 30, slide_s: int = 10) -> DataFrame:
    """``window_end_ms, topic, score, prev_score``; null where a window has no mention.

    The null topic stands for all people of a window, each line counted once.
    """
    mentions = topic_mentions(lines, numbered=True)
    topics = F.when(F.col("position") == 0, F.array("topic", F.lit(None).cast("string"))).otherwise(F.array("topic"))
    window = F.window("arrival_ts", f"{window_s + slide_s} seconds", f"{slide_s} seconds")
    rows = mentions.select("arrival_ts", "weight", F.explode(topics).alias("topic")).select(
        window.alias("window"), "topic", "weight", F.unix_micros("arrival_ts").alias("at"))
    end = F.unix_micros("window.end")
    sums = rows.groupBy("window", "topic").agg(
        F.sum(F.when(F.col("at") >= end - F.lit(window_s * 1_000_000), F.col("weight"))).alias("score"),
        F.sum(F.when(F.col("at") < end - F.lit(slide_s * 1_000_000), F.col("weight"))).alias("prev_score"))
    return sums.select(F.unix_millis("window.end").alias("window_end_ms"), "topic", "score", "prev_score")


def _ppm(score: Column, people: Column) -> Column:
    """Millionths of ``people``, rounded down; 0 without people or score."""
    millions = score.cast("decimal(25,0)") * F.lit(1_000_000)
    whole = (millions - F.pmod(millions, people.cast("decimal(20,0)"))) / people
    return F.coalesce(F.when(people > 0, whole.cast("bigint")), F.lit(0).cast("bigint"))


def rank_rising(sums: DataFrame, *, n: int = 20) -> DataFrame:
    """The ``n`` topics of every window whose share grew most; ties by topic.

    ``window_end_ms, rank, topic, share_ppm, prev_share_ppm, growth_ppm``.
    """
    totals = sums.where("topic IS NULL").select(
        "window_end_ms", F.col("score").alias("people"), F.col("prev_score").alias("prev_people"))
    shares = sums.where("topic IS NOT NULL AND score IS NOT NULL").join(totals, "window_end_ms").select(
        "window_end_ms", "topic", _ppm(F.col("score"), F.col("people")).alias("share_ppm"),
        _ppm(F.col("prev_score"), F.col("prev_people")).alias("prev_share_ppm"))
    grown = shares.withColumn("growth_ppm", F.col("share_ppm") - F.col("prev_share_ppm")).where("growth_ppm > 0")
    order = Window.partitionBy("window_end_ms").orderBy(F.desc("growth_ppm"), "topic")
    return grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(n)).select(
        "window_end_ms", F.col("rank").cast("bigint").alias("rank"), "topic", "share_ppm", "prev_share_ppm", "growth_ppm")
