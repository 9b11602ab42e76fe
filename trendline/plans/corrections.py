"""Correct leaderboards that were published before late lines came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def leaderboard_corrections(published: DataFrame, full: DataFrame) -> DataFrame:
    """Every place that differs: ``window_end_ms, topic`` and rank and score on either side.

    A side is null where the topic isn't on its leaderboard.
    """
    old, new = (board.select("window_end_ms", "topic", F.col("rank").alias(f"{name}_rank"), F.col("score").alias(f"{name}_score"))
                for board, name in ((published, "published"), (full, "full")))
    same = F.col("published_rank").eqNullSafe(F.col("full_rank")) & F.col("published_score").eqNullSafe(F.col("full_score"))
    return old.join(new, ["window_end_ms", "topic"], "full").where(~same)


def publish_by_hour(board: DataFrame, path: str) -> None:
    """Write leaderboards as a table at ``path`` with a partition per hour, replacing the hours that ``board`` has."""
    rows = board.withColumn("hour", F.floor(F.col("window_end_ms") / 3_600_000)).repartition("hour")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("hour")


def apply_corrections(spark: SparkSession, path: str, corrections: DataFrame) -> None:
    """Rewrite the hours of the leaderboard table at ``path`` that need it; the others stay untouched.

    An hour that loses all its rows would stay too, but late lines only add to windows.
    """
    hours = corrections.select(F.floor(F.col("window_end_ms") / 3_600_000).alias("hour")).distinct()
    published = spark.read.parquet(path).join(hours, "hour", "left_semi").drop("hour")
    changed = F.col("published_rank").isNotNull() | F.col("full_rank").isNotNull()
    full = published.join(corrections, ["window_end_ms", "topic"], "full").select(
        "window_end_ms", F.when(changed, F.col("full_rank")).otherwise(F.col("rank")).alias("rank"), "topic",
        F.when(changed, F.col("full_score")).otherwise(F.col("score")).alias("score")).where("rank IS NOT NULL")
    publish_by_hour(full.checkpoint(), path)  # Spark can't replace partitions that it is still reading
