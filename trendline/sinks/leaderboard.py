"""Leaderboard and feed sinks.

Every folder sink writes with dynamic partition overwrite: writing a window
(or a day) again replaces exactly that partition, so re-running a job or a
micro-batch never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.functions.time import utc_day
from trendline.sources.feed import LINES_SCHEMA


def _overwrite_partitions(df: DataFrame, column: str):
    return (df.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(column))


def _one_line(name: Column) -> Column:
    """A name without line feeds: they become ``\\n``, and a backslash is doubled."""
    return F.replace(F.replace(name, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _as_written(line: Column) -> Column:
    """The name that ``_one_line`` made the line from."""
    parts = F.transform(F.split(line, r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def write_text_by_window(leaderboard: DataFrame, path: str) -> None:
    """Write topic names as text, one folder ``window_end_ms=<ms>`` per window.

    A window's rows go to one task, sorted by rank, so its folder holds one
    file whose lines follow the rank order.  Only top-n rows reach this sink,
    so one task per window is bounded by n.
    """
    ordered = (leaderboard.select("window_end_ms", "rank", _one_line(F.col("topic")).alias("value"))
                          .repartition("window_end_ms")
                          .sortWithinPartitions("window_end_ms", "rank")
                          .select("window_end_ms", "value"))
    _overwrite_partitions(ordered, "window_end_ms").text(path)


def read_text_by_window(spark: SparkSession, path: str) -> DataFrame:
    """``window_end_ms, line_no, topic``: the text sink's files, line by line."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    window = F.regexp_extract(F.col("_metadata.file_path"), r"window_end_ms=(-?\d+)", 1)
    lines = files.select(
        window.cast("bigint").alias("window_end_ms"),
        F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n")).alias("pos", "topic"))
    return lines.select("window_end_ms", (F.col("pos") + 1).cast("bigint").alias("line_no"), _as_written(F.col("topic")).alias("topic"))


def write_by_window(leaderboard: DataFrame, path: str) -> None:
    """Write leaderboard rows as parquet, one partition per window, replacing rewrites."""
    _overwrite_partitions(leaderboard.repartition("window_end_ms"), "window_end_ms").parquet(path)


def write_lines_by_day(lines: DataFrame, path: str) -> None:
    """Write feed lines unchanged as parquet, one partition ``day=<date>`` per UTC arrival day.

    No shuffle: each task writes its rows into the day folders it holds, so a
    day carrying much of the feed is still written by many tasks.
    """
    _overwrite_partitions(lines.withColumn("day", utc_day(F.col("arrival_ts"))), "day").parquet(path)


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The lines under ``path`` with their ``day``; no rows if no day was written."""
    return spark.read.schema(T.StructType([*LINES_SCHEMA, T.StructField("day", T.DateType())])).parquet(path)


def window_header(window_end_ms: int) -> str:
    return f"-------- window ending {window_end_ms} ms --------"


class ConsoleSink:
    """Prints a header per window, then its top names by rank.

    The driver sees the top ``n`` rows of the windows that closed in one micro-batch
    and keeps none of them.
    """

    def __init__(self, n: int = 20, printer: Callable = print, header: Callable[[int], object] = window_header):
        self.n, self.printer, self.header = n, printer, header

    def __call__(self, leaderboard: DataFrame) -> None:
        rows = leaderboard.where(F.col("rank") <= F.lit(self.n)).select(
            "window_end_ms", "rank", "topic").collect()
        window = None
        for row in sorted(rows):
            if row["window_end_ms"] != window:
                window = row["window_end_ms"]
                self.printer(self.header(window))
            self.printer(row["topic"])
