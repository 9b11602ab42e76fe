"""Validation and bookkeeping of the landed feed.

Every line gets one status, tested in this order:

    blank       empty or only spaces, tabs, CR and LF
    malformed   not strict JSON (truncated, single quotes, trailing text)
    not_object  valid JSON that is not an object (null, arrays, scalars)
    no_topics   an object whose group.group_topics is absent, not an array or empty
    ok          anything else

The status costs one JSON parse per line, shared with the mention count when
both are needed.  Audits aggregate with partial sums, so a hot file or minute
costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import rsvp_json as J
from trendline.functions.time import bucket_start
from trendline.operators.mentions import with_document

STATUSES = ["blank", "malformed", "not_object", "no_topics", "ok"]
BAD_STATUSES = ["blank", "malformed"]


def _status(value: Column, doc: Column) -> Column:
    topics = J.topic_elements(doc)
    return (F.when(J.is_blank(value), F.lit("blank"))
             .when(doc.isNull(), F.lit("malformed"))
             .when(~J.is_object(doc), F.lit("not_object"))
             .when(F.coalesce(F.size(topics), F.lit(0)) <= 0, F.lit("no_topics"))
             .otherwise(F.lit("ok")))


def with_status(lines: DataFrame, *keep: str, mentions: bool = False) -> DataFrame:
    """``keep`` columns plus ``status``; with ``mentions`` also the mentions a line yields."""
    docs = with_document(lines, *keep, "value")
    doc = F.col("doc")
    cols = [*keep, _status(F.col("value"), doc).alias("status")]
    if mentions:
        count = F.when(doc.isNull(), F.lit(1)).otherwise(
            F.coalesce(F.size(J.topic_elements(doc)), F.lit(0)))
        cols.append(F.greatest(count, F.lit(0)).cast("bigint").alias("mentions"))
    return docs.select(*cols)


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """``line_id, status`` for every line."""
    return with_status(lines, "line_id")


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bad, good): blank or malformed lines unchanged, and all other lines.

    Both halves keep the lines schema; the good half flows on to parsing.
    """
    cols = lines.columns
    judged = with_document(lines, *cols).select(*cols, (J.is_blank(F.col("value")) | F.col("doc").isNull()).alias("_bad"))
    return judged.where("_bad").select(*cols), judged.where("NOT _bad").select(*cols)


def feed_health_by_minute(lines: DataFrame) -> DataFrame:
    """Per UTC arrival minute: lines, counts per bad status, and mentions produced."""
    status = with_status(lines, "arrival_ts", mentions=True)

    def count_of(name: str) -> Column:
        return F.count(F.when(F.col("status") == name, 1)).cast("bigint").alias(name)

    return (status.groupBy(bucket_start(F.col("arrival_ts"), 60).alias("minute_start"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                       *[count_of(s) for s in ("blank", "malformed", "not_object", "no_topics")],
                       F.sum("mentions").cast("bigint").alias("mentions")))


def landed_file_summary(lines: DataFrame) -> DataFrame:
    """One row per landed file: size, time and id range, bad lines."""
    status = with_status(lines, "landed_file", "arrival_ts", "line_id")
    return status.groupBy("landed_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.min("line_id").alias("min_line_id"),
        F.max("line_id").alias("max_line_id"),
        F.count(F.when(F.col("status").isin(*BAD_STATUSES), 1)).cast("bigint").alias("bad_lines"),
    )


def late_arrivals(lines: DataFrame, *, threshold_ms: int = 60_000,
                  block_rows: int | None = None) -> DataFrame:
    """Lines that arrived more than ``threshold_ms`` behind the feed's progress.

    Progress at a line is the latest ``arrival_ts`` of all lines with a smaller
    ``line_id``.  A running maximum over the whole table in one ordered window
    would put every line in one task, so the ids are cut into contiguous
    blocks: a per-block maximum (one small row per block), an exclusive
    running maximum over those, and a running maximum inside each block give
    the same prefix maximum with the work spread over the blocks.
    """
    ids = lines.select("line_id", "arrival_ts")
    bounds = ids.agg(F.min("line_id"), F.max("line_id"), F.count(F.lit(1))).first()
    low, high, rows = bounds[0], bounds[1], bounds[2]
    if rows == 0:
        return ids.select("line_id", "arrival_ts", F.lit(0).cast("bigint").alias("lag_ms")).limit(0)
    # Blocks of about a million ids, and never more than 100k blocks, so the
    # table of block maxima stays small enough to broadcast.
    if block_rows is None:
        block_rows = max(1_000_000, (high - low + 1) // 100_000 + 1)
    block = F.floor((F.col("line_id") - F.lit(low)) / F.lit(block_rows)).cast("bigint")
    blocked = ids.withColumn("block", block)
    block_max = blocked.groupBy("block").agg(F.max("arrival_ts").alias("block_max"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.broadcast(block_max.select(
        "block", F.max("block_max").over(before).alias("carry")))
    inside = Window.partitionBy("block").orderBy("line_id").rowsBetween(
        Window.unboundedPreceding, -1)
    progress = blocked.join(carried, "block").select(
        "line_id", "arrival_ts",
        F.greatest(F.max("arrival_ts").over(inside), F.col("carry")).alias("progress"))
    lag = F.floor((F.unix_micros("progress") - F.unix_micros("arrival_ts")) / 1000).cast("bigint")
    return progress.select("line_id", "arrival_ts", lag.alias("lag_ms")).where(
        F.col("lag_ms") > F.lit(int(threshold_ms)))


def dedupe_feed_documents(lines: DataFrame) -> DataFrame:
    """One row per RSVP version (rsvp_id, mtime): first line, its arrival, copies."""
    docs = with_document(lines, "line_id", "arrival_ts")
    doc = F.col("doc")
    keyed = docs.select(
        J.integer_at(doc, "$.rsvp_id").alias("rsvp_id"),
        J.integer_at(doc, "$.mtime").alias("mtime"),
        "line_id", "arrival_ts",
    ).where(F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull())
    first = F.min(F.struct("line_id", "arrival_ts"))
    return keyed.groupBy("rsvp_id", "mtime").agg(
        first.alias("first"), F.count(F.lit(1)).cast("bigint").alias("copies")
    ).select("rsvp_id", "mtime", F.col("first.line_id").alias("first_line_id"),
             F.col("first.arrival_ts").alias("first_arrival"), "copies")
