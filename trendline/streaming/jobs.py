"""Streaming jobs.

``start_trending`` runs the leaderboard continuously:

    lines --withWatermark(arrival_ts)--> mentions -> [geo filter]
          -> window + sum (append mode: each window once, when it closes)
          -> foreachBatch: rank, top n, write/print per window

Spark cannot rank inside a stream, and update mode would hand over partial
windows, so the aggregate runs in append mode and each micro-batch ranks the
windows that closed in it.  Sinks overwrite per window, which makes a replayed
micro-batch harmless.

Late data: the watermark of a micro-batch is the latest arrival seen in all
earlier micro-batches minus the allowed lateness.  A mention still counts in
the windows that end after that watermark and is dropped from the others.
The query has a single stateful operator, so late rows are judged against
that current watermark (``spark.sql.streaming.statefulOperator.allowMultiple``
is off for these queries).

Offsets, window sums and the sink's commit log live under the checkpoint
folder: a stopped query restarts where it left off, without losing or
double-counting lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendline.operators.filters import filter_geo
from trendline.operators.members import member_sessions
from trendline.operators.mentions import topic_mentions, with_document
from trendline.operators.topics import distinct_topics, first_sightings_of
from trendline.operators.windows import rank_topics
from trendline.plans.rising import rank_rising, share_sums
from trendline.session import configure

ALERTS_SCHEMA = "topic string, first_seen timestamp, first_line_id bigint, batch_id bigint"

SINGLE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _start_single(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query with a single stateful operator; the session keeps its own setting."""
    before = {key: spark.conf.get(key, None) for key in SINGLE_WATERMARK}
    try:
        for key, value in SINGLE_WATERMARK.items():
            spark.conf.set(key, value)
        return writer.start()  # the query works on a copy of the settings made here
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def set_trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def window_sums(lines: DataFrame, *, window_s: int = 30, slide_s: int = 10,
                lateness_s: int = 0, country: str | None = None, state: str | None = None,
                city: str | None = None, drop_empty: bool = False, marks: DataFrame | None = None) -> DataFrame:
    """Streaming ``window_end_ms, topic, score`` in append mode (one row per closed window).

    ``marks`` (``landed_file, watermark_ms``) judges every line by its own file's
    watermark, so that many files can share a micro-batch.
    """
    configure(lines.sparkSession)
    watermarked = lines.withWatermark("arrival_ts", f"{int(lateness_s)} seconds")
    carry = ("watermark_ms",) if marks is not None else ()
    if marks is not None:
        watermarked = watermarked.join(marks, "landed_file", "left")
    mentions = filter_geo(topic_mentions(watermarked, carry=carry), country, state, city)
    if drop_empty:
        mentions = mentions.where(F.col("topic") != F.lit(""))
    window = F.window("arrival_ts", f"{window_s} seconds", f"{slide_s} seconds")
    windowed = mentions.select(window.alias("window"), "topic", "weight", *carry)
    if marks is not None:
        windowed = windowed.where(F.col("watermark_ms").isNull() | (F.unix_millis("window.end") > F.col("watermark_ms")))
    sums = windowed.groupBy("window", "topic").agg(F.sum("weight").alias("score"))
    return sums.select(F.unix_millis(F.col("window.end")).alias("window_end_ms"), "topic", "score")


def start_trending(lines: DataFrame, sink: Callable[[DataFrame], None], checkpoint: str, *,
                   n: int = 20, window_s: int = 30, slide_s: int = 10, lateness_s: int = 0,
                   country: str | None = None, state: str | None = None,
                   city: str | None = None, drop_empty: bool = False,
                   marks: DataFrame | None = None, trigger: str | None = None) -> StreamingQuery:
    """Start the streaming leaderboard; ``sink`` receives each batch's closed top-n rows.

    ``trigger`` is a processing-time interval such as ``"10 seconds"``, or
    None / ``"availableNow"`` to process what has landed and stop.
    """
    sums = window_sums(lines, window_s=window_s, slide_s=slide_s, lateness_s=lateness_s,
                       country=country, state=state, city=city, drop_empty=drop_empty, marks=marks)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink(rank_topics(batch, n=n))

    writer = (sums.writeStream.outputMode("append").foreachBatch(publish)
                  .option("checkpointLocation", checkpoint))
    return _start_single(lines.sparkSession, set_trigger(writer, trigger))


def start_rising(lines: DataFrame, sink: Callable[[DataFrame], None], checkpoint: str, *, n: int = 20,
                 window_s: int = 30, slide_s: int = 10, lateness_s: int = 0, trigger: str | None = None) -> StreamingQuery:
    """Start the alerts on sudden interest; ``sink`` receives the top ``n`` of each closed window."""
    configure(lines.sparkSession)
    sums = share_sums(lines.withWatermark("arrival_ts", f"{int(lateness_s)} seconds"), window_s=window_s, slide_s=slide_s)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for the totals and for the topics
        sink(rank_rising(batch, n=n))
        batch.unpersist()

    writer = sums.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start_single(lines.sparkSession, set_trigger(writer, trigger))


def window_folder_sink(path: str) -> Callable[[DataFrame], None]:
    """Sink writing each window's leaderboard under ``path/window_end_ms=<ms>``."""
    from trendline.sinks.leaderboard import write_by_window

    def write(leaderboard: DataFrame) -> None:
        write_by_window(leaderboard, path)

    return write


def ingest_lines(landed: DataFrame, table: str, checkpoint: str, *,
                 trigger: str | None = None) -> StreamingQuery:
    """Append a stream of landed lines to the lines table at ``table`` (parquet).

    The file sink commits each micro-batch atomically in its metadata log and
    the checkpoint records the files already read, so every landed line is
    written exactly once across stops and restarts.
    """
    writer = (landed.select("line_id", "landed_file", "arrival_ts", "value")
                    .writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint))
    return set_trigger(writer, trigger).start(table)


def start_member_sessions(lines: DataFrame, table: str, checkpoint: str, *, lateness_s: int = 0, gap_s: int = 1800,
                          trigger: str | None = None) -> StreamingQuery:
    """Append every member's burst of answers to the table at ``table`` (parquet), once it has closed."""
    configure(lines.sparkSession)
    sessions = member_sessions(lines.withWatermark("arrival_ts", f"{int(lateness_s)} seconds"), gap_s=gap_s)
    writer = sessions.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table)
    return _start_single(lines.sparkSession, set_trigger(writer, trigger))


def start_new_topic_alerts(lines: DataFrame, alerts: str, checkpoint: str, *,
                           lateness_s: int = 0, pane_s: int = 60, snapshot_every: int = 32,
                           trigger: str | None = None) -> StreamingQuery:
    """Emit each topic once, the first time it is seen, into the table at ``alerts``.

    Sightings are first reduced to the earliest (arrival, line) per topic and
    minute in Spark's state (append mode), so a hot topic costs one row per
    minute.  A minute is handed over only after the watermark passes it, so
    any earlier sighting has already been handed over or is too late: the
    first sighting handed over for a topic is its first in the feed.  Each
    micro-batch keeps topics not yet alerted and writes them to partition
    ``batch_id=<id>``; a replayed batch rewrites the same partition.

    Every ``snapshot_every`` micro-batches the topics alerted so far are also written as
    one snapshot, so a micro-batch reads that and the few partitions since.  Two
    snapshots take turns: one is read while the other is replaced.  A checkpoint must keep
    the ``snapshot_every`` it was begun with.
    """
    spark = lines.sparkSession
    configure(spark)
    watermarked = lines.withWatermark("arrival_ts", f"{int(lateness_s)} seconds")
    docs = with_document(watermarked, "line_id", "arrival_ts")
    rows = docs.select("line_id", "arrival_ts",
                       F.explode(distinct_topics(F.col("doc"))).alias("topic"))
    panes = rows.groupBy(F.window("arrival_ts", f"{pane_s} seconds"), "topic").agg(
        F.min(F.struct("arrival_ts", "line_id")).alias("f"))

    def snapshot(batch_id: int) -> str:
        return f"{alerts.rstrip('/')}/_seen/{batch_id // snapshot_every % 2}"

    def alerted(after: int, until: int) -> DataFrame:
        return read_alerts(spark, alerts, with_batch=True).where(
            (F.col("batch_id") > F.lit(after)) & (F.col("batch_id") <= F.lit(until))).select("topic")

    def seen_before(batch_id: int) -> DataFrame:
        last = (batch_id - 1) // snapshot_every * snapshot_every
        recent = alerted(last, batch_id - 1)
        return recent if last < 0 else recent.union(spark.read.schema("topic string").parquet(snapshot(last)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        found = first_sightings_of(batch.select(
            "topic", F.col("f.arrival_ts").alias("arrival_ts"), F.col("f.line_id").alias("line_id")))
        fresh = found.join(seen_before(batch_id), "topic", "left_anti")
        (fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts))
        if batch_id % snapshot_every == 0:
            seen_before(batch_id).union(alerted(batch_id - 1, batch_id)).write.mode("overwrite").parquet(snapshot(batch_id))

    # An empty append creates the table, so the first batch can read it.
    spark.createDataFrame([], ALERTS_SCHEMA).write.mode("append").partitionBy(
        "batch_id").parquet(alerts)
    writer = (panes.writeStream.outputMode("append").foreachBatch(publish)
                   .option("checkpointLocation", checkpoint))
    return _start_single(spark, set_trigger(writer, trigger))


def read_alerts(spark: SparkSession, alerts: str, *, with_batch: bool = False) -> DataFrame:
    """The alerts table: ``topic, first_seen, first_line_id`` (and ``batch_id``)."""
    table = spark.read.schema(ALERTS_SCHEMA).parquet(alerts)
    cols = ["topic", "first_seen", "first_line_id"] + (["batch_id"] if with_batch else [])
    return table.select(*cols)
