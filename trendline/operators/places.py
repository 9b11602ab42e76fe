"""Places at events: who gave one back, who took it, and how full an event was before it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_DAY_MS = 86_400_000


def place_changes(archive: DataFrame) -> DataFrame:
    """``rsvp_id, mtime, event_id, start, step``: step 1 for a place that an RSVP frees, -1 for one that it takes.

    An RSVP takes a place when it turns to yes and frees it when it turns away or moves to
    another event.  Copies of a version change nothing.
    """
    event = F.when(F.col("response") == F.lit("yes"), F.struct("event.event_id", F.col("event.time").alias("start")))
    versions = archive.select("rsvp_id", "mtime", event.alias("now")).withColumn(
        "old", F.lag("now").over(Window.partitionBy("rsvp_id").orderBy("mtime")))
    return versions.where(~F.col("now.event_id").eqNullSafe(F.col("old.event_id"))).select("rsvp_id", "mtime", F.inline(F.array(
        F.struct("old.event_id", "old.start", F.lit(1).alias("step")),
        F.struct("now.event_id", "now.start", F.lit(-1).alias("step"))))).where("event_id IS NOT NULL")


def attendance_before_start(archive: DataFrame) -> DataFrame:
    """``event_id, yes_week_before, yes_day_before, yes_at_start, cancelled_last_day``.

    The yes-RSVPs of every event as they stood a week before it began, a day before and at its
    start, and how many places were given back in the last day.  An event that lies ahead
    of the archive's end shows what is known so far.  Events without a start are left out.
    """
    changes = place_changes(archive).where("start IS NOT NULL").withColumn("ahead", F.col("start") - F.col("mtime"))

    def yes(days: int):
        return F.sum(F.when(F.col("ahead") >= days * _DAY_MS, -F.col("step")).otherwise(0))

    return changes.groupBy("event_id").agg(
        yes(7).alias("yes_week_before"), yes(1).alias("yes_day_before"), yes(0).alias("yes_at_start"),
        F.count_if((F.col("step") == 1) & (F.col("ahead") >= 0) & (F.col("ahead") < _DAY_MS)).alias("cancelled_last_day"))


def freed_places(archive: DataFrame, *, span_ms: int = 6 * 3_600_000) -> DataFrame:
    """``event_id, rsvp_id, freed_at_ms, taken_by_rsvp_id, taken_at_ms``: every place given back at an event.

    The place that has been free longest is taken first; at the same millisecond places are
    freed before others are taken, in order of ``rsvp_id``.  A place that nobody took has nulls.

    Nothing is queued: an RSVP that finds no free place brings the running count of free
    places to a new low.  The count less that low numbers the RSVPs that did find one, and
    the k-th of them takes the k-th place freed.  Counts run over spans of ``span_ms``
    first and then over one row per span, so that one hot event is spread over many tasks.
    """
    changes = place_changes(archive).withColumn("span", F.floor(F.col("mtime") / span_ms))
    until_now, before = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("event_id", "span").orderBy("mtime", F.desc("step"), "rsvp_id")
    near = (changes.withColumn("free", F.sum("step").over(in_order.rowsBetween(*until_now)))
                   .withColumn("freed", F.count_if(F.col("step") == 1).over(in_order.rowsBetween(*until_now)))
                   .withColumn("low", F.min("free").over(in_order.rowsBetween(*before))))
    earlier = Window.partitionBy("event_id").orderBy("span").rowsBetween(*before)
    spans = (near.groupBy("event_id", "span").agg(
                F.sum("step").alias("steps"), F.max("freed").alias("all_freed"), F.min("free").alias("lowest"))
             .withColumn("free_before", F.coalesce(F.sum("steps").over(earlier), F.lit(0)))
             .withColumn("low_before", F.least(F.lit(0), F.min(F.col("free_before") + F.col("lowest")).over(earlier)))
             .withColumn("freed_before", F.coalesce(F.sum("all_freed").over(earlier), F.lit(0))))
    found = near.join(spans, ["event_id", "span"]).select(
        "event_id", "rsvp_id", "mtime", "step", (F.col("free_before") + F.col("free")).alias("free"),
        (F.col("freed_before") + F.col("freed")).alias("freed"),
        F.least("low_before", F.col("free_before") + F.col("low")).alias("low"))
    number = F.when(F.col("step") == 1, F.col("freed")).when(
        F.col("free") >= F.col("low"), F.col("freed") - F.col("free") + F.col("low"))
    one = F.struct("rsvp_id", "mtime")
    places = found.withColumn("number", number).where("number IS NOT NULL").groupBy("event_id", "number").agg(
        F.max(F.when(F.col("step") == 1, one)).alias("left"), F.max(F.when(F.col("step") == -1, one)).alias("came"))
    return places.select("event_id", F.col("left.rsvp_id").alias("rsvp_id"), F.col("left.mtime").alias("freed_at_ms"),
                         F.col("came.rsvp_id").alias("taken_by_rsvp_id"), F.col("came.mtime").alias("taken_at_ms"))
