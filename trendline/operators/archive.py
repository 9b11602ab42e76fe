"""Jobs over the typed RSVP archive (``rsvp_archive``).

The archive holds every exported version of an RSVP, in no order and with
exact copies.  ``merge_rsvp_versions`` keeps one row per RSVP: its latest
version by ``mtime`` (versions equal in ``rsvp_id`` and ``mtime`` are copies,
so any of them will do).  It is a ``max_by`` aggregate, which Spark computes
partially per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions.time import bucket_end_ms
from trendline.operators.windows import rank_topics

# Plain-SQL statements of the archive reports (DuckDB dialect),
# over a table named rsvp_archive; the tests compare the jobs with them.
LATEST_VERSIONS_SQL = """
SELECT * FROM rsvp_archive
QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY mtime DESC) = 1
"""

ATTENDANCE_BY_EVENT_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL})
SELECT event.event_id AS event_id,
       count(*)::BIGINT AS yes_rsvps,
       sum(coalesce(guests, 0)::BIGINT + 1)::BIGINT AS people
FROM latest
WHERE response = 'yes'
GROUP BY event.event_id
"""

ARCHIVE_TRENDING_TOPICS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
mentions AS (
  SELECT mtime, coalesce(guests, 0)::BIGINT + 1 AS weight,
         lower(coalesce(t.topic_name, '')) AS topic
  FROM latest, unnest("group".group_topics) AS u(t)
),
scores AS (
  SELECT ((mtime // 3600000) + 1) * 3600000 AS window_end_ms, topic, sum(weight) AS score
  FROM mentions GROUP BY ALL
)
SELECT window_end_ms::BIGINT AS window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY score DESC, topic)::BIGINT AS rank,
       topic, score::BIGINT AS score
FROM scores
QUALIFY rank <= 20
"""


def merge_rsvp_versions(archive: DataFrame) -> DataFrame:
    """The latest version of every RSVP, with the archive's columns."""
    cols = [c for c in archive.columns if c not in ("rsvp_id", "mtime")]
    latest = F.max_by(F.struct(*cols), F.col("mtime"))
    return (archive.groupBy("rsvp_id")
                   .agg(F.max("mtime").alias("mtime"), latest.alias("_row"))
                   .select("rsvp_id", "mtime", *[F.col("_row")[c].alias(c) for c in cols]))


def archive_mentions(versions: DataFrame) -> DataFrame:
    """One mention per topic element of each version: ``mtime, topic, weight``."""
    weight = F.coalesce(F.col("guests"), F.lit(0)).cast("bigint") + F.lit(1)
    topics = F.transform(F.col("group.group_topics"),
                         lambda t: F.lower(F.coalesce(t["topic_name"], F.lit(""))))
    return versions.select("mtime", weight.alias("weight"),
                           F.explode(topics).alias("topic"))


def archive_trending_topics(archive: DataFrame, *, window_s: int = 3600,
                            n: int = 20) -> DataFrame:
    """Top ``n`` topics per tumbling window of ``mtime``, each RSVP counted once."""
    mentions = archive_mentions(merge_rsvp_versions(archive.select(
        "rsvp_id", "mtime", "guests", F.struct("group.group_topics").alias("group"))))
    scores = (mentions.groupBy(bucket_end_ms(F.col("mtime"), window_s).alias("window_end_ms"), "topic")
                      .agg(F.sum("weight").alias("score")))
    return rank_topics(scores, n=n)


def attendance_by_event(archive: DataFrame) -> DataFrame:
    """Per event: yes-RSVPs and people (guests + 1) over the latest versions."""
    needed = archive.select("rsvp_id", "mtime", "response", "guests", F.struct("event.event_id").alias("event"))
    latest = merge_rsvp_versions(needed).where(F.col("response") == F.lit("yes"))
    people = F.coalesce(F.col("guests"), F.lit(0)).cast("bigint") + F.lit(1)
    return latest.groupBy(F.col("event.event_id").alias("event_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("yes_rsvps"),
        F.sum(people).cast("bigint").alias("people"))


def attendance_timeline(archive: DataFrame, *, step_s: int = 3600) -> DataFrame:
    """``event_id, hour_start_ms, yes_rsvps, people``: each event's head count after every
    hour that changed it.

    A version of an RSVP takes its people out of the event of the version before and puts
    them into its own.  Copies of a version take out what they put in, so they need no
    merging.  The running sum sees one row per event and hour.
    """
    step_ms = step_s * 1000
    event = F.when(F.col("response") == F.lit("yes"), F.col("event.event_id"))
    people = F.coalesce(F.col("guests"), F.lit(0)).cast("bigint") + F.lit(1)
    history = Window.partitionBy("rsvp_id").orderBy("mtime")
    versions = archive.select("rsvp_id", "mtime", event.alias("event_id"), people.alias("people")).select(
        (F.col("mtime") - F.pmod("mtime", F.lit(step_ms))).alias("hour_start_ms"), "event_id", "people",
        F.lag("event_id").over(history).alias("old_event"), F.lag("people").over(history).alias("old_people"))
    changes = versions.select("hour_start_ms", F.inline(F.array(
        F.struct("event_id", F.lit(1).alias("rsvps"), "people"),
        F.struct(F.col("old_event").alias("event_id"), F.lit(-1).alias("rsvps"), (-F.col("old_people")).alias("people")))))
    hourly = changes.where(F.col("event_id").isNotNull()).groupBy("event_id", "hour_start_ms").agg(
        F.sum("rsvps").alias("rsvps"), F.sum("people").alias("people")).where("rsvps != 0 OR people != 0")
    so_far = Window.partitionBy("event_id").orderBy("hour_start_ms").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select("event_id", "hour_start_ms", F.sum("rsvps").over(so_far).alias("yes_rsvps"),
                         F.sum("people").over(so_far).alias("people"))
