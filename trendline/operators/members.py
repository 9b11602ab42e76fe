"""Reports on members: bursts of answers, their answer before each new one, and clashing plans.

A member may hold a large part of all rows.  So time is part of every grouping key here
except that of sessions, which Spark merges from partial sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions import rsvp_json as J
from trendline.operators.archive import LATEST_VERSIONS_SQL, merge_rsvp_versions
from trendline.operators.mentions import with_document

# Reference statement of double_booked_members (DuckDB dialect) over rsvp_archive.
DOUBLE_BOOKED_MEMBERS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
yes AS (
  SELECT rsvp_id, member.member_id AS member_id, event.event_id AS event_id, event."time" AS start
  FROM latest
  WHERE response = 'yes' AND member.member_id IS NOT NULL AND event.event_id IS NOT NULL AND event."time" IS NOT NULL
)
SELECT a.member_id, a.rsvp_id AS rsvp_id_a, b.rsvp_id AS rsvp_id_b, a.event_id AS event_id_a, b.event_id AS event_id_b,
       abs(a.start - b.start) AS gap_ms
FROM yes a JOIN yes b ON a.member_id = b.member_id AND a.rsvp_id < b.rsvp_id AND a.event_id != b.event_id
WHERE abs(a.start - b.start) < 7200000
"""


def member_sessions(lines: DataFrame, *, gap_s: int = 1800) -> DataFrame:
    """``member_id, session_start, session_end, answers, groups``: each member's bursts of answers.

    A burst goes on while each line arrives less than ``gap_s`` after the one before.  Works
    on a table and, with a watermark on ``arrival_ts``, on a stream, which gets each
    session once, when it has closed.
    """
    doc = F.col("doc")
    answers = with_document(lines, "arrival_ts").select(
        "arrival_ts", J.integer_at(doc, "$.member.member_id").alias("member_id"),
        J.integer_at(doc, "$.group.group_id").alias("group_id")).where(F.col("member_id").isNotNull())
    # Spark joins sessions that touch, and a gap of exactly gap_s parts them here.
    session = F.session_window("arrival_ts", f"{gap_s * 1_000_000 - 1} microseconds")
    return answers.groupBy("member_id", session.alias("session")).agg(
        F.max("arrival_ts").alias("session_end"), F.count(F.lit(1)).alias("answers"),
        F.size(F.collect_set("group_id")).cast("bigint").alias("groups"),
    ).select("member_id", F.col("session.start").alias("session_start"), "session_end", "answers", "groups")


def last_before(rows: DataFrame, history: DataFrame, by: str, at: str, *, span: int) -> DataFrame:
    """``rows`` with ``found``: the last ``history`` value of the same ``by`` with a smaller ``at``.

    ``history`` has columns ``by``, ``at`` and a struct ``found``; of equal ``at`` the
    greatest struct counts.  Both sides are merged and read in order of ``at``, cut into
    spans of ``span``, so that one hot ``by`` is spread over many tasks.  Each span takes
    over the last value of the spans before it, which a second pass over one row per span
    finds.  Rows with a null ``by`` or ``at`` find nothing.
    """
    columns = [c for c in rows.columns if c not in (by, at)]
    cut = F.floor(F.col(at) / span).alias("_span")
    both = rows.select(by, at, cut, F.struct(*columns).alias("_row")).unionByName(
        history.where(F.col(by).isNotNull() & F.col(at).isNotNull()).select(by, at, cut, "found"), allowMissingColumns=True)
    in_order = Window.partitionBy(by, "_span").orderBy(at, F.col("_row").isNull(), "found").rowsBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("found", F.last("found", ignorenulls=True).over(in_order)).where(F.col("_row").isNotNull())
    ends = both.groupBy(by, "_span").agg(F.max(F.when(F.col("found").isNotNull(), F.struct(at, "found"))).alias("end"))
    so_far = Window.partitionBy(by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(by, "_span", F.last("end", ignorenulls=True).over(so_far)["found"].alias("_carried"))
    return near.join(carried, [by, "_span"], "left").select(
        by, at, "_row.*", F.coalesce("found", "_carried").alias("found"))


def previous_answers(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Every answer in the feed with the last one that the archive has of the same member before it.

    ``line_id, member_id`` and ``previous_rsvp_id, previous_mtime, previous_response,
    previous_group_id``, which are null for a member's first answer.
    """
    doc = F.col("doc")
    answers = with_document(lines, "line_id").select(
        "line_id", J.integer_at(doc, "$.member.member_id").alias("member_id"), J.integer_at(doc, "$.mtime").alias("mtime"))
    history = archive.select(F.col("member.member_id").alias("member_id"), "mtime", F.struct(
        "rsvp_id", "mtime", "response", F.col("group.group_id").alias("group_id")).alias("found"))
    found = last_before(answers.where("member_id IS NOT NULL AND mtime IS NOT NULL"), history, "member_id", "mtime", span=6 * 3_600_000)
    return found.select("line_id", "member_id", *[F.col(f"found.{c}").alias(f"previous_{c}")
                                                  for c in ("rsvp_id", "mtime", "response", "group_id")])


def double_booked_members(archive: DataFrame, *, within_ms: int = 7_200_000) -> DataFrame:
    """Pairs of a member's yes-answers to different events that start less than ``within_ms`` apart.

    Starts are put into buckets of that width.  The later event of a pair lies in the
    earlier one's bucket or the next, so it is offered to both, and every pair meets once.
    """
    latest = merge_rsvp_versions(archive.select("rsvp_id", "mtime", "response", "member.member_id", "event.event_id",
                                                F.col("event.time").alias("start")))
    yes = latest.where("response = 'yes' AND member_id IS NOT NULL AND event_id IS NOT NULL AND start IS NOT NULL").select(
        "member_id", F.floor(F.col("start") / within_ms).alias("bucket"), F.struct("start", "rsvp_id", "event_id").alias("one"))
    later = yes.select("member_id", F.explode(F.array("bucket", F.col("bucket") - 1)).alias("bucket"), F.col("one").alias("other"))
    pairs = yes.join(later, ["member_id", "bucket"]).where(
        (F.col("one") < F.col("other")) & (F.col("one.event_id") != F.col("other.event_id"))
        & (F.col("other.start") - F.col("one.start") < within_ms))
    first, second = (f(F.struct("one.rsvp_id", "one.event_id"), F.struct("other.rsvp_id", "other.event_id")) for f in (F.least, F.greatest))
    return pairs.select(
        "member_id", first["rsvp_id"].alias("rsvp_id_a"), second["rsvp_id"].alias("rsvp_id_b"), first["event_id"].alias("event_id_a"),
        second["event_id"].alias("event_id_b"), (F.col("other.start") - F.col("one.start")).alias("gap_ms"))
