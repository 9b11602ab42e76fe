"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads what it needs (``rsvp_lines``, ``rsvp_archive``,
``group_directory``, ``geo_watchlist`` as ``<name>.parquet``), runs one
transformation of the library with the parameters it is known by, and
returns the result as a DataFrame.  Jobs that write (sinks, archives,
quarantine) write under a fresh folder of the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendline.operators import archive as AR
from trendline.operators import feed_quality as FQ
from trendline.operators import filters as FL
from trendline.operators import graph as GRAPH
from trendline.operators import groups as GR
from trendline.operators import members as MB
from trendline.operators import mentions as M
from trendline.operators import places as PL
from trendline.operators import sketches as SK
from trendline.operators import topics as TP
from trendline.operators import windows as W
from trendline.operators.bundles import topic_bundles as bundles
from trendline.operators.recommendations import group_recommendations as recommend
from trendline.plans import corrections as C
from trendline.plans import trending as T
from trendline.session import configure, work_dir
from trendline.sinks.leaderboard import read_by_day, read_text_by_window, write_lines_by_day, write_text_by_window
from trendline.sources.feed import read_lines, read_table, table_path


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's lines, dealt over ``trendline.feed.partitions`` partitions if the session sets it."""
    configure(spark)
    partitions = spark.conf.get("trendline.feed.partitions", None)
    return read_lines(spark, table_path(tables_dir, "rsvp_lines"), partitions=int(partitions) if partitions else None)


# --- mentions and their parts -------------------------------------------------

def topic_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines to weighted topic mentions, sentinel rows included."""
    return M.topic_mentions(lines_of(spark, tables_dir))


def extract_rsvp_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.extract_rsvp_fields(lines_of(spark, tables_dir))


def attendee_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.attendee_weight(lines_of(spark, tables_dir))


def normalize_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.normalize_case(lines_of(spark, tables_dir))


def explode_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.explode_topics(lines_of(spark, tables_dir))


def malformed_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.malformed_sentinel(lines_of(spark, tables_dir))


# --- filters -----------------------------------------------------------------

def filter_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of groups in the US (argument given padded and upper-case)."""
    return FL.filter_country(topic_mentions(spark, tables_dir), " US ")


def filter_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of groups in Texas, compared with the state column."""
    return FL.filter_state(topic_mentions(spark, tables_dir), "TX")


def filter_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of groups in San Jose, compared with the city column."""
    return FL.filter_city(topic_mentions(spark, tables_dir), "San Jose")


def filter_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and city together; the empty state argument is skipped."""
    return FL.filter_geo(topic_mentions(spark, tables_dir), country=" us ", state="", city="AUSTIN")


# --- windows, scores and leaderboards -------------------------------------------

def sliding_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.sliding_window(topic_mentions(spark, tables_dir), 30, 10)


def topic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.topic_scores(topic_mentions(spark, tables_dir), 30, 10)


def rank_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.rank_topics(W.topic_scores(topic_mentions(spark, tables_dir), 30, 10))


def top_n_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five ranks of every 30 s window."""
    return W.leaderboard(topic_mentions(spark, tables_dir), 30, 10, 5)


def trending_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 topics per 30 s window sliding every 10 s, by arrival time."""
    return T.trending_topics(lines_of(spark, tables_dir))


def trending_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each topic stayed among the top 20, and how high it rose."""
    return T.trending_episodes(trending_topics(spark, tables_dir))


def topic_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.topic_names(trending_topics(spark, tables_dir))


def trending_topics_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trending_topics(lines_of(spark, tables_dir), country="us", state="TX", city="Austin")


def trending_topics_drop_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trending_topics(lines_of(spark, tables_dir), drop_empty=True)


def trending_topics_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trending_topics(lines_of(spark, tables_dir), event_time=True)


def trending_topics_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trending_topics(lines_of(spark, tables_dir), window_s=3600, slide_s=900)


def trending_topics_daily_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trending_topics(lines_of(spark, tables_dir), window_s=86_400, slide_s=60)


def trending_topics_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trending_topics_by_country(lines_of(spark, tables_dir))


def trending_topics_replay_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard replayed over the feed of 3 March 2026 (UTC) only."""
    return T.trending_topics_replay_day(lines_of(spark, tables_dir), "2026-03-03")


def trending_topics_per_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    watchlist = read_table(spark, tables_dir, "geo_watchlist")
    return T.trending_topics_per_watch(lines_of(spark, tables_dir), watchlist)


# --- feed validation and bookkeeping -------------------------------------------

def classify_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FQ.classify_feed_lines(lines_of(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write blank and malformed lines to a quarantine table and the others' mentions to
    another; return the quarantined lines read back."""
    path = work_dir(spark, "quarantine")
    good = quarantine_lines(lines_of(spark, tables_dir), path + "/lines")
    M.topic_mentions(good).write.mode("overwrite").parquet(path + "/mentions")
    return read_by_day(spark, path + "/lines").drop("day")


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the bad lines under ``path`` (one partition per arrival day, replaced on
    rerun) and return the good lines for parsing."""
    bad, good = FQ.split_quarantine(lines)
    write_lines_by_day(bad, path)
    return good


def feed_health_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FQ.feed_health_by_minute(lines_of(spark, tables_dir))


def landed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FQ.landed_file_summary(lines_of(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FQ.late_arrivals(lines_of(spark, tables_dir))


def dedupe_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FQ.dedupe_feed_documents(lines_of(spark, tables_dir))


def archive_feed_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feed into day partitions; return the folder read back."""
    path = work_dir(spark, "feed-by-day") + "/lines"
    write_lines_by_day(lines_of(spark, tables_dir), path)
    return read_by_day(spark, path)


# --- archive, groups and places ---------------------------------------------------

def archive_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rsvp_archive")


def merge_rsvp_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every RSVP in the archive."""
    return AR.merge_rsvp_versions(archive_of(spark, tables_dir))


def archive_trending_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.archive_trending_topics(archive_of(spark, tables_dir))


def attendance_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.attendance_by_event(archive_of(spark, tables_dir))


def attendance_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's head count after each hour in which members changed it."""
    return AR.attendance_timeline(archive_of(spark, tables_dir))


def freed_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place that a member gave back at an event, and the RSVP that took it."""
    return PL.freed_places(archive_of(spark, tables_dir))


def attendance_before_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full every event was a week and a day before it began, and how many cancelled late."""
    return PL.attendance_before_start(archive_of(spark, tables_dir))


def group_topic_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics on which a group's RSVPs and the directory's current list differ."""
    return GR.group_topic_drift(lines_of(spark, tables_dir), read_table(spark, tables_dir, "directory_topics"))


def top_groups_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    directory = read_table(spark, tables_dir, "group_directory")
    return GR.top_groups_daily(lines_of(spark, tables_dir), directory)


def orphan_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    directory = read_table(spark, tables_dir, "group_directory")
    return GR.orphan_groups(lines_of(spark, tables_dir), directory)


def place_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GR.place_scores(lines_of(spark, tables_dir))


# --- members ---------------------------------------------------------------------

def lines_with_archived_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answer in the feed with the member's last answer before it in the archive."""
    return MB.previous_answers(lines_of(spark, tables_dir), read_table(spark, tables_dir, "rsvp_archive"))


def double_booked_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members who said yes to two events that start within two hours of each other."""
    return MB.double_booked_members(read_table(spark, tables_dir, "rsvp_archive"))


def group_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five further groups for every member, near theirs and with common topics."""
    return recommend(read_table(spark, tables_dir, "rsvp_archive"), read_table(spark, tables_dir, "group_directory"))


# --- topics -------------------------------------------------------------------------

def member_reach_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.member_reach_per_topic(lines_of(spark, tables_dir))


def approx_member_reach_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.approx_member_reach_per_topic(lines_of(spark, tables_dir))


def approx_heavy_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.approx_heavy_topics(lines_of(spark, tables_dir))


def feed_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.feed_latency_percentiles(lines_of(spark, tables_dir))


def topic_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_display_names(lines_of(spark, tables_dir))


def topic_score_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_score_change(lines_of(spark, tables_dir))


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_cooccurrence(lines_of(spark, tables_dir))


def reach_by_place_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members reached per day in every city, state and country, and overall."""
    return SK.reach_by_place_level(lines_of(spark, tables_dir))


def topic_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more topics that one group in twenty lists together."""
    return bundles(read_table(spark, tables_dir, "group_directory"))


def topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GRAPH.topic_clusters(lines_of(spark, tables_dir))


# --- sinks ----------------------------------------------------------------------------

def leaderboard_text_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 30 s / 10 s top-20 names as text per window; return the files read back."""
    path = work_dir(spark, "leaderboard-text") + "/windows"
    write_text_by_window(trending_topics(spark, tables_dir), path)
    return read_text_by_window(spark, path)


def leaderboard_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the leaderboards without late lines as a table, then correct it; returns what changed."""
    lines = lines_of(spark, tables_dir)
    folder = work_dir(spark, "leaderboard-corrections")
    C.publish_by_hour(T.trending_topics_with_lateness(lines, lateness_s=60), f"{folder}/boards")
    published = C.read_published(spark, f"{folder}/boards")
    C.leaderboard_corrections(published, T.trending_topics(lines)).write.parquet(f"{folder}/corrections")
    corrections = spark.read.parquet(f"{folder}/corrections")
    C.apply_corrections(spark, f"{folder}/boards", corrections)
    return corrections
