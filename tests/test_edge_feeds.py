"""Feeds at the edge: empty ones, extreme times, odd names, and no bad lines."""

import datetime as dt

from trendline import jobs
from trendline.plans.trending import trending_topics
from trendline.sinks.leaderboard import (read_by_day, read_text_by_window, write_lines_by_day,
                                         write_text_by_window)
from trendline.sources.feed import LINES_SCHEMA, read_lines

NOON = dt.datetime(2026, 3, 2, 12)
MOST = (1 << 63) - 1


def lines(spark, *values):
    return spark.createDataFrame([(i, "f", NOON, v) for i, v in enumerate(values)], LINES_SCHEMA)


def rsvp(mtime):
    return f'{{"mtime": {mtime}, "group": {{"group_topics": [{{"topic_name": "a"}}]}}}}'


def test_extreme_modification_times(spark):
    feed = lines(spark, rsvp(MOST), rsvp(-MOST - 1), rsvp(0))
    ends = {r.window_end_ms for r in trending_topics(feed, event_time=True).collect()}
    assert {10_000, 20_000, 30_000} <= ends  # windows that end beyond BIGINT are left out
    from trendline.operators.sketches import feed_latency_percentiles
    assert feed_latency_percentiles(feed).first().lines == 3


def test_empty_feed_and_feed_without_bad_lines(spark, tmp_path):
    feed = lines(spark)
    write_lines_by_day(feed, str(tmp_path / "days"))
    assert read_by_day(spark, str(tmp_path / "days")).count() == 0
    write_text_by_window(trending_topics(feed), str(tmp_path / "text"))
    assert read_text_by_window(spark, str(tmp_path / "text")).count() == 0
    good = jobs.quarantine_lines(lines(spark, rsvp(1)), str(tmp_path / "bad"))
    assert good.count() == 1 and read_by_day(spark, str(tmp_path / "bad")).count() == 0


def test_names_with_line_feeds_and_backslashes_keep_their_line(spark, tmp_path):
    names = ["a\nb", "c\\nd", "\\", "e\\\nf", "plain"]
    board = spark.createDataFrame([(10, i + 1, n, 1) for i, n in enumerate(names)],
                                  "window_end_ms long, rank long, topic string, score long")
    for _ in range(2):
        write_text_by_window(board, str(tmp_path / "text"))
    got = read_text_by_window(spark, str(tmp_path / "text")).orderBy("line_no").collect()
    assert [(r.window_end_ms, r.line_no, r.topic) for r in got] == [(10, i + 1, n) for i, n in enumerate(names)]


def test_partitions_are_the_callers_choice(spark, small_tables):
    path = f"{small_tables}/rsvp_lines.parquet"
    assert read_lines(spark, path, partitions=5).rdd.getNumPartitions() == 5


def test_archive_jobs_read_only_what_they_need(spark, small_tables):
    for job in (jobs.attendance_by_event, jobs.archive_trending_topics):
        plan = job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        schema = plan[plan.index("ReadSchema"):]
        assert not any(name in schema for name in ("venue", "member", "event_name", "group_name"))
