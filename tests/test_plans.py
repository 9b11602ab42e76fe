"""Plan shape: one JSON parse per line, filters at the scan, top-n before the shuffle."""

import contextlib
import io

import pytest

from trendline import jobs

LINE_JOBS = [
    "topic_mentions", "extract_rsvp_fields", "attendee_weight", "normalize_case",
    "explode_topics", "malformed_sentinel", "filter_geo", "trending_topics",
    "trending_topics_geo", "trending_topics_event_time", "trending_topics_daily_by_minute",
    "trending_topics_per_watch", "classify_feed_lines", "feed_health_by_minute",
    "landed_file_summary", "dedupe_feed_documents", "top_groups_daily", "orphan_groups",
    "place_scores", "member_reach_per_topic", "approx_member_reach_per_topic",
    "feed_latency_percentiles", "topic_display_names",
    "topic_score_change", "topic_cooccurrence",
]


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LINE_JOBS)
def test_each_line_is_parsed_once(spark, small_tables, name):
    plan = optimized(getattr(jobs, name)(spark, small_tables))
    assert plan.count("parseJson") == 1


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_replay_day_filter_reaches_the_scan(spark, small_tables):
    plan = formatted(jobs.trending_topics_replay_day(spark, small_tables))
    assert "PushedFilters: [GreaterThanOrEqual(arrival_ts,2026-03-03" in plan
    assert "LessThan(arrival_ts,2026-03-04" in plan
    assert "ReadSchema: struct<arrival_ts:timestamp,value:string>" in plan


def test_leaderboard_cuts_top_n_before_the_shuffle(spark, small_tables):
    df = jobs.trending_topics(spark, small_tables)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "partial_sum" in plan


def test_heavy_topics_and_day_totals_share_one_parse(spark, small_tables):
    df = jobs.approx_heavy_topics(spark, small_tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
