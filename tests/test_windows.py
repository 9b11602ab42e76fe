"""Windows, scores and ranking."""

import os

import pytest

from tests import brute
from tests.helpers import bag, epoch_ms, lines_frame
from trendline.operators import mentions as M
from trendline.operators import windows as W
from trendline.plans import trending as T
from trendline.sources.feed import read_lines


def topics(*names, guests=0, country="", state=None, city=""):
    group = {"group_topics": [{"topic_name": n} for n in names], "group_country": country,
             "group_city": city}
    if state:
        group["group_state"] = state
    import json
    return json.dumps({"guests": guests, "group": group})


FEED = [
    (1, topics("Hiking", "Food", country="us", state="TX", city="Austin")),
    (9, topics("hiking", guests=2, country="us", state="CA", city="San Jose")),
    (10, topics("Food", "Art", guests=1, country="ca", state="ON", city="Toronto")),
    (25, "{"),
    (30, topics("Art", guests=4, country="jp", city="Osaka")),
    (60, "{}"),
]

EXPECTED = {
    None: {10: [("hiking", 4), ("food", 1)],
           20: [("hiking", 4), ("food", 3), ("art", 2)],
           30: [("hiking", 4), ("food", 3), ("art", 2), ("", 0)],
           40: [("art", 7), ("food", 2), ("", 0)],
           50: [("art", 5), ("", 0)],
           60: [("art", 5)]},
    ("country", "us"): {10: [("hiking", 4), ("food", 1)], 20: [("hiking", 4), ("food", 1)],
                        30: [("hiking", 4), ("food", 1)]},
    ("state", "CA"): {10: [("hiking", 3)], 20: [("hiking", 3)], 30: [("hiking", 3)]},
    ("country", "ca"): {20: [("art", 2), ("food", 2)], 30: [("art", 2), ("food", 2)],
                        40: [("art", 2), ("food", 2)]},
}


@pytest.mark.parametrize("arg", list(EXPECTED))
def test_window_boundaries_and_ties(spark, arg):
    kwargs = {} if arg is None else {arg[0]: arg[1]}
    got = T.trending_topics(lines_frame(spark, FEED), n=20, **kwargs).collect()
    expected = [(end * 1000, rank, t, s) for end, rows in EXPECTED[arg].items()
                for rank, (t, s) in enumerate(rows, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_long_windows_use_panes_and_agree_with_copies(spark, small_tables):
    lines = read_lines(spark, os.path.join(small_tables, "rsvp_lines.parquet"))
    mentions = M.topic_mentions(lines).cache()
    by_panes = W.topic_scores(mentions, 3600, 60)
    limit = W.EXPAND_LIMIT
    try:
        W.EXPAND_LIMIT = 10_000
        by_copies = W.topic_scores(mentions, 3600, 60)
    finally:
        W.EXPAND_LIMIT = limit
    assert bag(by_panes.collect()) == bag(by_copies.collect())


def test_scores_follow_the_rules(spark, small_tables):
    lines = read_lines(spark, os.path.join(small_tables, "rsvp_lines.parquet"))
    rows = lines.select("arrival_ts", "value").collect()
    scores = {}
    total = 0
    for r in rows:
        for m in brute.mentions(r.value):
            total += m[1]
            for end in brute.window_ends(epoch_ms(r.arrival_ts), 30, 10):
                scores[(end, m[0])] = scores.get((end, m[0]), 0) + m[1]
    got = W.topic_scores(M.topic_mentions(lines), 30, 10).collect()
    assert {(r.window_end_ms, r.topic): r.score for r in got} == scores
    assert sum(r.score for r in got) == 3 * total
    board = T.trending_topics(lines).collect()
    assert bag(board) == bag(brute.rank_rows(scores, 20))


def test_daily_window_sliding_by_minute_matches_plain_python(spark, small_tables):
    lines = read_lines(spark, os.path.join(small_tables, "rsvp_lines.parquet"))
    rows = lines.select("arrival_ts", "value").collect()
    scores = {}
    for r in rows:
        ms = epoch_ms(r.arrival_ts)
        for m in brute.mentions(r.value):
            for end in brute.window_ends(ms, 86_400, 60):
                scores[(end, m[0])] = scores.get((end, m[0]), 0) + m[1]
    got = T.trending_topics(lines, window_s=86_400, slide_s=60).collect()
    assert bag(got) == bag(brute.rank_rows(scores, 20))


def test_top_n_is_a_prefix_and_repartitioning_changes_nothing(spark, small_tables):
    lines = read_lines(spark, os.path.join(small_tables, "rsvp_lines.parquet"))
    top5 = bag(T.trending_topics(lines, n=5).collect())
    top6 = T.trending_topics(lines.repartition(3), n=6).collect()
    assert top5 == bag(r for r in top6 if r.rank <= 5)


def test_sliding_window_copies_each_mention_three_times(spark):
    lines = lines_frame(spark, FEED)
    out = W.sliding_window(M.topic_mentions(lines), 30, 10).collect()
    assert len(out) == 3 * M.topic_mentions(lines).count()
    assert all(r.window_end_ms - r.window_start_ms == 30_000 for r in out)
    assert all(r.window_end_ms % 10_000 == 0 for r in out)
