"""Reports on members and corrected leaderboards against plain-Python statements of their rules."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, lines_frame
from tests.test_streaming import land, run_to_end, topic_line
from trendline.operators import members as M
from trendline.plans import corrections as C
from trendline.plans import trending as T
from trendline.sources.feed import stream_lines
from trendline.streaming import jobs as S


def answer(member, group=None, **more):
    return json.dumps({"member": {"member_id": member}, "group": {"group_id": group}, **more})


def micros(ts):
    return round(ts.timestamp() * 1_000_000)


def sessions_of(rows, gap_s):
    """``member, first, last, answers, groups`` from ``(second, member, group)``."""
    found = []
    for member in {m for _, m, _ in rows}:
        own = sorted(((t, g) for t, m, g in rows if m == member), key=lambda x: x[0])
        cuts = [0, *[i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] >= gap_s], len(own)]
        found += [(member, own[i][0], own[j - 1][0], j - i, len({g for _, g in own[i:j]} - {None})) for i, j in zip(cuts, cuts[1:])]
    return sorted(found)


@pytest.fixture(scope="module")
def visits():
    """Made-up answers, many exactly a minute apart."""
    draw = random.Random(4)
    return [(draw.randrange(60) * 20, draw.randrange(5), draw.choice([None, 1, 2])) for _ in range(80)]


def test_sessions_of_a_table(spark, visits):
    odd = ["{", "[]", "", answer("7"), answer(1.5), answer(None), '{"member": 3}']
    rows = [(t, answer(m, g)) for t, m, g in visits] + [(5, value) for value in odd]
    got = M.member_sessions(lines_frame(spark, rows), gap_s=60).collect()
    assert sorted((r.member_id, micros(r.session_start) // 10**6, micros(r.session_end) // 10**6, r.answers, r.groups)
                  for r in got) == sessions_of(visits, 60)


def test_streamed_sessions_come_once_across_restarts(spark, tmp_path, visits):
    feed, table, checkpoint = (str(tmp_path / x) for x in ("feed", "table", "checkpoint"))
    rows = [(t, answer(m, g)) for t, m, g in visits]
    for part, batch in enumerate((rows[:30], rows[30:], [(9_000, "{}")])):
        land(spark, feed, [batch], start=part)
        run_to_end(S.start_member_sessions(stream_lines(spark, feed), table, checkpoint, gap_s=60, lateness_s=1200))
    assert bag(spark.read.parquet(table).collect()) == bag(M.member_sessions(lines_frame(spark, rows), gap_s=60).collect())


@pytest.mark.parametrize("span", [1, 7, 10**9])
def test_last_value_before_each_row(spark, span):
    draw = random.Random(span)
    rows = [(i, draw.choice([None, 1, 2]), draw.randrange(-20, 60)) for i in range(150)]
    history = [(draw.choice([None, 1, 1, 2, 3]), draw.randrange(-20, 60), draw.randrange(9)) for _ in range(60)]
    found = M.last_before(
        spark.createDataFrame(rows, "id long, who long, at long"),
        spark.createDataFrame(history * 2, "who long, at long, x long").select("who", "at", F.struct("at", "x").alias("found")),
        "who", "at", span=span)
    want = {i: max(((t, x) for w, t, x in history if w is not None and w == who and t < at), default=None) for i, who, at in rows}
    assert {r.id: r.found and tuple(r.found) for r in found.collect()} == want


def test_previous_answers(spark):
    lines = lines_frame(spark, [answer(1, mtime=10), answer(1, mtime=11), answer(2, mtime=10), answer(1, mtime=1.0), answer(1), "{"])
    archive = spark.createDataFrame(
        [(5, 10, "yes", (1,), (7,)), (6, 10, "no", (1,), (None,)), (6, 10, "no", (1,), (None,)), (9, 3, "yes", (1,), (8,))],
        "rsvp_id long, mtime long, response string, member struct<member_id:long>, group struct<group_id:long>")
    got = M.previous_answers(lines, archive).collect()
    assert bag(got) == bag([(1, 1, 9, 3, "yes", 8), (2, 1, 6, 10, "no", None), (3, 2, None, None, None, None)])


def test_corrections_turn_the_published_boards_into_the_full_ones(spark, tmp_path):
    late = [(5, topic_line("a", "b")), (25, topic_line("b")), (6, topic_line("late", "b", guests=3)), (100, topic_line("c")), (7, topic_line("x"))]
    lines, path = lines_frame(spark, late), str(tmp_path / "boards")
    full = T.trending_topics(lines, n=2)
    C.publish_by_hour(T.trending_topics_with_lateness(lines, lateness_s=0, n=2), path)
    published = C.read_published(spark, path)
    changes = C.leaderboard_corrections(published, full).checkpoint()
    sides = [{(r.window_end_ms, r.topic): (r.rank, r.score) for r in board.collect()} for board in (published, full)]
    assert {(r.window_end_ms, r.topic): tuple(r)[2:] for r in changes.collect()} == {
        key: sum((side.get(key, (None, None)) for side in sides), ()) for key in {**sides[0], **sides[1]}
        if sides[0].get(key) != sides[1].get(key)}
    C.apply_corrections(spark, path, changes)
    assert bag(C.read_published(spark, path).select(full.columns).collect()) == bag(full.collect()) and changes.count() > 0
    assert C.leaderboard_corrections(full, full).count() == 0
