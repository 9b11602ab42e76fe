"""Freed places, topic bundles and reach by place against plain-Python statements of their rules."""

import json
import random
from collections import deque
from itertools import combinations

import pytest

from tests.helpers import bag, lines_frame
from trendline import jobs
from trendline.operators.bundles import topic_bundles
from trendline.operators.places import attendance_before_start, freed_places
from trendline.operators.sketches import reach_by_place_level

ARCHIVE = "rsvp_id long, mtime long, response string, event struct<event_id:string,time:long>"


def places_of(rows):
    """Freed places by a queue for each event, from ``(rsvp, mtime, response, event)``."""
    changes = []
    for rsvp in {r[0] for r in rows}:
        old = None
        for _, at, response, event in sorted({r for r in rows if r[0] == rsvp}, key=lambda r: r[1]):
            now = event if response == "yes" else None
            if now != old:
                changes += [(at, order, rsvp, e) for order, e in ((0, old), (1, now)) if e is not None]
            old = now
    waiting, found = {}, []
    for at, taken, rsvp, event in sorted(changes):
        queue = waiting.setdefault(event, deque())
        if not taken:
            queue.append((event, rsvp, at))
        elif queue:
            found.append((*queue.popleft(), rsvp, at))
    return found + [(*place, None, None) for queue in waiting.values() for place in queue]


@pytest.mark.parametrize("span_ms", [1, 7, 10**9])
def test_freed_places_go_to_the_next_in_line(spark, span_ms):
    draw = random.Random(span_ms)
    versions = {(draw.randrange(40), draw.randrange(60)): (draw.choice(["yes", "yes", "no", None]), draw.choice(["a", "a", "b", None]))
                for _ in range(250)}
    rows = [(*key, *value) for key, value in versions.items()]
    rows += rows[::5]  # copies
    table = spark.createDataFrame([(*r[:3], (r[3], None) if r[3] else None) for r in rows], ARCHIVE)
    want = places_of(rows)
    assert bag(freed_places(table, span_ms=span_ms).collect()) == bag(want)
    assert {place[3] is None for place in want} == {True, False}


def test_freed_places_of_the_archive(spark, odd_tables):
    rows = jobs.archive_of(spark, odd_tables).select("rsvp_id", "mtime", "response", "event.event_id").collect()
    assert bag(jobs.freed_places(spark, odd_tables).collect()) == bag(places_of([tuple(r) for r in rows]))


def test_attendance_before_start(spark):
    draw, day = random.Random(3), 86_400_000
    starts = {"a": 12 * day, "b": 5 * day + 1, "c": 40 * day, "d": None}
    versions = {(draw.randrange(60), draw.choice([draw.randrange(14) * day, draw.randrange(14 * day)])): (draw.choice(["yes", "no"]), draw.choice("aabcd"))
                for _ in range(300)}
    rows = [(*key, *value) for key, value in versions.items()]

    def going(event, until):
        last = {rsvp: (response, e) for rsvp, at, response, e in sorted(rows, key=lambda r: r[1]) if at <= until}
        return {rsvp for rsvp, answer in last.items() if answer == ("yes", event)}

    want = []
    for event, start in starts.items():
        if start is not None:
            moments = sorted({at for _, at, *_ in rows if start - day < at <= start})
            late = sum(len(going(event, at - 1) - going(event, at)) for at in moments)
            want.append((event, *(len(going(event, start - days * day)) for days in (7, 1, 0)), late))
    table = spark.createDataFrame([(*r[:3], (r[3], starts[r[3]])) for r in rows + rows[::4]], ARCHIVE)
    assert bag(attendance_before_start(table).collect()) == bag(want)
    assert attendance_before_start(table.limit(0)).count() == 0


def test_bundles_are_frequent_and_as_large_as_they_can_be(spark):
    draw = random.Random(2)
    lists = [draw.sample("abcdefg", draw.randrange(8)) for _ in range(60)] + [["x", "Y", "z", "w"]] * 9
    odd = [None, [], [None, "", "a"], ["A", "a", "b"]]
    table = spark.createDataFrame(
        [(i, names and [(n,) for n in names]) for i, names in enumerate(lists + odd)],
        "group_id long, topics array<struct<topic_name:string>>")
    sets = [{n.lower() for n in names} for names in lists]
    sets = [s for s in sets if len(s) >= 3]
    counts = {c: sum(s.issuperset(c) for s in sets) for k in range(3, 9) for c in combinations("abcdefgwxyz", k)}
    frequent = {c: n for c, n in counts.items() if n >= 0.1 * len(sets)}
    closed = {c: n for c, n in frequent.items() if not any(n == m and set(c) < set(d) for d, m in frequent.items())}
    assert {tuple(r.topics): r.groups for r in topic_bundles(table, share=0.1).collect()} == closed
    assert closed[tuple("wxyz")] == 9 and tuple("xyz") not in closed
    assert topic_bundles(table.limit(0)).count() == 0


def test_reach_counts_a_member_once_on_every_level(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(2) * 86_400 + i, draw.randrange(12), draw.choice(["us", "US", "de"]), draw.choice([None, "tx", "ny"]),
             draw.choice(["x", "y "])) for i in range(150)]
    lines = lines_frame(spark, [(t, json.dumps({"member": {"member_id": m}, "group": {
        "group_country": c, "group_state": s, "group_city": city}})) for t, m, c, s, city in rows] + [(3, "{"), (4, "{}"), (5, "")])
    want = {}
    for t, member, *place in rows:
        place = [(part or "").lower() for part in place]
        for i, level in enumerate(("all", "country", "state", "city")):
            want.setdefault((t // 86_400, level, *place[:i], *[None] * (3 - i)), set()).add(member)
    got = {(r.day.toordinal() - 719_163, *tuple(r)[1:5]): r.members_estimate for r in reach_by_place_level(lines).collect()}
    assert got == {key: len(members) for key, members in want.items()}
