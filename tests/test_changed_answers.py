"""Streamed alerts on changed answers against a plain-Python statement of their rule."""

import json
import random

from tests.helpers import bag
from tests.test_streaming import land, run_to_end
from trendline.sources.feed import stream_lines
from trendline.streaming import answers
from trendline.streaming.answers import start_changed_answers


def alerts_of(rows, within_s):
    """Alerts from ``(line_id, second, member, event, mtime, response)`` in landing order."""
    last, found = {}, []
    for line, second, member, event, mtime, response in rows:
        before = last.get((member, event))
        if before and second - before[1] < within_s:
            if mtime <= before[2]:
                continue
            if response != before[3]:
                found.append((member, event, line, response, before[0], before[3], (second - before[1]) * 1000))
        last[member, event] = line, second, mtime, response
    return found


def test_changed_answers_are_alerted_once_across_restarts(spark, tmp_path):
    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "table", "checkpoint"))
    draw = random.Random(7)
    batches, rows = [], []
    for k in range(6):  # made-up answers; each batch overlaps the one before in time
        batch = []
        for i in range(40):
            second, member, event = 50 * k + draw.randrange(70), draw.randrange(4), draw.choice("ab")
            mtime, response = second * 1000 - draw.choice([0, 0, 30_000]), draw.choice(["yes", "no"])
            rows.append((k * 1000 + i + 1, second, member, event, mtime, response))
            batch.append((second, json.dumps({"member": {"member_id": member}, "event": {"event_id": event}, "mtime": mtime, "response": response})))
        odd = [{"member": {"member_id": 1}, "event": {"event_id": "a"}, "mtime": 1.5, "response": "no"}, {"response": "no"}, [], None]
        batches.append(batch + [(50 * k + 60, json.dumps(value)) for value in odd] + [(50 * k + 60, "{")])
    for start, part in ((0, batches[:2]), (2, batches[2:]), (6, [[(2_000, "{}")], [(2_001, "{}")]])):
        land(spark, feed, part, start=start)
        run_to_end(start_changed_answers(stream_lines(spark, feed, max_files_per_trigger=1), table, checkpoint, lateness_s=100, within_s=20))
    want = alerts_of(rows, 20)
    assert bag(spark.read.parquet(table).collect()) == bag(want) and len(want) > 20


def test_state_is_kept_in_shares_of_many_members(spark, tmp_path, monkeypatch):
    """Python is called once for each share, not for each member and event."""
    monkeypatch.setattr(answers, "SHARES", 3)
    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "table", "checkpoint"))
    rows = [(i + 1, 100 + i // 40, i % 40, "a", i, "no" if i >= 40 and i % 2 else "yes") for i in range(80)]  # made-up answers
    batch = [(second, json.dumps({"member": {"member_id": member}, "event": {"event_id": event}, "mtime": mtime, "response": response}))
             for _, second, member, event, mtime, response in rows]
    land(spark, feed, [batch], start=0)
    query = start_changed_answers(stream_lines(spark, feed), table, checkpoint, lateness_s=100)
    run_to_end(query)
    assert bag(spark.read.parquet(table).collect()) == bag(alerts_of(rows, 86_400))
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
