"""Report jobs against plain-Python statements of their rules, on the small odd tables."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import bag, epoch_ms, lines_frame
from trendline.operators import archive as AR
from trendline.operators import feed_quality as FQ
from trendline.operators import graph as GRAPH
from trendline.operators import groups as GR
from trendline.operators import sketches as SK
from trendline.operators import topics as TP
from trendline.plans import trending as T
from trendline.sources.feed import read_lines


@pytest.fixture(scope="module")
def feed(spark, odd_tables):
    lines = read_lines(spark, os.path.join(odd_tables, "rsvp_lines.parquet")).cache()
    rows = [(r.line_id, r.landed_file, r.arrival_ts, r.value) for r in lines.collect()]
    parsed = [(i, f, t, v, brute.parse(v)) for i, f, t, v in rows]
    return lines, parsed


def day_of(ts):
    return ts.date()


def distinct_topics(doc):
    return sorted({(brute.topic_name(e) or "").lower() for e in (brute.topic_list(doc) or [])} - {""},
                  key=lambda s: s.encode("utf-8"))


def test_feed_health_and_file_summary(feed):
    lines, parsed = feed
    health = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    files = {}
    for i, f, t, v, d in parsed:
        minute = t.replace(second=0, microsecond=0)
        h = health[minute]
        s = brute.status(v)
        h[0] += 1
        for k, name in enumerate(["blank", "malformed", "not_object", "no_topics"], 1):
            h[k] += s == name
        h[5] += len(brute.mentions(v))
        fs = files.setdefault(f, [0, t, t, i, i, 0])
        fs[0] += 1
        fs[1], fs[2] = min(fs[1], t), max(fs[2], t)
        fs[3], fs[4] = min(fs[3], i), max(fs[4], i)
        fs[5] += s in ("blank", "malformed")
    got = {r.minute_start: list(r)[1:] for r in FQ.feed_health_by_minute(lines).collect()}
    assert got == dict(health)
    got = {r.landed_file: list(r)[1:] for r in FQ.landed_file_summary(lines).collect()}
    assert got == files


def test_late_arrivals_over_blocks(feed):
    lines, parsed = feed
    expected, best = [], None
    for i, f, t, v, d in sorted(parsed):
        if best is not None:
            lag = (epoch_ms(best) * 1000 - epoch_ms(t) * 1000) // 1000
            lag = int((best - t) / dt.timedelta(microseconds=1)) // 1000
            if lag > 60_000:
                expected.append((i, t, lag))
        best = t if best is None else max(best, t)
    for block in (None, 7, 100):
        assert bag(FQ.late_arrivals(lines, block_rows=block).collect()) == bag(expected)


def test_dedupe_and_orphans_and_top_groups(spark, feed, odd_tables):
    lines, parsed = feed
    versions = {}
    groups = defaultdict(list)
    for i, f, t, v, d in parsed:
        rid, mt = brute.integer(d, "rsvp_id"), brute.integer(d, "mtime")
        if isinstance(d, dict) and rid is not None and mt is not None:
            first, arr, n = versions.get((rid, mt), (None, None, 0))
            if first is None or i < first:
                first, arr = i, t
            versions[(rid, mt)] = (first, arr, n + 1)
        gid = brute.integer(d, "group", "group_id")
        if isinstance(d, dict) and gid is not None:
            groups[gid].append((t, brute.weight(d)))
    got = {(r.rsvp_id, r.mtime): (r.first_line_id, r.first_arrival, r.copies)
           for r in FQ.dedupe_feed_documents(lines).collect()}
    assert got == versions

    directory = spark.read.parquet(os.path.join(odd_tables, "group_directory.parquet"))
    known = {r.group_id: r.group_name for r in directory.collect()}
    orphans = {g: (len(v), min(t for t, _ in v)) for g, v in groups.items() if g not in known}
    assert {r.group_id: (r.lines, r.first_arrival) for r in GR.orphan_groups(lines, directory).collect()} == orphans

    daily = defaultdict(lambda: [0, 0])
    for g, seen in groups.items():
        for t, w in seen:
            daily[(day_of(t), g)][0] += 1
            daily[(day_of(t), g)][1] += w
    expected = []
    for day in {d for d, _ in daily}:
        ranked = sorted(((g, c) for (d, g), c in daily.items() if d == day), key=lambda x: (-x[1][1], x[0]))
        for rank, (g, (n, p)) in enumerate(ranked[:20], 1):
            expected.append((day, rank, g, known.get(g), n, p))
    assert bag(GR.top_groups_daily(lines, directory).collect()) == bag(expected)


def test_place_scores_count_each_document_once(feed):
    lines, parsed = feed
    expected = defaultdict(lambda: [0, 0])
    for i, f, t, v, d in parsed:
        if isinstance(d, dict):
            end = (epoch_ms(t) // 3_600_000 + 1) * 3_600_000
            key = (end, *brute.place(d))
            expected[key][0] += 1
            expected[key][1] += brute.weight(d)
    got = {tuple(r)[:4]: [r.rsvps, r.people] for r in GR.place_scores(lines).collect()}
    assert got == dict(expected)


def test_member_reach_exact_and_approximate(feed):
    lines, parsed = feed
    daily, windows = defaultdict(set), defaultdict(set)
    for i, f, t, v, d in parsed:
        member = brute.integer(d, "member", "member_id")
        if not isinstance(d, dict) or member is None:
            continue
        for topic in distinct_topics(d):
            daily[(day_of(t), topic)].add(member)
            for end in brute.window_ends(epoch_ms(t), 3600, 600):
                windows[(end, topic)].add(member)
    got = {(r.day, r.topic): r.members for r in TP.member_reach_per_topic(lines).collect()}
    assert got == {k: len(v) for k, v in daily.items()}
    approx = {(r.window_end_ms, r.topic): r.members_estimate
              for r in SK.approx_member_reach_per_topic(lines).collect()}
    assert set(approx) == set(windows)
    for key, members in windows.items():
        exact, est = len(members), approx[key]
        assert abs(est - exact) <= (1 if exact <= 100 else 0.15 * exact)


def test_heavy_topics_and_latency(feed):
    lines, parsed = feed
    per_day, totals = defaultdict(int), defaultdict(int)
    lags = defaultdict(list)
    for i, f, t, v, d in parsed:
        for m in brute.mentions(v):
            per_day[(day_of(t), m[0])] += m[1]
            totals[day_of(t)] += m[1]
        mt = brute.integer(d, "mtime")
        if isinstance(d, dict) and mt is not None:
            lags[t.replace(minute=0, second=0, microsecond=0)].append(epoch_ms(t) - mt)
    got = {(r.day, r.topic): r.score_estimate for r in SK.approx_heavy_topics(lines).collect()}
    for (day, topic), score in per_day.items():
        if score >= 0.01 * totals[day]:
            assert (day, topic) in got
        if score < 0.005 * totals[day]:
            assert (day, topic) not in got
    for (day, topic), est in got.items():
        assert abs(est - per_day[(day, topic)]) <= 0.005 * totals[day]

    rows = {r.hour_start: r for r in SK.feed_latency_percentiles(lines).collect()}
    assert set(rows) == set(lags)
    for hour, values in lags.items():
        values.sort()
        row = rows[hour]
        assert row.lines == len(values)
        for q, got_value in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            target = q * len(values)
            ranks = [k + 1 for k, x in enumerate(values) if x == got_value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1


def test_display_names_and_score_change(feed):
    lines, parsed = feed
    spellings = defaultdict(lambda: defaultdict(int))
    hourly = defaultdict(int)
    for i, f, t, v, d in parsed:
        if isinstance(d, dict):
            for e in brute.topic_list(d) or []:
                name = brute.topic_name(e)
                if name is not None and name.lower() != "":
                    spellings[name.lower()][name] += 1
        for m in brute.mentions(v):
            hourly[((epoch_ms(t) // 3_600_000 + 1) * 3_600_000, m[0])] += m[1]
    expected = {}
    for topic, counts in spellings.items():
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0][0]
        expected[topic] = (best, sum(counts.values()))
    got = {r.topic: (r.display_name, r.mentions) for r in TP.topic_display_names(lines).collect()}
    assert got == expected

    change = {}
    for (end, topic), score in hourly.items():
        prev = hourly.get((end - 3_600_000, topic), 0)
        change[(end, topic)] = (score, prev, score - prev)
    want = []
    for end in {e for e, _ in change}:
        items = sorted(((t, c) for (e, t), c in change.items() if e == end),
                       key=lambda x: (-x[1][2], x[0].encode("utf-8")))
        for rank, (t, (s, p, c)) in enumerate(items[:20], 1):
            want.append((end, rank, t, s, p, c))
    assert bag(TP.topic_score_change(lines).collect()) == bag(want)


def test_cooccurrence_and_clusters(feed):
    lines, parsed = feed
    pairs, whole = defaultdict(int), defaultdict(int)
    for i, f, t, v, d in parsed:
        if d is brute.MALFORMED:
            continue
        ts = distinct_topics(d)
        for a_i, a in enumerate(ts):
            for b in ts[a_i + 1:]:
                pairs[(day_of(t), a, b)] += 1
                whole[(a, b)] += 1
    want = []
    for day in {k[0] for k in pairs}:
        items = sorted(((a, b, n) for (d, a, b), n in pairs.items() if d == day),
                       key=lambda x: (-x[2], x[0].encode("utf-8"), x[1].encode("utf-8")))
        want += [(day, rank, a, b, n) for rank, (a, b, n) in enumerate(items[:50], 1)]
    assert bag(TP.topic_cooccurrence(lines).collect()) == bag(want)

    threshold = 30
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in whole.items():
        if n >= threshold:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    expected = {n: (min(c, key=lambda s: s.encode()), len(c)) for c in comps.values() for n in c}
    got = {r.topic: (r.cluster, r.cluster_size) for r in GRAPH.topic_clusters(lines, min_documents=threshold).collect()}
    assert got == expected


def test_leaderboard_variants(spark, feed, odd_tables):
    lines, parsed = feed
    by_country, event, day_only, no_empty = (defaultdict(int) for _ in range(4))
    for i, f, t, v, d in parsed:
        ms = epoch_ms(t)
        mt = brute.integer(d, "mtime") if isinstance(d, dict) else None
        for m in brute.mentions(v):
            by_country[((ms // 3_600_000 + 1) * 3_600_000, m[2], m[0])] += m[1]
            if mt is not None:
                for end in brute.window_ends(mt, 30, 10):
                    event[(end, m[0])] += m[1]
            if t.date() == dt.date(2026, 3, 3):
                for end in brute.window_ends(ms, 30, 10):
                    day_only[(end, m[0])] += m[1]
            if m[0] != "":
                for end in brute.window_ends(ms, 30, 10):
                    no_empty[(end, m[0])] += m[1]
    assert bag(T.trending_topics(lines, event_time=True).collect()) == bag(brute.rank_rows(event, 20))
    assert bag(T.trending_topics_replay_day(lines, "2026-03-03").collect()) == bag(brute.rank_rows(day_only, 20))
    assert bag(T.trending_topics(lines, drop_empty=True).collect()) == bag(brute.rank_rows(no_empty, 20))
    want = []
    for country in {k[1] for k in by_country}:
        scores = {(e, t): s for (e, c, t), s in by_country.items() if c == country}
        want += [(e, country, r, t, s) for e, r, t, s in brute.rank_rows(scores, 10)]
    assert bag(T.trending_topics_by_country(lines).collect()) == bag(want)

    watchlist = spark.read.parquet(os.path.join(odd_tables, "geo_watchlist.parquet"))
    want = []
    for w in watchlist.collect():
        args = {k: (getattr(w, k) or "").strip().lower() for k in ("country", "state", "city")}
        n = 20 if w.top_n is None else w.top_n
        if n <= 0:
            continue
        scores = defaultdict(int)
        for i, f, t, v, d in parsed:
            for m in brute.mentions(v):
                place = dict(zip(("country", "state", "city"), m[2:]))
                if all(not a or place[k] == a for k, a in args.items()):
                    scores[((epoch_ms(t) // 3_600_000 + 1) * 3_600_000, m[0])] += m[1]
        want += [(w.watch_id, *row) for row in brute.rank_rows(scores, n)]
    assert bag(T.trending_topics_per_watch(lines, watchlist).collect()) == bag(want)


def test_archive_reports(spark, odd_tables):
    archive = spark.read.parquet(os.path.join(odd_tables, "rsvp_archive.parquet"))
    latest = {}
    for r in archive.collect():
        if r.rsvp_id not in latest or r.mtime > latest[r.rsvp_id].mtime:
            latest[r.rsvp_id] = r
    scores, events = defaultdict(int), defaultdict(lambda: [0, 0])
    for r in latest.values():
        w = (r.guests or 0) + 1
        for t in (r.group.group_topics or []):
            scores[((r.mtime // 3_600_000 + 1) * 3_600_000, (t.topic_name or "").lower())] += w
        if r.response == "yes":
            events[r.event.event_id][0] += 1
            events[r.event.event_id][1] += w
    assert bag(AR.archive_trending_topics(archive).collect()) == bag(brute.rank_rows(scores, 20))
    got = {r.event_id: [r.yes_rsvps, r.people] for r in AR.attendance_by_event(archive).collect()}
    assert got == dict(events)


def test_attendance_timeline(spark, odd_tables):
    archive = spark.read.parquet(os.path.join(odd_tables, "rsvp_archive.parquet"))
    rows = sorted(archive.select("rsvp_id", "mtime", "response", "guests", "event.event_id").distinct().collect(),
                  key=lambda r: r.mtime)
    latest, counts, want = {}, {}, []
    by_hour = defaultdict(list)
    for r in rows:
        by_hour[r.mtime // 3_600_000].append(r)
    for hour in sorted(by_hour):
        for r in by_hour[hour]:
            latest[r.rsvp_id] = r
        now = defaultdict(lambda: [0, 0])
        for r in latest.values():
            if r.response == "yes" and r.event_id is not None:
                now[r.event_id][0] += 1
                now[r.event_id][1] += (r.guests or 0) + 1
        want += [(e, hour * 3_600_000, *now[e]) for e in {*now, *counts} if now[e] != counts.get(e, [0, 0])]
        counts = dict(now)
    assert bag(AR.attendance_timeline(archive).collect()) == bag(want)


def test_group_topic_drift(spark, feed, odd_tables):
    lines, parsed = feed
    directory = spark.read.parquet(os.path.join(odd_tables, "directory_topics.parquet"))
    listed = defaultdict(set)
    for r in directory.collect():
        listed[r.group_id] |= {(t.topic_name or "").lower().strip(" ") for t in r.topics or [] if t} - {""}
    counts, totals = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for i, f, t, v, d in parsed:
        gid = brute.integer(d, "group", "group_id") if isinstance(d, dict) else None
        topics = {t.strip(" ") for t in distinct_topics(d)} - {""}
        if gid is not None and topics:
            totals[gid] += 1
            for topic in topics:
                counts[gid][topic] += 1
    want = []
    for g in set(listed) & set(totals) - {None}:
        want += [(g, t, "feed_only", counts[g][t], totals[g]) for t in set(counts[g]) - listed[g]]
        want += [(g, t, "directory_only", 0, totals[g]) for t in listed[g] - set(counts[g])]
    assert want
    assert bag(GR.group_topic_drift(lines, directory).collect()) == bag(want)


def test_trending_episodes(spark):
    board = spark.createDataFrame(
        [(10_000, 1, "a", 5), (20_000, 2, "a", 9), (40_000, 1, "a", 3), (20_000, 1, "", 0)],
        "window_end_ms bigint, rank bigint, topic string, score bigint")
    assert bag(T.trending_episodes(board).collect()) == bag([
        ("a", 10_000, 20_000, 2, 1, 9), ("a", 40_000, 40_000, 1, 1, 3), ("", 20_000, 20_000, 1, 1, 0)])


def test_pairs_of_a_document_with_thousands_of_topics(spark):
    names = [f"t{i:04d}" for i in range(3000)]
    value = json.dumps({"group": {"group_topics": [{"topic_name": n} for n in names]}})
    pairs = TP.pair_documents(lines_frame(spark, [value, value]), by_day=False)
    assert pairs.agg(F.count("*"), F.min("documents"), F.max("documents")).first()[:] == (3000 * 2999 // 2, 2, 2)
