"""Streaming jobs and folder sinks on small feeds built by the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import bag, lines_frame
from trendline.operators.topics import first_sightings
from trendline.plans import rising as R
from trendline.plans import trending as T
from trendline.sinks import leaderboard as L
from trendline.sources.feed import stream_landed_text, stream_lines
from trendline.streaming import archive as A
from trendline.streaming import jobs as S


def topic_line(*names, guests=0):
    return json.dumps({"guests": guests, "group": {"group_topics": [{"topic_name": n} for n in names]}})


def land(spark, folder, batches, start=0):
    """Write each batch of (second, value) rows as its own file, in order."""
    os.makedirs(folder, exist_ok=True)
    for k, batch in enumerate(batches, start):
        staged = os.path.join(folder, f"_staged{k}")
        lines_frame(spark, batch).withColumn("line_id", F.col("line_id") + k * 1000).coalesce(1) \
            .write.parquet(staged)
        part = [n for n in os.listdir(staged) if n.endswith(".parquet")][0]
        target = os.path.join(folder, f"{k:05d}.parquet")
        os.link(os.path.join(staged, part), target)
        os.utime(target, (1_000_000 + k, 1_000_000 + k))


def run_to_end(query):
    query.awaitTermination()
    assert query.exception() is None


FEED = [
    [(1, topic_line("Hiking", "Food")), (9, topic_line("hiking", guests=2))],
    [(10, topic_line("Food", "Art", guests=1))],
    [(25, "{"), (30, topic_line("Art", guests=4))],
    [(60, "{}")],
    [(200, "{}")],
]


def test_stream_with_restart_equals_batch(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, feed, FEED[:2])
    sink = S.window_folder_sink(out)
    run_to_end(S.start_trending(stream_lines(spark, feed, max_files_per_trigger=1), sink, ck))
    land(spark, feed, FEED[2:], start=2)
    run_to_end(S.start_trending(stream_lines(spark, feed, max_files_per_trigger=1), sink, ck))
    got = spark.read.parquet(out).select("window_end_ms", "rank", "topic", "score").collect()
    everything = [row for batch in FEED for row in batch]
    want = T.trending_topics(lines_frame(spark, everything)).collect()
    assert bag((r.window_end_ms, r.rank, r.topic, r.score) for r in got) == bag(want)


def test_stream_stopped_in_mid_run_loses_and_repeats_nothing(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [[(10 * i + k, topic_line(f"t{k}", "all", guests=i)) for k in range(3)] for i in range(12)] + [[(900, "{}")]]
    land(spark, feed, batches)
    write, seen = S.window_folder_sink(out), []

    def sink(board):
        write(board)
        seen.append(1)

    query = S.start_trending(stream_lines(spark, feed, max_files_per_trigger=1), sink, ck, trigger="0 seconds")
    while len(seen) < 4 and query.isActive:
        query.awaitTermination(0.05)
    query.stop()  # in the middle of whatever it does
    assert query.exception() is None and len(seen) < len(batches)
    run_to_end(S.start_trending(stream_lines(spark, feed, max_files_per_trigger=1), sink, ck))
    got = spark.read.parquet(out).select("window_end_ms", "rank", "topic", "score").collect()
    assert bag(got) == bag(T.trending_topics(lines_frame(spark, [row for batch in batches for row in batch])).collect())


def test_late_line_counts_only_in_open_windows(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [[(5, topic_line("a"))], [(25, "{}")], [(26, "{}")], [(6, topic_line("late"))],
               [(100, "{}")]]
    land(spark, feed, batches)
    run_to_end(S.start_trending(stream_lines(spark, feed, max_files_per_trigger=1),
                                S.window_folder_sink(out), ck))
    got = spark.read.parquet(out).collect()
    windows = {t: sorted(r.window_end_ms for r in got if r.topic == t) for t in ("a", "late")}
    assert windows == {"a": [10_000, 20_000, 30_000], "late": [30_000]}


def test_late_line_is_judged_against_all_earlier_batches(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [[(5, topic_line("a"))], [(25, "{}")], [(6, topic_line("late"))], [(100, "{}")]]
    land(spark, feed, batches)
    run_to_end(S.start_trending(stream_lines(spark, feed, max_files_per_trigger=1),
                                S.window_folder_sink(out), ck))
    got = spark.read.parquet(out).collect()
    assert sorted(r.window_end_ms for r in got if r.topic == "late") == [30_000]


def test_console_prints_a_header_then_names(spark, tmp_path):
    feed, ck = str(tmp_path / "feed"), str(tmp_path / "ck")
    land(spark, feed, FEED)
    printed = []
    sink = L.ConsoleSink(2, printer=printed.append)
    run_to_end(S.start_trending(stream_lines(spark, feed), sink, ck))
    headers = [p for p in printed if p.startswith("--")]
    assert len(headers) == 6
    assert printed[:3] == [headers[0], "hiking", "food"]
    assert len(printed) <= 3 * len(headers)


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_new_topics_are_alerted_once_across_restarts(spark, tmp_path, snapshot_every):
    feed, alerts, ck = str(tmp_path / "feed"), str(tmp_path / "alerts"), str(tmp_path / "ck")
    batches = [[(1, topic_line("A", "b"))], [(70, topic_line("b", "C")), (65, topic_line("d"))],
               [(130, topic_line("a", "e"))], [(400, "{}")]]
    land(spark, feed, batches[:2])
    run_to_end(S.start_new_topic_alerts(stream_lines(spark, feed, max_files_per_trigger=1), alerts, ck,
                                        lateness_s=10, snapshot_every=snapshot_every))
    land(spark, feed, batches[2:], start=2)
    run_to_end(S.start_new_topic_alerts(stream_lines(spark, feed, max_files_per_trigger=1), alerts, ck,
                                        lateness_s=10, snapshot_every=snapshot_every))
    got = S.read_alerts(spark, alerts).collect()
    want = first_sightings(spark.read.parquet(feed)).collect()
    assert [r.topic for r in got].count("a") == 1
    assert bag(got) == bag(want)


def test_ingest_appends_each_line_once(spark, tmp_path):
    feed, table, ck = str(tmp_path / "feed"), str(tmp_path / "lines"), str(tmp_path / "ck")
    batches = [[(1, "a"), (2, " ")], [(3, "{")], [(4, "")]]
    land(spark, feed, batches[:2])
    run_to_end(S.ingest_lines(stream_lines(spark, feed), table, ck))
    run_to_end(S.ingest_lines(stream_lines(spark, feed), table, ck))
    land(spark, feed, batches[2:], start=2)
    run_to_end(S.ingest_lines(stream_lines(spark, feed), table, ck))
    got = spark.read.parquet(table).select("value").collect()
    assert sorted(r.value for r in got) == sorted(["a", " ", "{", ""])


def test_text_sink_rewrites_a_window_in_place(spark, tmp_path):
    path = str(tmp_path / "text")
    board = spark.createDataFrame(
        [(10_000, 1, "x"), (10_000, 2, "y"), (10_000, 3, ""), (20_000, 1, "z")],
        "window_end_ms bigint, rank bigint, topic string")
    L.write_text_by_window(board, path)
    L.write_text_by_window(board.where("window_end_ms = 10000"), path)
    L.write_text_by_window(spark.createDataFrame([(20_000, 1, "w")], board.schema), path)
    got = L.read_text_by_window(spark, path).collect()
    assert sorted(tuple(r) for r in got) == [
        (10_000, 1, "x"), (10_000, 2, "y"), (10_000, 3, ""), (20_000, 1, "w")]
    folders = sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))
    assert folders == ["window_end_ms=10000", "window_end_ms=20000"]


def test_day_archive_keeps_every_line_and_replaces_days(spark, tmp_path):
    path = str(tmp_path / "days")
    lines = lines_frame(spark, [(0, "a"), (86_399, ""), (86_400, "{"), (200_000, "x")])
    L.write_lines_by_day(lines, path)
    L.write_lines_by_day(lines.where("line_id = 3"), path)
    got = spark.read.parquet(path)
    assert sorted(r.line_id for r in got.collect()) == [1, 2, 3, 4]
    assert sorted(str(r.day) for r in got.select("day").distinct().collect()) == [
        "1970-01-01", "1970-01-02", "1970-01-03"]


def test_batch_replay_of_late_data_matches_the_stream_rule(spark):
    batches = [[(5, topic_line("a"))], [(25, "{}")], [(6, topic_line("late"))], [(100, "{}")]]
    rows = [(t, v) for batch in batches for t, v in batch]
    lines = lines_frame(spark, rows)  # one landed file per row, in order
    got = T.trending_topics_with_lateness(lines, lateness_s=0).collect()
    windows = {t: sorted(r.window_end_ms for r in got if r.topic == t) for t in ("a", "late")}
    assert windows == {"a": [10_000, 20_000, 30_000], "late": [30_000]}


def test_rising_topics_across_a_restart(spark, tmp_path):
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, feed, FEED[:2])
    run_to_end(S.start_rising(stream_lines(spark, feed, max_files_per_trigger=1), S.window_folder_sink(out), ck))
    land(spark, feed, FEED[2:], start=2)
    run_to_end(S.start_rising(stream_lines(spark, feed, max_files_per_trigger=1), S.window_folder_sink(out), ck))
    got = spark.read.parquet(out).select("window_end_ms", "rank", "topic", "share_ppm", "prev_share_ppm", "growth_ppm")
    rows = [row for batch in FEED for row in batch]
    assert bag(got.collect()) == bag(R.rank_rising(R.share_sums(lines_frame(spark, rows))).collect())


def test_rising_topics_match_their_rule(spark):
    rows = [row for batch in FEED for row in batch] + [(31, topic_line("Art", "art", "", guests=-3))]
    scores, people = {}, {}
    for t, value in rows:
        found = brute.mentions(value)
        for end in brute.window_ends(t * 1000, 30, 10):
            if found:
                people[end] = people.get(end, 0) + found[0][1]
            for topic, weight, *_ in found:
                scores[end, topic] = scores.get((end, topic), 0) + weight

    def share(end, topic):
        return scores.get((end, topic), 0) * 1_000_000 // people[end] if people.get(end, 0) > 0 else 0

    grown = {(end, topic): share(end, topic) - share(end - 10_000, topic) for end, topic in scores}
    ranked = brute.rank_rows({k: v for k, v in grown.items() if v > 0}, 20)
    want = [(end, rank, topic, share(end, topic), share(end - 10_000, topic), growth) for end, rank, topic, growth in ranked]
    assert bag(R.rank_rising(R.share_sums(lines_frame(spark, rows))).collect()) == bag(want)


def test_text_lines_end_up_in_the_archive_or_the_rejects_once(spark, tmp_path):
    feed, archive, rejects, ck = (str(tmp_path / name) for name in ("feed", "archive", "rejects", "ck"))
    os.makedirs(feed)

    def add(name, text):
        with open(os.path.join(feed, name), "w", newline="") as file:
            file.write(text)

    good = '{"rsvp_id": 1, "mtime": 5, "response": "yes", "guests": 2, "event": {"event_id": "e"}, "group": {"group_city": "X"}}'
    add("a.txt", f'{good}\n\n{good}\r\n{{"rsvp_id": 1.0, "mtime": 5}}\n')
    for text in (None, '{"rsvp_id": 2, "mtime": 6}\r \n[]'):  # the second run takes up where the first ended
        if text:
            add("b.txt", text)
        run_to_end(A.start_archive(stream_landed_text(spark, feed), archive, rejects, ck))
    first = (1, 5, "yes", 2, None, "e", None, None, None, "X", None)
    got = A.read_archive(spark, archive).collect()
    assert bag(got) == bag([first, first, (2, 6, *[None] * 9)])
    assert sorted(r.value for r in A.read_rejects(spark, rejects).collect()) == sorted(
        ["", '{"rsvp_id": 1.0, "mtime": 5}', " ", "[]"])
