"""Lines to mentions: example RSVP documents, JSON edge cases, and brute-force checks."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import bag, lines_frame
from trendline.operators import feed_quality as FQ
from trendline.operators import filters as FL
from trendline.operators import mentions as M
from trendline.sources.feed import read_lines

COLS = ["topic", "weight", "country", "state", "city"]


def doc(topics, *, guests=0, country="de", city="Hamburg", state=None, response="yes"):
    group = {"group_topics": [{"urlkey": t.lower().replace(" ", "-"), "topic_name": t} for t in topics],
             "group_city": city, "group_country": country, "group_id": 1, "group_name": "g",
             "group_lon": 10.0, "group_urlname": "g", "group_lat": 53.5}
    if state is not None:
        group["group_state"] = state
    body = {"venue": {"venue_name": "v", "lon": 1.0, "lat": 2.0, "venue_id": 3},
            "visibility": "public", "response": response, "guests": guests,
            "member": {"member_id": 7, "member_name": "made-up member"}, "rsvp_id": 11,
            "mtime": 1_500_000_000_000,
            "event": {"event_name": "Made-up event \U0001F600", "event_id": "e1", "time": 1,
                      "event_url": "https://example.test/e1"},
            "group": group}
    return json.dumps(body, ensure_ascii=False)


def mention_rows(spark, values):
    out = M.topic_mentions(lines_frame(spark, values)).select(*COLS).collect()
    return bag(out)


def test_valid_document_gives_one_row_per_topic(spark):
    topics = ["Hiking", "Outdoors", "Exercise", "Adventure"]
    got = mention_rows(spark, [doc(topics)])
    assert got == bag([(t.lower(), 1, "de", "", "hamburg") for t in topics])


def test_truncated_document_gives_the_sentinel(spark):
    full = doc(["Hiking"])
    cut = full[: full.index('"group"')]
    assert mention_rows(spark, [cut]) == bag([("", 0, "", "", "")])


def test_declined_rsvp_counts_like_accepted(spark):
    topics = ["Social", "New In Town", "Language & Culture", "Culture Exchange",
              "International Friends", "Language Exchange",
              "International and Exchange Students", "Social Networking", "Dinner Parties",
              "English Language", "English as a Second Language", "Young Professionals",
              "Spanish Language", "French Language"]
    got = mention_rows(spark, [doc(topics, response="no", country="jp", city="Osaka")])
    assert got == bag([(t.lower(), 1, "jp", "", "osaka") for t in topics])


T = '"group":{"group_topics":[{"topic_name":"A"}]}'
EDGE_CASES = [
    ('{"guests":2,' + T + '}', [("a", 3)]),
    ('{' + T + '}', [("a", 1)]),
    ('{"guests":null,' + T + '}', [("a", 1)]),
    ('{"guests":"2",' + T + '}', [("a", 1)]),
    ('{"guests":true,' + T + '}', [("a", 1)]),
    ('{"guests":2.5,' + T + '}', [("a", 1)]),
    ('{"guests":2.0,' + T + '}', [("a", 3)]),
    ('{"guests":-3,' + T + '}', [("a", -2)]),
    ('{"guests":2147483648,' + T + '}', [("a", 1)]),
    ('{"guests":2147483647,' + T + '}', [("a", 2147483648)]),
    ('{"guests":1,"guests":4,' + T + '}', [("a", 5)]),
    ('{"Guests":4,' + T + '}', [("a", 1)]),
    ('{"group":{"group_country":7,"group_topics":[{"topic_name":5}]}}', [("", 1)]),
    ('{"group":{"group_topics":[{"topic_name":"A"},7,null,{}]}}', [("a", 1), ("", 1), ("", 1), ("", 1)]),
    ('{"group":{"group_topics":[{"topic_name":"A"},{"topic_name":"a"},{"topic_name":" A "}]}}',
     [("a", 1), ("a", 1), (" a ", 1)]),
    ('{"group":{"group_topics":[]}}', []),
    ('{"group":{"group_topics":{"topic_name":"A"}}}', []),
    ('{}', []),
    ('null', []),
    ('[{' + T + '}]', []),
    ("{'guests':1}", [("", 0)]),
    ('{"guests":1,' + T, [("", 0)]),
    (' ', [("", 0)]),
    ('', [("", 0)]),
    ('{"guests":1} trailing', [("", 0)]),
    ('{"guests":1}]', [("", 0)]),
    ('{"guests":1}}', [("", 0)]),
    ('{"a":1},{"b":2}', [("", 0)]),
    ('{"guests":1e1,' + T + '}', [("a", 11)]),
]


@pytest.mark.parametrize("line,expected", EDGE_CASES)
def test_json_edge_cases(spark, line, expected):
    got = M.topic_mentions(lines_frame(spark, [line])).select("topic", "weight").collect()
    assert bag(got) == bag(expected)


def test_edge_cases_agree_with_plain_python(spark):
    values = [line for line, _ in EDGE_CASES]
    for line, expected in EDGE_CASES:
        assert bag((m[0], m[1]) for m in brute.mentions(line)) == bag(expected), line
    got = M.topic_mentions(lines_frame(spark, values)).select(*COLS).collect()
    assert bag(got) == bag(m for v in values for m in brute.mentions(v))


def _table_values(spark, tables):
    lines = read_lines(spark, os.path.join(tables, "rsvp_lines.parquet"))
    return lines, [(r.line_id, r.value) for r in lines.select("line_id", "value").collect()]


@pytest.mark.parametrize("which", ["odd_tables", "small_tables"])
def test_mentions_match_plain_python_on_tables(spark, request, which):
    lines, values = _table_values(spark, request.getfixturevalue(which))
    got = M.topic_mentions(lines).select("line_id", *COLS).collect()
    expected = [(i, *m) for i, v in values for m in brute.mentions(v)]
    assert bag(got) == bag(expected)


@pytest.mark.parametrize("which", ["odd_tables", "small_tables"])
def test_line_level_fields_match_plain_python(spark, request, which):
    lines, values = _table_values(spark, request.getfixturevalue(which))
    docs = {i: brute.parse(v) for i, v in values}

    weights = dict(M.attendee_weight(lines).collect())
    assert weights == {i: (0 if d is brute.MALFORMED else brute.weight(d)) for i, d in docs.items()}

    statuses = dict(FQ.classify_feed_lines(lines).collect())
    assert statuses == {i: brute.status(v) for i, v in values}

    places = {r.line_id: (r.country, r.state, r.city) for r in M.normalize_case(lines).collect()}
    assert places == {i: brute.place(d) for i, d in docs.items() if isinstance(d, dict)}

    exploded = M.explode_topics(lines).collect()
    expected = []
    for i, d in docs.items():
        if d is not brute.MALFORMED:
            for pos, e in enumerate(brute.topic_list(d) or []):
                expected.append((i, pos, (brute.topic_name(e) or "").lower()))
    assert bag(exploded) == bag(expected)

    fields = {r.line_id: r for r in M.extract_rsvp_fields(lines).collect()}
    for i, d in docs.items():
        row = fields[i]
        assert row.parsed == (d is not brute.MALFORMED)
        if not isinstance(d, dict):
            assert (row.guests, row.country, row.topic_names) == (None, None, None)
            continue
        assert row.guests == brute.guests(d)
        assert row.country == brute.text(d, "group", "group_country")
        assert row.state == brute.text(d, "group", "group_state")
        assert row.city == brute.text(d, "group", "group_city")
        topics = brute.topic_list(d)
        assert row.topic_names == (None if topics is None else [brute.topic_name(e) for e in topics])

    sentinels = M.malformed_sentinel(lines).select("line_id", *COLS).collect()
    assert bag(sentinels) == bag((i, "", 0, "", "", "") for i, d in docs.items() if d is brute.MALFORMED)


def test_mentions_have_no_nulls(spark, odd_tables):
    lines, _ = _table_values(spark, odd_tables)
    m = M.topic_mentions(lines)
    nulls = m.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in m.columns]).first()
    assert all(v == 0 for v in nulls)


def test_document_is_parsed_once_even_under_a_place_filter(spark, small_tables):
    lines, _ = _table_values(spark, small_tables)
    plan = FL.filter_geo(M.topic_mentions(lines), country="us")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("Project") >= 1
