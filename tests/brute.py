"""Plain-Python statements of the feed rules, used to check the Spark jobs.

Each function handles one line at a time, so it is obviously right and only
fit for small inputs.
"""

from __future__ import annotations

import json
from decimal import Decimal

INT32 = (-(2 ** 31), 2 ** 31 - 1)
MALFORMED = object()


def _reject(name):
    raise ValueError(name)


def parse(value: str):
    """The document, or MALFORMED if the text is not strict JSON."""
    try:
        return json.loads(value, parse_float=Decimal, parse_constant=_reject)
    except (ValueError, RecursionError):
        return MALFORMED


def is_blank(value: str) -> bool:
    return value.strip(" \t\r\n") == ""


def guests(doc):
    g = doc.get("guests") if isinstance(doc, dict) else None
    if isinstance(g, bool) or g is None:
        return None
    if isinstance(g, Decimal):
        if g != g.to_integral_value():
            return None
        g = int(g)
    if isinstance(g, int) and INT32[0] <= g <= INT32[1]:
        return g
    return None


def text(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj if isinstance(obj, str) else None


def integer(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    if isinstance(obj, bool) or not isinstance(obj, int):
        return None
    return obj if -(2 ** 63) <= obj < 2 ** 63 else None


def topic_list(doc):
    group = doc.get("group") if isinstance(doc, dict) else None
    topics = group.get("group_topics") if isinstance(group, dict) else None
    return topics if isinstance(topics, list) else None


def topic_name(element):
    name = element.get("topic_name") if isinstance(element, dict) else None
    return name if isinstance(name, str) else None


def weight(doc) -> int:
    return (guests(doc) or 0) + 1


def place(doc):
    return tuple((text(doc, "group", f"group_{p}") or "").lower() for p in ("country", "state", "city"))


def mentions(value: str):
    """(topic, weight, country, state, city) rows of one line."""
    doc = parse(value)
    if doc is MALFORMED:
        return [("", 0, "", "", "")]
    topics = topic_list(doc)
    if topics is None:
        return []
    w = weight(doc)
    c, s, ci = place(doc)
    return [((topic_name(e) or "").lower(), w, c, s, ci) for e in topics]


def status(value: str) -> str:
    if is_blank(value):
        return "blank"
    doc = parse(value)
    if doc is MALFORMED:
        return "malformed"
    if not isinstance(doc, dict):
        return "not_object"
    if not topic_list(doc):
        return "no_topics"
    return "ok"


def rank_rows(scores: dict, n: int | None):
    """{(window, topic): score} -> [(window, rank, topic, score)] ranked per window."""
    by_window: dict = {}
    for (window, topic), score in scores.items():
        by_window.setdefault(window, []).append((topic, score))
    out = []
    for window, items in by_window.items():
        items.sort(key=lambda ts: (-ts[1], ts[0].encode("utf-8")))
        for rank, (topic, score) in enumerate(items[: n if n is not None else len(items)], 1):
            out.append((window, rank, topic, score))
    return out


def window_ends(ms: int, window_s: int, slide_s: int):
    slide = slide_s * 1000
    first = (ms // slide + 1) * slide
    return [first + i * slide for i in range(window_s // slide_s)]
