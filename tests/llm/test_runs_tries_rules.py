"""Periodic runs, conversation tries and quality rules against plain-Python statements of what they find."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from trendline.llm import prefix_trie, rule_cascade
from trendline.llm.periodic_runs import collapse_runs, find_runs
from trendline.llm.sampling import sample_end
from trendline.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words, repeats=4, least=6):
    """Every stretch with a period, by trying all periods."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        begin = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - begin >= max(least, repeats * q):
                    found.setdefault((begin, i + q), q)
                begin = i + 1
    return sorted((start, end, q) for (start, end), q in found.items())


def test_runs_equal_those_of_all_periods():
    draw = random.Random(5)
    for _ in range(1500):
        n = draw.randint(1, 70)
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(n)]
        if draw.random() < 0.6:
            begin, period = draw.randrange(n), draw.randint(1, 9)
            words = [words[i] if i < begin else words[begin + (i - begin) % min(period, n - begin)] for i in range(n)]
        repeats, least = draw.choice([(4, 6), (2, 2), (3, 7)])
        found = find_runs(mix(np.array(words, np.uint64) + np.uint64(1)), repeats, least)
        assert list(zip(*map(np.ndarray.tolist, found))) == runs_of(words, repeats, least), words


def test_collapsed_texts(spark, odd_docs):
    phrases = "so it goes " * 9 + "and on " * 3 + "la " * 6 + "end"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(99, phrases)], "doc_id long, text string"))
    rows = collapse_runs(docs).collect()
    assert len(rows) == docs.count()
    texts = defaultdict(set)
    for r in docs.collect():
        texts[r.doc_id].add(r.text)
    for row in rows:
        words, = {tuple(WORD.findall(t or "")) for t in texts[row.doc_id]}
        runs = runs_of(words)
        assert [(r.start, r.start + r.length, r.period) for r in row.runs] == runs and row.n_words == len(words)
        gone = {i for start, end, period in runs for i in range(start + period, end)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert {r.doc_id: r.text for r in rows}[99] == "so it goes and on and on and on la end"
    assert collapse_runs(docs.limit(0)).count() == 0


def trie_of(conversations):
    """All nodes of ``{id: [(role, text), ...]}`` by listing every conversation under each of its openings."""
    members, children, sums, nodes = defaultdict(list), defaultdict(set), {}, set()
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    for path in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children[path]]
        size = len(path[-1][1].encode()) if path else 0
        sums[path] = sum(x for x, _ in below) or 1, sum(x for _, x in below) + (len(members[path]) - 1) * size
        ends = ",".join(str(c) for c, n in sorted(members[path]) if n == len(path))
        above = min(members[path[:-1]])[0] if path else None
        nodes.add((min(members[path])[0], len(path), above, len(members[path]), len(children[path]), *sums[path],
                   hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def test_prefix_trie(spark):
    """Made-up chats, many with common openings; a third are copies of one, and some have no turns."""
    draw = random.Random(8)
    said = [("user", "hi"), ("assistant", "hello é"), ("user", ""), ("", "hi"), ("user", "and then?")]
    chats = [(i, [said[0], said[1]] if i % 3 == 0 else [draw.choice(said) for _ in range(draw.choice([0, 1, 2, 3, 3, 6]))])
             for i in range(400)]
    rows = [(i, turns, "en") for i, turns in chats] + [(None, [said[0]], "en")]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    for shard_rows in (7, 100_000):  # the smaller one cuts the copies and most openings apart
        got = [tuple(r) for r in prefix_trie.prefix_trie(table, shard_rows=shard_rows).collect()]
        assert len(got) == len(set(got)) and set(got) == trie_of(chats)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_gathered_turns(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather_turns(turns).collect()}
    assert got == {1: [("", "first"), ("a", "y"), ("a", "y"), ("b", "x")], 2: [("user", "")]}


def measures_of(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = Counter(windows)
    covered = {j for i, w in enumerate(windows) if again[w] > 1 for j in range(i, i + 3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def rejected(text, m):
    """The default rules in plain Python."""
    text = text or ""
    capitals = sum(map(str.isupper, text))
    bare = sum(not any(map(str.isalpha, w)) for w in text.split())
    return (m["n_words"] < 50 or 2 * m["n_repeat_words"] > m["n_words"] or 10 * m["n_symbols"] > m["n_words"]
            or 10 * m["n_dup_lines"] > 3 * m["n_lines"] or not 2 <= m["word_chars"] / m["n_words"] <= 15
            or 2 * capitals > m["word_chars"] or 5 * bare > m["n_words"])


def test_rules_as_a_cascade(spark, odd_docs):
    plain = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    more = [(20, plain), (21, plain.upper()), (22, plain.replace("word", "# ")), (23, "\n".join([plain[:90]] * 3 + [plain])),
            (24, plain + " one two three one two three"), (25, " 12 ".join(plain.split())), (26, "a\tb c\vd " * 2)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string")).distinct()
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = rule_cascade.judge(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = measures_of(texts[row.doc_id])
        assert {name: row[name] for name in want} == want
        assert row.kept == (not rejected(texts[row.doc_id], want)), row
    assert {r.doc_id for r in rows if r.kept} >= {20, 24}
    reverse = rule_cascade.judge(docs, rule_cascade.RULES[::-1], sample_rows=1)
    assert sorted(map(str, reverse.collect())) == sorted(map(str, rows))
    assert rule_cascade.judge(docs.limit(0)).count() == 0


def test_order_of_rules():
    """The third rule rejects most, but nothing that the cheap first one leaves."""
    outcomes = [((True, False, True), 50), ((False, True, False), 5), ((False, False, False), 45)]
    assert rule_cascade.best_order([1.0, 1.0, 2.0], outcomes) == [0, 1, 2]
    assert rule_cascade.best_order([9.0, 1.0, 2.0], outcomes) == [2, 1, 0]


def test_samples_of_very_large_tables():
    assert sample_end(10, 5) == 2**63 - 1 and sample_end(10, 0) == 2**63 - 1
    assert abs((sample_end(20_000, 10**11) + 1) / 2**63 * 10**11 - 20_000) < 1
