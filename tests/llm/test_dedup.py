"""Deduplication operators against plain-Python statements of their rules."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from trendline.llm import exact_dedup, fingerprints, ngram_join, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def similar(rows, size, percent):
    """``(id, set size, component)`` by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (key, _) in zip(group, rows):
        least[g].append(key)
    return Counter((key, len(s), None if key is None else min(least[g])) for g, s, (key, _) in zip(group, sets, rows))


def without_repeats(rows, length):
    words = [(text or "").encode().split() for _, text in rows]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = Counter()
    for (key, _), w in zip(rows, words):
        keep = [True] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                keep[i:i + length] = [False] * length
        left = b" ".join(x for x, k in zip(w, keep) if k).decode()
        out[key, len(w), len(w) - sum(keep), left] += 1
    return out


def texts(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("size,percent,block", [(4, 85, 8192), (5, 80, 2)])
def test_similar_groups(odd_docs, size, percent, block):
    got = ngram_join.similar_groups(odd_docs, size=size, percent=percent, block=block)
    assert bag(got) == similar(texts(odd_docs), size, percent)


def test_large_group_of_near_copies_is_one_component(spark):
    base = [f"word{i}" for i in range(120)]
    rows = [(i, " ".join(base[:i % 110] + [f"edit{i}"] + base[i % 110 + 1:])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.similar_groups(docs, size=4, percent=85, block=150)
    assert {r.component_id for r in got.collect()} == {0}
    assert ngram_join.drop_similar(docs, size=4, percent=85).columns == docs.columns


def test_one_document_of_each_group_stays(spark):
    """Made-up rows: near copies, two equal rows with one id, and an id that repeats with another text."""
    words = [f"word{i}" for i in range(60)]
    near = [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in (58, 59)]
    rows = [(3, " ".join(words)), (1, near[0]), (2, near[1]), (5, "equal rows stay once"), (5, "equal rows stay once"),
            (7, near[0]), (7, "another text of its own"), (8, None), (9, ""), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [(1, near[0]), *rows[4:]]  # ids that repeat with other texts keep all their rows
    assert Counter(texts(ngram_join.drop_similar(docs))) == Counter(want)
    plain = docs.where("doc_id < 5")
    assert texts(ngram_join.drop_similar(plain)) == [(1, near[0])]


@pytest.mark.parametrize("links", ["chain", "two parts"])
def test_groups_larger_than_a_block(spark, links):
    """Texts that are alike in a chain only, or in two parts that look alike to the sketches, over many blocks."""
    words = [f"w{i}" for i in range(700)]
    rows = [(i, " ".join(words[3 * i:3 * i + 60])) for i in range(150)]
    if links == "two parts":
        rows = [(i, " ".join(words[:50] + [f"x{i % 2}y{k}" for k in range(12)] + [f"only{i}"])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.similar_groups(docs, size=2, percent=80, block=20)
    assert bag(got) == similar(rows, 2, 80)


@pytest.mark.parametrize("length", [5, 35])
def test_repeated_passages(odd_docs, length):
    assert bag(repeated_passages.remove_repeats(odd_docs, length=length)) == without_repeats(texts(odd_docs), length)


@pytest.mark.parametrize("max_words", [1, 1 << 20])
def test_exact_copies_for_any_filter_size(odd_docs, max_words):
    rows = texts(odd_docs)
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    want = Counter()
    for key, text in rows:
        group = groups[text or ""]
        keep = max((k for k in group if k is not None), default=None)
        want[key, keep, len(group), key == keep, hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert bag(exact_dedup.group_copies(odd_docs, max_words=max_words)) == want
    kept = exact_dedup.drop_copies(odd_docs, max_words=max_words)
    assert kept.schema == odd_docs.schema
    assert Counter(t or "" for _, t in texts(kept)) == Counter(groups.keys())


def test_fingerprints_of_edited_documents(odd_docs):
    rows = sorted({(-1 if k is None else k, t or "") for k, t in texts(odd_docs)})
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(odd_docs).collect()}
    assert len(got) == len(rows)
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        row, quarter = got[None if key < 0 else key], len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1


def test_fingerprints_of_frequent_and_rare_texts_survive_edits(spark):
    """Made-up words: one text in a third of the rows, a large group of near copies, and texts with words of their own."""
    def words(name, n=200):
        return [f"{name}{i}" for i in range(n)]

    rows = [(i, " ".join(f"w{i * j * 7919 % 2003}" for j in range(1, 201))) for i in range(1, 200)]
    rows += [(i, " ".join(words("copied"))) for i in range(200, 320)]
    rows += [(i, " ".join(words("near")[:i % 190] + [f"edit{i}"] + words("near")[i % 190 + 1:])) for i in range(320, 380)]
    rows += [(i * 10 + 1000, " ".join(words(f"rare{i}x"))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows)
    assert [k for k, r in got.items() if r.near_edited == 0] == []
    assert len({got[i].fingerprint for i in range(200, 320)}) == 1
    assert got[1000].near_next == 0


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    for job in (exact_dedup.group_copies, exact_dedup.drop_copies, ngram_join.similar_groups, ngram_join.drop_similar,
                repeated_passages.remove_repeats, fingerprints.compare_with_edits):
        assert job(none).count() == 0
