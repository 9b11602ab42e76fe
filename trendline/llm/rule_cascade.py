"""Quality rules as a short-circuit cascade: the rule that rejects most for its cost is asked first.

Every text is measured once, and a document stays if no rule rejects it.  Most rules read
the measures; some have to go through the text again, which is what the order saves.  On a
sample of the documents each rule is timed, and it is counted which rules reject which
documents.  The first rule is then the one with most rejections per second; the next is
chosen by what the first leaves over, and so on.  The order changes the time taken, never
the result.

All of it runs as SQL expressions on the row's own text.  Null text counts as empty, which
is too short to stay.  Repeated rows are judged each on their own, an empty table gives an
empty result, and other columns are ignored, whatever their names.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.sampling import in_sample

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition in SQL over ``text`` and its measures."""

    name: str
    rejects: str


RULES = (
    Rule("short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("capitals", r"2 * char_length(regexp_replace(text, '[^\\p{Lu}]+', '')) > word_chars"),
    Rule("few letters", r"5 * regexp_count(text, '(?<!\\S)[^\\p{L}\\s]+(?!\\S)') > n_words"),
)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _given(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _repeated(words: Column) -> Column:
    """How many words lie in a window of three that stands in the text at least twice."""
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def places(by_hash: Column) -> Column:
        size = F.size(by_hash)
        none = F.slice(by_hash, F.lit(1), F.lit(0))
        around = F.arrays_zip(by_hash.alias("own"), F.concat(F.array(F.struct(F.lit(None).cast("long").alias("hash"), F.lit(0).alias("place"))),
                              F.slice(by_hash, F.lit(1), size - 1)).alias("before"), F.when(size > 1, F.slice(by_hash, F.lit(2), size)).otherwise(none).alias("after"))
        again = F.filter(around, lambda w: (w["own"]["hash"] == w["before"]["hash"]) | (w["own"]["hash"] == w["after"]["hash"]))
        return F.sort_array(F.transform(again, lambda w: w["own"]["place"]))

    def step(state: Column, place: Column) -> Column:
        return F.struct((state["n"] + F.least(F.lit(3), place - state["last"])).alias("n"), place.alias("last"))

    def count(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        covered = F.aggregate(_given(F.sort_array(numbered), places), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), step,
                              lambda state: state["n"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)

    return _given(windows, count)


def measure(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text`` and the text's measures.

    ``n_words`` and the code points in them (``word_chars``), ``n_symbols``, lines that
    have a word (``n_lines``) and those of them that equal an earlier one (``n_dup_lines``),
    and ``n_repeat_words``, the words in repeated windows of three.
    """
    body = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    text_ = F.col("text")
    lines = F.filter(F.split(text_, "\n"), lambda line: line.rlike(WORD))
    by_words = _given(F.regexp_extract_all(text_, F.lit(WORD), F.lit(0)),
                      lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("again")))
    by_lines = _given(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    # A generator's output is computed once, however often later columns use it.
    found = body.select("key", "text", F.inline(F.array(F.struct(
        by_words.alias("words"), by_lines.alias("lines"), F.char_length(_without(text_, _SPACES)).alias("word_chars"),
        (F.char_length(text_) - F.char_length(_without(text_, SYMBOLS))).alias("n_symbols")))))
    return found.select("key", "text", *(c.cast("long").alias(name) for name, c in {
        "n_words": F.col("words.n"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"), "n_lines": F.col("lines.n"),
        "n_dup_lines": F.col("lines.again"), "n_repeat_words": F.col("words.again")}.items()))


def best_order(costs: list[float], outcomes: list[tuple[tuple[bool, ...], int]]) -> list[int]:
    """Rules by rejections per cost among the documents that the rules before leave over.

    ``outcomes`` counts the documents that were rejected by the same rules.  Rules that
    reject nothing more come last, the cheapest first.
    """
    order, left = [], list(range(len(costs)))
    while left:
        rejected = {i: sum(n for marks, n in outcomes if marks[i]) for i in left}
        best = max(left, key=lambda i: (rejected[i] / costs[i], -costs[i]))
        order.append(best)
        left.remove(best)
        outcomes = [(marks, n) for marks, n in outcomes if not marks[best]]
    return order


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, key: str = "doc_id", text: str = "text",
                  sample_rows: int = 2000) -> list[Rule]:
    """``rules`` in the order of the cascade, judged by about ``sample_rows`` documents, chosen by a hash of the key."""
    sample = measure(docs.where(in_sample(sample_rows, docs.count(), key)), key=key, text=text).persist()

    def seconds(*columns: Column) -> float:
        began = time.perf_counter()
        sample.agg(F.count(F.lit(1)), *columns).collect()
        return time.perf_counter() - began

    try:
        marks = [F.coalesce(F.expr(rule.rejects), F.lit(False)).alias(f"rule{i}") for i, rule in enumerate(rules)]
        outcomes = [(tuple(row)[:-1], row[-1]) for row in sample.groupBy(*marks).count().collect()]
        idle = min(seconds() for _ in range(2))
        costs = [max(min(seconds(F.count_if(mark)) for _ in range(2)) - idle, 1e-3) for mark in marks]
    finally:
        sample.unpersist()
    return [rules[i] for i in best_order(costs, outcomes)]


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, key: str = "doc_id", text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """``key``, the measures of every text, and ``kept``: false where a rule rejects it."""
    measured = measure(docs, key=key, text=text)
    verdict = F.lit(True)
    for rule in reversed(ordered_rules(docs, rules, key=key, text=text, sample_rows=sample_rows)):
        verdict = F.when(F.expr(rule.rejects), False).otherwise(verdict)
    return measured.withColumn("kept", verdict).drop("text").withColumnRenamed("key", key)
