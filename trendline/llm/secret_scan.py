"""Secret scans: three fixed rules, and character Markov models for secrets that no rule names.

The rules find values assigned to a name such as ``password``, cloud access keys and
long hexadecimal strings.  Beyond them, every long run of token characters is scored
by two first-order Markov models over characters, one of random strings and one of
ordinary identifiers.  A run that has a letter and a high enough log-likelihood ratio per
character is reported as ``random``.  All of it runs as SQL expressions on the row's own text.

Spans count code points; the end is exclusive.  Null text counts as empty and has no
spans.  Repeated rows are scanned each on their own, and an empty table gives an
empty result.  Other columns stay; one with the name of the result is replaced.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.sampling import in_sample

# The kinds of spans in the order in which ties at one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""((?:(?i)password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
# A run of these characters is matched whole or not at all, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LEAST_TOKEN = 20
TOKEN = rf"[A-Za-z0-9+/_=-]{{{LEAST_TOKEN},}}"
WORD = r"[A-Za-z0-9+/_=-]{6,}"
# What keys are usually written in: letters and digits, base 64 in both forms, and base 32.
ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
             string.ascii_letters + string.digits + "-_", string.ascii_uppercase + "234567")

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_CODES = 128


def _spans(text: Column, pattern: str, kind: int, keep=None, value_group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` whose value passes ``keep``.

    The text between matches and the matches themselves alternate, so running
    lengths give every match its place.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        good = part["hit"].isNotNull() & (keep(part["value"]) if keep else F.lit(True))
        one = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def rule_spans(text: Column) -> Column:
    """Spans of the three rules by start, then kind."""
    return F.array_sort(F.concat(
        _spans(text, ASSIGN, 0, lambda value: F.char_length(value) >= 8, 2),
        _spans(text, ACCESS, 1), _spans(text, HEX, 2)))


@dataclass(frozen=True)
class MarkovRatio:
    """``log P(next | char)`` of random strings less that of identifiers, by both ASCII codes."""

    weights: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean log-likelihood ratio per character pair; higher is more like a random string."""
        table = F.split(F.lit(",".join(f"{w:.3f}" for w in self.weights)), ",").cast("array<float>")
        codes = F.transform(F.split(token, ""), F.ascii)

        def step(state: Column, code: Column) -> Column:
            at = state["last"] * _CODES + code + 1
            gain = F.when(state["last"] < 0, F.lit(0.0)).otherwise(F.element_at(table, at).cast("double"))
            return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

        total = F.aggregate(codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), step, lambda s: s["sum"])
        return total / F.greatest(F.char_length(token) - 1, F.lit(1))


def fit_markov(samples: DataFrame, *, smoothing: float = 10.0) -> MarkovRatio:
    """Learn both models from ``sample STRING, secret BOOLEAN``.

    Only pair counts leave the executors, at most two for each pair of ASCII
    characters.  After each character, ``smoothing`` further ones are taken to be spread
    like all second characters of the class.  So a pair that was never seen is still
    judged by its second character, and without samples every token scores 0.
    """
    codes = F.filter(F.transform(F.split("sample", ""), F.ascii), lambda c: (c > 0) & (c < _CODES))
    pairs = (samples.where("sample IS NOT NULL AND secret IS NOT NULL").select("secret", codes.alias("a"))
             .where(F.size("a") > 1)
             .select("secret", F.explode(F.arrays_zip(F.expr("slice(a, 1, size(a) - 1)").alias("a"),
                                                      F.expr("slice(a, 2, size(a) - 1)").alias("b"))).alias("p"))
             .groupBy("secret", "p.a", "p.b").count().collect())
    alphabet = [c for c in range(_CODES) if chr(c).isalnum() or chr(c) in "+/_=-"]
    logs = {}
    for secret in (True, False):
        seen = {(r.a, r.b): r["count"] for r in pairs if r.secret == secret}
        often = {b: 1 + sum(seen.get((a, b), 0) for a in alphabet) for b in alphabet}
        for a in alphabet:
            total = sum(seen.get((a, b), 0) for b in alphabet) + smoothing
            for b in alphabet:
                logs[secret, a, b] = math.log((seen.get((a, b), 0) + smoothing * often[b] / sum(often.values())) / total)
    return MarkovRatio(tuple(logs[True, a, b] - logs[False, a, b] if (True, a, b) in logs else 0.0
                             for a in range(_CODES) for b in range(_CODES)))


def random_keys(spark: SparkSession, *, per_alphabet: int = 500, length: int = 40, seed: int = 0) -> DataFrame:
    """``sample, secret``: made-up keys in the alphabets of ``ALPHABETS``, the same ones for each seed."""
    letters = F.element_at(F.array(*map(F.lit, ALPHABETS)), F.col("alphabet") + 1)
    keys = spark.range(per_alphabet * len(ALPHABETS)).select("id", (F.col("id") % len(ALPHABETS)).cast("int").alias("alphabet"))
    signs = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.substring(
        letters, F.pmod(F.xxhash64(F.lit(seed), "id", i), F.char_length(letters)).cast("int") + 1, F.lit(1)))
    return keys.select(F.array_join(signs, "").alias("sample"), F.lit(True).alias("secret"))


def labelled_samples(docs: DataFrame, *, key: str = "doc_id", text: str = "text", max_documents: int = 20_000) -> DataFrame:
    """``sample, secret``: ``random_keys``, what the rules find in about ``max_documents`` rows, and their other words.

    Only words too short for the models to judge count, as longer ones may be secrets.
    The words of a text are joined as those of names, paths and constants are, so that these
    look ordinary.  The rows are chosen by a hash of ``key``, so any run over the same table
    learns the same models, and a text that repeats counts as often as it comes up.
    """
    rows = docs.where(in_sample(max_documents, docs.count(), key)).select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    secrets = F.concat(F.filter(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), lambda v: F.char_length(v) >= 8),
                       F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
                       F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    joint = F.element_at(F.array(*map(F.lit, ("_", "-", "/", ""))), F.pmod(F.xxhash64("text"), F.lit(4)).cast("int") + 1)
    words = F.filter(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), lambda w: F.char_length(w) < LEAST_TOKEN)
    words = F.call_function("array_join", words, joint)
    words = F.when(F.pmod(F.xxhash64("text"), F.lit(5)) == 0, F.upper(words)).otherwise(words)
    return rows.select(F.explode(secrets).alias("sample"), F.lit(True).alias("secret")).union(
        rows.select(words.alias("sample"), F.lit(False).alias("secret"))).union(random_keys(docs.sparkSession))


def secret_spans(text: Column, model: MarkovRatio, *, least_ratio: float = 0.7) -> Column:
    """Spans of the rules and of other random-looking tokens that no rule's span touches."""
    both = F.struct(rule_spans(text).alias("rules"),
                    _spans(text, TOKEN, 3, lambda token: token.rlike("[A-Za-z]") & (model.score(token) >= least_ratio)).alias("likely"))

    def merge(s: Column) -> Column:
        apart = F.filter(s["likely"], lambda x: ~F.exists(
            s["rules"], lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
        return F.array_sort(F.concat(s["rules"], apart))

    return F.transform(F.array(both), merge)[0]  # a lambda's argument is computed once


def find_secrets(docs: DataFrame, model: MarkovRatio, *, text: str = "text", into: str = "spans",
                 least_ratio: float = 0.7) -> DataFrame:
    """``docs`` with ``into``: an array of ``start, kind, end``, where kind is a place in ``KINDS``."""
    return docs.withColumn(into, secret_spans(F.coalesce(F.col(text), F.lit("")), model, least_ratio=least_ratio))


def mask_secrets(docs: DataFrame, model: MarkovRatio, *, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; other text, and null text, stays as it is."""

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    spans = secret_spans(F.coalesce(F.col(text), F.lit("")), model)
    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.char_length(F.col(text)))))
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), done))


def labelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
