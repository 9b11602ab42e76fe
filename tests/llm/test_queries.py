"""The jobs over a small folder of tables, and the corpus pipeline stage by stage, against plain-Python rules."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_dedup import bag, similar, texts, without_repeats
from trendline.llm import queries

KEY = "q7Zr2LmX9vKt4WbN8sHd5JfP3cGy6TaE"  # made up for the test


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def fold(key, parts):
    return zlib.crc32(str(key).encode()) % parts


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two languages with junk, copies, near copies, keys, nulls and a row that comes twice."""
    draw = np.random.default_rng(6)
    words = [[a + b for a in first for b in second] for first, second in (
        (["ka", "lo", "mi", "ru", "te"], ["ban", "dor", "fil", "gus", "hem"]), (["sch", "pfl", "ung", "eit"], ["äu", "ße", "ich", "ölz", "unk"]))]
    out = []
    for i in range(160):
        text = draw.choice(words[i % 2], 90).tolist()
        out.append((i, " ".join(f"{w}###" if i % 8 > 5 else w for w in text), ["aa", "bb"][i % 2]))
    out += [(200 + i, out[0][1], "aa") for i in range(4)]
    out += [(210 + i, out[1][1].replace(" ", f" new{i} ", 1), "bb") for i in range(4)]
    out += [(220, None, None), (221, "", "aa"), (222, out[2][1] + " again", "aa"), (222, out[2][1] + " again", "aa"),
            (223, f"{out[4][1]} password = {KEY} {out[10][1]} {KEY}x", "aa"), (224, "SPDX-License-Identifier: MIT\n" + out[3][1], "bb")]
    return out


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 <= 5), 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_copies_and_similar_documents(spark, tables, rows):
    plain = [(i, t) for i, t, _ in rows]
    groups = defaultdict(list)
    for key, text in plain:
        groups[text or ""].append(key)
    assert bag(queries.exact_copies(spark, tables)) == Counter(
        (k, max(groups[t or ""]), len(groups[t or ""]), k == max(groups[t or ""]), sha(t)) for k, t in plain)
    assert bag(queries.similar_documents(spark, tables)) == similar(plain, 4, 85)
    assert bag(queries.repeated_passages_removed(spark, tables)) == Counter(
        {(k, n, gone, sha(left)): count for (k, n, gone, left), count in without_repeats(plain, 35).items()})
    prints = {r.doc_id: r for r in queries.document_fingerprints(spark, tables).collect()}
    assert {k: r.n_chars for k, r in prints.items()} == {k: len(t or "") for k, t in plain}
    assert len({prints[k].fingerprint for k in (0, 200, 201, 202, 203)}) == 1


def test_folds_and_held_out_accuracy(spark, tables, rows):
    scores = queries.quality_scores(spark, tables).collect()
    assert len(scores) == len(rows)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) for r in scores)
    assert all(r.predicted == (r.doc_id % 8 <= 5) for r in scores if r.held_out and r.doc_id < 160)
    known = {i: lang for i, _, lang in rows}
    guesses = queries.languages(spark, tables).collect()
    assert all(r.held_out == (fold(r.doc_id, 4) == 2) for r in guesses)
    assert all(r.lang_pred == known[r.doc_id] for r in guesses if r.held_out and r.doc_id < 220)
    assert {r.doc_id: r.lang_pred for r in guesses}[220] == "und"


def whole_ids(pieces):
    """Token ids of each document, put together from its pieces."""
    parts = defaultdict(list)
    for r in pieces:
        parts[r.doc_id].append((r.start, r.ids))
    return {k: np.frombuffer(b"".join(x for _, x in sorted(p)), "<u4").tolist() for k, p in parts.items()}


def test_tokens(spark, tables, rows, tokenizers):
    assert Counter((r.doc_id, r.decoded_sha256) for r in queries.sentence_pieces(spark, tables, tokenizers).collect()) == Counter(
        (k, sha(t)) for k, t, _ in rows)
    packed = queries.packed_sequences(spark, tables, tokenizers).collect()
    library = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    sizes = {k: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for k, t, _ in rows}
    assert all(r.doc_tokens == sizes[r.doc_id] for r in packed)
    assert sum(r.length for r in packed) == sum(sizes[k] for k, _, _ in rows)


def test_pipeline_stage_by_stage(spark, tables, tokenizers):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        results.append(docs)
    first = spark.read.parquet(f"{tables}/documents.parquet")
    good, single, unlike, masked, packed = results
    assert all(r.schema == first.schema for r in results[:4])
    assert not bag(good) - bag(first) and not [t for _, t in texts(good) if "###" in (t or "")]
    assert {i for i in range(160) if i % 8 <= 5} <= {k for k, _ in texts(good)}
    assert Counter(t or "" for _, t in texts(single)) == Counter({t or "" for _, t in texts(good)})
    assert sorted(k for k, _ in texts(unlike)) == sorted({part for _, _, part in similar(texts(single), 5, 80)})
    before, after = dict(texts(unlike)), {r.doc_id: r for r in masked.collect()}
    assert KEY in before[223] and KEY not in after[223].text and after[223].text.count("[secret]") == 2
    assert all(r.text == before[k] for k, r in after.items() if k != 223) and len(after) == len(before)
    assert all(r.n_chars == len(r.text) for r in after.values() if r.text is not None)
    library = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    assert whole_ids(packed.collect()) == {
        k: library.encode(r.text or "", add_special_tokens=False).ids + [1] for k, r in after.items()}
