"""One job per operator over the ``documents`` table: ``job(spark, tables_dir) -> DataFrame``.

Jobs that need a tokenizer file take the folder that holds it as an argument, which
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm import (exact_dedup, fingerprints, language_id, licences, ngram_join, packing, piece_codec, quality,
                           repeated_passages, rule_cascade, secret_scan)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A document's part of ``parts``, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def sentence_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every text as pieces with a tenth of the merges dropped, and the hash of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    encoded = piece_codec.encode(table(spark, tables_dir, "documents"), model, dropout=0.1, seed=1)
    return piece_codec.decode(encoded, model).select(
        "doc_id", F.greatest(F.size("pieces"), F.lit(0)).cast("bigint").alias("n_pieces"), "pieces",
        F.sha2("text", 256).alias("decoded_sha256"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences whose notices each document carries."""
    return licences.find_licences(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return ngram_join.similar_groups(table(spark, tables_dir, "documents"), size=4, percent=85)


def quality_scores(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy edited in its last quarter, and how alike they are."""
    return fingerprints.compare_with_edits(table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the rules' spans, and all spans with the model's."""
    docs = table(spark, tables_dir, "documents")
    model = secret_scan.fit_markov(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs.select("doc_id", "text"), model)
    by_rule = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.labelled(by_rule), 256).alias("base_sha256"),
                        secret_scan.labelled(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of up to 2048 tokens."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that also stand elsewhere."""
    return repeated_passages.remove_repeats(table(spark, tables_dir, "documents"), length=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.fit_languages(docs.where(_fold(4) != 2))
    return language_id.predict_language(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical text and the one of each that stays."""
    return exact_dedup.group_copies(table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether it is too short or repetitive, and whether it passes all quality rules."""
    judged = rule_cascade.judge(table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")
