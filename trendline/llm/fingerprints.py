"""Document fingerprints from terms of middling rarity (I-Match over randomised lexicons).

A term is a lower-cased run of letters and digits.  The lexicon holds the terms
whose share of distinct texts lies in a band: common words say nothing about a text, and
the rarest are often typing errors.  Copies count once, so a text keeps its terms however
often it is copied.  A text's distinct lexicon terms are sorted, cut
down to several random subsets of the lexicon, and each cut is hashed.  Equal texts
have equal fingerprints, and an edit changes only the hashes whose subset holds a
changed term.

Random subsets must be sparse for long texts and dense for short ones, or every hash
or none would change.  So subsets come in levels, each with a quarter of the terms of
the one before, and a text uses the two levels that leave it about one term per hash.

At most (mean distinct terms per text) / (least share) terms can reach the band or lie
above it, whatever the number of documents.  That bounds the lexicon, which is broadcast as
64-bit hashes.

Where less than a third of a text's terms lie in the band, as in a rare language or in a
large group of near copies, other terms of its own fill up that third: first those
rarer than the band, then commoner ones from the band upwards.  The filling shrinks to
nothing as the band's part grows, so a small edit never exchanges all terms at once.  Only
a text without any term is hashed whole.  Null text counts as
empty, and all empty texts share one fingerprint.  A null id counts as the least id.
Rows equal in id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.session import shared_dir

SLOTS = 16
BAND = (0.001, 0.05)
LEAST_PART = 3  # one in so many of a text's terms is used at least
_BROADCAST_ROWS = 1_000_000
_NO_KEY = -(1 << 63)


def term_hashes(text: Column) -> Column:
    """Distinct terms of a text as 64-bit hashes."""
    terms = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.array_distinct(F.transform(terms, lambda t: F.xxhash64(t)))


def _distinct_texts(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """One row per ``hash``; only texts that have copies are shuffled, unless there are very many of them."""
    repeated = copies.where("count > 1").select("hash")
    if repeated.count() > _BROADCAST_ROWS:
        return docs.dropDuplicates(["hash"])
    repeated = F.broadcast(repeated)
    return docs.join(repeated, "hash", "left_anti").unionByName(
        docs.join(repeated, "hash", "left_semi").dropDuplicates(["hash"]))


def fit_lexicon(docs: DataFrame, *, text: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """``term, rank``: hashes of the terms in the band (rank 0) and above it (rank: their distinct texts).

    Terms of one text are never in the band.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    copies = docs.groupBy("hash").count().checkpoint()
    total = copies.count()
    return _distinct_texts(docs, copies).select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count().where(
        F.col("count") >= max(2.0, band[0] * total)).select(
        "term", F.when(F.col("count") <= max(2.0, band[1] * total), F.lit(0)).otherwise(F.col("count")).alias("rank"))


def cut_hashes(terms: Column) -> Column:
    """Hash the sorted distinct ``terms`` of each of the text's random lexicon subsets; empty cuts give none."""
    level = F.floor(F.log(4.0, F.greatest(F.size(terms), F.lit(1)))).cast("int")

    def one_in(at: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), at * 2) - 1

    def kept(terms: Column, at: Column, slot: Column) -> Column:
        return F.filter(terms, lambda t: F.xxhash64(t, slot).bitwiseAND(one_in(at)) == 0)

    def cuts(own: Column, slot: Column) -> Column:  # the sparser subset lies inside the denser one
        return F.transform(F.array(F.struct(own.alias("a"), kept(own, level + 1, slot).alias("b"))), lambda x: F.array(
            F.when(F.size(x["a"]) > 0, F.hash(x["a"], level, slot)),
            F.when(F.size(x["b"]) > 0, F.hash(x["b"], level + 1, slot))))[0]

    def both(slot: Column) -> Column:
        return F.transform(F.array(kept(terms, level, slot)), lambda own: cuts(own, slot))[0]

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), both)))


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes that two fingerprints have in common, from 0 to 1."""
    return F.when(a == b, F.lit(1.0)).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1)))


def _written(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda h: F.lower(F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))))), "-")


def next_documents(docs: DataFrame) -> DataFrame:
    """``key, hash, take`` of each document and ``next_key, next_hash`` of the next by id, the last's being the first.

    ``take`` is a quarter of the text's code points.  Ids are range-partitioned, so
    neighbours meet in one task; only each partition's first id goes to its
    predecessor separately.
    """
    shared_dir(docs.sparkSession)
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    ids = (docs.select("key", "hash", quarter.alias("take")).distinct()
           .repartitionByRange("key", "hash").withColumn("part", F.spark_partition_id()).checkpoint())
    firsts = ids.groupBy("part").agg(F.min(F.struct("key", "hash")).alias("first"))
    around = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(around), F.min("first").over(around)).alias("after"))
    here = F.lead(F.struct("key", "hash")).over(Window.partitionBy("part").orderBy("key", "hash"))
    return ids.withColumn("next", here).join(F.broadcast(firsts), "part").withColumn(
        "next", F.coalesce("next", "after")).select(
        "key", "hash", "take", F.col("next.key").alias("next_key"), F.col("next.hash").alias("next_hash"))


def _edited_texts(own: DataFrame, body: DataFrame, order: DataFrame) -> DataFrame:
    """``key, hash, text, edited`` of the documents in ``own`` and ``order``; the next ones' texts come from ``body``."""
    heads = order.withColumnsRenamed({"key": "to", "hash": "to_hash", "next_key": "key", "next_hash": "hash"}).join(
        body, ["key", "hash"]).select(
        F.col("to").alias("key"), F.col("to_hash").alias("hash"), "take", F.substring("text", F.lit(1), F.col("take")).alias("head"))
    kept = F.substring("text", F.lit(1), F.char_length("text") - F.col("take"))
    return own.join(heads, ["key", "hash"]).select("key", "hash", "text", F.concat(kept, "head").alias("edited"))


def _fingerprints(pairs: DataFrame, lexicon: DataFrame, fill: bool) -> DataFrame:
    """``key, hash, n_chars, edited_sha256, own, edited, sparse`` of each text and its edited copy.

    ``sparse`` tells whether one of both has too few terms in the band; ``fill`` adds others to them.
    """
    pairs = pairs.select("key", "hash", "text", "edited", term_hashes(F.col("text")).alias("terms"),
                         term_hashes(F.col("edited")).alias("edited_terms"))

    def entries(which: int, name: str) -> Column:
        return F.transform(F.col(name), lambda t: F.struct(
            F.lit(which).alias("which"), t.alias("term"), F.lit(0).alias("size"), F.lit(None).cast("string").alias("sha")))

    def whole(which: int, name: str, terms: str) -> Column:  # one entry that needs no lexicon term
        return F.array(F.struct(
            F.lit(which + 2).alias("which"),
            F.when(F.lit(which == 0), F.char_length(name).cast("bigint")).otherwise(F.xxhash64(name)).alias("term"),
            F.size(terms).alias("size"), F.when(F.lit(which == 1), F.sha2(name, 256)).alias("sha")))

    terms = pairs.select("key", "hash", F.inline(F.concat(
        entries(0, "terms"), entries(1, "edited_terms"), whole(0, "text", "terms"), whole(1, "edited", "edited_terms"))))
    known = F.broadcast(lexicon if fill else lexicon.where("rank = 0"))
    terms = terms.join(known, "term", "left")
    if not fill:
        terms = terms.where("rank = 0 OR which > 1")
    ranked = F.struct(F.coalesce("rank", F.lit(1)).alias("rank"), "term") if fill else F.col("term")

    def of(which: int, value: Column) -> Column:
        return F.when(F.col("which") == which, value)

    found = terms.groupBy("key", "hash").agg(
        F.max(of(2, F.col("term"))).alias("n_chars"), F.max("sha").alias("edited_sha256"),
        F.max(of(3, F.col("term"))).alias("edited_hash"),
        F.max(of(2, F.col("size"))).alias("n_own"), F.max(of(3, F.col("size"))).alias("n_edited"),
        F.array_sort(F.collect_set(of(0, ranked))).alias("own"), F.array_sort(F.collect_set(of(1, ranked))).alias("edited"))

    def used(terms: str, n: str) -> Column:
        if not fill:
            return F.col(terms)
        in_band = F.size(F.filter(terms, lambda t: t["rank"] == 0))
        least = F.ceil(F.col(n) / LEAST_PART).cast("int")
        return F.array_sort(F.slice(terms, 1, F.greatest(in_band, least))["term"])

    found = found.withColumns({"own": used("own", "n_own"), "edited": used("edited", "n_edited")})

    def prints(terms: str, text_hash: str) -> Column:
        return F.when(F.size(terms) > 0, cut_hashes(F.col(terms))).otherwise(F.array(F.hash(text_hash)))

    sparse = (F.size("own") * LEAST_PART < F.col("n_own")) | (F.size("edited") * LEAST_PART < F.col("n_edited"))
    return found.select("key", "hash", "n_chars", "edited_sha256", prints("own", "hash").alias("own"),
                        prints("edited", "edited_hash").alias("edited"), sparse.alias("sparse"))


def compare_with_edits(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                       band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprint every text and an edited copy whose last quarter comes from the next document.

    Returns ``key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    body = docs.select(F.coalesce(F.col(key), F.lit(_NO_KEY)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    body = body.select("key", F.xxhash64("text").alias("hash"), "text")
    order = next_documents(body)
    lexicon = fit_lexicon(body, band=band).checkpoint()
    found = _fingerprints(_edited_texts(body, body, order), lexicon, fill=False).checkpoint()
    sparse = found.where("sparse").select("key", "hash")
    n_sparse = sparse.count()
    if n_sparse:
        theirs = order.join(sparse, ["key", "hash"])
        if n_sparse <= _BROADCAST_ROWS:
            sparse, theirs = F.broadcast(sparse), F.broadcast(theirs)
        own = body.join(sparse, ["key", "hash"], "left_semi")
        filled = _fingerprints(_edited_texts(own, body, theirs), lexicon, fill=True)
        found = found.where("NOT sparse").unionByName(filled.checkpoint())
    following = found.select(F.col("key").alias("next_key"), F.col("hash").alias("next_hash"), F.col("own").alias("next"))
    return found.join(order.drop("take"), ["key", "hash"]).join(following, ["next_key", "next_hash"]).select(
        F.nullif("key", F.lit(_NO_KEY)).alias(key), "n_chars", "edited_sha256", _written(F.col("own")).alias("fingerprint"),
        _written(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
