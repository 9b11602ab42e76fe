"""From feed lines to topic mentions.

A *mention* is one topic of one RSVP document, weighted by the people behind
the RSVP (the member plus guests) and tagged with the group's place:

    line_id, arrival_ts, topic, weight, country, state, city

Every transformation here is a stateless projection or generator, so it runs
the same on a batch DataFrame and on a stream, and it never shuffles.  Each
line is parsed exactly once; all fields are read from that one VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions import rsvp_json as J
from trendline.session import configure

MENTION_COLUMNS = ["line_id", "arrival_ts", "topic", "weight", "country", "state", "city"]

_PLACE_PATHS = {
    "country": "$.group.group_country",
    "state": "$.group.group_state",
    "city": "$.group.group_city",
}


def with_document(lines: DataFrame, *keep: str) -> DataFrame:
    """``lines`` reduced to ``keep`` plus ``doc``, the parsed VARIANT (NULL if malformed).

    The parse, the costliest expression of every job, runs in a one-row
    generator.  Catalyst neither pushes a filter on its result below a generator
    nor merges projections across it, so every line is parsed once however the
    fields are used afterwards.  Only the cheap check of the end marker stands
    above it.
    """
    configure(lines.sparkSession)
    parsed = F.struct(J.parse_wrapped(F.col("value")).alias("wrapped"))
    return lines.select(*keep, F.inline(F.array(parsed))).select(*keep, J.document_of(F.col("wrapped")).alias("doc"))


def weight_of(doc: Column) -> Column:
    """Member plus guests as BIGINT; guests default to 0, negatives are kept."""
    return F.coalesce(J.whole_int32_at(doc, "$.guests"), F.lit(0)).cast("bigint") + F.lit(1)


def place_of(doc: Column, part: str) -> Column:
    """Lower-cased group country, state or city; "" when absent or not text."""
    return F.lower(F.coalesce(J.text_at(doc, _PLACE_PATHS[part]), F.lit("")))


def topic_of(element: Column) -> Column:
    """Lower-cased topic name of a topic element; "" when it has none."""
    return F.lower(F.coalesce(J.topic_name(element), F.lit("")))


def extract_rsvp_fields(lines: DataFrame) -> DataFrame:
    """Typed fields of every line, with no defaults applied.

    ``parsed`` tells strict JSON from malformed text.  For documents that are
    not objects every other field is NULL.  ``topic_names`` keeps one entry per
    element of ``group.group_topics`` (NULL where the element has no text
    name) and is NULL when that path is not an array.
    """
    docs = with_document(lines, "line_id")
    doc = F.col("doc")
    obj = J.is_object(doc)

    def if_object(col: Column) -> Column:
        return F.when(obj, col)

    return docs.select(
        "line_id",
        doc.isNotNull().alias("parsed"),
        if_object(J.whole_int32_at(doc, "$.guests")).alias("guests"),
        if_object(J.text_at(doc, _PLACE_PATHS["country"])).alias("country"),
        if_object(J.text_at(doc, _PLACE_PATHS["state"])).alias("state"),
        if_object(J.text_at(doc, _PLACE_PATHS["city"])).alias("city"),
        if_object(F.transform(J.topic_elements(doc), J.topic_name)).alias("topic_names"),
    )


def attendee_weight(lines: DataFrame) -> DataFrame:
    """People behind each line: guests + 1, and 0 for lines that are not JSON."""
    docs = with_document(lines, "line_id")
    doc = F.col("doc")
    return docs.select(
        "line_id",
        F.when(doc.isNull(), F.lit(0).cast("bigint")).otherwise(weight_of(doc)).alias("weight"),
    )


def normalize_case(lines: DataFrame) -> DataFrame:
    """Lower-cased group place of every line holding a JSON object; nothing trimmed."""
    docs = with_document(lines, "line_id")
    doc = F.col("doc")
    return docs.where(J.is_object(doc)).select(
        "line_id", *[place_of(doc, part).alias(part) for part in ("country", "state", "city")])


def explode_topics(lines: DataFrame) -> DataFrame:
    """One row per element of ``group.group_topics``: ``line_id, position, topic``."""
    docs = with_document(lines, "line_id")
    names = F.transform(J.topic_elements(F.col("doc")), topic_of)
    return docs.select("line_id", F.posexplode(names).alias("position", "topic"))


def sentinel_row(*more: Column) -> Column:
    """The mention an unparseable line stands for: empty topic and place, weight 0."""
    empty = F.lit("")
    return F.struct(
        empty.alias("topic"), F.lit(0).cast("bigint").alias("weight"),
        empty.alias("country"), empty.alias("state"), empty.alias("city"), *more)


def malformed_sentinel(lines: DataFrame) -> DataFrame:
    """One sentinel mention per line that is not strict JSON (blank lines included)."""
    docs = with_document(lines, "line_id", "arrival_ts")
    return docs.where(F.col("doc").isNull()).select(
        "line_id", "arrival_ts", F.inline(F.array(sentinel_row())))


def topic_mentions(lines: DataFrame, *, event_time: bool = False,
                   carry: tuple[str, ...] = (), numbered: bool = False) -> DataFrame:
    """Feed lines to mentions (the core of every leaderboard).

    * malformed line -> one sentinel mention (topic "", weight 0, place "")
    * valid JSON without an object or a topic array -> no mention
    * otherwise one mention per topic element, repeats kept, nameless ones as ""

    With ``event_time=True`` a column ``mtime`` (BIGINT epoch ms, the
    document's own modification time when it is a JSON integer) is added.
    Columns named in ``carry`` are passed through from the line.  ``numbered`` adds
    ``position``, which is 0 for exactly one mention of every line that has any.

    Per-line fields are computed once, beside the list of topic names; the
    generator then pairs each name with them.  Because every mention column
    comes out of the generator, filters on place stay above it and cannot
    drag the JSON parse into a second operator.
    """
    keep = ["line_id", "arrival_ts", *carry]
    docs = with_document(lines, *keep)
    doc = F.col("doc")
    extra = [J.integer_at(doc, "$.mtime").alias("mtime")] if event_time else []
    per_line = docs.select(
        *keep, *extra,
        doc.isNull().alias("malformed"),
        weight_of(doc).alias("weight"),
        *[place_of(doc, part).alias(part) for part in ("country", "state", "city")],
        F.transform(J.topic_elements(doc), topic_of).alias("names"),
    )
    pair = F.transform(
        "names",
        lambda name, i: F.struct(
            name.alias("topic"), F.col("weight").alias("weight"),
            F.col("country").alias("country"), F.col("state").alias("state"),
            F.col("city").alias("city"), *([i.alias("position")] if numbered else [])),
    )
    sentinel = sentinel_row(*([F.lit(0).alias("position")] if numbered else []))
    rows = F.when(F.col("malformed"), F.array(sentinel)).otherwise(pair)
    cols = keep + (["mtime"] if event_time else [])
    return per_line.select(*cols, F.inline(rows))
