"""Streamed alerts on members who go back on an answer.

Spark keeps the last answer of every member to every event as state, and drops it once it
is too old to matter.  Members' answers are dealt into a fixed number of shares, and Python
sees the new answers of one share at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trendline.functions import rsvp_json as J
from trendline.operators.mentions import with_document
from trendline.streaming.jobs import _start_single, set_trigger

_ALERT = "member_id long, event_id string, line_id long, response string, previous_line_id long, previous_response string, after_ms long"
_LAST = ("member_id array<long>, event_id array<string>, line_id array<long>, arrival_us array<long>, mtime array<long>, "
         "response array<string>")
_ANSWER = ("member_id", "event_id", "line_id", "arrival_us", "mtime", "response")
# A call to Python costs milliseconds, however few answers it gets, so calls must not grow with the feed.  Fewer shares
# would make small batches rewrite more of the state.  Checkpoints depend on this number.
SHARES = 4096


def _alerts(batches: Iterable[pd.DataFrame], state: GroupState, within_us: int) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    lasts = {row[:2]: row[2:] for row in zip(*(state.getOption or ()))}
    found = []
    answers = pd.concat(batches).sort_values("line_id")
    for member, event, *row in zip(*(answers[name].tolist() for name in _ANSWER)):
        last = lasts.get((member, event))
        if last and row[1] - last[1] < within_us:
            if row[2] <= last[2]:
                continue  # delivered again, or overtaken by a newer answer
            if row[3] != last[3]:
                found.append((member, event, row[0], row[3], last[0], last[3], (row[1] - last[1]) // 1000))
        lasts[member, event] = row
    watermark_ms = state.getCurrentWatermarkMs()
    kept = [(*key, *last) for key, last in lasts.items() if last[1] + within_us > watermark_ms * 1000]
    if kept:
        state.update(tuple(map(list, zip(*kept))))
        state.setTimeoutTimestamp(max((max(last[3] for last in kept) + within_us) // 1000, watermark_ms) + 1)
    elif state.exists:
        state.remove()
    if found:
        yield pd.DataFrame(found, columns=[column.split()[0] for column in _ALERT.split(", ")])


def changed_answers(lines: DataFrame, *, within_s: int = 86_400) -> DataFrame:
    """Streaming alerts: answers that contradict the member's last one to the same event.

    ``member_id, event_id, line_id, response, previous_line_id, previous_response, after_ms``.
    Lines count in landing order.  An answer whose ``mtime`` isn't newer than the last one's
    is skipped, and an answer is forgotten ``within_s`` after its arrival.  Lines without a
    member, event, response or whole ``mtime`` are left out.  ``lines`` needs a watermark on
    ``arrival_ts``.
    """
    doc = F.col("doc")
    answers = with_document(lines, "line_id", "arrival_ts").select(
        J.integer_at(doc, "$.member.member_id").alias("member_id"), J.text_at(doc, "$.event.event_id").alias("event_id"),
        "line_id", "arrival_ts", F.unix_micros("arrival_ts").alias("arrival_us"), J.integer_at(doc, "$.mtime").alias("mtime"),
        J.text_at(doc, "$.response").alias("response")).dropna()
    dealt = answers.withColumn("share", F.pmod(F.xxhash64("member_id", "event_id"), F.lit(SHARES)))
    return dealt.groupBy("share").applyInPandasWithState(
        lambda key, batches, state: _alerts(batches, state, within_s * 1_000_000),
        _ALERT, _LAST, "append", GroupStateTimeout.EventTimeTimeout)


def start_changed_answers(lines: DataFrame, table: str, checkpoint: str, *, lateness_s: int = 0, within_s: int = 86_400,
                          trigger: str | None = None) -> StreamingQuery:
    """Append the alerts to the table at ``table`` (parquet), each of them once across restarts."""
    alerts = changed_answers(lines.withWatermark("arrival_ts", f"{int(lateness_s)} seconds"), within_s=within_s)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table)
    return _start_single(lines.sparkSession, set_trigger(writer, trigger))
