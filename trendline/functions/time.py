"""Time buckets computed from epoch offsets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated (floor for times before 1970)."""
    return F.floor(F.unix_micros(ts) / MICROS_PER_MS).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned bucket of ``seconds`` holding ``ts``, as TIMESTAMP."""
    size = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / size) * size)


def bucket_end_ms(ms: Column, seconds: int) -> Column:
    """End (epoch ms) of the epoch-aligned bucket of ``seconds`` holding epoch ms ``ms``."""
    size = seconds * 1000
    return ((F.floor(ms / size) + 1) * size).cast("bigint")
