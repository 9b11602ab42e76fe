import datetime as dt
from collections import Counter

from trendline.sources.feed import LINES_SCHEMA


def lines_frame(spark, values, *, start_s=1_000, step_s=1):
    """A lines DataFrame from raw values, one second apart unless given (time, value) pairs."""
    rows = []
    for i, item in enumerate(values):
        t, value = item if isinstance(item, tuple) else (start_s + i * step_s, item)
        ts = dt.datetime.fromtimestamp(t, dt.timezone.utc)
        rows.append((i + 1, f"file-{i:04d}", ts, value))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def bag(rows):
    return Counter(tuple(r) for r in rows)


def epoch_ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000) // 1000
