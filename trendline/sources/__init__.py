"""Readers for the feed: the lines table in batch and as a stream."""

from trendline.sources.feed import (
    LINES_SCHEMA,
    read_lines,
    read_table,
    stream_landed_text,
    stream_lines,
)

__all__ = ["LINES_SCHEMA", "read_lines", "read_table", "stream_lines", "stream_landed_text"]
