"""trendline: trending topics over an RSVP feed, built on Spark DataFrames.

The package turns landed feed lines (one JSON RSVP document per line) into
weighted topic mentions and ranks topics per sliding time window, in batch
replay and in checkpointed Structured Streaming.  Supporting jobs validate and
audit the feed, read the typed RSVP archive, and report on groups, places,
members and topic co-occurrence.

Layout:
  functions/  column expressions (strict JSON typing, time buckets)
  sources/    readers for the lines table and landed feed files
  sinks/      leaderboard sinks (console, text per window, parquet per window)
  operators/  DataFrame -> DataFrame transformations
  plans/      whole jobs composed from operators
  streaming/  checkpointed streaming jobs
"""

__version__ = "0.1.0"
