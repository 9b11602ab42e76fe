"""Feed sources.

The feed lands as files.  Each landed line becomes one row of the **lines**
schema: ``line_id, landed_file, arrival_ts, value``.  Batch jobs read the lines
table with a fixed schema (no inference, no full scan for schema); streaming
jobs read the same files incrementally with the file source, in landing order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landed_file", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str, *, partitions: int | None = None) -> DataFrame:
    """The lines table at ``path`` (parquet), read with the fixed lines schema.

    Parsing JSON is the costliest step of every job.  A caller whose table scans as
    fewer splits than the cluster has cores, one large row group say, can ask for
    ``partitions``, at the cost of a shuffle of the raw lines.
    """
    lines = spark.read.schema(LINES_SCHEMA).parquet(path)
    return lines.repartition(partitions, "line_id") if partitions else lines


def stream_lines(spark: SparkSession, path: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed parquet files with the lines schema, as a stream.

    The file source takes files in modification-time order; with
    ``max_files_per_trigger=1`` every landed file is its own micro-batch.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_landed_text(spark: SparkSession, path: str, *,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw newline-delimited feed files as a stream of lines.

    For feeds landed as plain text: ``landed_file`` is the file's path and
    ``arrival_ts`` its modification time, so every line of a file shares one
    arrival time.  Blank lines are kept.  ``line_id`` is null: plain text
    carries no landing sequence.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.load(path)
    meta: Column = F.col("_metadata")
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        meta.getField("file_path").alias("landed_file"),
        meta.getField("file_modification_time").alias("arrival_ts"),
        F.col("value"),
    )
