"""Stream the feed's text lines into a typed archive of RSVP versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendline.functions import rsvp_json as J
from trendline.operators.mentions import with_document
from trendline.streaming.jobs import set_trigger

VERSIONS_SCHEMA = ("rsvp_id bigint, mtime bigint, response string, guests int, member_id bigint, event_id string, "
                   "group_id bigint, country string, state string, city string, topic_names array<string>")


def typed_versions(lines: DataFrame) -> DataFrame:
    """Every line's ``value`` and its fields; one without an integer ``rsvp_id`` and ``mtime`` is no version."""
    doc = F.col("doc")
    return with_document(lines, "value").select(
        "value",
        *[J.integer_at(doc, f"$.{name}").alias(name) for name in ("rsvp_id", "mtime")],
        J.text_at(doc, "$.response").alias("response"), J.whole_int32_at(doc, "$.guests").alias("guests"),
        J.integer_at(doc, "$.member.member_id").alias("member_id"), J.text_at(doc, "$.event.event_id").alias("event_id"),
        J.integer_at(doc, "$.group.group_id").alias("group_id"),
        *[J.text_at(doc, f"$.group.group_{part}").alias(part) for part in ("country", "state", "city")],
        F.transform(J.topic_elements(doc), J.topic_name).alias("topic_names"))


def start_archive(lines: DataFrame, archive: str, rejects: str, checkpoint: str, *,
                  trigger: str | None = None) -> StreamingQuery:
    """Append each line either to the table at ``archive`` or, unchanged, to the one at ``rejects``.

    Both tables have a partition per micro-batch.  A batch that is repeated after a
    failure replaces its own partitions, so no line is lost or doubled.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        typed = typed_versions(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        fits = F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull()
        for part, path in ((typed.where(fits).drop("value"), archive), (typed.where(~fits).select("value", "batch_id"), rejects)):
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(path))
        typed.unpersist()

    writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return set_trigger(writer, trigger).start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived versions."""
    return spark.read.schema(VERSIONS_SCHEMA).parquet(archive).drop("batch_id")


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The lines that were set aside."""
    return spark.read.schema("value string").parquet(rejects).drop("batch_id")
