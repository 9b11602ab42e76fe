"""Session settings the jobs rely on, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# JSON documents may repeat a key; the last value wins, as in common JSON readers.
JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Set the SQL options that strict JSON typing needs.

    Must run before plans that parse feed lines are built: the parser reads
    the option when the expression is analysed.
    """
    for key, value in JSON_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or the SparkContext
    checkpoint folder).  Only a local-mode session without one gets a private
    temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    found = tempfile.mkdtemp(prefix="trendline-")
    sc.setCheckpointDir(found)
    spark.conf.set("spark.checkpoint.dir", found)
    return found


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one run of a job; Spark makes it on the first write."""
    base = shared_dir(spark)
    return base.rstrip("/") + f"/trendline-work/{name}-{uuid.uuid4().hex[:12]}"
