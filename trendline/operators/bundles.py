"""Topics that groups tend to list together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_bundles(directory: DataFrame, *, share: float = 0.05, least_topics: int = 3) -> DataFrame:
    """``topics, groups``: sets of topics that at least ``share`` of all groups list together.

    Only groups with ``least_topics`` topics or more are counted.  A set is left out if the
    same groups also have a further topic in common, so every bundle is as large as it can be.
    Spark grows the sets from prefix trees, one for each of the frequent topics.
    """
    names = F.transform("topics", lambda t: F.lower(t["topic_name"]))
    lists = directory.select(F.array_distinct(F.filter(names, lambda t: t != F.lit(""))).alias("items")).where(
        F.size("items") >= least_topics)
    frequent = FPGrowth(itemsCol="items", minSupport=share).fit(lists).freqItemsets
    sets = frequent.where(F.size("items") >= least_topics).select(F.array_sort("items").alias("topics"), F.col("freq").alias("groups"))
    smaller = sets.where(F.size("topics") > least_topics).select("groups", F.explode("topics").alias("one"), "topics").select(
        F.array_remove("topics", F.col("one")).alias("topics"), "groups")
    return sets.join(smaller, ["topics", "groups"], "left_anti")
