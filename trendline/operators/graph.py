"""Connected components, and topic clusters: components of the topic co-occurrence graph.

Components are found by star contraction.  Each round points every node's
larger neighbours, and then its smaller ones, at the smallest neighbour, so a
path shrinks by a constant factor per round and the number of rounds grows with
the logarithm of the graph's size.  Rounds go on until no link changes.  The
links are checkpointed every round to the session's checkpoint folder, so
lineage stays one round deep and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.operators.topics import pair_documents
from trendline.session import shared_dir


def _contract(links: DataFrame) -> DataFrame:
    """One round over ``high, low`` links (high > low): both star steps, without repeats."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = both.join(least, "node").where(F.col("other") > F.col("node")).select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    moved = large.join(least, "high").where(F.col("low") != F.col("least")).select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node reachable from each node of ``src, dst`` edges.

    Direction, repeats and the order of the edges don't matter.  An edge with a
    null end is ignored; a node whose only edge leads to itself is its own label.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("src IS NOT NULL AND dst IS NOT NULL").select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct()
    links = links.checkpoint()
    alone = links.where("high = low").select(F.col("high").alias("node"), F.col("low").alias("label"))
    links = links.where("high != low")
    before, now = None, _state(links)
    while now != before:
        links = _contract(links).checkpoint()
        before, now = now, _state(links)
    stars = links.toDF("node", "label")
    roots = stars.select(F.col("label").alias("node"), "label")
    return stars.union(roots).union(alone).groupBy("node").agg(F.min("label").alias("label"))


def topic_clusters(lines: DataFrame, *, min_documents: int = 100) -> DataFrame:
    """``topic, cluster, cluster_size`` for every topic with at least one link."""
    links = pair_documents(lines, by_day=False).where(
        F.col("documents") >= F.lit(min_documents)).select(
        F.col("topic_a").alias("src"), F.col("topic_b").alias("dst"))
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("topic"), F.col("label").alias("cluster"), "cluster_size")
