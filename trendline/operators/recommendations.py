"""Recommend groups that are near those a member goes to and share topics with them."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.operators.archive import LATEST_VERSIONS_SQL, merge_rsvp_versions

EARTH_KM = 6371.0
BLOCK = 4096  # groups, or sets of groups, that one task compares at a time

# Reference statement of group_recommendations (DuckDB dialect) over rsvp_archive and group_directory.
GROUP_RECOMMENDATIONS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
goes AS (
  SELECT DISTINCT member.member_id AS member_id, "group".group_id AS group_id FROM latest
  WHERE response = 'yes' AND member.member_id IS NOT NULL AND "group".group_id IS NOT NULL
),
topics AS (
  SELECT DISTINCT group_id, lower(t.topic_name) AS topic FROM group_directory, unnest(topics) AS u(t) WHERE t.topic_name != ''
),
places AS (
  SELECT group_id, radians(lat) AS lat, radians(lon) AS lon FROM group_directory
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
),
near AS (
  SELECT a.group_id AS own, b.group_id AS other FROM places a, places b
  WHERE 2 * {EARTH_KM} * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
    + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 25
),
scores AS (
  SELECT member_id, other AS group_id, count(*) AS score
  FROM goes JOIN near ON own = goes.group_id JOIN topics a ON a.group_id = own JOIN topics b ON b.group_id = other AND a.topic = b.topic
  WHERE NOT EXISTS (FROM goes g WHERE g.member_id = goes.member_id AND g.group_id = other)
  GROUP BY ALL
)
SELECT member_id, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, group_id)::BIGINT AS rank, group_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 5
"""


def _on_sphere(lat: Column, lon: Column) -> Column:
    """A place in kilometres from the earth's centre along three axes."""
    lat, lon = F.radians(lat), F.radians(lon)
    return F.array(EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat))


def _km(lat_a: float, lon_a: float, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """Distance along the sphere from one place to others, all given in radians."""
    half = np.sin((lat_a - lat_b) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.minimum(1, np.sqrt(half)))


def _best_of_block(groups: pd.DataFrame, sets: pd.DataFrame, n: int, within_km: float) -> pd.DataFrame:
    """The ``n`` best groups of one block for each set of groups; equal scores go by ``group_id``."""
    offered = groups[groups["offered"]].sort_values("group_id")
    ids, lat, lon = offered["group_id"].to_numpy(), np.radians(offered["lat"].to_numpy()), np.radians(offered["lon"].to_numpy())
    at, with_topic = {group: k for k, group in enumerate(ids.tolist())}, defaultdict(list)
    for k, topics in enumerate(offered["topics"]):
        for topic in topics:
            with_topic[topic].append(k)
    with_topic = {topic: np.array(places) for topic, places in with_topic.items()}
    own = {row.group_id: row for row in groups[~groups["offered"]].itertuples()}

    @lru_cache(maxsize=1024)
    def shared(group: int) -> np.ndarray:
        """How many topics a group shares with each group of the block that is near it."""
        counts = np.zeros(len(ids), dtype=np.int64)
        for topic in own[group].topics:
            if topic in with_topic:
                counts[with_topic[topic]] += 1
        return counts * (_km(np.radians(own[group].lat), np.radians(own[group].lon), lat, lon) <= within_km)

    found = []
    for cube, near in zip(sets["cube"], sets["near"]) if len(ids) else ():
        goes = near.tolist()
        scores = sum(map(shared, goes[1:]), shared(goes[0]).copy())
        scores[[at[group] for group in goes if group in at]] = 0
        order = scores * len(ids) + np.arange(len(ids))[::-1]  # one number for the score and then the lowest id
        for best in np.partition(order, max(len(ids) - n, 0))[-n:].tolist():
            if best >= len(ids):
                found.append((cube, near, ids[len(ids) - 1 - best % len(ids)], best // len(ids)))
    return pd.DataFrame(found, columns=["cube", "near", "group_id", "score"])


def placed_groups(directory: DataFrame, *, within_km: float = 25.0) -> DataFrame:
    """``group_id, lat, lon, topics, cube, around`` of groups with a place and topics.

    Space is cut into cubes of ``within_km``, which treats the poles and the date line like
    any other place.  Groups that are near lie in the same cube or in neighbouring ones;
    ``around`` lists those of them that hold groups.
    """
    topics = F.array_distinct(F.filter(F.transform("topics", lambda t: F.lower(t["topic_name"])), lambda t: t != ""))
    cube = F.transform(_on_sphere(F.col("lat"), F.col("lon")), lambda x: F.floor(x / within_km))
    placed = directory.where("group_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)").select(
        "group_id", "lat", "lon", topics.alias("topics"), cube.alias("cube")).where("size(topics) > 0")
    steps = F.array(*[F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    cubes = placed.select("cube").distinct()
    around = (cubes.select(F.col("cube").alias("from"), F.explode(steps).alias("step"))
              .select("from", F.zip_with("from", "step", lambda a, b: a + b).alias("cube")).hint("merge").join(cubes, "cube")
              .groupBy(F.col("from").alias("cube")).agg(F.collect_list("cube").alias("around")))
    return placed.join(around.hint("merge"), "cube")


def similar_groups_nearby(sets: DataFrame, placed: DataFrame, *, n: int = 5, within_km: float = 25.0) -> DataFrame:
    """``cube, near, best``: for each set of groups ``near`` a cube, the ``n`` groups in the cube most like them.

    A group's score adds up the topics it shares with each group of the set at most
    ``within_km`` away.  ``best`` holds ``(minus, group_id)`` in order, ``minus`` being the
    negative score.  A cube's groups and sets meet in blocks of bounded size, and only the best
    of each block leave it, so pairs of groups are never rows, however many groups a city has.
    """
    sizes = (placed.groupBy("cube").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).hint("merge")
             .join(sets.groupBy("cube").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")), "cube")).hint("merge")
    every_block, every_part = (F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(name) - 1)) for name in ("blocks", "parts"))
    dealt = sets.join(sizes, "cube").withColumn("part", F.pmod(F.xxhash64("near"), "parts"))
    offered = placed.join(sizes, "cube").select(
        "cube", F.pmod(F.xxhash64("group_id"), "blocks").alias("block"), every_part.alias("part"),
        "group_id", "lat", "lon", "topics", F.lit(True).alias("offered"))
    own = dealt.select("cube", "blocks", "part", F.explode("near").alias("group_id")).distinct().hint("merge").join(
        placed.select("group_id", "lat", "lon", "topics"), "group_id").select(
        "cube", every_block.alias("block"), "part", "group_id", "lat", "lon", "topics", F.lit(False).alias("offered"))
    key = ["cube", "block", "part"]
    found = offered.unionByName(own).groupBy(*key).cogroup(
        dealt.select("cube", every_block.alias("block"), "part", "near").groupBy(*key)).applyInPandas(
        lambda groups, some: _best_of_block(groups, some, n, within_km), "cube array<bigint>, near array<bigint>, group_id bigint, score bigint")
    return found.groupBy("cube", "near").agg(_first(F.collect_list(F.struct((-F.col("score")).alias("minus"), "group_id")), n).alias("best"))


def _first(found: Column, n: int) -> Column:
    return F.slice(F.sort_array(found), 1, n)


def group_recommendations(archive: DataFrame, directory: DataFrame, *, n: int = 5, within_km: float = 25.0) -> DataFrame:
    """``member_id, rank, group_id, score``: up to ``n`` further groups for every member.

    A group's score adds up the topics it shares with each group nearby that the member
    said yes to.  Members who go to the same groups in an area get the same advice there, so
    it is worked out once for each set of groups and not for each of a popular group's members.
    """
    latest = merge_rsvp_versions(archive.select("rsvp_id", "mtime", "response", "member.member_id", "group.group_id"))
    placed = placed_groups(directory, within_km=within_km)
    members = (latest.where("response = 'yes' AND member_id IS NOT NULL AND group_id IS NOT NULL").select("member_id", "group_id")
               .join(placed.select("group_id", "around").hint("merge"), "group_id")
               .select("member_id", "group_id", F.explode("around").alias("cube"))
               .groupBy("member_id", "cube").agg(F.sort_array(F.collect_set("group_id")).alias("near")))
    best = similar_groups_nearby(members.select("cube", "near").distinct(), placed, n=n, within_km=within_km)
    return (members.join(best.hint("merge"), ["cube", "near"])
            .groupBy("member_id").agg(_first(F.flatten(F.collect_list("best")), n).alias("best"))
            .select("member_id", F.posexplode("best").alias("place", "group"))
            .select("member_id", (F.col("place") + 1).cast("bigint").alias("rank"), "group.group_id", (-F.col("group.minus")).alias("score")))
