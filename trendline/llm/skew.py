"""Joins whose keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def join_to_groups(rows: DataFrame, groups: DataFrame, on: list[str], spread_by: str, salts: int = SALTS) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per key.

    The rows of a key are dealt over ``salts`` partitions by ``spread_by``, and its
    group is copied to each.  Both sides are shuffled for this join alone, so adaptive
    execution can split what is still too large.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")
    copies = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("salt", salt).join(copies, [*on, "salt"]).drop("salt")
