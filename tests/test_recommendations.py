"""Recommended groups where many groups share one place."""

import random

import duckdb
import pytest

from tests.helpers import bag
from trendline.operators import recommendations as RC


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    """Made-up groups in a few suburbs up to 60 km apart, and members who go to some of them."""
    draw = random.Random(3)
    topics = [f"Topic {k}" for k in range(12)]
    groups = [(k, 48.0 + 0.1 * draw.randrange(4), 11.0 + 0.2 * draw.randrange(4) if k % 17 else None,
               [(None, draw.choice([t, t.upper(), "", None])) for t in draw.sample(topics, draw.randrange(6))]) for k in range(120)]
    visits = [(k, 1, draw.choice(["yes", "yes", "no"]), (draw.randrange(60),), (draw.randrange(125),)) for k in range(300)]
    base = tmp_path_factory.mktemp("city")
    spark.createDataFrame(groups, "group_id long, lat double, lon double, topics array<struct<urlkey string, topic_name string>>").write.parquet(f"{base}/directory")
    spark.createDataFrame(visits, "rsvp_id long, mtime long, response string, member struct<member_id long>, `group` struct<group_id long>").write.parquet(f"{base}/archive")
    return base


def test_groups_compared_in_blocks_give_the_same_advice(spark, city, monkeypatch):
    monkeypatch.setattr(RC, "BLOCK", 7)
    con = duckdb.connect()
    for name, folder in (("rsvp_archive", "archive"), ("group_directory", "directory")):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{city}/{folder}/*.parquet')")
    want = con.execute(RC.GROUP_RECOMMENDATIONS_SQL).fetchall()
    got = RC.group_recommendations(spark.read.parquet(f"{city}/archive"), spark.read.parquet(f"{city}/directory")).collect()
    assert bag(got) == bag(want) and len(want) > 100


def test_no_table_is_gathered_to_be_broadcast(spark, city, capsys):
    """Groups are listed under every cube around them, so a directory that looks small can outgrow one machine."""
    RC.group_recommendations(spark.read.parquet(f"{city}/archive"), spark.read.parquet(f"{city}/directory")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
