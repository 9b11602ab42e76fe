"""Archive reports against their SQL statements, run by DuckDB over the same parquet."""

import os
from collections import Counter

import duckdb
import pytest

from trendline.operators import archive as AR
from trendline.operators import members as MB
from trendline.operators import recommendations as RC


@pytest.mark.parametrize("which", ["odd_tables", "small_tables"])
@pytest.mark.parametrize("job,sql,tables", [
    (AR.attendance_by_event, AR.ATTENDANCE_BY_EVENT_SQL, ["rsvp_archive"]),
    (AR.archive_trending_topics, AR.ARCHIVE_TRENDING_TOPICS_SQL, ["rsvp_archive"]),
    (MB.double_booked_members, MB.DOUBLE_BOOKED_MEMBERS_SQL, ["rsvp_archive"]),
    (RC.group_recommendations, RC.GROUP_RECOMMENDATIONS_SQL, ["rsvp_archive", "group_directory"]),
])
def test_archive_reports_match_sql(spark, request, which, job, sql, tables):
    paths = [os.path.join(request.getfixturevalue(which), f"{name}.parquet") for name in tables]
    con = duckdb.connect()
    for name, path in zip(tables, paths):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    want = Counter(tuple(r) for r in con.execute(sql).fetchall())
    got = Counter(tuple(r) for r in job(*map(spark.read.parquet, paths)).collect())
    assert got == want
