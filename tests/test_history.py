"""History load: the four-load scenario, reruns, failures and order independence."""

import datetime as dt
import os

from pyspark.sql import functions as F

from songtrail import schemas
from songtrail.operators import history as hist

D = dt.date(2024, 1, 1)
TRACK_COLS = [(f, "double" if f in schemas.TRACK_TYPES else "string") for f in schemas.TRACK_FIELDS[1:]]


def stage(spark, rows, sub_of=None):
    """Stage rows of made-up posts: (post id, day offset, score)."""
    data = [(p, D + dt.timedelta(days=o), s, (sub_of or {}).get(p, "s1")) for p, o, s in rows]
    posts = spark.createDataFrame(data, "post_id string, dt date, score bigint, sub string").select(
        "dt", "sub", "post_id", F.lit("A - T").alias("title"), F.col("sub").alias("subreddit"), "score",
        F.lit(0.5).alias("upvote_ratio"), F.lit("A ").alias("artist"), F.lit(" T").alias("track"),
    )
    tracks = posts.select(
        "dt", "sub", "post_id",
        *[(F.lit("None") if c == "track_id" else F.lit(None)).cast(t).alias(c) for c, t in TRACK_COLS],
    )
    return hist.stage_records(posts, tracks)


EXPECTED = {
    ("p1", D): (1, False, True),
    ("p1", D + dt.timedelta(days=1)): (10, False, False),
    ("p1", D + dt.timedelta(days=2)): (25, True, False),
    ("p2", D + dt.timedelta(days=1)): (5, True, True),
    ("p3", D + dt.timedelta(days=2)): (7, True, True),
    ("p4", D + dt.timedelta(days=2)): (2, True, True),
}
LOADS = [
    [("p1", 1, 10), ("p2", 1, 5)],
    [("p1", 2, 20), ("p3", 2, 7)],
    [("p1", 0, 1)],
    [("p1", 2, 25), ("p4", 2, 2)],
]


def test_affected_days(spark):
    master = hist.range_load(stage(spark, LOADS[0] + LOADS[1]))
    got = {r["_meta_dt"]: (r["reason"], r["staged_rows"], r["changed_rows"]) for r in hist.affected_days(master, stage(spark, LOADS[2])).collect()}
    assert got == {D: ("staged", 1, 0), D + dt.timedelta(days=1): ("flags", 0, 1)}
