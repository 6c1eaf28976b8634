"""Catalogue payloads, matching, rounding and the batched lookup."""

from pyspark.sql import functions as F

from songtrail.functions import tracks
from songtrail.operators import catalog as cat
from songtrail.operators import lookup

CATALOG = "id string, name string, popularity bigint, album struct<id:string,name:string>, artists array<struct<id:string,name:string>>"
FEATURES = (
    "id string, danceability double, energy double, valence double, tempo double, loudness double, "
    "speechiness double, instrumentalness double, acousticness double, liveness double, duration_ms bigint"
)


def _catalog(spark):
    # made-up payloads covering one, three and comma-named artists, no album and no artists
    return spark.createDataFrame(
        [
            ("t1", "Moon", 50, ("al1", "Album"), [("a", "A")]),
            ("t2", "Moon", 70, None, [("a", "A"), ("b", "B"), ("c", "C")]),
            ("t3", "MOON ", 70, None, [("a", "A"), ("r", "Rex, Jr.")]),
            ("t4", "Lost", 10, None, []),
            ("t4", "Lost", 10, None, []),
        ],
        CATALOG,
    )


def test_flatten_tracks(spark):
    feats = spark.createDataFrame([("t1", 0.1, 0.2, 0.3, float("nan"), -5.0, 0.1, 0.1, 0.1, 0.1, 200500)], FEATURES)
    rows = {r["track_id"]: r for r in cat.flatten_tracks(_catalog(spark), feats).collect()}
    assert len(rows) == 4
    assert rows["t1"]["supporting_artists"] is None and rows["t1"]["tempo"] is None and rows["t1"]["album_name"] == "Album"
    assert rows["t2"]["supporting_artists"] == "B, C" and rows["t2"]["album_id"] is None
    assert rows["t3"]["supporting_artists"] == "Rex, Jr."
    assert rows["t4"]["artist_name"] is None and rows["t2"]["danceability"] is None


def test_best_match_prefers_popularity_then_id(spark):
    best = {(r["track_key"], r["artist_key"]): r for r in cat.best_match(_catalog(spark)).collect()}
    assert best[("moon", "a")]["track_id"] == "t2"
    assert best[("moon", "a")]["candidates"] == 3
    assert ("lost", None) not in best


def test_split_and_round(spark):
    df = spark.createDataFrame([("Rex, Jr., B", 200499.0), (None, 200500.0), ("X", 200999.0), ("Y", 201500.0)], "s string, ms double")
    rows = df.select(tracks.split_supporting("s").alias("a"), tracks.duration_seconds("ms").alias("d")).collect()
    assert rows[0]["a"] == ["Rex", "Jr.", "B"] and rows[1]["a"] is None
    assert [r["d"] for r in rows] == [200, 201, 201, 202]


def test_every_post_survives_enrichment(spark):
    posts = spark.createDataFrame(
        [
            ("2024-01-01", "s", "p1", "A - Moon", "s", 1, 0.5, "A ", " moon"),
            ("2024-01-01", "s", "p2", "A - Moon", "s", 1, 0.5, "a", "MOON"),
            ("2024-01-01", "s", "p3", "chatter", "s", 1, 0.5, None, None),
            ("2024-01-01", "s", "p4", "Z - Q", "s", 1, 0.5, "Z", "Q"),
        ],
        "dt string, sub string, post_id string, title string, subreddit string, score long, upvote_ratio double, artist string, track string",
    ).withColumn("dt", F.col("dt").cast("date"))
    feats = spark.createDataFrame([], FEATURES)
    out = {r["post_id"]: r for r in cat.enrich_tracks(posts, _catalog(spark), feats).collect()}
    assert set(out) == {"p1", "p2", "p3", "p4"}
    assert out["p1"]["track_id"] == out["p2"]["track_id"] == "t2"
    assert out["p1"]["track_popularity"] == 70.0
    assert out["p3"]["track_id"] is None and out["p4"]["track_id"] is None


def test_requests_carry_at_most_fifty_ids(spark):
    ids = spark.range(101).select(F.col("id").cast("string").alias("track_id")).repartition(1)
    sizes = sorted(r["n"] for r in lookup.request_plan(ids).groupBy("request").agg(F.count("*").alias("n")).collect())
    assert sizes == [1, 50, 50]


def test_batched_lookup_calls_fetch_per_request(spark):
    import pandas as pd

    def fetch(batch):
        return pd.DataFrame({"track_id": batch, "n": [len(batch)] * len(batch)})

    ids = spark.range(230).select(F.col("id").cast("string").alias("track_id")).union(
        spark.range(30).select(F.col("id").cast("string").alias("track_id"))
    )
    out = lookup.batched_lookup(ids, fetch, "track_id string, n long").collect()
    assert len(out) == 230 and len({r["track_id"] for r in out}) == 230
    assert max(r["n"] for r in out) <= 50
