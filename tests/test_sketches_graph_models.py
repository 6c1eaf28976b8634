"""Approximate reports against exact counts, components against union-find, models against brute force."""

import numpy as np
from pyspark.sql import functions as F

from songtrail.operators import graph, mentions, sketches
from songtrail.plans import runs


def test_heavy_hitters_among_many_rare_tracks(spark):
    # made-up history: one track holds a third of the rows, two hundred are frequent, most are rare
    n = F.col("id")
    track = F.when(n % 3 == 0, "hot").when(n % 3 == 1, F.concat(F.lit("f"), n % 200)).otherwise(F.concat(F.lit("r"), n))
    history = spark.range(0, 600_000, 1, 7).select(track.alias("track_id"), F.lit(True).alias("is_found"))
    exact = {r["track_id"]: r["count"] for r in history.groupBy("track_id").count().where("count > 600").collect()}
    got = {r["track_id"]: r["rows_est"] for r in sketches.approx_top_tracks(history).collect()}
    assert len(exact) == 201 and set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 60 for k in got)
    assert sketches.approx_top_tracks(history.where("not is_found")).collect() == []


def test_heavy_hitters_on_history(spark, small):
    h = runs.history(spark, small)
    found = h.where("is_found")
    total = found.count()
    exact = {r["track_id"]: r["n"] for r in found.groupBy("track_id").agg(F.count("*").alias("n")).collect()}
    got = {r["track_id"]: r["rows_est"] for r in sketches.approx_top_tracks(h).collect()}
    assert {k for k, n in exact.items() if n > 0.001 * total} <= set(got)
    assert not {k for k, n in exact.items() if n < 0.0005 * total} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.0001 * total + 1e-9 for k in got)


def test_quantiles_within_rank_error(spark, small):
    posts = runs.ingest_posts(spark, small)
    got = {r["sub"]: r for r in sketches.approx_score_quantiles(posts).collect()}
    scores = {}
    for r in posts.select("sub", "score").collect():
        scores.setdefault(r["sub"], []).append(r["score"])
    for sub, values in scores.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[sub][col]
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (sub, col)


def test_distinct_artists_estimate(spark, small):
    h = runs.history(spark, small)
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_artists(h).collect()}
    rows = h.where("is_found AND artist_id IS NOT NULL").withColumn("m", F.trunc("_meta_dt", "month").cast("date"))
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy("subreddit", "m").agg(F.count_distinct("artist_id")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_components_match_union_find(spark):
    # made-up catalogue: two chains and a loner
    rows = [
        ("t1", "x", 1, None, [("a", "A"), ("b", "B")]),
        ("t2", "x", 1, None, [("c", "C"), ("b", "B")]),
        ("t3", "x", 1, None, [("d", "D"), ("e", "E"), ("f", "F")]),
        ("t4", "x", 1, None, [("g", "G")]),
        ("t5", "x", 1, None, []),
        ("t6", "x", 1, None, [("f", "F"), ("h", "H")]),
    ]
    cat = spark.createDataFrame(rows, "id string, name string, popularity bigint, album struct<id:string,name:string>, artists array<struct<id:string,name:string>>")
    got = {r["artist_id"]: (r["cluster"], r["size"]) for r in graph.artist_clusters(cat).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for *_, artists in rows:
        ids = [a[0] for a in artists]
        for i in ids:
            find(i)
        for i in ids[1:]:
            ra, rb = find(ids[0]), find(i)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_learned_rule_knows_titles_with_an_en_dash(spark, data_dir):
    scored = runs.song_post_classifier(spark, f"{data_dir}/sf0.01").where("split = 'test' and title like '%\u2013%' and label = 1")
    found = scored.agg(F.count("*").alias("n"), F.avg("prediction").alias("learned"), F.avg("rule").alias("rule")).first()
    assert found["n"] >= 10 and found["learned"] > 0.8 > found["rule"]


def test_songs_in_titles_are_looked_up_without_broadcasts(spark, capsys):
    # made-up title and song; titles and catalogue both grow, so neither may be gathered in one place
    songs = spark.createDataFrame(
        [("t1", "Moon", 40, [("a", "Nova")])], "id string, name string, popularity bigint, artists array<struct<id:string,name:string>>"
    )
    posts = spark.createDataFrame([("Moon by Nova", "p1", None)], "title string, post_id string, track_id string")
    found = mentions.recover_missed_songs(posts, songs)
    assert [(r.title, r.track_id, r.posts) for r in found.collect()] == [("Moon by Nova", "t1", 1)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
