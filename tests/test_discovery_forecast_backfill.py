"""Discovery, forecasts, day-to-day reports and the repair of missing track rows on hand-made rows."""

import datetime
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from songtrail import schemas
from songtrail.operators import discovery, forecast, playlists, reports
from songtrail.sources.feeds import expand_feeds, scan_config

DAY = datetime.date(2024, 1, 1)


def day(n):
    return DAY + datetime.timedelta(days=n)


def test_playlist_changes_skip_days_without_a_list(spark):
    rows = [(day(0), "x", ["a", "b"]), (day(1), "x", ["b", "a"]), (day(4), "x", ["c", "b", "d"]), (day(4), "y", ["a"])]
    lists = spark.createDataFrame(rows, "dt date, sub string, uris array<string>").withColumns({"playlist": F.lit("p"), "uri": F.lit("u")})
    got = {(r.dt, r.sub): (r.added, r.removed) for r in playlists.playlist_changes(lists).collect()}
    assert got == {(day(0), "x"): (["a", "b"], []), (day(1), "x"): ([], []), (day(4), "x"): (["c", "d"], ["a"]), (day(4), "y"): (["a"], [])}


def test_rank_stability_with_gaps_ties_and_repeats(spark):
    def listing(n, sub, post, rank, hour=1, score=5):
        row = {"id": post, "title": "t", "score": score, "upvote_ratio": 0.5, "sub": sub, "dt": day(n), "rank": rank, "fetched_at": datetime.datetime(2024, 2, 1, hour)}
        return tuple(row[f.name] for f in schemas.LISTINGS.fields)

    rows = [
        listing(0, "x", "a", 1), listing(0, "x", "a", 1), listing(0, "x", "b", 1), listing(0, "x", "c", 3),
        listing(1, "x", "a", 9), listing(1, "x", "a", 1, hour=2), listing(1, "x", "b", 2),  # the later fetch counts
        listing(3, "x", "a", 1),  # no listing on the day before
        listing(0, "X", "a", 1),
    ]
    got = {r["sub"]: tuple(r)[1:] for r in reports.feed_rank_stability(spark.createDataFrame(rows, schemas.LISTINGS)).collect()}
    assert got == {"x": (3, 2, 1, pytest.approx(1 / 3)), "X": (0, 0, 0, None)}


def test_release_days_are_real_dates(spark):
    rows = [("a", "2024-02-29", "day"), ("a", "2024-02-29", "day"), ("b", "2023-02-29", "day"), ("c", "2024-02", "month"), ("d", "0000", "year"), ("e", None, None), ("f", "2024-02", "day")]
    albums = spark.createDataFrame(rows, "id string, release_date string, release_date_precision string")
    assert reports.release_days(albums).collect() == [("a", datetime.date(2024, 2, 29))]


def test_posts_before_the_release_are_ignored(spark):
    rows = [("p0", day(0), "x", None), ("p1", day(4), "x", "t1"), ("p2", day(6), "x", "t1"), ("p3", day(8), "y", "t1"), ("p4", day(2), "y", "t2")]
    history = spark.createDataFrame(rows, "post_id string, _meta_dt date, subreddit string, track_id string").withColumns(
        {"is_found": F.col("track_id").isNotNull(), "album_id": F.col("track_id"), "track_name": F.lit("n"), "artist_name": F.lit("a")}
    )
    albums = spark.createDataFrame([("t1", "2024-01-06", "day"), ("t2", "2023-12-31", "day")], "id string, release_date string, release_date_precision string")
    got = reports.new_release_report(history, albums).collect()
    assert got == [("t1", "n", "a", day(5), day(6), 1, 2, 2)]


@pytest.mark.parametrize("cell", [2000, 10])
def test_similar_tracks_equal_brute_force(spark, monkeypatch, cell):
    """With cells of ten, a track searches a part of them; blocks of eight split every cell."""
    monkeypatch.setattr(discovery, "CELL", cell)
    if cell == 10:
        monkeypatch.setattr(discovery, "BLOCK", 8)
        monkeypatch.setattr(discovery, "PROBES", 12)
    rng = np.random.default_rng(4)
    x = rng.random((300, 9)).round(2)
    x[:, 3] = 0.5  # no spread
    x[7] = x[8] = x[9]
    rows = [(f"t{k:03d}", *map(float, row), 1000) for k, row in enumerate(x)]
    rows += [rows[0], ("odd1", float("nan"), *[0.5] * 8, 1), ("odd2", None, *[0.5] * 8, 1), ("odd3", float("inf"), *[0.5] * 8, 1), ("elsewhere", *[0.5] * 9, 1)]
    features = spark.createDataFrame(rows, "id string, " + ", ".join(f"{m} double" for m in schemas.MEASURES) + ", duration_ms bigint")
    catalog = features.select("id").where("id != 'elsewhere'")
    shared = spark.createDataFrame([(f"t{k:03d}",) for k in range(0, 300, 5)] + [("odd1",)], "track_id string")
    got = {}
    for r in discovery.similar_tracks(shared, catalog, features).orderBy("track_id", "position").collect():
        got.setdefault(r.track_id, []).append((r.similar_id, r.distance))
    z = np.delete(x, 3, axis=1)
    z = (z - z.mean(axis=0)) / z.std(axis=0)
    others = [k for k in range(300) if k % 5]
    hits = 0
    assert sorted(got) == [f"t{k:03d}" for k in range(0, 300, 5)]
    for k in range(0, 300, 5):
        true = sorted((float(np.sqrt(((z[k] - z[j]) ** 2).sum())).__round__(9), f"t{j:03d}") for j in others)
        distance = {name: d for d, name in true}
        mine = got[f"t{k:03d}"]
        assert len(mine) == 10 and all(d == pytest.approx(distance[name]) for name, d in mine)
        hits += len({name for _, name in true[:10]} & {name for name, _ in mine})
    assert hits == 600 if cell == 2000 else hits >= 570


def test_forecasts_beat_todays_score_and_ignore_later_days(spark, tmp_dir):
    rng = np.random.default_rng(5)
    rows = []
    for post in range(400):
        start, base = int(rng.integers(0, 200)), float(rng.lognormal(3, 1))
        rows += [(f"p{post}", day(start + k), int(base * (k + 1) * rng.uniform(0.8, 1.2))) for k in range(5)]
    history = spark.createDataFrame(rows, "post_id string, _meta_dt date, score bigint")
    got = forecast.forecast_scores(history, os.path.join(tmp_dir, "model")).toPandas()
    level = lambda v: np.log1p(np.maximum(v.astype(float), 0))
    judged = got[got.next_score.notna()]
    error = lambda column: np.abs(level(judged[column]) - level(judged.next_score)).mean()
    assert got.predicted.notna().all() and error("predicted") < 0.75 * error("score")
    last = max(r[1] for r in rows)
    cut = last - datetime.timedelta(days=20)
    model = PipelineModel.load(os.path.join(tmp_dir, "model"))
    earlier = forecast.predict_scores(forecast.score_features(history.where(F.col("_meta_dt") <= F.lit(cut))), model)
    before = {(r.post_id, r._meta_dt): r.predicted for r in earlier.collect()}
    same = [(before[post, dt], p) for post, dt, p in zip(got.post_id, got["_meta_dt"], got.predicted, strict=True) if dt <= cut]
    assert same and all(a == pytest.approx(b) for a, b in same)


def test_forecast_without_a_past(spark, tmp_dir):
    history = spark.createDataFrame([("p", day(0), -3), ("p", day(1), 4)], "post_id string, _meta_dt date, score bigint")
    assert sorted(r.predicted for r in forecast.forecast_scores(history, tmp_dir).collect()) == [-3.0, 4.0]


def test_json_configuration(spark, tmp_dir):
    path = os.path.join(tmp_dir, "config.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write('{\n "post_count": 7,\n "playlists": [\n {"sub": "0451", "playlist": "p", "uri": "u", "post_count": 3},\n {"sub": "y"}]\n}')
    assert sorted(expand_feeds(scan_config(spark, path)).select("sub", "post_count").collect()) == [("0451", 7), ("y", 7)]
