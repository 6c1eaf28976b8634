"""Raw-zone TSV: binding by position, bad lines, round trips and partition rewrites."""

import os

from pyspark.sql import functions as F

from songtrail.sources import raw_zone

HEADER = "post_id\ttitle\tsubreddit\tscore\tupvote_ratio\tartist\ttrack"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_landed_post_lines(spark):
    path = "reddit/dt=2024-01-02/sub=007/part-00000.tsv"
    lines = _lines(
        spark,
        [
            (path, 1, HEADER),
            (path, 2, "p1\tNova - Moon\t007\t10\t0.5"),  # five fields: artist and track null
            (path, 3, "p2\t  Spaced - Out  \t007\t4\t0.25\t  Spaced \t Out  \textra"),
            (path, 4, "p3\tShort\t007"),  # three fields: score missing, bad
            (path, 5, "p4\tBad score\t007\tzz\t0.1"),  # non-numeric score, bad
            (path, 6, 'p5\t"x ""y"""\t007\t1\t0.9\t\t'),
            (path, 6, 'p5\t"x ""y"""\t007\t1\t0.9\t\t'),  # a copy of the same line
        ],
    )
    good, bad = raw_zone.load_landed(lines, "posts")
    rows = {r["post_id"]: r for r in good.collect()}
    assert set(rows) == {"p1", "p2", "p5"}
    assert rows["p1"]["artist"] is None and rows["p1"]["track"] is None
    assert rows["p2"]["title"] == "  Spaced - Out  " and rows["p2"]["track"] == " Out  "
    assert rows["p5"]["title"] == 'x "y"' and rows["p5"]["artist"] is None
    assert rows["p1"]["sub"] == "007" and str(rows["p1"]["dt"]) == "2024-01-02"
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5]


def test_write_and_read_round_trip(spark, tmp_dir):
    rows = [
        ("2024-01-01", "0451", "p1", ' lead "quoted"\ttab ', "0451", 3, 0.5, " A ", None),
        ("2024-01-01", "Hot", "p2", "日本 – 語", "Hot", -2, 1.0, None, " T"),
        ("2024-01-02", "Hot", "p3", "x", "Hot", 0, 0.0, "", "y"),
    ]
    df = spark.createDataFrame(rows, "dt string, sub string, post_id string, title string, subreddit string, "
                               "score long, upvote_ratio double, artist string, track string")
    df = df.withColumn("dt", F.col("dt").cast("date")).withColumn("artist", F.nullif("artist", F.lit("")))
    root = os.path.join(tmp_dir, "reddit")
    raw_zone.write_raw_tsv(df, root, "posts")
    back = raw_zone.read_posts(spark, root)
    assert sorted(back.collect()) == sorted(df.collect())
    assert os.path.isdir(os.path.join(root, "dt=2024-01-01", "sub=0451"))


def test_rewrite_replaces_only_its_folder(spark, tmp_dir):
    cols = "dt date, sub string, post_id string, title string, subreddit string, score long, upvote_ratio double, artist string, track string"
    base = spark.createDataFrame(
        [(None, "a", "p1", "t", "a", 1, 0.1, None, None), (None, "b", "p2", "t", "b", 2, 0.2, None, None)], cols
    ).withColumn("dt", F.lit("2024-01-01").cast("date"))
    root = os.path.join(tmp_dir, "reddit")
    raw_zone.write_raw_tsv(base, root, "posts")
    again = base.where(F.col("sub") == "a").withColumn("score", F.lit(9).cast("long"))
    raw_zone.write_raw_tsv(again, root, "posts")
    got = {r["sub"]: r["score"] for r in raw_zone.read_posts(spark, root).collect()}
    assert got == {"a": 9, "b": 2}


def test_expire_only_drops_zones_of_this_run(spark, tmp_dir):
    cols = "sub string, post_id string, title string, subreddit string, score long, upvote_ratio double, artist string, track string"
    df = spark.createDataFrame([("a", "p", "t", "a", 1, 0.1, None, None)], cols)
    root = os.path.join(tmp_dir, "reddit")
    old = df.withColumn("dt", F.lit("2020-01-01").cast("date"))
    new = df.withColumn("dt", F.lit("2024-06-01").cast("date"))
    raw_zone.write_raw_tsv(old.unionByName(new), root, "posts")
    expired = raw_zone.expire_zone(spark, root, "2025-01-01", 730, drop=True)
    assert [e[1] for e in expired] == ["2020-01-01"]
    assert not os.path.exists(os.path.join(root, "dt=2020-01-01", "sub=a"))
    assert os.path.exists(os.path.join(root, "dt=2024-06-01"))


def test_landing_writes_one_file_per_folder(spark, small, tmp_dir):
    from songtrail.operators import feeds as fd
    from songtrail.sources.feeds import expand_feeds
    from songtrail.sources.tables import read_table

    posts = fd.ingest_posts(read_table(spark, small, "listings"), expand_feeds(read_table(spark, small, "feed_config")))
    root = os.path.join(tmp_dir, "posts")
    raw_zone.write_raw_tsv(posts, root, "posts")
    folders = {}
    for dirpath, _, files in os.walk(root):
        data = [f for f in files if f.startswith("part-")]
        if data:
            folders[dirpath] = len(data)
    assert len(folders) == posts.select("dt", "sub").distinct().count()
    assert set(folders.values()) == {1}
