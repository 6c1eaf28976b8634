"""The library of shared tracks, and the genres behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songtrail.operators.reports import found

SOUND = ["danceability", "energy", "valence", "tempo"]


def artist_genres(artists: DataFrame) -> DataFrame:
    """(artist_id, genres): each artist once, with distinct genre names in order and without nulls."""
    genres = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("genres", F.array().cast("array<string>")))))
    return artists.groupBy(F.col("id").alias("artist_id")).agg(F.max(genres).alias("genres"))


def genre_trends(history: DataFrame, artists: DataFrame) -> DataFrame:
    """Posts and share of each genre per community and month.

    A post counts under every genre of its track's first artist.  The share is
    taken of all posts with a track, also those whose artist has no genre.
    """
    month = F.trunc("_meta_dt", "month").cast("date").alias("month")
    posts = found(history).select("subreddit", month, "post_id", "artist_id").distinct()
    totals = posts.groupBy("subreddit", "month").agg(F.count_distinct("post_id").alias("total"))
    genres = posts.join(artist_genres(artists), "artist_id").withColumn("genre", F.explode("genres"))
    counts = genres.groupBy("subreddit", "month", "genre").agg(F.count_distinct("post_id").alias("posts"))
    return counts.join(totals, ["subreddit", "month"]).select(
        "subreddit", "month", "genre", "posts", (F.col("posts") / F.col("total")).alias("share")
    )


def music_library(history: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Every shared track once: its link, release, genres and sound, and when and where it was shared.

    Tracks without album or artist details stay, with a null date or no genres.
    """
    facts = ["track_name", "artist_name", "supporting_artists", "album_name", *SOUND, "track_duration_seconds", "album_id", "artist_id"]
    tracks = found(history).groupBy("track_id").agg(
        F.any_value(F.struct(*facts)).alias("t"),
        F.min("_meta_dt").alias("first_dt"),
        F.max("_meta_dt").alias("last_dt"),
        F.count_distinct("post_id").alias("posts"),
        F.array_sort(F.collect_set("subreddit")).alias("communities"),
    )
    releases = albums.groupBy(F.col("id").alias("album_id")).agg(F.max("release_date").alias("release_date"))
    full = tracks.select("*", "t.*").join(releases, "album_id", "left").join(artist_genres(artists), "artist_id", "left")
    return full.select(
        "track_id",
        F.concat(F.lit("spotify:track:"), "track_id").alias("link"),
        "track_name",
        "artist_name",
        "supporting_artists",
        "album_name",
        "release_date",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        *SOUND,
        "track_duration_seconds",
        "first_dt",
        "last_dt",
        "posts",
        "communities",
    )
