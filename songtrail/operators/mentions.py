"""Catalogue songs that a title spells out anywhere, as in 'Track by Artist'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songtrail.functions import tracks
from songtrail.operators import catalog as cat


def words(text: Column | str) -> Column:
    """Lower-case runs of letters, marks and numbers."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def word_runs(of: Column, most: int) -> Column:
    """Every unbroken run of at most ``most`` words, with its first place and length."""
    size = F.size(of)
    starting = lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(most), size - i + 1)),
        lambda n: F.struct(i.alias("start"), n.alias("length"), F.array_join(F.slice(of, i, n), " ").alias("text")),
    )
    return F.when(size > 0, F.flatten(F.transform(F.sequence(F.lit(1), size), starting)))


def named_songs(catalog: DataFrame) -> DataFrame:
    """One track for each pair of song and first artist with equal words: the most popular, then the smallest id."""
    main = tracks.first_artist("artists")["name"]
    named = cat.distinct_payloads(catalog).select(
        "id", "popularity", "name", main.alias("artist_name"), words("name").alias("song"), words(main).alias("artist")
    )
    best = F.min(F.struct((-F.col("popularity")).alias("unpopular"), "id", "name", "artist_name")).alias("best")
    return (
        named.where((F.size("song") > 0) & (F.size("artist") > 0))
        .groupBy(F.array_join("song", " ").alias("song"), F.array_join("artist", " ").alias("artist"))
        .agg(best, F.any_value(F.size("song")).alias("song_words"), F.any_value(F.size("artist")).alias("artist_words"))
    )


def mentioned_songs(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """(title, track_id, track_name, artist_name) of distinct titles that name a song and its first artist.

    Both names must stand in the title as unbroken runs of words that don't
    overlap.  Of several songs the one with the longest name stays, then the
    longest artist, the most popular, the smallest id.  The title's runs are
    first looked up as artists, then the words beside a found artist as songs of
    that artist: both lookups meet one row per key, however common the name.
    Titles and catalogue grow together, so the lookups merge sorted rows and hold
    neither side in memory; a run travels with its title only, which is split anew.
    """
    songs = named_songs(catalog)
    longest = songs.agg(F.max("song_words").alias("song"), F.max("artist_words").alias("artist")).first()
    split = titles.select("title", words("title").alias("words")).where(F.size("words") > 1)
    artists = songs.select("artist").distinct()
    runs = split.select("title", F.explode(word_runs(F.col("words"), longest["artist"] or 1)).alias("run"))
    runs = runs.select("title", F.col("run.start").alias("start"), F.col("run.length").alias("length"), F.col("run.text").alias("artist"))
    with_artist = runs.hint("merge").join(artists, "artist").withColumn("words", words("title"))
    end = F.col("start") + F.col("length")
    before = F.slice("words", F.lit(1), F.col("start") - 1)
    after = F.slice("words", end, F.size("words") - end + 1)
    sides = with_artist.select("title", "artist", F.explode(F.array(before, after)).alias("side"))
    beside = sides.select("title", "artist", F.explode(word_runs(F.col("side"), longest["song"] or 1)["text"]).alias("song"))
    named = beside.hint("merge").join(songs, ["artist", "song"])
    order = F.struct((-F.col("song_words")).alias("song"), (-F.col("artist_words")).alias("artist"), "best")
    return named.groupBy("title").agg(F.min(order)["best"].alias("best")).select(
        "title", F.col("best.id").alias("track_id"), F.col("best.name").alias("track_name"), "best.artist_name"
    )


def recover_missed_songs(enriched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songs named by the titles of posts that were left without a track, and how many posts have each title."""
    missed = enriched.where(F.col("track_id").isNull()).select("title").distinct()
    posts = enriched.groupBy("title").agg(F.count_distinct("post_id").alias("posts"))
    return mentioned_songs(missed, catalog).hint("merge").join(posts, "title")
