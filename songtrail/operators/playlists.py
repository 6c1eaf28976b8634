"""Playlist track lists per feed and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songtrail.functions.tracks import TRACK_URI_PREFIX


def build_playlists(posts_kept: DataFrame, post_tracks: DataFrame, feeds: DataFrame) -> DataFrame:
    """Ordered, distinct track links of each feed and day.

    ``posts_kept`` holds the kept listing rows with ``rank``; each track is
    placed by the best rank among the posts that matched it, then by id.
    Only one row per (dt, sub, track) goes into the sorted list, so the list
    grows with the feed's distinct tracks, never with its posts.
    """
    matched = post_tracks.where(F.col("track_id").isNotNull()).select("dt", "sub", "post_id", "track_id")
    ranked = matched.join(posts_kept.select("dt", "sub", F.col("id").alias("post_id"), "rank"), ["dt", "sub", "post_id"])
    best = ranked.groupBy("dt", "sub", "track_id").agg(F.min("rank").alias("rank"))
    lists = best.groupBy("dt", "sub").agg(F.sort_array(F.collect_list(F.struct("rank", "track_id"))).alias("items"))
    meta = feeds.select("sub", "playlist", "uri").dropDuplicates(["sub"])
    return lists.join(meta, "sub").select(
        "dt",
        "sub",
        "playlist",
        "uri",
        F.transform("items", lambda x: F.concat(F.lit(TRACK_URI_PREFIX), x["track_id"])).alias("uris"),
    )


def playlist_changes(lists: DataFrame) -> DataFrame:
    """Links added to and removed from each feed's playlist since its last list, in the order of the lists.

    ``lists`` is what ``build_playlists`` gives.  A day without a list leaves the
    playlist as it was, so the last list can be older than a day.
    """
    last = F.lag("uris").over(Window.partitionBy("sub").orderBy("dt"))
    before = F.coalesce(last, F.array().cast("array<string>"))
    changes = lists.withColumn("before", before)
    return changes.select(
        "dt",
        "sub",
        "playlist",
        "uri",
        F.array_except("uris", "before").alias("added"),
        F.array_except("before", "uris").alias("removed"),
    )
