"""Reports over the post history and the listings.

Each takes the history (or listings) as a DataFrame and returns one table.
Counts of distinct posts are grouped in two steps (key + post, then key) so
the partial aggregates stay small even for the hot community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songtrail.functions import titles
from songtrail.operators.feeds import latest_fetch

TOP_TRACKS_PER_MONTH = 10
TOP_ARTISTS = 100
TRENDS_PER_DAY = 10
WEEK = 7


def found(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_found"))


def current_snapshot(history: DataFrame) -> DataFrame:
    """Each post's current row, with the number of rows in its history."""
    w = Window.partitionBy("post_id")
    return (
        history.withColumn("days", F.count("*").over(w))
        .where(F.col("_meta_is_current"))
        .select(
            "post_id",
            "_meta_dt",
            "subreddit",
            "title",
            "score",
            "is_found",
            "track_id",
            "track_name",
            "artist_name",
            F.col("days").cast("bigint").alias("days"),
        )
    )


def daily_feed_quality(history: DataFrame) -> DataFrame:
    """Per community and day: rows, parsed rows, found rows and their rates."""
    g = history.groupBy("_meta_dt", "subreddit").agg(
        F.count("*").alias("posts"),
        F.count_if("is_parsed").alias("parsed"),
        F.count_if("is_found").alias("found"),
    )
    return g.select(
        "_meta_dt",
        "subreddit",
        "posts",
        "parsed",
        "found",
        (F.col("parsed") / F.col("posts")).alias("parse_rate"),
        (F.col("found") / F.col("posts")).alias("found_rate"),
    )


def post_lifetimes(history: DataFrame) -> DataFrame:
    """First and last day of each post, its row count, span and scores."""
    g = history.groupBy("post_id").agg(
        F.min("_meta_dt").alias("first_dt"),
        F.max("_meta_dt").alias("last_dt"),
        F.count("*").alias("days"),
        F.min_by("score", "_meta_dt").alias("first_score"),
        F.max_by("score", "_meta_dt").alias("last_score"),
        F.max("score").alias("max_score"),
    )
    return g.select(
        "post_id",
        "first_dt",
        "last_dt",
        "days",
        (F.datediff("last_dt", "first_dt") + 1).alias("span_days"),
        "first_score",
        "last_score",
        "max_score",
    )


def score_changes(history: DataFrame) -> DataFrame:
    """Score change of each history row against the post's previous row."""
    w = Window.partitionBy("post_id").orderBy("_meta_dt")
    prev_dt = F.lag("_meta_dt").over(w)
    prev_score = F.lag("score").over(w)
    return history.select(
        "post_id",
        "_meta_dt",
        "score",
        prev_dt.alias("prev_dt"),
        (F.col("score") - prev_score).alias("delta"),
        F.datediff(F.col("_meta_dt"), prev_dt).alias("gap_days"),
    )


def top_tracks_monthly(history: DataFrame, top: int = TOP_TRACKS_PER_MONTH) -> DataFrame:
    """The ``top`` tracks of each community and month by distinct posts."""
    rows = found(history).withColumn("month", F.trunc("_meta_dt", "month").cast("date"))
    counts = rows.groupBy("subreddit", "month", "track_id").agg(
        F.count_distinct("post_id").alias("posts"),
        F.min("track_name").alias("track_name"),
        F.min("artist_name").alias("artist_name"),
    )
    # The literal bound lets Spark keep a partial top-k per task before the shuffle.
    w = Window.partitionBy("subreddit", "month").orderBy(F.desc("posts"), F.asc("track_id"))
    ranked = counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= F.lit(top))
    return ranked.select("subreddit", "month", "position", "track_id", "track_name", "artist_name", "posts")


def top_artists(history: DataFrame, top: int = TOP_ARTISTS) -> DataFrame:
    """The ``top`` artists by distinct posts, with their usual name and reach."""
    rows = found(history).where(F.col("artist_id").isNotNull())
    stats = rows.groupBy("artist_id").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("subreddit").alias("communities"),
        F.count_distinct("track_id").alias("tracks"),
    )
    # A global top-k: each task keeps its own best ``top`` rows before the merge.
    best = stats.orderBy(F.desc("posts"), F.asc("artist_id")).limit(top)
    name_counts = rows.join(best.select("artist_id"), "artist_id", "left_semi").groupBy("artist_id", "artist_name").count()
    usual = name_counts.groupBy("artist_id").agg(
        F.min(F.struct((-F.col("count")).alias("n"), F.col("artist_name").alias("name"))).alias("u")
    )
    return best.join(usual, "artist_id", "left").select(
        "artist_id", F.col("u.name").alias("artist_name"), "posts", "communities", "tracks"
    )


def community_audio_profile(history: DataFrame) -> DataFrame:
    """Average audio measures per community, each post counted on its latest row."""
    rows = found(history)
    latest = rows.groupBy("subreddit", "post_id").agg(
        F.max_by(F.struct("danceability", "energy", "valence", "tempo"), "_meta_dt").alias("m")
    )
    return latest.groupBy("subreddit").agg(
        F.count("*").alias("tracks"),
        F.avg("m.danceability").alias("avg_danceability"),
        F.avg("m.energy").alias("avg_energy"),
        F.avg("m.valence").alias("avg_valence"),
        F.avg("m.tempo").alias("avg_tempo"),
    )


def new_tracks_daily(history: DataFrame) -> DataFrame:
    """Each found track's first day, the first community naming it and its posts that day."""
    rows = found(history)
    first = rows.groupBy("track_id").agg(F.min("_meta_dt").alias("first_dt"))
    day = rows.join(first, "track_id").where(F.col("_meta_dt") == F.col("first_dt"))
    return day.groupBy("track_id", "first_dt").agg(
        F.min("subreddit").alias("first_sub"), F.count_distinct("post_id").alias("posts")
    )


def cross_community_tracks(history: DataFrame) -> DataFrame:
    """Tracks named in at least two communities."""
    rows = found(history)
    g = rows.groupBy("track_id").agg(
        F.count_distinct("subreddit").alias("communities"),
        F.sort_array(F.collect_set("subreddit")).alias("subs"),
        F.count_distinct("post_id").alias("posts"),
    )
    return g.where(F.col("communities") >= 2).select("track_id", "communities", "subs", "posts")


def catalogue_gaps(history: DataFrame) -> DataFrame:
    """Parsed but unfound (artist, track) keys with their posts and communities."""
    rows = history.where(
        F.col("parsed_artist").isNotNull() & F.col("parsed_track").isNotNull() & ~F.col("is_found")
    )
    keyed = rows.select(
        titles.match_key("parsed_artist").alias("artist_key"),
        titles.match_key("parsed_track").alias("track_key"),
        "post_id",
        "subreddit",
    )
    return keyed.groupBy("artist_key", "track_key").agg(
        F.count_distinct("post_id").alias("posts"), F.count_distinct("subreddit").alias("communities")
    )


def track_popularity_history(history: DataFrame) -> DataFrame:
    """Each found track's largest recorded popularity and posts per day."""
    return (
        found(history)
        .groupBy("track_id", "_meta_dt")
        .agg(F.max("track_popularity").alias("popularity"), F.count_distinct("post_id").alias("posts"))
    )


def artist_collaborations(history: DataFrame) -> DataFrame:
    """(main artist, guest) pairs with the number of distinct tracks they share."""
    tracks = found(history).groupBy("track_id").agg(
        F.first("artist_name", ignorenulls=False).alias("artist_name"),
        F.first("supporting_artists", ignorenulls=False).alias("supporting_artists"),
    )
    pairs = tracks.select("track_id", "artist_name", F.explode("supporting_artists").alias("guest"))
    return pairs.groupBy("artist_name", "guest").agg(F.count_distinct("track_id").alias("tracks"))


def community_overlap(history: DataFrame) -> DataFrame:
    """Shared tracks and Jaccard similarity of every pair of communities.

    Each track is reduced to the sorted set of communities sharing it, and
    tracks are counted per distinct set before any pair is formed: a set of
    n communities yields its n(n-1)/2 pairs once, weighted by its track
    count, however many tracks or posts carry it.  No join on the track key
    is needed, so a track named in a third of all posts costs one row.
    """
    sets = found(history).select("subreddit", "track_id").distinct()
    sizes = sets.groupBy("subreddit").agg(F.count("*").alias("n"))
    per_track = sets.groupBy("track_id").agg(F.array_sort(F.collect_set("subreddit")).alias("subs"))
    signatures = per_track.where(F.size("subs") > 1).groupBy("subs").agg(F.count("*").alias("tracks"))
    # one community at a time, so no row ever holds all pairs of a long set
    shared = (
        signatures.select("subs", "tracks", F.explode("subs").alias("sub_a"))
        .select("sub_a", "tracks", F.explode(F.filter("subs", lambda b: b > F.col("sub_a"))).alias("sub_b"))
        .groupBy("sub_a", "sub_b")
        .agg(F.sum("tracks").alias("shared"))
    )
    na = sizes.select(F.col("subreddit").alias("sub_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("subreddit").alias("sub_b"), F.col("n").alias("nb"))
    return (
        shared.join(na, "sub_a")
        .join(nb, "sub_b")
        .select(
            "sub_a",
            "sub_b",
            "shared",
            (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
        )
    )


def feed_coverage(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Listed and missing days of each configured feed over the listing range."""
    span = listings.agg((F.datediff(F.max("dt"), F.min("dt")) + 1).alias("total")).first()
    total = int(span["total"] or 0)
    subs = feeds.select("sub").distinct()
    days = listings.join(subs, "sub", "left_semi").select("sub", "dt").distinct()
    per = days.groupBy("sub").agg(F.count("*").alias("days_listed"), F.max("dt").alias("last_dt"))
    listed = F.coalesce("days_listed", F.lit(0)).cast("bigint")
    return subs.join(per, "sub", "left").select(
        "sub",
        listed.alias("days_listed"),
        (F.lit(total) - listed).cast("bigint").alias("days_missing"),
        "last_dt",
    )


def listing_repeats(listings: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats of the listings of each community."""
    per_row = listings.groupBy(*listings.columns).agg(F.count("*").alias("n"))
    return per_row.groupBy("sub").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("*").alias("distinct_rows")
    ).select("sub", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats"))


def title_shape_report(posts: DataFrame, post_tracks: DataFrame) -> DataFrame:
    """Per community: rows, candidate titles, parsed, matchable and found rows."""
    joined = posts.join(post_tracks.select("dt", "sub", "post_id", "track_id"), ["dt", "sub", "post_id"], "left")
    g = joined.groupBy("sub").agg(
        F.count("*").alias("posts"),
        F.count_if(titles.title_gate("title")).alias("candidates"),
        F.count_if(F.col("artist").isNotNull() | F.col("track").isNotNull()).alias("parsed"),
        F.count_if(F.col("artist").isNotNull() & F.col("track").isNotNull()).alias("matchable"),
        F.count_if(F.col("track_id").isNotNull()).alias("found"),
    )
    return g.select("sub", "posts", "candidates", "parsed", "matchable", "found", (F.col("found") / F.col("posts")).alias("found_share"))


def feed_rank_stability(listings: DataFrame) -> DataFrame:
    """How many posts of each community are still listed, and at the same rank, one day later.

    Only rows whose community has any listing on the next day can be judged.
    """
    kept = latest_fetch(listings).select("sub", "dt", "id", "rank")
    listed = kept.select("sub", F.date_sub("dt", 1).alias("dt")).distinct().withColumn("followed", F.lit(True))
    later = Window.partitionBy("sub", "id").orderBy("dt")
    stays = F.coalesce(F.lead("dt").over(later) == F.date_add("dt", 1), F.lit(False))
    rows = kept.withColumns({"stays": stays, "same": stays & (F.lead("rank").over(later) == F.col("rank"))})
    counts = rows.join(listed, ["sub", "dt"], "left").groupBy("sub").agg(
        F.count_if("followed").alias("followed"),
        F.count_if("stays").alias("still_listed"),
        F.count_if("same").alias("same_rank"),
    )
    return counts.withColumn("same_rank_share", F.try_divide("same_rank", "followed"))


def release_days(albums: DataFrame) -> DataFrame:
    """(album_id, release_date) of albums whose release is known to the day and is a real date."""
    exact = (F.col("release_date_precision") == "day") & F.col("release_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
    days = albums.where(exact).select(F.col("id").alias("album_id"), F.col("release_date").try_cast("date").alias("release_date"))
    return days.where("release_date is not null").groupBy("album_id").agg(F.min("release_date").alias("release_date"))


def new_release_report(history: DataFrame, albums: DataFrame) -> DataFrame:
    """Tracks released since the history began that were shared on or after their release day.

    Posts dated before the release are ignored, as they can't have meant it.
    """
    began = history.agg(F.min("_meta_dt").alias("d")).first()["d"]
    released = release_days(albums).where(F.col("release_date") >= F.lit(began).cast("date"))
    shared = found(history).join(released, "album_id").where("_meta_dt >= release_date")
    report = shared.groupBy("track_id", "release_date").agg(
        F.any_value("track_name").alias("track_name"),
        F.any_value("artist_name").alias("artist_name"),
        F.min("_meta_dt").alias("first_dt"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("subreddit").alias("communities"),
    )
    days = F.datediff("first_dt", "release_date").alias("days_to_share")
    return report.select("track_id", "track_name", "artist_name", "release_date", "first_dt", days, "posts", "communities")


def community_engagement(posts: DataFrame, details: DataFrame) -> DataFrame:
    """Posts, comments and distinct authors per community and month.

    The number of comments runs on from day to day, so a post counts with that
    of its latest day in the month that has details.
    """
    known = details.groupBy(F.col("id").alias("post_id"), "dt", "sub").agg(
        F.max("author").alias("author"), F.max("num_comments").alias("num_comments")
    )
    rows = posts.select("post_id", "dt", "sub").join(known, ["post_id", "dt", "sub"], "left")
    commented = F.when(F.col("num_comments").isNotNull(), F.col("dt"))
    by_post = rows.groupBy("sub", F.trunc("dt", "month").cast("date").alias("month"), "post_id").agg(
        F.max_by("num_comments", commented).alias("n"), F.collect_set("author").alias("authors")
    )
    # one row per author of a post, of which the first stands for the post
    written = by_post.select("sub", "month", "n", F.posexplode_outer("authors").alias("place", "author"))
    first = F.coalesce("place", F.lit(0)) == 0
    counts = written.groupBy("sub", "month").agg(
        F.count_if(first).alias("posts"),
        F.coalesce(F.sum(F.when(first, F.col("n"))), F.lit(0)).cast("bigint").alias("comments"),
        F.count(F.when(first, F.col("n"))).alias("detailed"),
        F.count_distinct("author").alias("authors"),
    )
    per_post = F.try_divide("comments", "detailed").alias("comments_per_post")
    return counts.select("sub", "month", "posts", "comments", per_post, "authors")


def trending_tracks(history: DataFrame, top: int = TRENDS_PER_DAY) -> DataFrame:
    """For each day the ``top`` tracks whose shares rose most between the last two weeks.

    A share is a post naming a track, dated on its first day.  It counts as
    recent for seven days and as earlier for the seven after those, so each
    track's daily number of shares is dealt to the fourteen days it bears on.
    Days before the fourteenth have no full week to compare with.
    """
    span = history.agg(F.date_add(F.min("_meta_dt"), 2 * WEEK - 1).alias("first"), F.max("_meta_dt").alias("last")).first()
    shares = found(history).groupBy("track_id", "post_id").agg(F.min("_meta_dt").alias("day"))
    daily = shares.groupBy("track_id", "day").agg(F.count("*").alias("n"))
    offsets = F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("age")
    weeks = (
        daily.select("track_id", "day", "n", offsets)
        .select("track_id", "n", "age", F.date_add("day", F.col("age")).alias("dt"))
        .where(F.col("dt").between(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")))
        .groupBy("dt", "track_id")
        .agg(
            F.sum(F.when(F.col("age") < WEEK, F.col("n")).otherwise(0)).alias("recent"),
            F.sum(F.when(F.col("age") >= WEEK, F.col("n")).otherwise(0)).alias("before"),
        )
        .where("recent > before")
    )
    order = Window.partitionBy("dt").orderBy(F.desc(F.col("recent") - F.col("before")), F.desc("recent"), "track_id")
    best = weeks.withColumn("position", F.row_number().over(order)).where(F.col("position") <= F.lit(top))
    names = found(history).groupBy("track_id").agg(
        F.any_value("track_name").alias("track_name"), F.any_value("artist_name").alias("artist_name")
    )
    return best.join(names, "track_id").select("dt", "position", "track_id", "track_name", "artist_name", "recent", "before")
