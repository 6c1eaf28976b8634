"""Staging and the post history: keys, first and latest flags, the upsert.

The history is a periodic snapshot keyed by (post_id, _meta_dt).  A load
replaces the staged keys, appends the staged rows and recomputes both flags
over every row of each staged post, on any date.  Loading days one by one in
any order gives the same history as one range load over the same days, so
the batch jobs use set-based range loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songtrail import schemas
from songtrail.functions import tracks

KEY = ["post_id", "_meta_dt"]


def slice_dates(df: DataFrame, start, end, column: str = "dt") -> DataFrame:
    """Rows with ``column`` between ``start`` and ``end``, both inclusive; a bound of None is open."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end).cast("date"))
    return df


def stage_columns(joined: DataFrame) -> DataFrame:
    """The 30 history columns from posts left-joined with their track rows."""
    track_id = tracks.found_track_id("track_id")
    cols = {
        "post_id": F.col("post_id"),
        "subreddit": F.col("sub"),
        "title": F.col("title"),
        "score": F.col("score").cast("bigint"),
        "upvote_ratio": F.col("upvote_ratio").cast("double"),
        "parsed_track": F.col("track"),
        "parsed_artist": F.col("artist"),
        "is_parsed": F.coalesce(F.col("track"), F.col("artist")).isNotNull(),
        "is_found": track_id.isNotNull(),
        "track_id": track_id,
        "track_name": F.col("track_name"),
        "track_popularity": tracks.round_half_away("track_popularity"),
        "album_id": F.col("album_id"),
        "album_name": F.col("album_name"),
        "artist_id": F.col("artist_id"),
        "artist_name": F.col("artist_name"),
        "supporting_artists": tracks.split_supporting("supporting_artists"),
        **{m: F.col(m).cast("double") for m in schemas.MEASURES},
        "track_duration_seconds": tracks.duration_seconds("duration_ms"),
        "_meta_dt": F.col("dt"),
        "_meta_is_current": F.lit(False),
        "_meta_is_original": F.lit(False),
    }
    return joined.select(*[cols[c].alias(c) for c in schemas.STAGE_ORDER])


TRACK_SIDE = ["dt", "sub", "post_id"] + schemas.TRACK_FIELDS[1:]


def stage_records(posts: DataFrame, post_tracks: DataFrame, start=None, end=None) -> DataFrame:
    """Posts of a date slice left-joined to their track rows, both flags false.

    The date range reaches both scans, so only the slice's partitions are read.
    A repeated key stays repeated; the load rejects it.
    """
    p = slice_dates(posts, start, end)
    t = slice_dates(post_tracks.select(*TRACK_SIDE), start, end)
    return stage_columns(p.join(t, ["dt", "sub", "post_id"], "left"))


def required_nulls(df: DataFrame, columns) -> DataFrame:
    """One row with the null count of each required column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def failed_days(stage: DataFrame) -> DataFrame:
    """Days a load rejects: a repeated (post_id, _meta_dt) or a null required column.

    One row per failed day with the reasons found.
    """
    dup = (
        stage.groupBy(*KEY)
        .count()
        .where(F.col("count") > 1)
        .select("_meta_dt", F.lit("duplicate_key").alias("reason"))
    )
    missing = F.lit(False)
    for c in schemas.MASTER_REQUIRED:
        missing = missing | F.col(c).isNull()
    nulls = stage.where(missing).select(
        F.coalesce(F.col("_meta_dt"), F.lit(None).cast("date")).alias("_meta_dt"),
        F.lit("null_required").alias("reason"),
    )
    return (
        dup.unionByName(nulls)
        .groupBy("_meta_dt")
        .agg(F.sort_array(F.collect_set("reason")).alias("reasons"))
    )


def good_stage(stage: DataFrame, bad_days: DataFrame) -> DataFrame:
    """Stage rows of days that did not fail."""
    return stage.join(bad_days.select("_meta_dt").where(F.col("_meta_dt").isNotNull()), "_meta_dt", "left_anti")


def to_master(stage: DataFrame) -> DataFrame:
    """Stage rows in history form: a null supporting list is stored as empty."""
    return stage.withColumn(
        "supporting_artists",
        F.coalesce(F.col("supporting_artists"), F.array().cast("array<string>")),
    ).select(*schemas.MASTER_ORDER)


def flag_rows(history: DataFrame) -> DataFrame:
    """First and latest flags over each post's whole history.

    With unique keys the flags are the post's min and max day, which costs one
    exchange and one sort instead of two opposite row_number sorts.
    """
    w = Window.partitionBy("post_id")
    return history.withColumn("_meta_is_current", F.col("_meta_dt") == F.max("_meta_dt").over(w)).withColumn(
        "_meta_is_original", F.col("_meta_dt") == F.min("_meta_dt").over(w)
    )


def range_load(stage: DataFrame) -> DataFrame:
    """The history that loading every day of a valid stage into an empty table gives."""
    return flag_rows(to_master(stage)).select(*schemas.MASTER_ORDER)


def flag_history(posts: DataFrame) -> DataFrame:
    """First and latest snapshot of each post over the snapshot, keys taken once."""
    keys = posts.select("post_id", F.col("dt")).distinct()
    w = Window.partitionBy("post_id")
    return keys.select(
        "post_id",
        "dt",
        (F.col("dt") == F.max("dt").over(w)).alias("is_current"),
        (F.col("dt") == F.min("dt").over(w)).alias("is_original"),
    )


def duplicate_stage_keys(posts: DataFrame) -> DataFrame:
    """(post_id, dt) pairs with more than one snapshot row, with their communities."""
    return (
        posts.groupBy("post_id", "dt")
        .agg(F.count("*").alias("rows"), F.sort_array(F.collect_set("sub")).alias("subs"))
        .where(F.col("rows") > 1)
    )


# --- incremental upsert into an existing history ------------------------------------


def post_bounds(master: DataFrame, stage: DataFrame) -> DataFrame:
    """Each staged post's earliest and latest day over history and stage together."""
    ids = stage.select("post_id").distinct()
    old = master.select(*KEY).join(ids, "post_id", "left_semi")
    return (
        old.unionByName(stage.select(*KEY))
        .groupBy("post_id")
        .agg(F.min("_meta_dt").alias("_first"), F.max("_meta_dt").alias("_last"))
    )


def changed_rows(master: DataFrame, stage: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Existing rows of staged posts, off the staged keys, whose flags change."""
    bounds = post_bounds(master, stage) if bounds is None else bounds
    old = (
        master.select(*KEY, "_meta_is_current", "_meta_is_original")
        .join(stage.select(*KEY), KEY, "left_anti")
        .join(bounds, "post_id")
    )
    return old.where(
        ((old["_meta_dt"] == old["_last"]) != old["_meta_is_current"])
        | ((old["_meta_dt"] == old["_first"]) != old["_meta_is_original"])
    )


def affected_days(master: DataFrame, stage: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Days a load rewrites: the staged days, plus days whose flags change."""
    staged = stage.groupBy("_meta_dt").agg(F.count("*").alias("staged_rows"))
    changed = changed_rows(master, stage, bounds).groupBy("_meta_dt").agg(F.count("*").alias("changed_rows"))
    return (
        staged.join(changed, "_meta_dt", "full")
        .select(
            "_meta_dt",
            F.when(F.col("staged_rows").isNotNull(), F.lit("staged")).otherwise(F.lit("flags")).alias("reason"),
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
            F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows"),
        )
    )


def upsert(master_days: DataFrame, stage: DataFrame, bounds: DataFrame) -> DataFrame:
    """Replacement rows for the affected days.

    ``master_days`` holds the history on the affected days only.  Staged keys
    are replaced, staged rows are added, and rows of staged posts get flags
    from ``bounds``; untouched posts keep theirs.
    """
    kept = master_days.join(stage.select(*KEY), KEY, "left_anti")
    merged = kept.unionByName(to_master(stage))
    b = bounds.select("post_id", "_first", "_last")
    joined = merged.join(b, "post_id", "left")
    touched = F.col("_first").isNotNull()
    return joined.select(
        *[
            F.when(touched, F.col("_meta_dt") == F.col("_last")).otherwise(F.col(c)).alias(c)
            if c == "_meta_is_current"
            else F.when(touched, F.col("_meta_dt") == F.col("_first")).otherwise(F.col(c)).alias(c)
            if c == "_meta_is_original"
            else F.col(c)
            for c in schemas.MASTER_ORDER
        ]
    )


# Reference SQL (DuckDB): the 30 history columns of an enriched snapshot ``enriched``
# (a CTE with post and track columns), flags false, in stage order.
STAGE_FROM_ENRICHED_SQL = """
SELECT post_id, sub AS subreddit, title, CAST(score AS BIGINT) AS score, CAST(upvote_ratio AS DOUBLE) AS upvote_ratio,
       track AS parsed_track, artist AS parsed_artist,
       coalesce(track, artist) IS NOT NULL AS is_parsed,
       nullif(track_id, 'None') IS NOT NULL AS is_found,
       nullif(track_id, 'None') AS track_id, track_name,
       CAST(round(track_popularity) AS BIGINT) AS track_popularity,
       album_id, album_name, artist_id, artist_name,
       string_split(supporting_artists, ', ') AS supporting_artists,
       danceability, energy, valence, tempo, loudness, speechiness, instrumentalness, acousticness, liveness,
       CAST(round(duration_ms / 1000.0) AS BIGINT) AS track_duration_seconds,
       dt AS _meta_dt, false AS _meta_is_current, false AS _meta_is_original
FROM enriched
"""

# Reference SQL (DuckDB): days that fail, then the range load of a ``stage`` CTE
# into an empty history, with extra failed days from a ``bad_days(_meta_dt)`` CTE.
RANGE_LOAD_SQL = """
SELECT post_id, _meta_dt, subreddit, title, score, upvote_ratio, parsed_track, parsed_artist, is_parsed, is_found,
       track_id, track_name, track_popularity, album_id, album_name, artist_id, artist_name,
       coalesce(supporting_artists, []::VARCHAR[]) AS supporting_artists,
       danceability, energy, valence, tempo, loudness, speechiness, instrumentalness, acousticness, liveness,
       track_duration_seconds,
       _meta_dt = max(_meta_dt) OVER (PARTITION BY post_id) AS _meta_is_current,
       _meta_dt = min(_meta_dt) OVER (PARTITION BY post_id) AS _meta_is_original
FROM stage
WHERE _meta_dt IS NOT NULL AND _meta_dt NOT IN (
  SELECT _meta_dt FROM (SELECT _meta_dt FROM stage GROUP BY post_id, _meta_dt HAVING count(*) > 1)
  UNION SELECT _meta_dt FROM stage
        WHERE post_id IS NULL OR subreddit IS NULL OR title IS NULL OR score IS NULL OR upvote_ratio IS NULL
  UNION SELECT _meta_dt FROM bad_days
) 
"""
