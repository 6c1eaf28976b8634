"""Declared schemas of the inputs, the raw zone and the post history.

Nothing is inferred: file sources read with these schemas, and the history
columns are always produced in the order below.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("upvote_ratio", T.DoubleType()),
        T.StructField("sub", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("sub", T.StringType()),
        T.StructField("playlist", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("post_count", T.LongType()),
    ]
)

FEED_CONFIG = T.StructType(
    [
        T.StructField("post_count", T.LongType()),
        T.StructField("playlists", T.ArrayType(FEED)),
    ]
)

ARTIST = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

TRACK_PAYLOAD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("album", ARTIST),
        T.StructField("artists", T.ArrayType(ARTIST)),
    ]
)

# The nine audio measures, in the order of the raw zone and the history.
MEASURES = [
    "danceability",
    "energy",
    "valence",
    "tempo",
    "loudness",
    "speechiness",
    "instrumentalness",
    "acousticness",
    "liveness",
]

FEATURE_PAYLOAD = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("duration_ms", T.LongType())]
)

# Raw zone: posts files, column order of the tab-separated layout.
POST_FIELDS = ["post_id", "title", "subreddit", "score", "upvote_ratio", "artist", "track"]
POST_TYPES = {"score": T.LongType(), "upvote_ratio": T.DoubleType()}
POST_REQUIRED = ["post_id", "title", "subreddit", "score", "upvote_ratio"]

# Raw zone: track files, column order of the tab-separated layout.
TRACK_FIELDS = [
    "post_id",
    "track_id",
    "track_name",
    "track_popularity",
    "album_name",
    "album_id",
    "artist_name",
    "artist_id",
    "supporting_artists",
] + MEASURES + ["duration_ms"]
TRACK_TYPES = {c: T.DoubleType() for c in ["track_popularity"] + MEASURES + ["duration_ms"]}
TRACK_REQUIRED = ["post_id"]


def typed(fields, types) -> T.StructType:
    return T.StructType(
        [T.StructField("dt", T.DateType()), T.StructField("sub", T.StringType())]
        + [T.StructField(f, types.get(f, T.StringType())) for f in fields]
    )


POSTS = typed(POST_FIELDS, POST_TYPES)
POST_TRACKS = typed(TRACK_FIELDS, TRACK_TYPES)

# History columns with their types, in stage order (_meta_dt after the measures).
STAGE_COLUMNS = [
    ("post_id", "string"),
    ("subreddit", "string"),
    ("title", "string"),
    ("score", "bigint"),
    ("upvote_ratio", "double"),
    ("parsed_track", "string"),
    ("parsed_artist", "string"),
    ("is_parsed", "boolean"),
    ("is_found", "boolean"),
    ("track_id", "string"),
    ("track_name", "string"),
    ("track_popularity", "bigint"),
    ("album_id", "string"),
    ("album_name", "string"),
    ("artist_id", "string"),
    ("artist_name", "string"),
    ("supporting_artists", "array<string>"),
] + [(m, "double") for m in MEASURES] + [
    ("track_duration_seconds", "bigint"),
    ("_meta_dt", "date"),
    ("_meta_is_current", "boolean"),
    ("_meta_is_original", "boolean"),
]
STAGE_ORDER = [c for c, _ in STAGE_COLUMNS]

# The stored history puts the day next to the post id.
MASTER_ORDER = ["post_id", "_meta_dt"] + [
    c for c in STAGE_ORDER if c not in ("post_id", "_meta_dt")
]

# Columns the history declares REQUIRED.
MASTER_REQUIRED = [
    "post_id",
    "subreddit",
    "title",
    "score",
    "upvote_ratio",
    "is_parsed",
    "is_found",
    "_meta_dt",
    "_meta_is_current",
    "_meta_is_original",
]
