"""Catalogue matching and track details.

A remote search per post becomes one equi-join on a normalised
(track, first artist) key; detail lookups become a semi-join on the distinct
matched ids followed by a join with the audio features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songtrail import schemas
from songtrail.functions import titles, tracks
from songtrail.session import shared_root


def distinct_payloads(catalog: DataFrame) -> DataFrame:
    """Catalogue payloads with repeats counted once (copies share the id)."""
    return catalog.dropDuplicates(["id"])


def distinct_features(features: DataFrame) -> DataFrame:
    """Feature rows with repeats counted once and NaN read as null."""
    return features.dropDuplicates(["id"]).select(
        "id",
        *[tracks.nan_to_null(m).alias(m) for m in schemas.MEASURES],
        F.col("duration_ms").cast("bigint").alias("duration_ms"),
    )


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Payloads with their lookup key; payloads without a first artist have none."""
    main = tracks.first_artist("artists")
    return (
        distinct_payloads(catalog)
        .select(
            "id",
            "popularity",
            titles.match_key("name").alias("track_key"),
            titles.match_key(main["name"]).alias("artist_key"),
        )
        .where(F.col("artist_key").isNotNull() & F.col("track_key").isNotNull())
    )


def best_match(catalog: DataFrame) -> DataFrame:
    """For each key, the track a search returns: highest popularity, then smallest id."""
    keyed = catalog_keys(catalog)
    # min over (-popularity, id) gives the highest popularity and then the
    # smallest id in binary order, with a map-side partial aggregate.
    best = keyed.groupBy("track_key", "artist_key").agg(
        F.min(F.struct((-F.col("popularity")).alias("neg_pop"), F.col("id").alias("id"))).alias("b"),
        F.count_distinct("id").alias("candidates"),
    )
    return best.select(
        "track_key",
        "artist_key",
        F.col("b.id").alias("track_id"),
        (-F.col("b.neg_pop")).alias("popularity"),
        "candidates",
    )


def lookup_candidates(posts: DataFrame) -> DataFrame:
    """Posts whose title parsed into both an artist and a track."""
    return posts.where(F.col("artist").isNotNull() & F.col("track").isNotNull())


def match_tracks(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """(dt, sub, post_id, track_id) for every lookup candidate; never two matches."""
    keyed = lookup_candidates(posts).select(
        "dt",
        "sub",
        "post_id",
        titles.match_key("track").alias("track_key"),
        titles.match_key("artist").alias("artist_key"),
    )
    best = best_match(catalog).select("track_key", "artist_key", "track_id")
    return keyed.join(best, ["track_key", "artist_key"], "left").select("dt", "sub", "post_id", "track_id")


def matched_ids(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct matched track ids of a post snapshot, with their post rows."""
    return distinct_track_ids(match_tracks(posts, catalog))


def distinct_track_ids(matches: DataFrame) -> DataFrame:
    """Distinct matched ids, each with the number of post rows naming it."""
    return matches.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count("*").alias("posts"))


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Track fields of a payload: album, first artist and supporting artists."""
    main = tracks.first_artist("artists")
    return payloads.select(
        F.col("id").alias("track_id"),
        F.col("name").alias("track_name"),
        F.col("popularity").cast("bigint").alias("track_popularity"),
        F.col("album")["name"].alias("album_name"),
        F.col("album")["id"].alias("album_id"),
        main["name"].alias("artist_name"),
        main["id"].alias("artist_id"),
        tracks.join_supporting("artists").alias("supporting_artists"),
    )


def attach_measures(flat: DataFrame, features: DataFrame) -> DataFrame:
    """Left join of flat tracks with their features by id; no features gives nulls."""
    feats = distinct_features(features).withColumnRenamed("id", "track_id")
    return flat.join(feats, "track_id", "left")


FLAT_TRACK_COLUMNS = [
    "track_id",
    "track_name",
    "track_popularity",
    "album_name",
    "album_id",
    "artist_name",
    "artist_id",
    "supporting_artists",
] + schemas.MEASURES + ["duration_ms"]


def flatten_tracks(catalog: DataFrame, features: DataFrame) -> DataFrame:
    """One flat row per distinct catalogue id with its audio features."""
    return attach_measures(flatten_payloads(distinct_payloads(catalog)), features).select(*FLAT_TRACK_COLUMNS)


def fetch_details(catalog: DataFrame, features: DataFrame, ids: DataFrame) -> DataFrame:
    """Flat rows for the given ids only: both sides are semi-joined first."""
    wanted = ids.select(F.col("track_id").alias("id")).distinct()
    payloads = distinct_payloads(catalog).join(wanted, "id", "left_semi")
    feats = features.join(wanted, "id", "left_semi")
    return flatten_tracks(payloads, feats)


def attach_features(catalog: DataFrame, features: DataFrame) -> DataFrame:
    """Each catalogue track with a flag for usable features and three measures."""
    feats = distinct_features(features)
    any_measure = F.coalesce(*[F.col(m) for m in schemas.MEASURES]).isNotNull()
    ids = distinct_payloads(catalog).select(F.col("id").alias("track_id"))
    joined = ids.join(feats.withColumnRenamed("id", "track_id"), "track_id", "left")
    return joined.select(
        "track_id",
        F.coalesce(any_measure, F.lit(False)).alias("has_features"),
        "danceability",
        "tempo",
        "duration_ms",
    )


ENRICH_COLUMNS = [
    "dt",
    "sub",
    "post_id",
    "track_id",
    "track_name",
    "track_popularity",
    "album_name",
    "album_id",
    "artist_name",
    "artist_id",
    "supporting_artists",
] + schemas.MEASURES + ["duration_ms"]


def _keyed_posts(posts: DataFrame) -> DataFrame:
    """Posts with their lookup key.

    Posts that cannot be looked up get ``_cand`` false and their own id as
    key: they never match and spread over partitions instead of piling up
    under a null key.
    """
    cand = F.col("artist").isNotNull() & F.col("track").isNotNull()
    return posts.select(
        "*",
        cand.alias("_cand"),
        F.when(cand, titles.match_key("track")).otherwise(F.col("post_id")).alias("_k1"),
        F.when(cand, titles.match_key("artist")).otherwise(F.lit("")).alias("_k2"),
    )


def enrich_posts(posts: DataFrame, catalog: DataFrame, features: DataFrame) -> DataFrame:
    """Every post row with the details of its best catalogue track, or nulls.

    Two joins against the posts: the key lookup, then the details of the
    distinct matched ids.  The matched posts are checkpointed, so the
    posts are computed once.  Keys of unmatched rows are salted with the post
    id, and a popular track is split by the adaptive skew-join handling.
    """
    best = best_match(catalog).select(
        F.lit(True).alias("_cand"), F.col("track_key").alias("_k1"), F.col("artist_key").alias("_k2"), "track_id"
    )
    matched = _keyed_posts(posts).join(best, ["_cand", "_k1", "_k2"], "left").drop("_cand", "_k1", "_k2")
    # Both the id lookup and the final join read the matched posts: store
    # them once in the shared checkpoint folder instead of computing the
    # snapshot twice.
    shared_root(posts.sparkSession)
    matched = matched.checkpoint(eager=True)
    details = fetch_details(catalog, features, distinct_track_ids(matched)).select(
        F.lit(True).alias("_has"), F.col("track_id").alias("_id"), *[c for c in FLAT_TRACK_COLUMNS if c != "track_id"]
    )
    has = F.col("track_id").isNotNull()
    out = matched.select(
        "*", has.alias("_has"), F.when(has, F.col("track_id")).otherwise(F.col("post_id")).alias("_id")
    ).join(details, ["_has", "_id"], "left").drop("_has", "_id")
    doubles = ["track_popularity", "duration_ms"] + schemas.MEASURES
    return out.select(*[F.col(c).cast("double").alias(c) if c in doubles else F.col(c) for c in out.columns])


def enrich_tracks(posts: DataFrame, catalog: DataFrame, features: DataFrame) -> DataFrame:
    """The post-to-track snapshot: one row per post row, matched or not.

    Numbers are doubles, as in the raw zone.
    """
    return enrich_posts(posts, catalog, features).select(*ENRICH_COLUMNS)


def match_details(catalog: DataFrame, features: DataFrame) -> DataFrame:
    """Each lookup key with the details of its best track, to be stored by callers that enrich many batches."""
    best = best_match(catalog).select("track_key", "artist_key", "track_id")
    return best.join(flatten_tracks(catalog, features), "track_id")


def enrich_from_details(posts: DataFrame, details: DataFrame) -> DataFrame:
    """The same rows as ``enrich_tracks``, by one join with stored ``match_details``."""
    side = details.select(
        F.lit(True).alias("_cand"), F.col("track_key").alias("_k1"), F.col("artist_key").alias("_k2"), *FLAT_TRACK_COLUMNS
    )
    out = _keyed_posts(posts).join(side, ["_cand", "_k1", "_k2"], "left")
    doubles = ["track_popularity", "duration_ms"] + schemas.MEASURES
    return out.select(*[F.col(c).cast("double").alias(c) if c in doubles else F.col(c) for c in ENRICH_COLUMNS])


def join_supporting_table(catalog: DataFrame) -> DataFrame:
    """Raw-zone supporting artist text of each distinct catalogue id."""
    return distinct_payloads(catalog).select(
        F.col("id").alias("track_id"), tracks.join_supporting("artists").alias("supporting_artists")
    )


# Reference SQL (DuckDB): catalogue payloads once, keyed by normalised name and first artist.
CATALOG_SQL = "(SELECT DISTINCT ON (id) * FROM track_catalog)"
FEATURES_SQL = """(SELECT id,
  CASE WHEN isnan(danceability) THEN NULL ELSE danceability END AS danceability,
  CASE WHEN isnan(energy) THEN NULL ELSE energy END AS energy,
  CASE WHEN isnan(valence) THEN NULL ELSE valence END AS valence,
  CASE WHEN isnan(tempo) THEN NULL ELSE tempo END AS tempo,
  CASE WHEN isnan(loudness) THEN NULL ELSE loudness END AS loudness,
  CASE WHEN isnan(speechiness) THEN NULL ELSE speechiness END AS speechiness,
  CASE WHEN isnan(instrumentalness) THEN NULL ELSE instrumentalness END AS instrumentalness,
  CASE WHEN isnan(acousticness) THEN NULL ELSE acousticness END AS acousticness,
  CASE WHEN isnan(liveness) THEN NULL ELSE liveness END AS liveness,
  duration_ms
FROM (SELECT DISTINCT ON (id) * FROM audio_features))"""

BEST_MATCH_SQL = (
    "SELECT track_key, artist_key, first(id ORDER BY popularity DESC, id) AS track_id,"
    " max(popularity) AS popularity, count(DISTINCT id) AS candidates FROM ("
    "SELECT id, popularity, "
    + titles.MATCH_KEY_SQL.format(column="name")
    + " AS track_key, "
    + titles.MATCH_KEY_SQL.format(column="artists[1].name")
    + " AS artist_key FROM "
    + CATALOG_SQL
    + " WHERE artists IS NOT NULL AND len(artists) > 0 AND artists[1].name IS NOT NULL"
    ") GROUP BY track_key, artist_key"
)

JOIN_SUPPORTING_SQL = (
    "SELECT id AS track_id, CASE WHEN len(artists) > 1"
    " THEN array_to_string(list_transform(artists[2:], lambda x: x.name), ', ') END AS supporting_artists FROM "
    + CATALOG_SQL
)

FLATTEN_TRACKS_SQL = (
    "SELECT c.id AS track_id, c.name AS track_name, c.popularity AS track_popularity,"
    " c.album.name AS album_name, c.album.id AS album_id,"
    " CASE WHEN len(c.artists) > 0 THEN c.artists[1].name END AS artist_name,"
    " CASE WHEN len(c.artists) > 0 THEN c.artists[1].id END AS artist_id,"
    " CASE WHEN len(c.artists) > 1 THEN array_to_string(list_transform(c.artists[2:], lambda x: x.name), ', ') END"
    " AS supporting_artists,"
    " f.danceability, f.energy, f.valence, f.tempo, f.loudness, f.speechiness, f.instrumentalness,"
    " f.acousticness, f.liveness, f.duration_ms FROM "
    + CATALOG_SQL
    + " c LEFT JOIN "
    + FEATURES_SQL
    + " f ON c.id = f.id"
)

ATTACH_FEATURES_SQL = (
    "SELECT c.id AS track_id, coalesce(coalesce(f.danceability, f.energy, f.valence, f.tempo, f.loudness,"
    " f.speechiness, f.instrumentalness, f.acousticness, f.liveness) IS NOT NULL AND f.id IS NOT NULL, false)"
    " AS has_features, f.danceability, f.tempo, f.duration_ms FROM "
    + CATALOG_SQL
    + " c LEFT JOIN "
    + FEATURES_SQL
    + " f ON c.id = f.id"
)

# Matches of a post snapshot ``posts`` (a CTE) against the best-match table.
POST_MATCHES_SQL = (
    "SELECT p.dt, p.sub, p.post_id, b.track_id FROM posts p LEFT JOIN ("
    + BEST_MATCH_SQL
    + ") b ON b.track_key = "
    + titles.MATCH_KEY_SQL.format(column="p.track")
    + " AND b.artist_key = "
    + titles.MATCH_KEY_SQL.format(column="p.artist")
    + " WHERE p.artist IS NOT NULL AND p.track IS NOT NULL"
)

# The enriched snapshot: posts with their track columns, numbers as doubles.
ENRICHED_POSTS_SQL = (
    "SELECT p.*, m.track_id, t.track_name, CAST(t.track_popularity AS DOUBLE) AS track_popularity,"
    " t.album_name, t.album_id, t.artist_name, t.artist_id, t.supporting_artists,"
    " t.danceability, t.energy, t.valence, t.tempo, t.loudness, t.speechiness, t.instrumentalness,"
    " t.acousticness, t.liveness, CAST(t.duration_ms AS DOUBLE) AS duration_ms"
    " FROM posts p LEFT JOIN (" + POST_MATCHES_SQL + ") m"
    " ON p.dt = m.dt AND p.sub = m.sub AND p.post_id = m.post_id"
    " LEFT JOIN (" + FLATTEN_TRACKS_SQL + ") t ON m.track_id = t.track_id"
)
